"""A distributed Bloom filter of transaction ids, stored as a DataFrame so it can be of any size.

The filter is divided into 256-bit blocks, and each id sets bits in only one block. It is built by
aggregating by block and probed by joining on the block, so no machine holds the whole filter.
"""

import json
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.sources.files import Folder

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# Two bytes per id gives a false positive rate of about 1 in 700.
_IDS_PER_BLOCK = 16
_METADATA_FILE = "_filter.json"


@dataclass(frozen=True)
class IdFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame) -> "IdFilter":
        """Build a filter from the non-null values of `id`, sized by their approximate cardinality."""
        ids = df.select("id").dropna()
        block_count = (
            ids.agg(F.approx_count_distinct("id")).first()[0] // _IDS_PER_BLOCK + 1
        )
        words = (F.bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS)
        return cls(ids.groupBy(_block_index(block_count)).agg(*words), block_count)

    def save(self, path: str) -> None:
        """Write the filter and its metadata to a new directory."""
        self.blocks.write.parquet(path)
        metadata = json.dumps({"block_count": self.block_count})
        Folder(self.blocks.sparkSession, path).write_note(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IdFilter":
        metadata = json.loads(Folder(spark, path).read_note(_METADATA_FILE))
        return cls(spark.read.parquet(path), metadata["block_count"])

    def probe(self, df: DataFrame) -> DataFrame:
        """Add a `maybe_known` flag to rows with distinct ids. There are no false negatives."""
        word_matches = (
            F.col(word).bitwiseAND(_bit_mask(word)) == _bit_mask(word)
            for word in _WORD_COLUMNS
        )
        maybe_known = F.coalesce(reduce(and_, word_matches), F.lit(False)).alias(
            "maybe_known"
        )
        with_block = df.select("*", _block_index(self.block_count))
        return with_block.join(self.blocks, "block", "left").select(
            *df.columns, maybe_known
        )


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(block_count)).alias("block")


def _bit_mask(word: str) -> Column:
    """Return the mask of the two bits that an id sets in one word of its block."""
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_hash, F.lit(64)).cast("int")
        )
        for id_hash in (F.xxhash64("id", F.lit(word), F.lit(seed)) for seed in range(2))
    )
    return first_bit.bitwiseOR(second_bit)
