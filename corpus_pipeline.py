"""Pipeline that turns raw documents into shards of training text.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import read_table
from paysieve.llm.decontamination import drop_contaminated
from paysieve.llm.language import filter_by_language_confidence, train_language_model
from paysieve.llm.mixing import round_robin_weights, mix_sources
from paysieve.llm.queries import SOURCE_WEIGHTS
from paysieve.llm.sanitisation import sanitise
from paysieve.llm.simhash import drop_near_duplicates
from paysieve.session import build_session
from paysieve.sources.scratch import materialize_result


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or don't confidently match a corpus language.

    Null and empty texts are dropped. Rows are not dropped for being duplicates or having a null
    `lang`. If `lang` is null in every row, all texts that contain a letter are kept.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and empty texts are treated as
    duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Each row is evaluated on its own text, including duplicate rows
    and rows with a shared or null id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, and update `n_chars` for modified texts.

    All rows are kept, including duplicates. Null and empty texts, and nulls in other columns, pass
    through unchanged.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    masked_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
            F.col("row.n_chars")
        )
        masked_row = masked_row.withField("n_chars", length)
    return sanitise(packed_df).select(masked_row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign the blocks to shards according to source weights.

    A null source sorts last. Null and empty texts contribute no words, and duplicate rows
    contribute once per occurrence.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).blocks()


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into shards of training text."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    settings = parser.parse_args()
    blocks_df = run(build_session("paysieve corpus pipeline"), settings.data)
    blocks_df.write.partitionBy("shard").parquet(settings.output)


if __name__ == "__main__":
    main()
