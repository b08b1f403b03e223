"""Helpers for building small test corpora, with synthetic text generated from syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = {
    "aa": "ba ke mi to ru sa ne li po da fu gi".split(),
    "oo": "schö tz ach pf ung ber ein wür ck st".split(),
    "ру": "да не по ра ст ов ки ме ль ны".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred predicted kept ratio spans sanitised found risky doc_key _doc_key fingerprint "
    "component_id first rows count size before lane block shard position term words word start "
    "label features name content payload response entry turns row weight n_words N_HIT a.b"
).split()


def generate_text(n_words: int, seed: int = 0, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Create a documents DataFrame from texts or row dicts. `doc_id` defaults to the row index."""
    row_dicts = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return create_df(
        spark,
        [{"doc_id": i, **row} for i, row in enumerate(row_dicts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))
