"""Read a corpus stored as named Parquet tables in a single directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a single file or a directory.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality, toxic
    - `benchmark`: item_id, text
    - `pages`: page_id, url, html
    - `conversations`: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
