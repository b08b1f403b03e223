"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.session import runs_locally
from paysieve.sources.files import Folder

# On the order of 100 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 2_000_000

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits or, if unscoped, on application exit.
    """
    if scope_dir := _scope.get():
        return (scope_dir / f"{prefix}-{uuid4().hex}").create().path
    return Folder(spark, _get_scratch_root(spark)).temporary(f"paysieve-{prefix}").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created inside the context."""
    with Folder(spark, _get_scratch_root(spark)).staging() as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a scan of that table.

    This truncates the lineage and tolerates executor loss. Unlike `checkpoint()`, the result
    has size statistics, is cheap to count and supports column pruning.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute()`, then delete its intermediate scratch data."""
    path = scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame of at most `max_rows` rows.

    Larger inputs are shuffled, and adaptive query execution splits any skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(f"{path}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
    return sc.getCheckpointDir()
