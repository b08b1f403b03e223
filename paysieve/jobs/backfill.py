"""Backfill screened transactions, statistics and alerts from stored topics, by event date."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.times import DAY, utc_date
from paysieve.operators.alerts import build_alerts
from paysieve.operators.messages import decode_topics
from paysieve.operators.screening import is_rejected, screen
from paysieve.operators.windows import compute_window_statistics
from paysieve.records import (
    ARRIVAL_SCHEMA,
    LEDGER_SCHEMA,
    STATISTICS_SCHEMA,
    WINDOW,
    to_ddl,
)
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.files import Folder, FolderSequence
from paysieve.sources.tables import empty_dataframe

_PARTITION_SCHEMA = {"event_date": "date"}
_TABLE_SCHEMAS = {
    "transactions": {
        "topic": "string",
        **ARRIVAL_SCHEMA,
        **LEDGER_SCHEMA,
        "event_time": "timestamp",
        **_PARTITION_SCHEMA,
    },
    "statistics": {**STATISTICS_SCHEMA, **_PARTITION_SCHEMA},
    "alerts": {
        **WINDOW,
        "rejected_count": "bigint",
        "message": "string",
        **_PARTITION_SCHEMA,
    },
}


@dataclass(frozen=True)
class HistoryStore:
    """The `transactions`, `statistics` and `alerts` tables, each partitioned by UTC event date.

    Every rebuild atomically commits a new run directory, and each date is read from the latest
    run that contains it. A date is therefore replaced in all three tables at once, and its stale
    alerts are dropped even if it has no new ones. In-place partition overwrites guarantee neither.
    """

    path: str

    @property
    def runs(self) -> FolderSequence:
        return FolderSequence(self.path, "run=")

    def rebuild(
        self,
        topics: Mapping[str, DataFrame],
        rules: Rules = DEFAULT_RULES,
        days: Sequence[date] | None = None,
    ) -> None:
        """Replace every date partition that has messages in `topics` (keyed by dialect name).

        `days` restricts the rebuild to the given dates. Messages with a null event time get their
        own partition. No watermark applies: no message is late and every window is emitted.
        """
        if DAY % rules.window:
            raise ValueError(f"windows of {rules.window} would straddle days")
        screened_df = _with_event_date(
            screen(decode_topics(topics), rules), "event_time"
        )
        if days is not None:
            screened_df = screened_df.filter(F.col("event_date").isin(list(days)))
        spark = screened_df.sparkSession
        with self.runs.adding(spark, after=self.runs.last_number(spark)) as run_dir:
            _write(screened_df, run_dir, "transactions")
            stored_df = _read_partitions(
                spark,
                run_dir,
                "transactions",
                _list_date_partitions(run_dir, "transactions"),
            )
            statistics_df = _with_event_date(
                compute_window_statistics(stored_df, rules), "window_start"
            )
            _write(statistics_df, run_dir, "statistics")
            stored_df = _read_partitions(
                spark,
                run_dir,
                "statistics",
                _list_date_partitions(run_dir, "statistics"),
            )
            _write(build_alerts(stored_df, rules), run_dir, "alerts")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read one of the three tables. Filters on `event_date` prune partitions."""
        latest_paths: dict[str, str | None] = {}
        for run_number in self.runs.numbers(spark):
            run_dir = self.runs.folder(spark, run_number)
            latest_paths |= dict.fromkeys(
                _list_date_partitions(run_dir, "transactions")
            ) | _list_date_partitions(run_dir, table)
        partition_paths = {
            partition: path for partition, path in latest_paths.items() if path
        }
        return _read_partitions(spark, Folder(spark, self.path), table, partition_paths)

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        """Count messages, rejections, windows and alerts per event date."""
        metrics_by_table = {
            "transactions": {
                "messages": F.lit(1),
                "rejected_count": is_rejected().cast("int"),
            },
            "statistics": {"windows": F.lit(1)},
            "alerts": {"alerts": F.lit(1)},
        }
        metric_dfs = (
            self.read(spark, table).withColumns(columns).select("event_date", *columns)
            for table, columns in metrics_by_table.items()
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        totals = (sum_or_zero(name).alias(name) for name in combined_df.columns[1:])
        return combined_df.groupBy("event_date").agg(*totals)


def _with_event_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("event_date", utc_date(timestamp_col))


def _list_date_partitions(run_dir: Folder, table: str) -> dict[str, str]:
    table_dir = run_dir / f"table={table}"
    return {
        partition: f"{table_dir.path}/{partition}"
        for partition in table_dir.names("event_date=")
    }


def _write(df: DataFrame, run_dir: Folder, table: str) -> None:
    # Late data would make every task write small files to many date partitions. Rebalancing
    # produces well-sized files for each date and splits skewed dates across tasks.
    rebalanced_df = df.select(*_TABLE_SCHEMAS[table]).hint("rebalance", "event_date")
    rebalanced_df.write.partitionBy("event_date").parquet(
        f"{run_dir.path}/table={table}"
    )


def _read_partitions(
    spark: SparkSession, base_dir: Folder, table: str, days: Mapping[str, str]
) -> DataFrame:
    schema = _TABLE_SCHEMAS[table]
    if not days:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", base_dir.path)
    return reader.parquet(*days.values()).select(*schema)
