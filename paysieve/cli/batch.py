"""Subcommands that run batch jobs over stored data."""

import logging
from argparse import ArgumentTypeError, Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.cli.options import (
    AMOUNT_LIMIT_OPTION,
    MAX_REJECTIONS_OPTION,
    RULE_OPTIONS,
    WINDOW,
    command,
    dialect,
    dialect_option,
    option,
    required_option,
    build_rules,
)
from paysieve.jobs import ledger_upkeep
from paysieve.jobs.backfill import HistoryStore
from paysieve.jobs.fraud_training import build_labelled_ledger, train_and_evaluate
from paysieve.jobs.quarantine import Quarantine
from paysieve.jobs.statistics_repair import repair_statistics
from paysieve.operators.feed import DISPLAY_SCHEMA, FEED_SIZE
from paysieve.operators.ledger import build_ledgers_as_of
from paysieve.plans.catalog import QUERIES
from paysieve.sources.dataset import (
    ARCHIVE_SCHEMA,
    OPENING_LEDGER_SCHEMA,
    VERDICT_SCHEMA,
)
from paysieve.sources.outputs import Ledger, feed_table
from paysieve.sources.scratch import materialize
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.topics import Topic, open_topic

_log = logging.getLogger(__name__)


def _parse_dialect_topic(text: str) -> tuple[str, Topic]:
    name, _, address = text.partition("=")
    if not address:
        raise ArgumentTypeError(f"expected DIALECT=TOPIC, not {text!r}")
    return dialect(name).name, open_topic(address)


_TOPICS_OPTION = required_option(
    "--topic",
    "DIALECT=TOPIC",
    "a topic of transactions, such as en=/data/transactions; once per dialect",
    type=_parse_dialect_topic,
    action="append",
)
_LEDGER_OPTION = required_option(
    "--ledger", "FOLDER", "the ledger, as a monitor keeps it"
)
_LEDGER_DIALECT_OPTION = dialect_option(
    "--dialect", "the ledger's columns", default="en"
)
_SOURCE_LEDGER_OPTION = required_option(
    "--source", "TABLE", "Parquet ledger rows, ordered by a unique row_id"
)
_TRANSACTION_TABLE_OPTION = required_option(
    "--source", "TABLE", "Parquet transactions, ordered by a unique seq"
)
_OUTPUT_OPTION = required_option("--output", "FOLDER", "where to write")
_NEW_OUTPUT_OPTION = required_option(
    "--output", "FOLDER", "where to write; must not exist yet"
)


@command(
    _TOPICS_OPTION,
    _OUTPUT_OPTION,
    option(
        "--day",
        "DATE",
        "rebuild only these days",
        type=date.fromisoformat,
        action="append",
    ),
    AMOUNT_LIMIT_OPTION,
    MAX_REJECTIONS_OPTION,
    WINDOW,
)
def backfill(spark: SparkSession, settings: Namespace) -> None:
    """Backfill screened transactions, statistics and alerts by day from stored topics.

    Only the rebuilt days are overwritten. Other days are left unchanged.
    """
    topic_dfs = _read_topics(spark, settings)
    HistoryStore(settings.output).rebuild(
        topic_dfs, build_rules(settings), settings.day
    )


@command(
    _TOPICS_OPTION,
    _OUTPUT_OPTION,
    option(
        "--load",
        "N",
        "number of this load; a repeated one adds nothing",
        type=int,
        default=0,
    ),
)
def quarantine(spark: SparkSession, settings: Namespace) -> None:
    """Split stored topics into valid transactions and invalid messages with a failure reason."""
    topic_dfs = _read_topics(spark, settings)
    Quarantine(settings.output).sort(topic_dfs, Delivery("load", settings.load))


@command(
    required_option("--quarantine", "FOLDER", "the output of quarantine"),
    option("--report", "FOLDER", "write here what became of each held message"),
    AMOUNT_LIMIT_OPTION,
)
def recover_messages(spark: SparkSession, settings: Namespace) -> None:
    """Upsert a quarantine's valid messages and repairable invalid messages into a ledger."""
    quarantine_store = Quarantine(settings.quarantine)
    rules = build_rules(settings)
    quarantine_store.book_valid(spark, rules)
    outcomes_df = quarantine_store.recover(spark, rules)
    if settings.report:
        outcomes_df.write.parquet(settings.report)


@command(
    required_option("--source", "TOPIC", "the transactions that the monitor read"),
    required_option("--statistics", "FOLDER", "the monitor's statistics"),
    required_option("--alerts", "FOLDER", "the monitor's alerts"),
    dialect_option("--dialect", "the source and both tables", default="en"),
    option(
        "--closed-until",
        "TIME",
        "the UTC time up to which the monitor has closed windows, if it is behind the topic",
        type=datetime.fromisoformat,
    ),
    option("--report", "FOLDER", "write here the windows that were corrected"),
    *RULE_OPTIONS,
)
def repair_windows(spark: SparkSession, settings: Namespace) -> None:
    """Recompute a monitor's closed windows to include late data, and emit any missed alerts."""
    corrected_df = repair_statistics(
        open_topic(settings.source).read(spark),
        settings.statistics,
        settings.alerts,
        settings.dialect,
        build_rules(settings),
        settings.closed_until,
    )
    if settings.report:
        corrected_df.write.parquet(settings.report)


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option(
        "--opening", "TABLE", "the ledger before them, ordered by a unique row_id"
    ),
    required_option(
        "--at", "TIME", "a UTC instant", type=datetime.fromisoformat, action="append"
    ),
    _NEW_OUTPUT_OPTION,
    AMOUNT_LIMIT_OPTION,
)
def ledger_as_of(spark: SparkSession, settings: Namespace) -> None:
    """Write point-in-time snapshots of the ledger for one or more timestamps."""
    opening_df = AppendTable(settings.opening, OPENING_LEDGER_SCHEMA).read(spark)
    archive_df = AppendTable(settings.source, ARCHIVE_SCHEMA).read(spark)
    build_ledgers_as_of(
        opening_df, archive_df, settings.at, build_rules(settings)
    ).write.parquet(settings.output)


@command(_LEDGER_OPTION, _LEDGER_DIALECT_OPTION, _SOURCE_LEDGER_OPTION)
def open_ledger(spark: SparkSession, settings: Namespace) -> None:
    """Seed a ledger from a previous deployment, treating its rows as the earliest arrivals."""
    _get_ledger(settings).open_with(
        AppendTable(settings.source, OPENING_LEDGER_SCHEMA).read(spark)
    )


@command(
    _LEDGER_OPTION,
    _LEDGER_DIALECT_OPTION,
    _TRANSACTION_TABLE_OPTION,
    option("--report", "FOLDER", "write here what was inserted, updated or left alone"),
    AMOUNT_LIMIT_OPTION,
)
def merge_ledger(spark: SparkSession, settings: Namespace) -> None:
    """Screen a bulk load and merge it into a ledger atomically and idempotently."""
    load_df = AppendTable(settings.source, ARCHIVE_SCHEMA).read(spark)
    changes_df = ledger_upkeep.merge_load(
        _get_ledger(settings), load_df, build_rules(settings)
    )
    if settings.report:
        changes_df.write.parquet(settings.report)


@command(_LEDGER_OPTION)
def compact_ledger(spark: SparkSession, settings: Namespace) -> None:
    """Compact a ledger's change log into its snapshot without waiting for the monitor."""
    _log.info(
        "compacted %d deliveries",
        Ledger.existing(spark, settings.ledger).compact(spark),
    )


@command(_LEDGER_OPTION, _NEW_OUTPUT_OPTION)
def export_ledger(spark: SparkSession, settings: Namespace) -> None:
    """Export a ledger's current rows as a plain Parquet table for downstream systems."""
    ledger = Ledger.existing(spark, settings.ledger)
    ledger.dialect.ledger_row.spell(ledger.read(spark)).write.parquet(settings.output)


@command(
    _SOURCE_LEDGER_OPTION,
    _NEW_OUTPUT_OPTION,
    option("--report", "FOLDER", "write here the decisions that change"),
    AMOUNT_LIMIT_OPTION,
)
def rescreen(spark: SparkSession, settings: Namespace) -> None:
    """Copy a table of ledger rows, recomputing each status with the current amount limit."""
    ledger_df = AppendTable(settings.source, OPENING_LEDGER_SCHEMA).read(spark)
    changes_df = ledger_upkeep.rescreen(
        ledger_df, settings.output, build_rules(settings)
    )
    if settings.report:
        changes_df.write.parquet(settings.report)


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option("--verdicts", "TABLE", "analysts' verdicts, as Parquet"),
    required_option(
        "--held-out-from",
        "TIME",
        "verdicts from this UTC time on are used only to measure the model",
        type=datetime.fromisoformat,
    ),
    _NEW_OUTPUT_OPTION,
    AMOUNT_LIMIT_OPTION,
)
def train_fraud_model(spark: SparkSession, settings: Namespace) -> None:
    """Train a fraud model on verdicts and save it with metrics against the amount-limit rule."""
    labelled_df = build_labelled_ledger(
        AppendTable(settings.source, ARCHIVE_SCHEMA).read(spark),
        AppendTable(settings.verdicts, VERDICT_SCHEMA).read(spark),
        settings.held_out_from,
        build_rules(settings),
    )
    train_and_evaluate(
        materialize(labelled_df.dropna(subset=["label"])), settings.output
    )


@command(
    required_option("--feed", "FOLDER", "the feed, as live-feed keeps it"),
    option("--rows", "N", "how many decisions to show", type=int, default=FEED_SIZE),
)
def show_feed(spark: SparkSession, settings: Namespace) -> None:
    """Print the current live feed, latest decision first."""
    feed_df = feed_table(settings.feed).read(spark)
    feed_df.orderBy("feed_rank").select(*DISPLAY_SCHEMA).show(
        settings.rows, truncate=False
    )


@command(
    option(
        "name", "NAME", f"one of {', '.join(sorted(QUERIES))}", choices=sorted(QUERIES)
    ),
    required_option("--data", "FOLDER", "the folder of stored tables"),
    option(
        "--output",
        "FOLDER",
        "write the result here, as Parquet; otherwise show a preview",
    ),
)
def query(spark: SparkSession, settings: Namespace) -> None:
    """Run a built-in report, audit or drill against a directory of stored tables."""
    result_df = QUERIES[settings.name](spark, settings.data)
    if settings.output:
        result_df.write.parquet(settings.output)
    else:
        result_df.show()


def _get_ledger(settings: Namespace) -> Ledger:
    return Ledger(settings.ledger, settings.dialect)


def _read_topics(spark: SparkSession, settings: Namespace) -> dict[str, DataFrame]:
    topics_by_dialect = dict(settings.topic)
    if len(topics_by_dialect) < len(settings.topic):
        raise ValueError("give at most one topic per dialect")
    return {name: topic.read(spark) for name, topic in topics_by_dialect.items()}


COMMANDS = (
    backfill,
    quarantine,
    recover_messages,
    repair_windows,
    ledger_as_of,
    open_ledger,
    merge_ledger,
    compact_ledger,
    export_ledger,
    rescreen,
    train_fraud_model,
    show_feed,
    query,
)
