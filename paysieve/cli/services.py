"""Subcommands that run streaming jobs. Each resumes from its checkpoint directory."""

from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paysieve.cli.options import (
    AMOUNT_LIMIT_OPTION,
    MAX_REJECTIONS_OPTION,
    RULE_OPTIONS,
    command,
    dialect_option,
    option,
    required_option,
    build_rules,
    seconds,
)
from paysieve.operators.feed import FEED_SIZE
from paysieve.operators.limits import ALERT_COOLDOWN
from paysieve.operators.messages import decode
from paysieve.operators.screening import classify, screen
from paysieve.sources.dataset import ARCHIVE_SCHEMA, VERDICT_SCHEMA
from paysieve.sources.outputs import Ledger
from paysieve.sources.tables import AppendTable
from paysieve.sources.topics import open_topic
from paysieve.sources.upserts import MaintenancePolicy
from paysieve.streaming import running, windowed
from paysieve.streaming.duplicates import CrossTopicMatcher, ResendDeduplicator
from paysieve.streaming.group import QueryGroup
from paysieve.streaming.monitor import Monitor
from paysieve.streaming.progress import logging_progress
from paysieve.streaming.scoring import FraudScorer
from paysieve.streaming.services import (
    AlertService,
    DialectBridge,
    LedgerUpsertService,
    LiveFeed,
    Publisher,
)
from paysieve.streaming.system import System
from paysieve.streaming.watchlist import FraudWatchlist

_STREAMING_OPTIONS = (
    required_option(
        "--checkpoint", "FOLDER", "durable folder for this job's progress and state"
    ),
    option(
        "--every",
        "SECONDS",
        "run without end and look for input this often; otherwise take what has arrived and stop",
        type=seconds,
    ),
)
_BATCH_LIMIT_OPTION = option(
    "--batch-limit",
    "N",
    "most messages of a broker, or files of a folder, per batch; ignored wherever the order of "
    "arrival matters, as it does for windows and for publishing",
    type=int,
)
_MAINTENANCE_OPTIONS = (
    option(
        "--compact-after",
        "N",
        "compact the ledger when this many batches are waiting",
        type=int,
        default=MaintenancePolicy.compact_after,
    ),
    option(
        "--grace",
        "SECONDS",
        "keep the ledger's replaced files this long for its readers",
        type=seconds,
        default=MaintenancePolicy.grace,
    ),
)
_SUBSCRIPTION_OPTIONS = (
    *_STREAMING_OPTIONS,
    _BATCH_LIMIT_OPTION,
    option(
        "--start-from",
        None,
        "where the first start begins to read",
        choices=("latest", "earliest"),
        default="latest",
    ),
)
_TRANSACTION_TOPIC_OPTION = required_option("--source", "TOPIC", "transactions to read")
_TRANSACTION_TABLE_OPTION = required_option(
    "--source", "TABLE", "Parquet transactions, ordered by a unique seq"
)
_STATISTICS_TOPIC_OPTION = required_option(
    "--source", "TOPIC", "window statistics to read"
)
_OUTPUT_OPTION = required_option("--output", "FOLDER", "where to write")
_FEED_SIZE_OPTION = option(
    "--feed-size", "N", "decisions to keep", type=int, default=FEED_SIZE
)

_TOPIC_WATCHERS = {
    "rejection-log": windowed.RejectionLog,
    "bank-alerts": windowed.BankAlerts,
    "sliding-alerts": windowed.SlidingAlerts,
    "sessions": windowed.CustomerSessions,
    "live-windows": windowed.LiveWindows,
    "resend-filter": ResendDeduplicator,
    "heavy-customers": lambda path, rules: running.HeavyHitterTracker(path),
}
_ORDER_INDEPENDENT_VIEWS = ("resend-filter", "heavy-customers")
_TABLE_WATCHERS = {
    "daily-limit": running.DailyLimit,
    "ledger-totals": lambda path, rules: running.LedgerTotals(path),
}


@command(
    _TRANSACTION_TOPIC_OPTION,
    dialect_option("--dialect", "the source and all outputs", default="en"),
    option("--ledger", "FOLDER", "keep the last version of each transaction here"),
    option("--decisions", "TOPIC", "publish one decision per message here"),
    option("--statistics", "FOLDER", "append closed windows here, as CSV"),
    option("--statistics-topic", "TOPIC", "publish closed windows here"),
    dialect_option("--statistics-dialect", "the statistics topic, if it differs"),
    option("--alerts", "FOLDER", "append alerts here"),
    option(
        "--max-lead",
        "SECONDS",
        "count messages whose event time is further ahead than this at their arrival",
        type=seconds,
    ),
    *_MAINTENANCE_OPTIONS,
    *RULE_OPTIONS,
    *_SUBSCRIPTION_OPTIONS,
)
def monitor(spark: SparkSession, settings: Namespace) -> None:
    """Screen a transaction topic and write a ledger, decisions, window statistics and alerts.

    Only the specified outputs are computed. If one query fails, all queries stop.
    """
    service = Monitor(
        source=open_topic(settings.source, settings.batch_limit),
        dialect=settings.dialect,
        rules=build_rules(settings),
        start_from=settings.start_from,
        max_lead=settings.max_lead,
        ledger=settings.ledger,
        upkeep=MaintenancePolicy(settings.compact_after, settings.grace),
        decisions=settings.decisions and open_topic(settings.decisions),
        statistics=settings.statistics,
        statistics_topic=settings.statistics_topic
        and open_topic(settings.statistics_topic),
        statistics_dialect=settings.statistics_dialect,
        alerts=settings.alerts,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option("--topic", "TOPIC", "where to publish"),
    dialect_option("--dialect", "the messages", default="en"),
    *_STREAMING_OPTIONS,
)
def publish(spark: SparkSession, settings: Namespace) -> None:
    """Publish a transaction table as JSON messages for a monitor to consume."""
    service = Publisher(
        source=AppendTable(settings.source, ARCHIVE_SCHEMA),
        topic=open_topic(settings.topic),
        dialect=settings.dialect,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    _STATISTICS_TOPIC_OPTION,
    required_option("--alerts", "FOLDER", "append alerts here"),
    dialect_option("--dialect", "the source and the alerts", default="es"),
    MAX_REJECTIONS_OPTION,
    *_SUBSCRIPTION_OPTIONS,
)
def alert_service(spark: SparkSession, settings: Namespace) -> None:
    """Log a human-readable alert for each statistics message above the rejection threshold."""
    service = AlertService(
        source=open_topic(settings.source, settings.batch_limit),
        alerts=settings.alerts,
        dialect=settings.dialect,
        rules=build_rules(settings),
        start_from=settings.start_from,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    required_option("--source", "TOPIC", "decisions to read"),
    required_option("--feed", "FOLDER", "keep the feed here"),
    _FEED_SIZE_OPTION,
    dialect_option("--dialect", "the source", default="es"),
    *_SUBSCRIPTION_OPTIONS,
)
def live_feed(spark: SparkSession, settings: Namespace) -> None:
    """Maintain a table of the latest decisions, formatted for a dashboard."""
    service = LiveFeed(
        source=open_topic(settings.source, settings.batch_limit),
        feed=settings.feed,
        size=settings.feed_size,
        dialect=settings.dialect,
        start_from=settings.start_from,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    _TRANSACTION_TABLE_OPTION,
    _OUTPUT_OPTION,
    option(
        "--topics",
        "PLACE",
        "kafka://host:port or a folder; by default under the output",
    ),
    dialect_option("--dialect", "all messages and outputs", default="en"),
    _FEED_SIZE_OPTION,
    *RULE_OPTIONS,
    *_STREAMING_OPTIONS,
)
def system(spark: SparkSession, settings: Namespace) -> None:
    """Run the publisher, monitor, alert service and live feed together on shared topics."""
    services = System(
        source=AppendTable(settings.source, ARCHIVE_SCHEMA),
        output=settings.output,
        topics=settings.topics,
        dialect=settings.dialect,
        rules=build_rules(settings),
        feed_size=settings.feed_size,
    )
    with _open_query_group(spark, settings) as group:
        services.start(group)


@command(
    _TRANSACTION_TOPIC_OPTION,
    required_option("--target", "TOPIC", "where to publish"),
    required_option(
        "--set-aside", "FOLDER", "keep unusable messages here, byte for byte"
    ),
    dialect_option("--source-dialect", "the source", default="en"),
    dialect_option("--target-dialect", "the target", default="es"),
    *_SUBSCRIPTION_OPTIONS,
)
def bridge(spark: SparkSession, settings: Namespace) -> None:
    """Republish transactions in another dialect, with UTC timestamps truncated to seconds."""
    service = DialectBridge(
        source=open_topic(settings.source, settings.batch_limit),
        target=open_topic(settings.target),
        set_aside=settings.set_aside,
        source_dialect=settings.source_dialect,
        target_dialect=settings.target_dialect,
        start_from=settings.start_from,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    option("view", None, "what to keep", choices=list(_TOPIC_WATCHERS)),
    _TRANSACTION_TOPIC_OPTION,
    dialect_option("--dialect", "the source", default="en"),
    _OUTPUT_OPTION,
    *RULE_OPTIONS,
    *_SUBSCRIPTION_OPTIONS,
)
def watch_topic(spark: SparkSession, settings: Namespace) -> None:
    """Maintain a derived view of a transaction topic, such as per-bank alerts or sessions."""
    rules = build_rules(settings)
    view = _TOPIC_WATCHERS[settings.view](settings.output, rules)
    with _open_query_group(spark, settings) as group:
        messages_df = _subscribe(
            group, settings, "source", settings.view in _ORDER_INDEPENDENT_VIEWS
        )
        view.start(
            group, screen(decode(messages_df, settings.dialect.transaction), rules)
        )


@command(
    option("view", None, "what to keep", choices=list(_TABLE_WATCHERS)),
    _TRANSACTION_TABLE_OPTION,
    _OUTPUT_OPTION,
    AMOUNT_LIMIT_OPTION,
    *_STREAMING_OPTIONS,
)
def watch_table(spark: SparkSession, settings: Namespace) -> None:
    """Maintain running totals over an append-only transaction table, processed in seq order."""
    rules = build_rules(settings)
    view = _TABLE_WATCHERS[settings.view](settings.output, rules)
    with _open_query_group(spark, settings) as group:
        view.start(
            group,
            screen(AppendTable(settings.source, ARCHIVE_SCHEMA).stream(spark), rules),
        )


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option("--model", "FOLDER", "a model saved by train-fraud-model"),
    _OUTPUT_OPTION,
    AMOUNT_LIMIT_OPTION,
    *_STREAMING_OPTIONS,
    _BATCH_LIMIT_OPTION,
)
def score_fraud(spark: SparkSession, settings: Namespace) -> None:
    """Score each incoming transaction with a saved fraud model."""
    transactions_df = AppendTable(settings.source, ARCHIVE_SCHEMA).stream(
        spark, settings.batch_limit
    )
    scorer = FraudScorer(settings.output, settings.model)
    with _open_query_group(spark, settings) as group:
        scorer.start(group, screen(transactions_df, build_rules(settings)))


@command(
    _STATISTICS_TOPIC_OPTION,
    dialect_option("--dialect", "the source", default="es"),
    _OUTPUT_OPTION,
    option(
        "--pause",
        "SECONDS",
        "how long to mute a monitor",
        type=seconds,
        default=ALERT_COOLDOWN,
    ),
    MAX_REJECTIONS_OPTION,
    *_SUBSCRIPTION_OPTIONS,
)
def alert_cooldown(spark: SparkSession, settings: Namespace) -> None:
    """Throttle notifications by flagging one alert per burst for each monitor."""
    cooldown = running.AlertCooldown(
        settings.output, build_rules(settings), settings.pause
    )
    with _open_query_group(spark, settings) as group:
        messages_df = _subscribe(group, settings, "source")
        cooldown.start(group, decode(messages_df, settings.dialect.statistics))


@command(
    required_option("--english", "TOPIC", "English transactions"),
    required_option("--spanish", "TOPIC", "Spanish transactions"),
    _OUTPUT_OPTION,
    option(
        "--tolerance",
        "SECONDS",
        "how far apart two arrivals may be",
        type=seconds,
        default=CrossTopicMatcher.tolerance,
    ),
    option(
        "--disorder",
        "SECONDS",
        "how far one partition may be read behind another",
        type=seconds,
        default=CrossTopicMatcher.disorder,
    ),
    AMOUNT_LIMIT_OPTION,
    *_SUBSCRIPTION_OPTIONS,
)
def match_topics(spark: SparkSession, settings: Namespace) -> None:
    """Log transactions that are duplicated across both topics and would be screened twice."""
    rules = build_rules(settings)
    matcher = CrossTopicMatcher(
        settings.output, rules, settings.tolerance, settings.disorder
    )
    with _open_query_group(spark, settings) as group:
        english_df, spanish_df = (
            _subscribe(group, settings, name) for name in ("english", "spanish")
        )
        matcher.start(group, english_df, spanish_df)


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option(
        "--ledger", "FOLDER", "keep the last version of each transaction here"
    ),
    dialect_option("--dialect", "the ledger's columns", default="en"),
    option(
        "--audit", "FOLDER", "count the whole ledger into this table after each batch"
    ),
    *_MAINTENANCE_OPTIONS,
    AMOUNT_LIMIT_OPTION,
    *_STREAMING_OPTIONS,
)
def keep_ledger(spark: SparkSession, settings: Namespace) -> None:
    """Screen an append-only table and upsert it into a ledger, with periodic compaction."""
    maintenance_policy = MaintenancePolicy(settings.compact_after, settings.grace)
    service = LedgerUpsertService(
        source=AppendTable(settings.source, ARCHIVE_SCHEMA),
        ledger=Ledger(settings.ledger, settings.dialect, maintenance_policy),
        rules=build_rules(settings),
        audit=settings.audit,
    )
    with _open_query_group(spark, settings) as group:
        service.start(group)


@command(
    _TRANSACTION_TABLE_OPTION,
    required_option("--verdicts", "TABLE", "analysts' verdicts, as Parquet"),
    _OUTPUT_OPTION,
    AMOUNT_LIMIT_OPTION,
    *_STREAMING_OPTIONS,
)
def watch_frauds(spark: SparkSession, settings: Namespace) -> None:
    """Flag transactions that arrive after a confirmed fraud verdict for the same customer."""
    transactions_df = classify(
        AppendTable(settings.source, ARCHIVE_SCHEMA).stream(spark),
        build_rules(settings),
    )
    verdicts_df = AppendTable(settings.verdicts, VERDICT_SCHEMA).stream(spark)
    with _open_query_group(spark, settings) as group:
        FraudWatchlist(settings.output).start(group, transactions_df, verdicts_df)


@contextmanager
def _open_query_group(spark: SparkSession, settings: Namespace) -> Iterator[QueryGroup]:
    with logging_progress(spark), QueryGroup(
        spark, settings.checkpoint, settings.every
    ) as group:
        yield group


def _subscribe(
    group: QueryGroup,
    settings: Namespace,
    option_name: str,
    order_independent: bool = False,
) -> DataFrame:
    topic = open_topic(
        getattr(settings, option_name),
        settings.batch_limit if order_independent else None,
    )
    return topic.subscribe(
        group.spark, settings.start_from, group.progress_folder(option_name)
    )


COMMANDS = (
    monitor,
    publish,
    alert_service,
    live_feed,
    system,
    bridge,
    watch_topic,
    watch_table,
    score_fraud,
    alert_cooldown,
    match_topics,
    keep_ledger,
    watch_frauds,
)
