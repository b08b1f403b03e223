"""Tests for stateful streaming jobs across restarts, batch replays and arbitrary batch splits."""

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from paysieve.functions.times import instant
from paysieve.operators.limits import select_daily_limit_payments
from paysieve.operators.messages import decode
from paysieve.operators.pairs import salted_grid_join
from paysieve.operators.screening import classify, screen
from paysieve.plans.streams_sql import STREAM_FRAUD_WATCHLIST
from paysieve.records import ENGLISH
from paysieve.rules import ACCEPTED, REJECTED
from paysieve.session import session_settings
from paysieve.sources.dataset import Dataset
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.upserts import UpsertTable
from paysieve.streaming.duplicates import CrossTopicMatcher, ResendDeduplicator
from paysieve.streaming.group import QueryGroup
from paysieve.streaming.running import (
    AlertCooldown,
    DailyLimit,
    HeavyHitterTracker,
    LedgerTotals,
)
from paysieve.streaming.watchlist import FraudWatchlist
from paysieve.streaming.windowed import CustomerSessions, LiveWindows
from tests.support import (
    TopicProducer,
    archive,
    at,
    query_duckdb,
    create_df,
    make_payment,
    collect_tuples,
    values,
)

STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


@pytest.fixture
def run(spark, sender, checkpoint):
    """Return a function that publishes transactions and runs a job from its last checkpoint."""

    def send_and_run(job, *transactions: dict) -> None:
        sender.send(*transactions)
        stream = screen(decode(sender.topic.table.stream(spark), ENGLISH.transaction))
        with QueryGroup(spark, checkpoint) as group:
            job.start(group, stream)

    return send_and_run


def apply_with_crashes(job, batches: list) -> None:
    """Apply each batch three times: with a failing state write, successfully, and as a replay.

    This simulates recovery from a crash both before and after the state is written.
    """
    for batch_id, batch_df in enumerate(batches):
        delivery = Delivery("stream", batch_id)
        write_method = "upsert" if isinstance(job.state, UpsertTable) else "update"
        with patch.object(
            type(job.state), write_method, side_effect=OSError
        ), pytest.raises(OSError):
            job.apply(batch_df, delivery)
        job.apply(batch_df, delivery)
        job.apply(batch_df, delivery)


def test_deduplicates_resends_across_restarts(spark, run, tmp_path):
    job = ResendDeduplicator(f"{tmp_path}/passed")
    original = make_payment("a", "09:00", math.nan)
    corrected = make_payment("a", "09:00", 2.0)
    run(job, original, original, make_payment(None, None))
    run(job, original, corrected, make_payment(None, None))
    run(job, corrected, original)
    assert collect_tuples(job.table.read(spark), "id", "status") == [
        (None, ACCEPTED),
        (None, ACCEPTED),
        ("a", ACCEPTED),
        ("a", REJECTED),
    ]


def test_customer_session_continues_across_restart(spark, run, tmp_path):
    job = CustomerSessions(f"{tmp_path}/sessions")
    run(job, make_payment("a", "09:00", 5.0, customer="c"))
    run(
        job,
        make_payment("b", "09:10", math.inf, customer="c"),
        make_payment("c", "09:20:10", customer="c"),
    )
    assert collect_tuples(job.table.read(spark)) == [
        ("c", at("09:00"), at("09:20"), 2, 1, 5.0)
    ]


def test_live_windows_emit_immediately_and_update_until_finalized(spark, run, tmp_path):
    job = LiveWindows(f"{tmp_path}/live")
    for event_times, expected in (
        (["09:00"], (1, False)),
        (["09:00", "10:01"], (2, True)),
        (["09:00"], (2, True)),
    ):
        run(job, *(make_payment("a", event_time) for event_time in event_times))
        first_window = collect_tuples(
            job.read(spark), "window_start", "total_transactions", "settled"
        )[0]
        assert first_window == (at("09:00"), *expected)


def test_matcher_matches_across_restarts_and_evicts_expired_state(
    spark, checkpoint, tmp_path
):
    job = CrossTopicMatcher(f"{tmp_path}/pairs")
    producers = [TopicProducer(spark, tmp_path / name) for name in ("en", "es")]
    runs = [
        (("a", "09:15"), ("b", "09:15")),
        (("b", "09:25:00.000001"), ("a", "09:25")),
        (("c", "12:00"), ("d", "12:20")),
    ]
    for arrivals in runs:
        for producer, (txn_id, arrival_time) in zip(producers, arrivals):
            producer.send({"id": txn_id}, arrived_at=at(arrival_time))
        with QueryGroup(spark, checkpoint) as group:
            job.start(
                group, *(producer.topic.table.stream(spark) for producer in producers)
            )

    assert collect_tuples(job.table.read(spark), "id", "en_offset", "es_offset") == [
        ("a", 0, 1)
    ]
    assert values(job.state.read(spark), "id") == ["c", "d"]


def test_matcher_buffers_only_backlog_tail_and_replays_idempotently(spark, tmp_path):
    job = CrossTopicMatcher(str(tmp_path))
    arrivals = [
        {
            "topic": topic,
            "arrived_at": at(f"{hour:02d}:00"),
            "msg_offset": hour,
            "id": "a",
        }
        for hour in range(24)
        for topic in ("en", "es")
    ]
    apply_with_crashes(job, [create_df(spark, arrivals, job.state.schema)])
    assert collect_tuples(job.table.read(spark), "en_offset", "es_offset") == [
        (n, n) for n in range(24)
    ]
    assert job.state.read(spark).count() == 2


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    key = F.least("id", F.lit(2)).alias("key")
    left_df, right_df = (spark.range(size).select(key, "id") for size in (62, 32))
    joined_df = salted_grid_join(
        left_df, right_df.toDF("key", "other"), ["key"], cell_rows=10
    )
    actual = collect_tuples(joined_df, "id", "other", F.spark_partition_id())
    skewed_pairs = [
        (left_id, right_id) for left_id in range(2, 62) for right_id in range(2, 32)
    ]
    assert [row[:2] for row in actual] == [(0, 0), (1, 1), *skewed_pairs]
    assert max(Counter(row[2] for row in actual).values()) < len(skewed_pairs) / 2


def test_salted_join_scans_and_shuffles_each_side_once(spark, capsys):
    left_df, right_df = (
        spark.range(size).select((F.col("id") % 7).alias("key")) for size in (62, 32)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_grid_join(left_df, right_df, ["key"], cell_rows=5).explain()
    plan = capsys.readouterr().out
    assert plan.count("Range (") == len(re.findall(r"\bExchange\b", plan)) == 2


@pytest.mark.parametrize("hashes", ["usual", "equal"])
def test_salted_join_matches_inner_join_for_edge_case_keys(spark, monkeypatch, hashes):
    if hashes == "equal":
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(2))
        )
    keys = [None] * 5 + [1] * 7 + [2, 2, 3]
    left_df, right_df = (
        create_df(
            spark,
            [
                {"key": key, value_col: n // 2}
                for n, key in enumerate([*keys, unmatched_key])
            ],
            schema,
        )
        for value_col, unmatched_key, schema in (
            ("one", 4, {"key": "int", "one": "int"}),
            ("other", 5, {"key": "bigint", "other": "int"}),
        )
    )
    for other_df in (right_df, right_df.limit(0)):
        assert collect_tuples(
            salted_grid_join(left_df, other_df, ["key"], 3)
        ) == collect_tuples(left_df.join(other_df, "key"))


def test_matcher_buffers_all_messages_while_one_topic_is_idle(spark, tmp_path):
    job = CrossTopicMatcher(str(tmp_path))
    en_messages = [
        {"topic": "en", "arrived_at": arrived_at, "msg_offset": offset, "id": "a"}
        for offset, arrived_at in enumerate(
            [at("09:00"), at("09:00"), at("18:00"), None]
        )
    ]
    es_messages = [
        {"topic": "es", "arrived_at": at("09:10"), "msg_offset": 0, "id": "a"}
    ]
    for batch_id, arrivals in enumerate([[], en_messages, es_messages]):
        job.apply(
            create_df(spark, arrivals, job.state.schema), Delivery("stream", batch_id)
        )
    assert collect_tuples(job.table.read(spark), "en_offset", "es_offset") == [
        (0, 0),
        (1, 0),
    ]
    assert job.state.read(spark).count() == 5


def test_deduplicator_stores_no_state_for_null_ids(spark, sender, checkpoint, tmp_path):
    job = ResendDeduplicator(f"{tmp_path}/passed")
    swapped_null_records = [
        {"id": "a", column: "X"} for column in ("source_entity", "destination_entity")
    ]
    sender.send(*[{}] * 50, *swapped_null_records * 2)
    with session_settings(spark, STATE_ROW_TRACKING_CONF), QueryGroup(
        spark, checkpoint
    ) as group:
        job.start(group, decode(sender.topic.table.stream(spark), ENGLISH.transaction))
    (query,) = group.queries.values()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert job.table.read(spark).count() == 52


def test_watchlist_matches_reference_after_crash_and_batch_split_within_timestamp(
    spark, awkward_dir, checkpoint, tmp_path
):
    job = FraudWatchlist(f"{tmp_path}/out")
    dataset = Dataset(awkward_dir)
    sources = dataset.archive, dataset.verdicts
    input_tables = [
        AppendTable(f"{tmp_path}/{n}", source.schema)
        for n, source in enumerate(sources)
    ]
    cutoff = F.struct(instant(at("00:00", day=3)), F.lit(200**4).cast("bigint"))
    first_batch_filters = F.struct("arrived_at", "seq") < cutoff, F.col(
        "reviewed_at"
    ) <= instant(at("00:00", 4))

    def run_job() -> None:
        transactions_df, verdicts_df = (
            input_table.stream(spark) for input_table in input_tables
        )
        with QueryGroup(spark, checkpoint) as group:
            job.start(group, classify(transactions_df), verdicts_df)

    for batch_id in range(2):
        for source, input_table, in_first_batch in zip(
            sources, input_tables, first_batch_filters
        ):
            batch_df = source.read(spark).filter(
                ~in_first_batch if batch_id else in_first_batch
            )
            input_table.append(batch_df, Delivery("sender", batch_id))
        if not batch_id:
            failing_update = patch.object(
                type(job.waiting), "update", side_effect=OSError("planned")
            )
            with failing_update, pytest.raises(Exception, match="planned"):
                run_job()
        run_job()
    assert collect_tuples(job.table.read(spark)) == collect_tuples(
        query_duckdb(awkward_dir, STREAM_FRAUD_WATCHLIST)
    )


def test_daily_limit_does_not_double_count_replayed_batch(spark, tmp_path):
    job = DailyLimit(str(tmp_path))
    amounts = [6_000.0, 5_000.0, 4_000.0, 0.01]
    rows = [make_payment("a", "09:00", amount, customer="c") for amount in amounts]
    rows.append({"ts_text": "2024-02-29T23:59:59", "amount": 1.0, "customer": "c"})
    batches = [archive(spark, rows[:1]), archive(spark, rows[1:], first_seq=1)]
    apply_with_crashes(
        job, [select_daily_limit_payments(screen(batch_df)) for batch_df in batches]
    )
    assert collect_tuples(job.table.read(spark), "seq", "status", "spent_cents") == [
        (0, ACCEPTED, 600_000),
        (1, REJECTED, 600_000),
        (2, ACCEPTED, 1_000_000),
        (3, REJECTED, 1_000_000),
        (4, ACCEPTED, 100),
    ]


def test_daily_limit_pushes_down_batch_dates_to_state_scan(spark, tmp_path, capsys):
    job = DailyLimit(str(tmp_path))
    payments_df = select_daily_limit_payments(
        screen(archive(spark, [make_payment("a", "09:00", customer="c")]))
    )
    job.apply(payments_df, Delivery("stream"))
    job.spent_before(payments_df).explain("formatted")
    assert re.search(r"PushedFilters: .*event_date,2024-03-01", capsys.readouterr().out)


def test_ledger_totals_do_not_double_count_replayed_batch(spark, tmp_path):
    job = LedgerTotals(str(tmp_path))
    rows_by_batch = [
        [("a", 0, "Sur", ACCEPTED, 100), (None, 1, None, ACCEPTED, None)],
        [("a", 2, "Este", ACCEPTED, 5), ("a", 3, "Norte", REJECTED, 7)],
    ]
    schema = job.state.schema
    batches = [
        create_df(spark, [dict(zip(schema, row)) for row in rows], schema)
        for rows in rows_by_batch
    ]
    apply_with_crashes(job, batches)
    assert collect_tuples(job.table.read(spark)) == [
        (None, ACCEPTED, 1, 0),
        ("Norte", REJECTED, 1, 7),
    ]


def test_suppressed_alerts_and_replayed_batches_do_not_extend_cooldown(spark, tmp_path):
    job = AlertCooldown(str(tmp_path))
    alerts = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "window_start": at(start_time),
            "rejected_count": 6,
        }
        for offset, start_time in enumerate(["09:00", "09:09", "09:10"])
    ]
    apply_with_crashes(
        job, [create_df(spark, [alert], job.state.schema) for alert in alerts]
    )
    assert values(job.table.read(spark), "notified_offset") == [0, 0, 2]


@pytest.mark.parametrize("order", [sorted, list], ids=["clustered", "mixed"])
def test_finds_heavy_hitters_with_bounded_sketch_size(spark, tmp_path, order):
    rng = random.Random(6)
    num_counters = 50
    min_share = 0.05
    customers = [f"c{int(rng.paretovariate(0.4))}" for _ in range(3_000)] + [""] * 300
    rng.shuffle(customers)
    customers = order(customers)

    job = HeavyHitterTracker(str(tmp_path), num_counters)
    chunks = (
        [None, *customers[start : start + 700]]
        for start in range(0, len(customers), 700)
    )
    batches = [
        spark.createDataFrame(chunk, "string").toDF("customer") for chunk in chunks
    ]
    apply_with_crashes(job, batches)

    exact_counts = Counter(customers)
    max_error = len(customers) / (num_counters + 1)
    heavy_hitters = collect_tuples(job.read(spark, min_share))
    (sketch,) = values(job.state.read(spark), "customers.sketch")
    assert len(sketch) <= 32 * num_counters < 8 * len(exact_counts)
    assert {row[0] for row in heavy_hitters} >= {
        c for c, n in exact_counts.items() if n >= min_share * len(customers)
    }
    for customer, estimate, total in heavy_hitters:
        assert total == len(customers)
        assert (
            max(exact_counts[customer], min_share * total)
            <= estimate
            <= exact_counts[customer] + max_error
        )
