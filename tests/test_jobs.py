"""Test reruns of batch jobs that write tables. Malformed payloads are synthetic."""

from datetime import date

import pytest

from paysieve.jobs.backfill import HistoryStore
from paysieve.jobs.ledger_upkeep import merge_load, rescreen
from paysieve.jobs.statistics_repair import repair_statistics
from paysieve.records import ENGLISH, SPANISH
from paysieve.rules import ACCEPTED, REJECTED, Rules
from paysieve.sources.dataset import OPENING_LEDGER_SCHEMA
from paysieve.sources.outputs import Ledger, alert_table
from paysieve.streaming.group import run_once
from paysieve.streaming.monitor import Monitor
from tests.support import (
    archive,
    at,
    with_task_failure,
    get_file_mtimes,
    create_df,
    messages,
    make_payment,
    collect_tuples,
)

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def opening(spark):
    rows = [
        make_payment("same", "09:00", 5.0, status=ACCEPTED),
        make_payment("changed", "09:00", 5.0, status=ACCEPTED),
        make_payment("changed", "09:00", 8_000.0, status=REJECTED),
        make_payment(None, "09:00", 20_000.0, status="rechazada"),
    ]
    return create_df(
        spark,
        [{"row_id": n, **row} for n, row in enumerate(rows)],
        OPENING_LEDGER_SCHEMA,
    )


@pytest.fixture
def two_days(spark):
    payloads = [
        {"ts_text": at("09:00", day).isoformat(), "amount": 20_000} for day in (1, 2)
    ]
    return {"en": messages(spark, [*payloads * 6, b"{"])}


def test_backfill_rerun_overwrites_only_rebuilt_days(spark, two_days, tmp_path):
    history = HistoryStore(str(tmp_path))
    null_date_row = (None, 1, 0, 0, 0)
    first_day_row = (FIRST, 6, 6, 1, 1)
    for _ in range(2):
        history.rebuild(two_days)
        assert collect_tuples(history.daily_totals(spark)) == [
            null_date_row,
            first_day_row,
            (SECOND, 6, 6, 1, 1),
        ]

    history.rebuild(two_days, Rules(amount_limit=50_000), days=[SECOND])
    assert collect_tuples(history.daily_totals(spark)) == [
        null_date_row,
        first_day_row,
        (SECOND, 6, 0, 1, 0),
    ]


def test_failed_backfill_leaves_history_unchanged(spark, two_days, tmp_path):
    history = HistoryStore(str(tmp_path))
    history.rebuild(two_days)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="planned failure"):
        history.rebuild({"en": with_task_failure(two_days["en"])})
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_load_is_idempotent(spark, opening, tmp_path):
    ledger = Ledger(str(tmp_path))
    ledger.open_with(opening)
    amounts = {"same": 5.0, "changed": 8_000.0, "new": 1.0, None: 1.0}
    load_df = archive(
        spark,
        [make_payment(txn_id, "09:00", amount) for txn_id, amount in amounts.items()],
    )

    assert collect_tuples(
        merge_load(ledger, load_df), "id", "action", "old_status", "new_status"
    ) == [
        ("changed", "update", REJECTED, ACCEPTED),
        ("new", "insert", None, ACCEPTED),
        ("same", "unchanged", ACCEPTED, ACCEPTED),
    ]
    assert ledger.read(spark).count() == 5

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_tuples(merge_load(ledger, load_df.repartition(3)), "action")
        == [("unchanged",)] * 3
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_distinguishes_loads_differing_only_in_null_position(spark, tmp_path):
    ledger = Ledger(str(tmp_path))
    for column, action in (
        ("source_entity", "insert"),
        ("destination_entity", "update"),
    ):
        load_df = archive(spark, [make_payment("a", "09:00", **{column: "X"})])
        assert collect_tuples(merge_load(ledger, load_df), "action") == [(action,)]
    assert collect_tuples(
        ledger.read(spark), "source_entity", "destination_entity"
    ) == [(None, "X")]


def test_repair_writes_closed_windows_and_missed_alerts_exactly_once(
    spark, sender, checkpoint, tmp_path
):
    outputs = {"statistics": f"{tmp_path}/statistics", "alerts": f"{tmp_path}/alerts"}
    monitor = Monitor(source=sender.topic, start_from="earliest", **outputs)
    for event_times in (
        ["09:00"] * 5 + ["09:01", "09:05"],
        ["09:00", "09:02", "09:04:59"],
    ):
        sender.send(
            *(make_payment("a", event_time, 20_000.0) for event_time in event_times)
        )
        run_once(spark, monitor, checkpoint)

    columns = ("window_start", "published_rejected", "rejected_count", "missed_alert")
    for expected in ([(at("09:00"), 5, 6, True), (at("09:02"), 0, 1, False)], []):
        assert (
            collect_tuples(
                repair_statistics(sender.topic.read(spark), **outputs), *columns
            )
            == expected
        )
    csv_df = spark.read.csv(monitor.statistics, header=True)
    assert [
        row[1] for row in collect_tuples(csv_df, "window_start", "rejected_count")
    ] == ["6", "1", "1"]
    assert collect_tuples(alert_table(monitor.alerts).read(spark), "window_start") == [
        (at("09:00"),)
    ]


def test_failed_merge_leaves_ledger_unchanged(spark, opening, tmp_path):
    ledger = Ledger(str(tmp_path))
    ledger.open_with(opening)
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="planned failure"):
        merge_load(
            ledger, with_task_failure(archive(spark, [make_payment("new", "09:00")]))
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ledger_rejects_mismatched_dialect(spark, opening, tmp_path):
    with pytest.raises(FileNotFoundError):
        Ledger.existing(spark, str(tmp_path))
    Ledger(str(tmp_path), SPANISH).open_with(opening)
    assert Ledger.existing(spark, str(tmp_path)).dialect == SPANISH

    english_ledger = Ledger(str(tmp_path), ENGLISH)
    for operation in (
        english_ledger.read,
        english_ledger.compact,
        lambda _: english_ledger.open_with(opening),
    ):
        with pytest.raises(ValueError, match="dialect 'es'"):
            operation(spark)


def test_rescreen_is_idempotent(spark, opening, tmp_path):
    changes_df = rescreen(opening, f"{tmp_path}/once")
    assert collect_tuples(changes_df, "row_id", "new_status") == [
        (2, ACCEPTED),
        (3, REJECTED),
    ]

    corrected_df = spark.read.parquet(f"{tmp_path}/once")
    assert collect_tuples(corrected_df.drop("status")) == collect_tuples(
        opening.drop("status")
    )
    assert rescreen(corrected_df, f"{tmp_path}/twice").isEmpty()
