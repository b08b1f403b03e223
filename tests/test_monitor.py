"""Tests for the monitor's outputs, checkpoint recovery and failure handling."""

import csv
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from paysieve.plans.services import monitor_live_broker
from paysieve.records import SPANISH
from paysieve.rules import ACCEPTED, REJECTED
from paysieve.sources.outputs import Ledger, alert_table, statistics_csv
from paysieve.sources.topics import FolderTopic, KafkaTopic
from paysieve.sources.upserts import MaintenancePolicy
from paysieve.streaming import group as query_groups
from paysieve.streaming.group import QueryGroup, run_once
from paysieve.streaming.monitor import Monitor
from tests.support import (
    at,
    parse_payloads,
    get_file_mtimes,
    make_payment,
    collect_tuples,
    values,
)

BURST = [make_payment(f"big-{number}", "09:00:30", 20_000.0) for number in range(6)]
WINDOW_CLOSING_PAYMENT = make_payment("closer", "09:01:10")


@pytest.fixture
def monitor(sender, tmp_path) -> Monitor:
    return Monitor(
        source=sender.topic,
        start_from="earliest",
        ledger=f"{tmp_path}/out/ledger",
        decisions=FolderTopic(f"{tmp_path}/out/decisions"),
        statistics=f"{tmp_path}/out/statistics",
        alerts=f"{tmp_path}/out/alerts",
    )


def read_closed_windows(spark, monitor: Monitor) -> list[tuple]:
    statistics_df = statistics_csv(monitor.statistics).read(spark)
    return collect_tuples(statistics_df, "window_start", "total_transactions")


def fail(batch, delivery) -> None:
    raise OSError("planned failure")


def simulate_stop_before_window_close(spark, monitor: Monitor, checkpoint: str) -> None:
    """Simulate a stop after the data batch, before the no-data micro-batch closes windows."""
    conf_overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with patch.dict(query_groups._REQUIRED_SETTINGS, conf_overrides):
        run_once(spark, monitor, checkpoint)
    assert read_closed_windows(spark, monitor) == []


def test_window_stays_open_across_restarts_until_watermark_reaches_its_end(
    spark, sender, monitor, checkpoint
):
    runs = [
        (["09:00:10", "09:01:05"], []),
        (["09:00:20", "09:01:09.999999"], []),
        (["09:01:10"], [(at("09:00"), 2)]),
        (["09:00:30", "08:00:00", "09:02:10"], [(at("09:00"), 2), (at("09:01"), 3)]),
    ]
    for event_times, expected in runs:
        sender.send(*(make_payment(ts, ts) for ts in event_times))
        run_once(spark, monitor, checkpoint)
        assert read_closed_windows(spark, monitor) == expected
    assert Ledger(monitor.ledger).read(spark).count() == sender.sent
    assert monitor.decisions.read(spark).count() == sender.sent


@pytest.mark.parametrize(
    ("max_lead", "counted"), [(None, 1), (timedelta(minutes=5), 2)]
)
def test_clock_skew_closes_windows_early_unless_max_lead_is_set(
    spark, sender, monitor, checkpoint, max_lead, counted
):
    monitor = replace(monitor, max_lead=max_lead)
    for event_times in (["09:00:10", "23:00:00"], ["09:00:20", "09:01:10"]):
        sender.send(
            *(make_payment(ts, ts) for ts in event_times), arrived_at=at("09:01")
        )
        run_once(spark, monitor, checkpoint)
    assert read_closed_windows(spark, monitor) == [(at("09:00"), counted)]
    assert Ledger(monitor.ledger).read(spark).count() == sender.sent


def test_rerun_is_idempotent(spark, sender, monitor, checkpoint, tmp_path):
    sender.send(*BURST, WINDOW_CLOSING_PAYMENT)
    run_once(spark, monitor, checkpoint)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    run_once(spark, monitor, checkpoint)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert values(alert_table(monitor.alerts).read(spark), "rejected_count") == [6]


def test_spanish_dialect_writes_spanish_field_names(spark, sender, monitor, checkpoint):
    parties = {"cliente": "Inés", "entidad_origen": "Sur", "entidad_destino": "Norte"}
    transaction = {
        "id": "a",
        "timestamp": "2024-03-01T09:00:05",
        "tipo": "Giro",
        "monto": 10_001,
    }
    # The second payload is deliberately truncated.
    sender.send(transaction | parties, b'{"id": "b', WINDOW_CLOSING_PAYMENT)
    run_once(spark, replace(monitor, dialect=SPANISH), checkpoint)

    decisions_df = monitor.decisions.read(spark)
    valid_decision, malformed_decision, _ = parse_payloads(decisions_df)
    assert list(valid_decision.items()) == [
        *transaction.items(),
        ("entidad_origen", "Sur"),
        ("estado", REJECTED),
    ]
    assert malformed_decision == dict.fromkeys(valid_decision) | {"estado": ACCEPTED}
    assert values(decisions_df, "key") == [None, b"a", b"closer"]

    ledger_log_df = spark.read.parquet(f"{monitor.ledger}/log")
    assert ledger_log_df.columns[:8] == [
        "id",
        "timestamp",
        *parties,
        "tipo",
        "monto",
        "estado",
    ]

    (csv_path,) = Path(monitor.statistics).rglob("*.csv")
    assert list(csv.DictReader(csv_path.read_text().splitlines())) == [
        {
            "ventana_inicio": "2024-03-01T09:00:00.000Z",
            "ventana_fin": "2024-03-01T09:01:00.000Z",
            "total_transacciones": "1",
            **{
                f"monto_{name}": "10001.0"
                for name in ("total", "promedio", "minimo", "maximo")
            },
            "rechazados_ventana": "1",
        }
    ]


@pytest.mark.parametrize("broken", ["on_transactions", "on_windows"])
def test_failure_after_write_stops_all_queries_and_recovers_without_duplicates(
    spark, sender, monitor, checkpoint, broken
):
    sender.send(*BURST, make_payment(None, None), WINDOW_CLOSING_PAYMENT)
    group = QueryGroup(spark, checkpoint, interval=timedelta(0))
    with pytest.raises(StreamingQueryException, match="planned failure"), group:
        replace(monitor, **{broken: [fail]}).start(group)
    assert [query.isActive for query in group.queries.values()] == [False, False]

    run_once(spark, monitor, checkpoint)
    assert Ledger(monitor.ledger).read(spark).count() == sender.sent
    assert monitor.decisions.read(spark).count() == sender.sent
    assert read_closed_windows(spark, monitor) == [(at("09:00"), 6)]
    assert alert_table(monitor.alerts).read(spark).count() == 1


def test_reads_only_messages_arriving_after_first_start_by_default(
    spark, sender, checkpoint, tmp_path
):
    monitor = Monitor(source=sender.topic, ledger=f"{tmp_path}/ledger")
    sender.send(make_payment("history", "09:00"))
    run_once(spark, monitor, checkpoint)
    sender.send(make_payment("during the stop", "08:00"))
    sender.send(make_payment("new partition", "08:00"), msg_partition=1)
    run_once(spark, monitor, checkpoint)
    assert values(Ledger(monitor.ledger).read(spark), "id") == [
        "during the stop",
        "new partition",
    ]


def test_new_checkpoint_can_write_to_existing_outputs(spark, sender, tmp_path):
    monitor = Monitor(
        source=sender.topic, start_from="earliest", ledger=f"{tmp_path}/ledger"
    )
    for amount in (1.0, 2.0):
        sender.send(make_payment("a", "09:00", amount))
        run_once(spark, monitor, f"{tmp_path}/checkpoint-{amount}")
    assert values(Ledger(monitor.ledger).read(spark), "amount") == [2.0]


def test_monitor_requires_at_least_one_output(spark, sender, checkpoint):
    with pytest.raises(ValueError, match="at least one output"):
        run_once(spark, Monitor(source=sender.topic), checkpoint)


@pytest.mark.parametrize("late", [[], BURST], ids=["no input", "late input"])
def test_restart_closes_pending_windows_first(spark, sender, monitor, checkpoint, late):
    sender.send(make_payment("only", "09:00:10"), WINDOW_CLOSING_PAYMENT)
    simulate_stop_before_window_close(spark, monitor, checkpoint)
    sender.send(*late)
    run_once(spark, monitor, checkpoint)
    assert read_closed_windows(spark, monitor) == [(at("09:00"), 1)]
    assert alert_table(monitor.alerts).read(spark).isEmpty()


def test_restart_reads_new_input_after_closing_pending_windows(
    spark, sender, monitor, checkpoint
):
    sender.send(make_payment("only", "09:00:10"), WINDOW_CLOSING_PAYMENT)
    simulate_stop_before_window_close(spark, monitor, checkpoint)
    sender.send(*BURST, make_payment("next", "09:02:10"))
    run_once(spark, monitor, checkpoint)
    assert read_closed_windows(spark, monitor) == [(at("09:00"), 1), (at("09:01"), 1)]


@pytest.mark.parametrize("limit", ["max_files_per_batch", "max_bytes_per_batch"])
def test_batch_size_limit_preserves_alerts_and_decision_order(
    spark, sender, monitor, checkpoint, limit
):
    sender.send(
        make_payment("big-0", None),
        WINDOW_CLOSING_PAYMENT,
        msg_partition=1,
        arrived_at=at("09:02"),
    )
    sender.send(*BURST, arrived_at=at("09:01"))
    published = []

    def publish(messages, delivery) -> None:
        published.extend(collect_tuples(messages, "arrived_at", "key"))

    source = replace(sender.topic, **{limit: 1})
    run_once(
        spark,
        replace(monitor, source=source, decisions=Mock(publish=publish)),
        checkpoint,
    )
    assert [ts for ts, key in published if key == b"big-0"] == [
        at("09:01"),
        at("09:02"),
    ]
    assert values(alert_table(monitor.alerts).read(spark), "rejected_count") == [6]


def test_backlog_too_large_to_cache_is_written_to_all_outputs(
    spark, sender, monitor, checkpoint
):
    sender.send(*BURST)
    was_cached = []
    callbacks = [lambda batch, _: was_cached.append(batch.is_cached)]
    with patch.object(query_groups, "_CACHED_WAVES", 0):
        run_once(spark, replace(monitor, on_transactions=callbacks), checkpoint)
    assert was_cached == [False]
    assert (
        Ledger(monitor.ledger).read(spark).count()
        == monitor.decisions.read(spark).count()
        == 6
    )


def test_monitor_compacts_ledger_to_one_row_per_id(spark, sender, checkpoint, tmp_path):
    policy = MaintenancePolicy(compact_after=2, grace=timedelta(0))
    path = f"{tmp_path}/ledger"
    monitor = Monitor(
        source=sender.topic, start_from="earliest", ledger=path, upkeep=policy
    )
    for amount in (1.0, 2.0):
        sender.send(make_payment("a", "09:00", amount))
        run_once(spark, monitor, checkpoint)
    assert collect_tuples(Ledger(path).table.stored(spark), "id", "amount") == [
        ("a", 2.0)
    ]


def test_history_is_not_published_to_live_broker(spark, awkward_dir, sender):
    with (
        patch.object(Monitor, "start") as mock_start,
        patch.object(KafkaTopic, "publish") as mock_publish,
        patch.object(KafkaTopic, "read", return_value=sender.topic.read(spark)),
    ):
        monitor_live_broker(spark, awkward_dir, broker="kafka://example.org:9092")
    assert (mock_start.call_count, mock_publish.call_count) == (1, 0)
