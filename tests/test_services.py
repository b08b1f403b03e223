"""Tests for the monitor's supporting services. Malformed payloads are synthetic."""

import math
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from paysieve.records import MESSAGE_SCHEMA
from paysieve.sources.dataset import ARCHIVE_SCHEMA
from paysieve.sources.outputs import Ledger
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.sources.topics import FolderTopic
from paysieve.sources.upserts import MaintenancePolicy
from paysieve.streaming.group import QueryGroup, run_once
from paysieve.streaming.services import (
    AlertService,
    DialectBridge,
    LedgerUpsertService,
    LiveFeed,
    Publisher,
)
from paysieve.streaming.system import System
from tests.support import (
    archive,
    at,
    parse_payloads,
    make_payment,
    collect_tuples,
    values,
)


def test_alert_service_processes_each_message_once(spark, sender, checkpoint, tmp_path):
    service = AlertService(
        source=sender.topic, alerts=f"{tmp_path}/alerts", start_from="earliest"
    )
    bounds = {"ventana_inicio": "2024-03-01T04:00:00-05:00", "ventana_fin": "soon"}
    sender.send(
        *({**bounds, "rechazados_ventana": count} for count in (6, 5, None, "7")), b"{"
    )
    run_once(spark, service, checkpoint)
    sender.send({**bounds, "rechazados_ventana": 6.0})
    run_once(spark, service, checkpoint)

    expected_message = "ALERTA: 6 rechazos en ventana 2024-03-01 09:00:00 - null"
    assert collect_tuples(service.table.read(spark), "msg_offset", "message") == [
        (0, expected_message),
        (5, expected_message),
    ]


def test_feed_persists_across_restarts_regardless_of_batch_boundaries(
    spark, sender, checkpoint, tmp_path
):
    feed = LiveFeed(
        source=sender.topic, feed=f"{tmp_path}/feed", size=3, start_from="earliest"
    )
    for amounts, arrival_time in (
        ([1, 2], "12:00"),
        ([3, None, 4], "12:02"),
        ([5], "11:00"),
    ):
        sender.send(
            *({"monto": amount} for amount in amounts), arrived_at=at(arrival_time)
        )
        run_once(spark, feed, checkpoint)
    feed_rows = collect_tuples(feed.table.read(spark), "feed_rank", "amount_text")
    assert feed_rows == [(1, "4.00"), (2, "3.00"), (3, "2.00")]


def test_feed_skips_any_number_of_invalid_messages(spark, sender, checkpoint, tmp_path):
    feed = LiveFeed(
        source=sender.topic, feed=f"{tmp_path}/feed", size=2, start_from="earliest"
    )
    sender.send(
        {"monto": 1}, {"monto": 2}, *[{"monto": math.nan}, b"{"] * 20, {"monto": 3}
    )
    run_once(spark, feed, checkpoint)
    assert collect_tuples(feed.table.read(spark), "feed_rank", "amount_text") == [
        (1, "3.00"),
        (2, "2.00"),
    ]


def test_publisher_sends_each_row_once_in_order(spark, checkpoint, tmp_path):
    table = AppendTable(f"{tmp_path}/table", ARCHIVE_SCHEMA)
    publisher = Publisher(source=table, topic=FolderTopic(f"{tmp_path}/topic"))
    for seq, amount in enumerate([math.nan, 2.5]):
        table.append(
            archive(spark, [make_payment("a", None, amount)], seq),
            Delivery("load", seq),
        )
        run_once(spark, publisher, checkpoint)

    first, second = parse_payloads(publisher.topic.read(spark))
    assert list(first.items()) == [
        ("id", "a"),
        ("customer", None),
        ("Source_entity", None),
        ("Destination_entity", None),
        ("transaction_type", None),
        ("amount", "NaN"),
        ("timestamp", None),
    ]
    assert second["amount"] == 2.5


def test_bridge_dead_letters_invalid_messages_unchanged(
    spark, sender, checkpoint, tmp_path
):
    bridge = DialectBridge(
        source=sender.topic,
        target=FolderTopic(f"{tmp_path}/target"),
        set_aside=f"{tmp_path}/aside",
        start_from="earliest",
    )
    invalid_payloads = [b'{"id": "b", "amount": "7"}', b"{}", b"\xff\xfe"]
    sender.send(
        {"id": "a", "timestamp": "2024-03-01T04:00:05.9-05:00"}, *invalid_payloads
    )
    run_once(spark, bridge, checkpoint)
    sender.send({"Source_entity": "Sur", "timestamp": "soon"})
    run_once(spark, bridge, checkpoint)

    republished = parse_payloads(bridge.target.read(spark))
    assert [
        (payload["timestamp"], payload["entidad_origen"]) for payload in republished
    ] == [
        ("2024-03-01T09:00:05", None),
        (None, "Sur"),
    ]
    assert (
        values(AppendTable(bridge.set_aside, MESSAGE_SCHEMA).read(spark), "payload")
        == invalid_payloads
    )


def test_running_system_propagates_new_rows_to_alerts_and_feed(
    spark, checkpoint, tmp_path
):
    table = AppendTable(f"{tmp_path}/table", ARCHIVE_SCHEMA).create(spark)
    system = System(source=table, output=f"{tmp_path}/out", feed_size=2)
    rows = [make_payment("a", "09:00:30", 20_000.0)] * 6 + [
        make_payment("b", "09:01:10")
    ]
    with QueryGroup(spark, checkpoint, interval=timedelta(milliseconds=100)) as group:
        system.start(group)
        table.append(archive(spark, rows), Delivery("load"))
        group.catch_up()
        group.stop()

    assert values(system.alert_service.table.read(spark), "window_start") == [
        at("09:00")
    ]
    assert values(system.live_feed.table.read(spark), "amount_text") == [
        "1.00",
        "20000.00",
    ]


@pytest.fixture
def keeper(tmp_path) -> LedgerUpsertService:
    return LedgerUpsertService(
        source=AppendTable(f"{tmp_path}/table", ARCHIVE_SCHEMA),
        ledger=Ledger(
            f"{tmp_path}/ledger",
            upkeep=MaintenancePolicy(compact_after=1, grace=timedelta(0)),
        ),
        audit=f"{tmp_path}/audit",
    )


def test_ledger_upsert_with_audit_reads_each_batch_once(spark, keeper, checkpoint):
    latest_payment = make_payment(
        None, None, 20_000.0, arrived_at=at("23:59:59.999999")
    )
    rows = [
        make_payment("a", None, 20_000.0),
        make_payment("a", None),
        latest_payment,
        make_payment(None, None, None),
    ]
    keeper.source.append(archive(spark, rows), Delivery("load"))
    with QueryGroup(spark, checkpoint) as group:
        keeper.start(group)

    assert (
        sum(
            progress.numInputRows
            for progress in group.queries["ledger-keeper"].recentProgress
        )
        == 4
    )
    assert collect_tuples(keeper.audit_table.read(spark)) == [
        (latest_payment["arrived_at"], 0, 4, 3, 1, 3)
    ]


def test_retried_and_empty_batches_are_audited(spark, keeper, checkpoint):
    keeper.source.append(
        archive(spark, [make_payment("a", None)] * 2), Delivery("load")
    )
    with patch.object(Ledger, "read", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        run_once(spark, keeper, checkpoint)
    run_once(spark, keeper, checkpoint)
    archive(spark, []).write.parquet(
        f"{keeper.source.path}/{Delivery('load', 1).folder}"
    )
    run_once(spark, keeper, checkpoint)

    audit_rows = collect_tuples(keeper.audit_table.read(spark))
    assert audit_rows == [(None, 1, 0, 1, 0, 1), (at("12:00"), 0, 2, 1, 0, 1)]
