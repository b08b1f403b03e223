"""Test screening, window statistics, alerts, the ledger and the feed against hand-computed results."""

import math
from datetime import timedelta

import pytest

from paysieve.operators.alerts import merge_alerts_into_incidents, build_alerts
from paysieve.operators.feed import format_for_display, newest
from paysieve.operators.lateness import (
    compare_watermark_delays,
    attribute_clock_skew_losses,
    late_rows,
)
from paysieve.operators.ledger import (
    build_current_ledger,
    compute_daily_closes,
    build_version_history,
)
from paysieve.operators.messages import decode
from paysieve.operators.screening import screen
from paysieve.operators.windows import compute_window_statistics
from paysieve.records import ENGLISH
from paysieve.rules import ACCEPTED, REJECTED, Rules
from tests.support import (
    archive,
    assert_rows_equal,
    at,
    messages,
    make_payment,
    collect_tuples,
    values,
)


@pytest.fixture
def morning(spark):
    """Screened payments: six rejected at 09:00, five at 09:01, no rows at 09:02, a null amount at 09:03."""
    rows = [make_payment("again", f"09:00:0{second}", 20_000.0) for second in range(6)]
    rows += [
        make_payment("a", "09:00:30", 100.0),
        make_payment("b", "09:00:59.999999", None),
    ]
    rows += [make_payment(None, f"09:01:0{second}", 15_000.0) for second in range(5)]
    rows += [make_payment("c", "09:01:30", 10_000.0), make_payment("d", "09:03", None)]
    return screen(archive(spark, [*rows, make_payment("timeless", None, 50_000.0)]))


def test_rejects_only_nan_and_amounts_above_limit(spark):
    accepted = [10_000.0, 0.0, -5.0, None, -math.inf]
    rejected = [10_000.01, math.inf, math.nan]
    df = archive(spark, [{"amount": amount} for amount in accepted + rejected])
    statuses = [status for _, status in collect_tuples(screen(df), "seq", "status")]
    assert statuses == [ACCEPTED] * len(accepted) + [REJECTED] * len(rejected)
    assert values(screen(df, Rules(amount_limit=0)), "status").count(REJECTED) == 4


def test_statistics_count_all_rows_with_event_time(morning):
    assert collect_tuples(compute_window_statistics(morning)) == [
        (at("09:00"), at("09:01"), 8, 120_100.0, 120_100 / 7, 100.0, 20_000.0, 6),
        (at("09:01"), at("09:02"), 6, 85_000.0, 85_000 / 6, 10_000.0, 15_000.0, 5),
        (at("09:03"), at("09:04"), 1, None, None, None, None, 0),
    ]


def test_nan_propagates_to_all_amount_aggregates_except_min(spark):
    df = archive(
        spark, [make_payment("a", "09:00", 5.0), make_payment("b", "09:00", math.nan)]
    )
    assert_rows_equal(
        collect_tuples(compute_window_statistics(screen(df))),
        [(at("09:00"), at("09:01"), 2, math.nan, math.nan, 5.0, math.nan, 1)],
    )


def test_windows_of_any_duration_are_epoch_aligned(morning):
    duration = timedelta(minutes=11)
    starts = values(
        compute_window_statistics(morning, Rules(window=duration)), "window_start"
    )
    epoch = at("00:00").replace(year=1970, month=1)
    assert starts and not any((start - epoch) % duration for start in starts)


def test_alerts_only_when_rejections_exceed_threshold(morning):
    alerts_df = build_alerts(
        compute_window_statistics(morning), detected_at=at("10:00")
    )
    assert collect_tuples(alerts_df, "message", "detected_at") == [
        (
            "ALERTA: 6 rechazos en ventana 2024-03-01 09:00:00 - 2024-03-01 09:01:00",
            at("10:00"),
        )
    ]


def test_consecutive_alerts_merge_into_one_incident(morning):
    incidents_df = merge_alerts_into_incidents(
        compute_window_statistics(morning), Rules(max_rejections=4)
    )
    assert collect_tuples(incidents_df) == [
        (at("09:00"), at("09:02"), 2, 11, 6, at("09:00"))
    ]


def test_row_is_late_once_watermark_reaches_window_end(spark):
    event_times = [
        "09:01:09.999999",
        "09:00:01",
        "09:01:10",
        "09:00:02",
        None,
        "09:01:00",
    ]
    df = archive(spark, [make_payment("a", ts) for ts in event_times])
    assert collect_tuples(late_rows(df), "seq", "seen_until") == [(3, at("09:01:10"))]
    comparison_df = compare_watermark_delays(df, delays_seconds=[9, 10, 11])
    assert collect_tuples(comparison_df, "delay_seconds", "late_rows") == [
        (9, 2),
        (10, 1),
        (11, 0),
    ]


def test_losses_are_attributed_to_first_window_closing_source_only_if_clock_skewed(
    spark,
):
    rows = [
        make_payment("on time", "08:30", source_entity="Exact", arrived_at=at("08:30")),
        make_payment("ahead", "09:05", source_entity="Fast", arrived_at=at("09:00")),
        make_payment(
            "further ahead", "09:30", source_entity="Faster", arrived_at=at("09:00")
        ),
        make_payment("lost", "09:00", 20_000.0),
        make_payment("lost too", "09:03:59"),
        make_payment("late anyway", "08:00"),
    ]
    assert collect_tuples(attribute_clock_skew_losses(archive(spark, rows))) == [
        ("Fast", 1, 300.0, 2, 1)
    ]


def test_ledger_keeps_entire_latest_row_per_id_and_all_null_id_rows(spark):
    rows = [
        make_payment("a", "09:00", 20_000.0, customer="c"),
        make_payment("A", "09:00"),
        make_payment("a", "08:00", None),
        make_payment("", "09:00"),
        make_payment("", "09:00"),
        make_payment(None, "09:00"),
        make_payment(None, "09:00"),
    ]
    ledger_df = build_current_ledger(archive(spark, rows))
    assert values(ledger_df, "seq") == [1, 2, 4, 5, 6]
    assert collect_tuples(ledger_df.filter("id = 'a'"), "customer", "status") == [
        (None, ACCEPTED)
    ]
    assert collect_tuples(build_current_ledger(ledger_df)) == collect_tuples(ledger_df)


def test_reverting_to_earlier_values_creates_new_version(spark):
    amounts = [5.0, 5.0, math.nan, math.nan, math.nan, 5.0, None]
    history_df = build_version_history(
        archive(spark, [make_payment("a", None, amount) for amount in amounts])
    )
    assert collect_tuples(
        history_df, "version", "first_seq", "copies", "status_changed"
    ) == [
        (1, 0, 2, False),
        (2, 2, 3, True),
        (3, 5, 1, True),
        (4, 6, 1, False),
    ]


def test_corrected_outlier_does_not_affect_later_daily_closes(spark):
    rows = [
        make_payment("typo", None, -1e30),
        make_payment("b", None, 0.25),
        make_payment("typo", None, 1.0, arrived_at=at("12:00", day=4)),
    ]
    closes_df = compute_daily_closes(archive(spark, rows))
    assert collect_tuples(closes_df, "close_date", "accepted_amount", "new_rows") == [
        (at("00:00").date(), -1e30, 2),
        (at("00:00", day=4).date(), 1.25, 0),
    ]


def test_feed_ranks_by_arrival_and_excludes_null_amounts(spark):
    payloads = [
        make_payment("same", f"09:{59 - n // 2:02d}", status=ACCEPTED)
        for n in range(105)
    ]
    payloads[104]["amount"], payloads[103]["status"], payloads[102]["amount"] = (
        None,
        None,
        12345.5,
    )
    feed_df = newest(
        format_for_display(decode(messages(spark, payloads), ENGLISH.decision))
    )
    rows = collect_tuples(feed_df, "feed_rank", "msg_offset", "amount_text", "style")
    assert [row[:2] for row in rows] == list(enumerate(range(103, 3, -1), start=1))
    assert [row[2:] for row in rows[:2]] == [
        ("1.00", "rechazada"),
        ("12345.50", "aceptada"),
    ]
