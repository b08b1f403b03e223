"""Boundary tests for report queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from paysieve.plans.catalog import QUERIES
from paysieve.rules import ACCEPTED, REJECTED
from paysieve.sources.dataset import OPENING_LEDGER_SCHEMA, VERDICT_SCHEMA
from tests.support import (
    archive,
    assert_rows_equal,
    at,
    create_df,
    messages,
    make_payment,
    collect_tuples,
)

OVER_LIMIT_AMOUNT = 20_000.0
DAY = date(2024, 3, 1)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the input tables, runs a query and returns its sorted rows."""

    def run_query(
        query_name: str, transactions: list[dict] | None = None, **tables
    ) -> list[tuple]:
        if transactions is not None:
            tables["txn_archive"] = archive(spark, transactions)
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return collect_tuples(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def make_payments(
    count: int,
    event_time: str | None,
    amount: float | None = OVER_LIMIT_AMOUNT,
    **fields,
) -> list[dict]:
    return [make_payment(None, event_time, amount, **fields)] * count


def report(start_time: str, seconds: int = 60, **metrics) -> dict:
    bounds = (at(start_time) + timedelta(seconds=offset) for offset in (0, seconds))
    window_fields = dict(
        zip(("ventana_inicio", "ventana_fin"), (bound.isoformat() for bound in bounds))
    )
    return {
        **window_fields,
        "total_transacciones": 9,
        "rechazados_ventana": 3,
        **metrics,
    }


def make_two_monitor_messages(spark, first: list, second: list):
    return messages(spark, first).union(messages(spark, second, msg_partition=1))


def verdicts(spark, *rows: tuple[str, int | None]):
    numbered_rows = [
        (n, txn_id, at("13:00"), is_fraud) for n, (txn_id, is_fraud) in enumerate(rows)
    ]
    return create_df(
        spark, [dict(zip(VERDICT_SCHEMA, row)) for row in numbered_rows], VERDICT_SCHEMA
    )


def test_alert_drilldown_lists_top_three_and_counts_nulls_in_denominator(result):
    alert_rows = [
        make_payment(None, "09:00", OVER_LIMIT_AMOUNT, customer=name)
        for name in ["z", "z", *"cbZ", None]
    ]
    assert result(
        "alert_drilldown", alert_rows + make_payments(5, "09:01", customer="z")
    ) == [
        (at("09:00"), "customer", 1, "z", 2, 2 / 6),
        (at("09:00"), "customer", 2, "Z", 1, 1 / 6),
        (at("09:00"), "customer", 3, "b", 1, 1 / 6),
    ]


def test_exactly_three_times_trailing_hour_rate_is_not_a_spike(result):
    rows = (
        make_payments(6, "08:59")
        + make_payments(1, "09:00")
        + make_payments(2, "09:59:59", 1.0)
        + make_payments(6, "10:00")
    )
    expected = [
        (at("08:59"), 6, 6, 0, 0, None, True),
        (at("10:00"), 6, 6, 3, 1, 3.0, False),
    ]
    assert_rows_equal(result("rejection_spikes", rows), expected)


def test_correction_moving_rejection_to_another_window_retracts_alert(result):
    rows = [
        *make_payments(5, "09:00"),
        make_payment("a", "09:00", OVER_LIMIT_AMOUNT),
        make_payment("a", "09:01", OVER_LIMIT_AMOUNT),
    ]
    assert result("window_restatement", rows) == [(at("09:00"), 6, 6, 5, 5, True)]


def test_thresholds_and_limits_are_exclusive(result):
    rows = make_payments(4, "09:00", 5_000.0, customer="a") + make_payments(
        1, "09:00", math.nan
    )
    actual = result(
        "threshold_backtest", rows + make_payments(1, None, 5_000.01, customer="b")
    )
    assert len(actual) == 20
    assert [actual[n] for n in (0, 1, 4, 19)] == [
        (1_000, 3, 6, 2, 1, 1),
        (1_000, 5, 6, 2, 0, 0),
        (5_000, 3, 2, 1, 0, 0),
        (50_000, 20, 1, 0, 0, 0),
    ]


def test_limit_effectiveness_uses_latest_versions_and_latest_non_null_verdicts(
    spark, result
):
    amounts = [
        ("a", 1.0),
        ("a", 10_000.0),
        ("b", OVER_LIMIT_AMOUNT),
        ("c", None),
        ("unreviewed", OVER_LIMIT_AMOUNT),
    ]
    reviews_df = verdicts(spark, ("a", 1), ("a", None), ("b", 1), ("b", 0), ("c", 1))
    rows = [make_payment(txn_id, "09:00", amount) for txn_id, amount in amounts]
    assert result("limit_effectiveness", rows, fraud_reviews=reviews_df)[1:4] == [
        (5_000, 1, 1, 1, 0, 0.5, 0.5),
        (10_000, 0, 2, 1, 0, 0.0, 0.0),
        (20_000, 0, 2, 0, 1, None, 0.0),
    ]


def test_traffic_gap_requires_at_least_five_empty_minutes(result):
    rows = (
        make_payments(1, "09:11")
        + make_payments(1, "09:00")
        + make_payments(2, "09:05:59")
        + make_payments(1, None)
    )
    assert result("traffic_gaps", rows) == [(at("09:06"), at("09:11"), 5, 2, 1)]


def test_fast_clock_losses_count_only_rows_made_late_by_clock_skew(result):
    def make_bank_payment(bank: str, event_time: str, arrival_time: str) -> dict:
        return make_payment(
            None,
            event_time,
            OVER_LIMIT_AMOUNT,
            source_entity=bank,
            arrived_at=at(arrival_time),
        )

    rows = [
        make_bank_payment("fast", "09:05:00", "09:00:20"),
        make_bank_payment("lost by it", "09:00:30", "09:00:30"),
        make_bank_payment("closes 09:00 by right", "09:04:00", "09:04:00"),
        make_bank_payment("late anyway", "09:00:40", "09:04:01"),
        make_bank_payment("barely fast", "10:00:00.5", "10:00:00"),
        make_bank_payment("late anyway", "09:30:00", "23:00:00"),
    ]
    assert result("fast_clock_losses", rows) == [("fast", 1, 280.0, 1, 1)]


def test_arrival_time_tie_keeps_entire_spanish_record(spark, result):
    en_df = messages(spark, [{"id": "a", "customer": "c"}] * 2 + [{}], first_offset=5)
    es_df = messages(spark, [{"id": "a", "monto": OVER_LIMIT_AMOUNT}])
    assert result("ledger_both_dialects", txn_topic_en=en_df, txn_topic_es=es_df) == [
        ("en", 0, 7, *[None] * 7, ACCEPTED, 1, 0),
        ("es", 0, 0, "a", *[None] * 5, OVER_LIMIT_AMOUNT, REJECTED, 2, 1),
    ]


def test_reconciliation_compares_latest_ledger_and_decision_records(spark, result):
    ledger_entries = [
        ("same", 1.0),
        ("same", math.nan),
        ("both", 1.0),
        ("sum", None),
        ("lone", 1.0),
    ]
    rows = [
        make_payment(txn_id, None, amount, status=ACCEPTED, row_id=n)
        for n, (txn_id, amount) in enumerate(ledger_entries)
    ]
    decisions = [
        ("same", 2, REJECTED),
        ("same", math.nan, ACCEPTED),
        ("both", 2, "aceptada"),
    ]
    decisions += [("sum", 0, ACCEPTED), ("new", 1, None), (None, 1, None)]
    decisions_df = messages(
        spark,
        [dict(zip(("id", "monto", "estado"), decision)) for decision in decisions],
    )
    tables = {
        "ledger_opening": create_df(spark, rows, OPENING_LEDGER_SCHEMA),
        "decision_topic": decisions_df,
    }
    assert result("ledger_decision_reconciliation", **tables) == [
        ("both", "status_differs", ACCEPTED, 1.0, "aceptada", 2.0, 1),
        ("lone", "no_decision", ACCEPTED, 1.0, None, None, 0),
        ("new", "not_in_ledger", None, None, None, 1.0, 1),
        ("sum", "amount_differs", ACCEPTED, None, ACCEPTED, 0.0, 1),
    ]


def test_rollup_level_distinguishes_null_group_from_subtotal(result):
    rows = [
        make_payment(None, "09:00", amount, source_entity="A")
        for amount in (OVER_LIMIT_AMOUNT, math.inf, -5.0)
    ]
    rows += make_payments(
        1, "23:59:59", 10_000.0, source_entity="A", transaction_type="Giro"
    )
    total = (4, 2, 0.5, 10_000.0, OVER_LIMIT_AMOUNT)
    assert result("ledger_bank_report", rows) == [
        (0, None, None, None, *total),
        (1, DAY, None, None, *total),
        (2, DAY, "A", None, *total),
        (3, DAY, "A", None, 3, 2, 2 / 3, 0.0, OVER_LIMIT_AMOUNT),
        (3, DAY, "A", "Giro", 1, 0, 0.0, 10_000.0, 0.0),
    ]


def test_flows_are_netted_in_whole_cents(result):
    flows = [
        ("a", "Z", 10_000.0),
        ("Z", "a", 1.005),
        ("Z", "a", OVER_LIMIT_AMOUNT),
        ("Z", "Z", 1.0),
    ]
    rows = [
        make_payment(None, "09:00", amount, source_entity=src, destination_entity=dst)
        for src, dst, amount in flows
    ]
    assert result("interbank_net_flows", rows) == [
        (DAY, "Z", "a", 2, 101, 1_000_000, -999_899)
    ]


def test_top_rejected_customers_is_limited_to_ten_despite_ties(result):
    amounts = [(name, OVER_LIMIT_AMOUNT) for name in "abcdefghijk"] + [
        ("k", math.nan),
        ("k", 1.0),
        ("A", 1.0),
    ]
    rows = [
        make_payment(None, None, amount, customer=name, source_entity="B")
        for name, amount in amounts
    ]
    assert result("top_rejected_customers", rows) == [
        ("B", 1, "k", 3, 2, OVER_LIMIT_AMOUNT),
        *(
            ("B", rank, name, 1, 1, OVER_LIMIT_AMOUNT)
            for rank, name in enumerate("abcdefghi", 2)
        ),
    ]


def test_customer_profile_interpolates_median_for_even_payment_count(result):
    payments = [
        ("09:00", 1.0, "b"),
        ("10:00", 2.0, "b"),
        (None, 5.0, "a"),
        (None, 12.0, "a"),
    ]
    payments += [("08:00", -3.0, None), (None, math.nan, None), (None, 0.0, None)]
    rows = [
        make_payment(
            None,
            event_time,
            amount,
            customer="c",
            source_entity=bank,
            destination_entity=bank,
        )
        for event_time, amount, bank in payments
    ]
    expected = ("c", 7, 1, 5.0, 3.5, 12.0, at("08:00"), at("10:00"), 2, "a")
    assert result("customer_profiles", rows) == [expected]


def test_retry_must_be_strictly_after_rejection_and_within_one_hour(result):
    attempts = [
        ("08:59:59", OVER_LIMIT_AMOUNT),
        ("09:00", OVER_LIMIT_AMOUNT),
        ("08:59:59", 1.0),
        ("09:30", 0.0),
    ]
    attempts += [("10:00", 3.0), ("10:00", 2.0)]
    rows = [
        make_payment(None, *attempt, customer="c", destination_entity="B")
        for attempt in attempts
    ]
    assert result("retry_after_rejection", rows) == [
        (0, "c", at("08:59:59"), OVER_LIMIT_AMOUNT, None, None, None),
        (1, "c", at("09:00"), OVER_LIMIT_AMOUNT, 4, at("10:00"), 3.0),
    ]


def test_double_charge_requires_different_id_within_one_minute(result):
    charges = [
        ("a", "09:00"),
        ("a", "09:00"),
        ("b", "09:00"),
        ("c", "09:01"),
        ("d", "09:02:00.1"),
    ]
    assert result(
        "double_charges", [make_payment(*charge, customer="x") for charge in charges]
    ) == [
        ("b", "x", 1.0, at("09:00"), "a", at("09:00")),
        ("c", "x", 1.0, at("09:01"), "b", at("09:00")),
    ]


def test_unusual_payment_requires_five_prior_payments_and_over_ten_times_their_mean(
    result,
):
    cases = {"over": (5, 10.01), "on the limit": (5, 10.0), "too new": (4, 500.0)}
    rows = [
        make_payment(None, "09:00", amount, customer=name)
        for name, (prior_count, last_amount) in cases.items()
        for amount in [1.0] * prior_count + [last_amount]
    ]
    assert result("unusual_payments", rows) == [
        (5, None, "over", at("09:00"), 1_001, 5, 500)
    ]


def test_fraud_risk_propagates_between_customer_and_its_only_bank(spark, result):
    rows = [
        make_payment(name, None, customer=name, destination_entity=name.upper())
        for name in "ab"
    ]
    # The two scores sum to 1. Each of the ten iterations maps their difference d to 0.15 - 0.85 d.
    fixed_point = 0.15 / 1.85
    difference = fixed_point + (1 - fixed_point) * 0.85**10
    expected = [
        ("bank", "A", 0, (1 - difference) / 2),
        ("bank", "B", 0, 0.0),
        ("customer", "a", 1, (1 + difference) / 2),
        ("customer", "b", 0, 0.0),
    ]
    reviews_df = verdicts(spark, ("a", 1), ("a", 0), ("b", 0))
    assert_rows_equal(
        result("fraud_risk_spread", rows, fraud_reviews=reviews_df), expected
    )
