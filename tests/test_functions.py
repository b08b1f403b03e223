"""Test time and money functions against Python's datetime and decimal modules."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.functions import money, times
from paysieve.rules import Rules
from tests.support import at, create_df, collect_tuples

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def applied(spark, column_fn, inputs: list, data_type: str) -> list:
    rows = [{"number": index, "value": value} for index, value in enumerate(inputs)]
    df = create_df(spark, rows, {"number": "int", "value": data_type})
    return [
        value
        for _, value in collect_tuples(df.select("number", column_fn(F.col("value"))))
    ]


def test_parse_instant_preserves_microseconds_and_applies_utc_offsets(spark):
    expected = {
        "2024-03-01T09:00:05": at("09:00:05"),
        "2024-03-01T09:00:05Z": at("09:00:05"),
        "2024-03-01T09:00:05.1": at("09:00:05.100000"),
        "2024-03-01T09:00:05.123456": at("09:00:05.123456"),
        "2024-03-01T04:00:05.5-05:00": at("09:00:05.500000"),
        "2024-03-01T00:10:00+05:30": datetime(2024, 2, 29, 18, 40),
        "2024-03-10T02:30:00": at("02:30", day=10),
    }
    assert applied(spark, times.parse_instant, list(expected), "string") == list(
        expected.values()
    )


def test_parse_instant_returns_null_for_invalid_input(spark):
    bad_formats = [
        "",
        "soon",
        "now",
        "2024-03-01",
        "2024-03-01 09:00:05",
        "2024-03-01T09:00",
    ]
    padded = [" 2024-03-01T09:00:05", "2024-03-01T09:00:05 ", "2024-03-01T09:00:05\n"]
    bad_suffixes = [
        f"2024-03-01T09:00:05{suffix}"
        for suffix in (".", ".1234567", "z", "+05", "+25:00")
    ]
    out_of_range = ["2024-02-30T09:00:05", "2024-03-01T24:00:00", "2024-03-01T09:00:60"]
    inputs = [None, *bad_formats, *padded, *bad_suffixes, *out_of_range]
    assert applied(spark, times.parse_instant, inputs, "string") == [None] * len(inputs)


@few_examples
@given(st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20, max_size=50))
@example([datetime(1969, 12, 31, 23, 59, 59, 999999), at("02:30", day=10)])
def test_datetime_functions_use_utc(spark, timestamps):
    def format_parts(ts):
        minute = times.format_utc(times.period_start(ts, times.MINUTE), separator="T")
        day, hour = times.utc_date(ts), times.utc_hour(ts)
        return F.concat_ws("|", times.format_utc(ts), minute, day, hour)

    expected = [f"{ts:%F %T|%FT%H:%M:00|%F}|{ts.hour}" for ts in timestamps]
    assert applied(spark, format_parts, timestamps, "timestamp") == expected


@few_examples
@given(st.lists(st.floats(min_value=-1e13, max_value=1e13), min_size=20, max_size=50))
@example([1.005, 2.675, -2.675, 9999.995, 12345.5, -0.0, -0.004, 1e-9])
def test_amounts_round_half_up_from_decimal_representation(spark, amounts):
    rounded = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert applied(spark, money.cents, amounts, "double") == [
        int(100 * amount) for amount in rounded
    ]
    assert applied(spark, money.amount_text, amounts, "double") == [
        f"{r:z}" for r in rounded
    ]


def test_amount_text_is_null_for_missing_non_finite_or_out_of_range_amounts(spark):
    amounts = [None, math.nan, math.inf, -math.inf, 1e16, -1e300]
    assert applied(spark, money.amount_text, amounts, "double") == [None] * len(amounts)


@pytest.mark.parametrize(
    "setting",
    [
        {"amount_limit": math.nan},
        {"max_rejections": -1},
        {"window": timedelta(0)},
        {"window": timedelta(milliseconds=1500)},
        {"delay": timedelta(seconds=-1)},
    ],
)
def test_rules_reject_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rules(**setting)
