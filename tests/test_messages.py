"""Test message decoding and encoding. All payloads are synthetic; many are deliberately corrupt."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysieve.operators.messages import with_arrival_columns, decode, encode
from paysieve.records import ENGLISH, SPANISH, STATISTICS_SCHEMA, TRANSACTION_SCHEMA
from tests.support import (
    archive,
    assert_rows_equal,
    at,
    parse_payloads,
    create_df,
    messages,
    collect_tuples,
)

transactions = st.fixed_dictionaries(
    {
        name: st.none() | (st.floats() if data_type == "double" else st.text())
        for name, data_type in TRANSACTION_SCHEMA.items()
    }
)


def decode_payloads(
    spark, payloads: list, *columns: str, record=ENGLISH.transaction
) -> list[tuple]:
    decoded_df = decode(messages(spark, payloads), record)
    return [row[1:] for row in collect_tuples(decoded_df, "msg_offset", *columns)]


def test_decode_falls_back_to_capitalised_bank_keys(spark):
    payloads = [
        {"source_entity": "lower"},
        {"Source_entity": "upper"},
        {"Source_entity": "upper", "source_entity": "lower"},
        {"source_entity": None, "Source_entity": "upper"},
        {"SOURCE_ENTITY": "shouted", "entidad_origen": "foreign"},
    ]
    banks = [bank for (bank,) in decode_payloads(spark, payloads, "source_entity")]
    assert banks == ["lower", "upper", "lower", "upper", None]


def test_invalid_amount_type_nulls_only_amount(spark):
    amounts = ["20000", "", "nan", "+INF", True, [1], {"id": "inner"}]
    payloads = [{"id": "a", "amount": amount, "customer": "c"} for amount in amounts]
    rows = decode_payloads(spark, payloads, "id", "amount", "customer", "corrupt")
    assert rows == [("a", None, "c", True)] * len(amounts)


def test_decodes_quoted_and_unquoted_non_finite_amounts(spark):
    amounts = [math.nan, "NaN", math.inf, "Infinity", -math.inf, "-Infinity", 7, 1e-300]
    rows = decode_payloads(
        spark, [{"amount": amount} for amount in amounts], "amount", "corrupt"
    )
    assert_rows_equal(rows, [(float(amount), False) for amount in amounts])


def test_blank_payloads_are_not_corrupt(spark):
    payloads = [None, b"", b" \t\r\n", b"{}", b' {"amount": null}\n']
    assert decode_payloads(spark, payloads, "id", "corrupt") == [(None, False)] * len(
        payloads
    )


def test_payloads_other_than_single_json_object_are_corrupt(spark):
    truncated = [b'{"id":"a"', b'{"id":"a","amount":"1","customer":"', b'{"id":"\xc3']
    non_objects = [
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b'[{"id":"a"}]',
        b"\x00\xff",
        b"{'id':'a'}",
    ]
    trailing_data = [
        b'{"id":"a"} x',
        b'{"id":"a"}{"id":"b"}',
        b'{"id":"a"},null',
        b'{"id":"a"}]}',
    ]
    payloads = truncated + non_objects + trailing_data
    assert decode_payloads(spark, payloads, "id", "corrupt") == [(None, True)] * len(
        payloads
    )


def test_well_formed_nested_amount_does_not_affect_other_fields(spark):
    expected = {
        b'{"id":"a","amount":{"k":1,"k":2},"customer":"c"}': ("a", None, "c", True),
        b'{"x":[{"y":"]"}], "\\u0061mount" : [{"k":1,"k":2}], "id":"a"}': (
            "a",
            None,
            None,
            True,
        ),
        b'{"amount":{"k":1,"k":2},"amount":5}': (None, 5.0, None, False),
        b'{"customer":{"amount":[1],"id":7}}': (
            None,
            None,
            '{"amount":[1],"id":7}',
            False,
        ),
        b'{"id":"a","amount":{"k":}}': (None, None, None, True),
        b'{"id":01.5,"amount":5}': (None, None, None, True),
    }
    rows = decode_payloads(spark, list(expected), "id", "amount", "customer", "corrupt")
    assert rows == list(expected.values())


def test_string_fields_accept_any_json_value(spark):
    expected = {
        b'{"id": 42}': "42",
        b'{"id": true}': "true",
        b'{"id": 12345678901234567890.5}': "12345678901234567890.5",
        b'{"timestamp":1.50,"x":{"id":[1]},"id":-1e2 }': "-1e2",
        b'{"id": NaN}': "NaN",
        b'{"id": {"a":[1]}}': '{"a":[1]}',
        b'{"id": "first", "id": "last"}': "last",
        b'{"\\u0069d": " In\\u00e9s\\n"}': " Inés\n",
        b'{"id": "a\xffb"}': "a�b",
    }
    rows = decode_payloads(spark, list(expected), "id", "corrupt")
    assert rows == [(text, False) for text in expected.values()]


def test_counts_are_truncated_to_integers_or_null_if_invalid(spark):
    valid_cases = [
        (6, 6),
        (6.0, 6),
        (5.9, 5),
        (-1.5, -1),
        (1e18, 10**18),
        (2**63 - 1, 2**63 - 1),
    ]
    cases = valid_cases + [
        (count, None) for count in ("7", True, None, math.nan, 2**63, 1e30, [6])
    ]
    payloads = [{"rechazados_ventana": count, "monto_total": 1} for count, _ in cases]
    rows = decode_payloads(
        spark, payloads, "rejected_count", "total_amount", record=SPANISH.statistics
    )
    assert rows == [(count, 1.0) for _, count in cases]


@pytest.mark.parametrize(
    "dialect", [ENGLISH, SPANISH], ids=lambda dialect: dialect.name
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(transactions, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, dialect, rows):
    encoded_df = encode(
        with_arrival_columns(archive(spark, rows), F.col("seq")), dialect.published
    )
    decoded_df = decode(encoded_df, dialect.transaction)
    expected = [
        (seq, *map(row.get, TRANSACTION_SCHEMA), False) for seq, row in enumerate(rows)
    ]
    assert_rows_equal(
        collect_tuples(decoded_df, "msg_offset", *TRANSACTION_SCHEMA, "corrupt"),
        expected,
    )


def test_round_trip_preserves_amount_precision(spark):
    amounts = [
        0.1 + 0.2,
        1 / 3,
        123456.78901234567,
        5e-324,
        1.7976931348623157e308,
        2.0**53 + 2,
    ]
    df = with_arrival_columns(
        archive(spark, [{"amount": amount} for amount in amounts]), F.col("seq")
    )
    decoded_df = decode(encode(df, ENGLISH.published), ENGLISH.transaction)
    assert collect_tuples(decoded_df, "msg_offset", "amount") == list(
        enumerate(amounts)
    )


def test_statistics_round_trip_preserves_window_bounds_and_nulls(spark):
    window = {
        "window_start": at("09:00"),
        "window_end": at("09:01"),
        "total_amount": math.nan,
    }
    df = create_df(
        spark,
        [{**window, "total_transactions": 2, "rejected_count": 0}],
        STATISTICS_SCHEMA,
    )
    encoded_df = encode(with_arrival_columns(df, F.lit(0)), SPANISH.statistics)
    assert parse_payloads(encoded_df)[0]["monto_minimo"] is None
    assert_rows_equal(
        collect_tuples(decode(encoded_df, SPANISH.statistics), *STATISTICS_SCHEMA),
        collect_tuples(df),
    )
