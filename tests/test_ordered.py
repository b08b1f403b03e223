"""Compare window functions and folds over sliced groups with unsliced Python references."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from paysieve.operators import ordered
from paysieve.operators.folds import fold_groups
from paysieve.operators.limits import apply_cooldown, apply_daily_limit
from paysieve.rules import ACCEPTED, REJECTED, Rules
from paysieve.session import session_settings
from tests.support import at, create_df, collect_tuples, values

KEYS = ["hot"] * 8 + [None] * 4 + ["", "a", "b"]
DAY = at("00:00").date()
CUSTOMER_DAY_SCHEMA = {"customer": "string", "event_date": "date"}


@pytest.fixture(params=[3, 10_000], ids=["sliced", "whole"])
def slicing(spark, request):
    with session_settings(spark, {ordered.MIN_SLICE_ROWS_SETTING: str(request.param)}):
        yield


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_group_measures_match_python_reference(spark, slicing, keys):
    choice = random.Random(1).choice
    rows = [
        {
            "place": pos,
            "key": choice(KEYS),
            "value": choice([None] * 12 + [-3, 0, pos, -pos]),
        }
        for pos in range(-150, 150)
    ]
    df = create_df(spark, rows, {"place": "bigint", "key": "string", "value": "bigint"})
    measure_names = [
        "Previous",
        "Next",
        "EarlierMax",
        "LaterMin",
        "RunningSum",
        "GroupSum",
    ]
    measures = {name: getattr(ordered, name)(F.col("value")) for name in measure_names}

    def get_expected(row: dict) -> tuple:
        group = [
            r
            for r in rows
            if r["value"] is not None and all(r[k] == row[k] for k in keys)
        ]
        preceding = [r["value"] for r in group if r["place"] < row["place"]]
        through_current = [r["value"] for r in group if r["place"] <= row["place"]]
        following = [r["value"] for r in group if r["place"] > row["place"]]
        return (
            row["place"],
            preceding[-1] if preceding else None,
            following[0] if following else None,
            max(preceding, default=None),
            min(following, default=None),
            sum(through_current) if through_current else None,
            sum(through_current + following) if group else None,
        )

    result_df = ordered.add_group_measures(df, keys, ["place"], **measures)
    assert collect_tuples(result_df, "place", *measure_names) == [
        get_expected(row) for row in rows
    ]


def test_trailing_sums_include_ties_and_exclude_lower_bound(spark, slicing):
    choice = random.Random(2).choice
    span = timedelta(seconds=10)
    timestamps = [
        at("09:00") + timedelta(seconds=second)
        for second in [20] * 20 + list(range(40))
    ]
    rows = [
        {"seq": seq, "key": choice(KEYS), "event_time": choice(timestamps)}
        for seq in range(300)
    ]
    df = create_df(
        spark, rows, {"seq": "bigint", "key": "string", "event_time": "timestamp"}
    )

    def get_expected(row: dict) -> tuple:
        group = (other for other in rows if other["key"] == row["key"])
        ages = (
            (row["event_time"] - other["event_time"], other["seq"]) for other in group
        )
        return row["seq"], sum(seq for age, seq in ages if timedelta(0) <= age < span)

    result_df = ordered.add_trailing_sums(df, ["key"], span, total=F.col("seq"))
    assert collect_tuples(result_df, "seq", "total") == [
        get_expected(row) for row in rows
    ]


@pytest.mark.parametrize("place", ["id", "0"], ids=["distinct places", "one place"])
def test_skewed_key_is_distributed_across_partitions(spark, place):
    num_rows, num_partitions = 200_000, 32
    df = spark.range(num_rows).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", f"{place} AS place"
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = ordered.add_group_measures(
            df, ["key"], ["place"], n=ordered.RunningSum(F.lit(1))
        )
        partition_stats = collect_tuples(
            result_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("n"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < num_rows / 6
    assert max(running_count for _, _, running_count in partition_stats) == num_rows / 2


def test_daily_limit_matches_python_reference(spark, slicing):
    choice = random.Random(3).choice
    amounts = [0, 1, 2, 7, 40, 40, 333, 999, 1000]
    rows = [
        {
            "seq": seq,
            "customer": choice(KEYS) or "c",
            "event_date": DAY,
            "cents": choice(amounts),
        }
        for seq in range(-200, 200)
    ]
    spent, expected = defaultdict(int, hot=150), []
    for row in rows:
        is_accepted = spent[row["customer"]] + row["cents"] <= 1000
        spent[row["customer"]] += row["cents"] * is_accepted
        expected.append(
            (row["seq"], ACCEPTED if is_accepted else REJECTED, spent[row["customer"]])
        )

    initial_state = [{"customer": "hot", "event_date": DAY, "spent_cents": 150}]
    decisions_df = apply_daily_limit(
        create_df(
            spark, rows, {"seq": "bigint", **CUSTOMER_DAY_SCHEMA, "cents": "bigint"}
        ),
        create_df(
            spark, initial_state, {**CUSTOMER_DAY_SCHEMA, "spent_cents": "bigint"}
        ),
        Rules(amount_limit=10.0),
    )
    assert collect_tuples(decisions_df, "seq", "status", "spent_cents") == expected


def test_daily_limit_matches_reference_for_hot_key_with_repeated_pruning(
    spark, small_slices
):
    rng = random.Random(9)
    amounts = [int(rng.lognormvariate(5, 2)) for _ in range(20_000)]
    expected_totals = accumulate(
        amounts, lambda acc, x: acc + x * (acc + x <= 1_000_000)
    )
    rows = [
        {"seq": seq, "customer": "c", "event_date": DAY, "cents": cents}
        for seq, cents in enumerate(amounts)
    ]
    payments_df = create_df(
        spark, rows, {"seq": "bigint", **CUSTOMER_DAY_SCHEMA, "cents": "bigint"}
    )
    empty_state_df = create_df(
        spark, [], {**CUSTOMER_DAY_SCHEMA, "spent_cents": "bigint"}
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        decisions_df = apply_daily_limit(payments_df, empty_state_df)
        assert collect_tuples(decisions_df, "seq", "spent_cents") == list(
            enumerate(expected_totals)
        )


def test_cooldown_matches_python_reference(spark, slicing):
    choice = random.Random(4).choice
    rows = [
        {
            "msg_partition": choice([0, 0, 0, 1]),
            "msg_offset": offset,
            "window_start": at("09:00")
            + timedelta(minutes=offset + choice([0, 0, 0, -30, 12])),
        }
        for offset in range(300)
    ]
    last_notified, expected = {}, []
    for row in rows:
        previous = last_notified.get(row["msg_partition"])
        if previous is None or row["window_start"] >= previous + timedelta(minutes=10):
            last_notified[row["msg_partition"]] = row["window_start"]
            expected.append(row["msg_offset"])

    schema = {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "window_start": "timestamp",
    }
    result_df = apply_cooldown(
        create_df(spark, rows[1:], schema), create_df(spark, rows[:1], schema)
    )
    assert values(result_df.filter("notified"), "msg_offset") == expected[1:]


def test_only_undecided_rows_are_passed_to_python_fold(spark):
    spending = [
        ("calm", 400),
        ("calm", 600),
        ("busy", 900),
        ("busy", 200),
        ("busy", 100),
    ]
    rows = [
        {"seq": seq, "customer": customer, "event_date": DAY, "cents": cents}
        for seq, (customer, cents) in enumerate(spending)
    ]
    payments_df = create_df(
        spark, rows, {"seq": "bigint", **CUSTOMER_DAY_SCHEMA, "cents": "bigint"}
    )
    empty_state_df = create_df(
        spark, [], {**CUSTOMER_DAY_SCHEMA, "spent_cents": "bigint"}
    )
    schema = {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "window_start": "timestamp",
    }
    starts = enumerate(map(at, ["09:05", "09:05", "09:00", "09:06"]))
    alerts_df = create_df(
        spark, [dict(zip(schema, (0, *start))) for start in starts], schema
    )

    with patch(
        "paysieve.operators.limits.fold_groups", side_effect=fold_groups
    ) as fold_spy:
        apply_daily_limit(payments_df, empty_state_df, Rules(amount_limit=10.0))
        apply_cooldown(alerts_df, alerts_df.limit(0))
    folded_payments_df, folded_alerts_df = (
        call.args[0].filter("_is_new") for call in fold_spy.call_args_list
    )
    assert values(folded_payments_df, "seq") == [3, 4]
    assert values(folded_alerts_df, "msg_offset") == [0, 3]
