"""Stateful rules that depend on earlier decisions: a daily spending limit and an alert cooldown."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import cents, is_payment, limit_in_cents
from paysieve.functions.times import MINUTE, to_micros, utc_date
from paysieve.operators.folds import Fold, State, fold_groups
from paysieve.operators.ordered import (
    EarlierMax,
    Previous,
    RunningSum,
    add_group_measures,
)
from paysieve.operators.screening import is_rejected
from paysieve.rules import ACCEPTED, DEFAULT_RULES, REJECTED, Rules
from paysieve.sources.scratch import materialize

CUSTOMER_DAY_KEYS = ["event_date", "customer"]
ALERT_COOLDOWN = 10 * MINUTE


def select_daily_limit_payments(screened: DataFrame) -> DataFrame:
    """Select the payments that count towards a daily limit: those that passed row-level screening."""
    eligible = screened.filter(~is_rejected() & is_payment(F.col("amount")))
    return eligible.dropna(subset=["customer", "event_time"]).select(
        "seq",
        "customer",
        utc_date("event_time").alias("event_date"),
        cents(F.col("amount")).alias("cents"),
    )


def apply_daily_limit(
    payments: DataFrame, prior_spend: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Accept, in `seq` order, each payment that keeps its customer within the daily limit.

    Rejected payments do not count towards the total, so a later, smaller one may be accepted.
    `prior_spend` holds `spent_cents` per customer and day before these payments; the result holds
    the total after each payment.

    A running sum is used up to the day's first rejection. Only the rest is folded in Python.
    """
    limit = limit_in_cents(rules.amount_limit)

    def apply_payment(state: State, amount: int) -> State:
        total = state[0] or 0
        return (total + amount, 1) if total + amount <= limit else (total, 0)

    def prefilter_payment(state: State, amount: int) -> State:
        """Track an upper bound on the remaining limit and flag the amounts within it.

        Each such amount lowers the bound: either it was accepted and deducted, or the remaining
        limit was already less than the amount.
        """
        max_remaining = limit if state[0] is None else state[0]
        return (
            (max(max_remaining - amount, amount - 1), 1)
            if 0 < amount <= max_remaining
            else (max_remaining, 0)
        )

    # Treat prior spend as a synthetic first payment, capped so it fits even if the limit was lowered.
    capped_spend = F.least("spent_cents", F.lit(limit)).alias("cents")
    state_rows = prior_spend.select(
        *CUSTOMER_DAY_KEYS, F.lit(0).alias("seq"), capped_spend
    )
    order_by = ["_is_new", "seq"]
    with_state = _union_with_state(state_rows, payments)
    running_total = RunningSum(F.col("cents"))
    with_totals = materialize(
        add_group_measures(
            with_state, CUSTOMER_DAY_KEYS, order_by, spent_cents=running_total
        )
    )
    within_limit = with_totals.filter(F.col("spent_cents") <= limit).withColumn(
        "_accepted", F.lit(1)
    )

    # The day's first rejection also emits a synthetic payment of the total so far to seed the fold.
    previous_total = F.col("spent_cents") - F.col("cents")
    is_new_flags = F.when(previous_total <= limit, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    over_limit = (
        with_totals.filter(F.col("spent_cents") > limit)
        .withColumn("_is_new", F.explode(is_new_flags))
        .withColumn(
            "cents", F.when(F.col("_is_new"), F.col("cents")).otherwise(previous_total)
        )
        .drop("spent_cents")
    )
    folded = fold_groups(
        over_limit,
        CUSTOMER_DAY_KEYS,
        order_by,
        fold=Fold(["cents"], ["spent_cents", "_accepted"], apply_payment),
        sieve=Fold(["cents"], ["_room", "_may_fit"], prefilter_payment),
    )
    decisions = within_limit.unionByName(folded).filter("_is_new")
    status = (
        F.when(F.col("_accepted") == 1, ACCEPTED).otherwise(REJECTED).alias("status")
    )
    return decisions.select(*payments.columns, status, "spent_cents")


def apply_cooldown(
    alerts: DataFrame, last_notified: DataFrame, cooldown: timedelta = ALERT_COOLDOWN
) -> DataFrame:
    """Suppress alerts unless their window starts at least `cooldown` after the last notified one.

    Each message partition is one monitor, processed in offset order. Suppressed alerts do not
    extend the cooldown. `last_notified` holds each monitor's last notified alert before this batch.

    An alert is always suppressed unless its window is later than all previous ones. Only the
    remaining candidates, at most one per monitor and window, are folded in Python.
    """
    cooldown_micros = to_micros(cooldown)
    if cooldown_micros <= 0:
        raise ValueError(f"pause must be positive, not {cooldown}")

    def update_last_notified(state: State, start: int, offset: int) -> State:
        return (
            (start, offset)
            if state[0] is None or start >= state[0] + cooldown_micros
            else state
        )

    monitor_keys = ["msg_partition"]
    order_by = ["_is_new", "msg_offset"]
    with_state = _union_with_state(last_notified.select(alerts.columns), alerts)
    with_start = with_state.withColumn("_start", F.unix_micros("window_start"))
    previous_max = EarlierMax(F.col("_start"))
    with_previous_max = materialize(
        add_group_measures(with_start, monitor_keys, order_by, _latest=previous_max)
    )
    may_notify = F.coalesce(F.col("_start") > F.col("_latest"), F.lit(True))
    fold = Fold(
        ["_start", "msg_offset"],
        ["_notified_start", "_notified_offset"],
        update_last_notified,
    )
    folded = materialize(
        fold_groups(with_previous_max.filter(may_notify), monitor_keys, order_by, fold)
    )

    all_alerts = folded.unionByName(
        with_previous_max.filter(~may_notify), allowMissingColumns=True
    )
    forward_filled = add_group_measures(
        all_alerts, monitor_keys, order_by, _before=Previous(F.col("_notified_offset"))
    )
    last_offset = F.coalesce("_notified_offset", "_before")
    decisions = forward_filled.filter("_is_new").withColumn(
        "notified_offset", last_offset
    )
    notified = (F.col("notified_offset") == F.col("msg_offset")).alias("notified")
    return decisions.select(*alerts.columns, notified, "notified_offset")


def _union_with_state(state_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union new rows with rows representing prior state, distinguished by `_is_new`."""
    return new_rows.withColumn("_is_new", F.lit(True)).unionByName(
        state_rows.withColumn("_is_new", F.lit(False))
    )
