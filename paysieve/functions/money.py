"""Helpers for monetary amounts, which are doubles and may be null, NaN or infinite."""

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONEY_TYPE = "decimal(18,2)"


def exceeds(amount: Column, limit: float) -> Column:
    """Return whether the amount is above the limit or NaN, or null if the amount is null.

    Spark orders NaN above every number, but Parquet statistics exclude it. The explicit check
    prevents a pushed-down filter from skipping row groups whose only match is NaN.
    """
    return F.isnan(amount) | (amount > limit)


def is_finite(amount: Column) -> Column:
    return F.abs(amount) < math.inf


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite amounts with null."""
    return F.when(is_finite(amount), amount)


def is_payment(amount: Column) -> Column:
    """Return whether the amount is an actual payment, i.e. finite and positive."""
    return (amount > 0) & is_finite(amount)


def cents(amount: Column) -> Column:
    """Convert to integer cents via decimal, rounding half away from zero; null if not finite."""
    return (amount.try_cast(_MONEY_TYPE) * 100).cast("bigint")


def limit_in_cents(limit: float) -> int:
    return int((Decimal(str(limit)) * 100).to_integral_value(ROUND_HALF_UP))


def amount_text(amount: Column) -> Column:
    """Format the amount with two decimal places and no thousands separators.

    Returns null if the amount is not finite or its absolute value is at least 10^16.
    """
    return amount.try_cast(_MONEY_TYPE).cast("string")
