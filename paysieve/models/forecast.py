"""Hourly transaction volume forecasts per bank."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero
from paysieve.functions.times import EPOCH, HOUR, to_micros, period_number
from paysieve.sources.scratch import materialize

_HOURS_PER_DAY = 24
_SATURDAY = 5
# Smoothing strength: a bank's share of an hour of the day gets the same weight as its overall
# share once its expected transaction count for that hour reaches this value.
_PRIOR_ROWS = 80
# An hour is a spike if it exceeds this multiple of its median volume plus a margin for noise.
_SPIKE_FACTOR = 3


def forecast_hourly_volume(
    screened: DataFrame, start_date: date, training_days: int, forecast_days: int
) -> DataFrame:
    """Train on `training_days` UTC days and forecast each hour of the next `forecast_days`.

    A forecast is the product of the baseline volume of all banks for that hour, a day-of-week
    factor and the bank's share of that hour. Spikes, such as a gateway resending its backlog, are
    treated as outliers. `actual` is included for comparison only and never affects the forecast.
    """
    start_hour = (start_date - EPOCH.date()).days * _HOURS_PER_DAY
    split = training_days * _HOURS_PER_DAY
    end = (training_days + forecast_days) * _HOURS_PER_DAY
    hour = F.col("hour")
    counts = materialize(
        screened.withColumn("hour", period_number("event_time", HOUR) - start_hour)
        .filter(F.col("source_entity").isNotNull() & hour.between(0, end - 1))
        .groupBy("source_entity", hour.cast("int").alias("hour"))
        .count()
    )
    training = counts.filter(hour < split)

    totals = _compute_hourly_totals(training, training_days)
    medians = np.median(totals, axis=0)
    spike_mask = totals > _SPIKE_FACTOR * (medians + np.sqrt(medians + 1))
    cleaned = np.where(spike_mask, medians, totals)
    expected = np.outer(
        _compute_day_of_week_factors(cleaned.sum(axis=1), start_date, forecast_days),
        cleaned.mean(axis=0),
    )

    expected_total = F.get(F.lit(expected.ravel().tolist()), hour - split)
    forecast = (expected_total * F.get("parts", hour % _HOURS_PER_DAY)).alias(
        "forecast"
    )
    return (
        _compute_bank_shares(training, totals, spike_mask)
        .withColumn("hour", F.explode(F.sequence(F.lit(split), F.lit(end - 1))))
        .select("source_entity", "hour", forecast)
        .join(counts.filter(hour >= split), ["source_entity", "hour"], "left")
        .select(
            "source_entity",
            F.timestamp_micros((hour + start_hour) * to_micros(HOUR)).alias(
                "hour_start"
            ),
            F.coalesce("count", F.lit(0)).alias("actual"),
            "forecast",
        )
    )


def _compute_hourly_totals(training: DataFrame, num_days: int) -> np.ndarray:
    """Collect totals into a day-by-hour array whose size is independent of the data volume."""
    totals = np.zeros((num_days, _HOURS_PER_DAY))
    for hour_index, count in training.groupBy("hour").agg(F.sum("count")).collect():
        totals[divmod(hour_index, _HOURS_PER_DAY)] = count
    return totals


def _compute_bank_shares(
    training: DataFrame, totals: np.ndarray, spike_mask: np.ndarray
) -> DataFrame:
    """Compute `parts`, each bank's smoothed share of each hour of the day, excluding spikes."""
    hourly_volume = np.where(spike_mask, 0, totals).sum(axis=0).tolist()
    is_normal = ~F.col("hour").isin(np.flatnonzero(spike_mask).tolist())
    overall_share = sum_or_zero(F.when(is_normal, F.col("count"))) / max(
        sum(hourly_volume), 1
    )

    def smoothed_share(hour: int) -> Column:
        observed = sum_or_zero(
            F.when(is_normal & (F.col("hour") % _HOURS_PER_DAY == hour), F.col("count"))
        )
        return (
            overall_share
            * (observed + _PRIOR_ROWS)
            / (overall_share * hourly_volume[hour] + _PRIOR_ROWS)
        )

    return training.groupBy("source_entity").agg(
        F.array(*map(smoothed_share, range(_HOURS_PER_DAY))).alias("parts")
    )


def _compute_day_of_week_factors(
    daily_totals: np.ndarray, start_date: date, forecast_days: int
) -> list[float]:
    """Estimate each forecast day's volume relative to the daily mean.

    A few weeks give few samples per weekday, so each is averaged with the workday or weekend mean.
    """
    days = range(len(daily_totals) + forecast_days)
    weekdays = np.array([(start_date + timedelta(days=day)).weekday() for day in days])
    training_weekdays, forecast_weekdays = np.split(weekdays, [len(daily_totals)])
    factors = []
    for weekday in forecast_weekdays:
        masks = [
            training_weekdays == weekday,
            (training_weekdays >= _SATURDAY) == (weekday >= _SATURDAY),
        ]
        means = [daily_totals[mask].mean() for mask in masks if mask.any()]
        has_history = means and daily_totals.any()
        factors.append(
            float(np.mean(means) / daily_totals.mean()) if has_history else 1.0
        )
    return factors
