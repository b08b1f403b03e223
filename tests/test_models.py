"""Test models for held-out accuracy, reproducibility and data leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.functions.times import instant
from paysieve.jobs.fraud_training import build_labelled_ledger, train_and_evaluate
from paysieve.models.anomalies import score_windows
from paysieve.models.forecast import forecast_hourly_volume
from paysieve.models.scorecard import Scorecard
from paysieve.models.segments import segment_customers
from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.screening import screen
from paysieve.plans import estimates
from paysieve.plans.common_sql import ARCHIVE, LEDGER
from paysieve.records import STATISTICS_SCHEMA
from paysieve.rules import REJECTED
from paysieve.sources.dataset import Dataset
from paysieve.sources.scratch import materialize
from tests.support import (
    archive,
    assert_rows_equal,
    at,
    query_duckdb,
    create_df,
    make_payment,
    collect_tuples,
    values,
)

HOURS = [at("00:00") + timedelta(hours=offset) for offset in range(14 * 24)]
TRAINING_HOURS = 12 * 24
LABELS_SQL = f"""
    SELECT seq, id, fraud, CASE WHEN fraud IS NULL THEN 'unlabelled'
        WHEN reviewed_at < TIMESTAMPTZ '2024-03-11 00:00:00+00' THEN 'train' ELSE 'test' END
    FROM {LEDGER} LEFT JOIN (
        SELECT * FROM fraud_reviews WHERE fraud IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
    ) USING (id)"""


def compute_auc(labelled_scores: list[tuple[int, float]]) -> float:
    """Compute ROC AUC: the fraction of fraud/non-fraud pairs ranked correctly (ties count half)."""
    negative_scores, positive_scores = (
        np.array(
            [score for label, score in labelled_scores if label == target_label],
            dtype=float,
        )
        for target_label in (0, 1)
    )
    return (
        float(np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1)
        / 2
    )


@pytest.fixture(scope="module")
def labelled(spark, history_dir):
    dataset = Dataset(history_dir)
    tables = dataset.archive.read(spark), dataset.verdicts.read(spark)
    return materialize(build_labelled_ledger(*tables, estimates.HELD_OUT_FROM))


def test_fraud_model_outperforms_amount_limit_on_held_out_data(
    spark, labelled, tmp_path
):
    model = train_and_evaluate(labelled, str(tmp_path))
    assert Scorecard.load(spark, str(tmp_path)) == model

    held_out = collect_tuples(
        model.score(labelled.filter("split = 'test'")), "label", "score", "status"
    )
    model_auc = compute_auc([(label, score) for label, score, _ in held_out])
    baseline_auc = compute_auc(
        [(label, status == REJECTED) for label, _, status in held_out]
    )
    assert model_auc >= 0.8 > baseline_auc
    metrics = collect_tuples(spark.read.parquet(f"{tmp_path}/quality"), "method", "auc")
    assert_rows_equal(metrics, [("amount_limit", baseline_auc), ("model", model_auc)])


def test_model_is_independent_of_held_out_labels_and_partitioning(labelled, tmp_path):
    flipped_label = F.when(F.col("split") == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    modified_df = labelled.withColumn("label", flipped_label).repartition(5)
    original_model = train_and_evaluate(labelled, f"{tmp_path}/first")
    assert train_and_evaluate(modified_df, f"{tmp_path}/second") == original_model


def test_edge_case_rows_have_correct_labels_and_equal_batch_and_stream_scores(
    spark, awkward_dir
):
    batch_rows = collect_tuples(estimates.fraud_model_scores(spark, awkward_dir))
    assert [row[:4] for row in batch_rows] == collect_tuples(
        query_duckdb(awkward_dir, LABELS_SQL)
    )

    stream_rows = collect_tuples(estimates.stream_fraud_scoring(spark, awkward_dir))
    decisions = collect_tuples(
        query_duckdb(awkward_dir, f"SELECT seq, id, status FROM {ARCHIVE}")
    )
    assert [row[:3] for row in stream_rows] == decisions
    stream_scores = {seq: score for seq, *_, score in stream_rows}
    assert all(0 <= score <= 1 for score in stream_scores.values())
    assert all(stream_scores[seq] == score for seq, *_, score in batch_rows)


def test_model_trained_without_positive_labels_returns_scores(spark):
    screened_df = screen(archive(spark, [make_payment("a", "09:00"), {}]))
    model = Scorecard.train(screened_df.withColumn("label", F.lit(0)))
    assert values(model.score(screened_df), "score") == pytest.approx([0.25, 0.25])


def test_segments_are_compact_and_reproducible(spark, data_dir):
    features_sql = f"""
        SELECT customer, ln(1 + count(*)), ln(1 + avg(amount)), avg(rejected::INT)
        FROM {LEDGER} WHERE customer IS NOT NULL AND amount > 0 AND isfinite(amount) GROUP BY ALL"""
    customers = collect_tuples(estimates.customer_segments(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in customers],
        collect_tuples(query_duckdb(data_dir, features_sql)),
    )

    features = np.array([row[1:4] for row in customers])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in customers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()

    repartitioned_df = build_current_ledger(
        Dataset(data_dir).archive.read(spark)
    ).repartition(7)
    assert [
        row[4] for row in collect_tuples(segment_customers(repartitioned_df))
    ] == list(segments)


def test_identical_customers_share_one_segment(spark):
    rows = [
        make_payment(name, None, 0.1, customer=name) for name in ("a", "b", "", None)
    ]
    rows.append(make_payment("never paid", None, math.nan, customer="c"))
    segments_df = segment_customers(build_current_ledger(archive(spark, rows)))
    assert collect_tuples(segments_df, "customer", "segment") == [
        ("", 0),
        ("a", 0),
        ("b", 0),
    ]


def get_hourly_counts(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the banks seen in training and their transaction counts for each hour in `HOURS`."""
    counts_sql = f"""
        SELECT source_entity, date_trunc('hour', event_time), count(*) FROM {ARCHIVE}
        WHERE source_entity IS NOT NULL AND event_time >= '2024-03-01' GROUP BY ALL"""
    counts = {
        (bank, hour): count
        for bank, hour, count in collect_tuples(query_duckdb(data_dir, counts_sql))
    }
    banks = sorted({bank for bank, hour in counts if hour < HOURS[TRAINING_HOURS]})
    return banks, np.array(
        [[counts.get((bank, hour), 0) for hour in HOURS] for bank in banks]
    )


def test_forecast_includes_actual_count_for_every_bank_and_hour(spark, data_dir):
    expected = [
        (bank, hour, count)
        for bank, counts in zip(*get_hourly_counts(data_dir))
        for hour, count in list(zip(HOURS, counts))[TRAINING_HOURS:]
    ]
    assert (
        collect_tuples(
            estimates.hourly_volume_forecast(spark, data_dir).drop("forecast")
        )
        == expected
    )


def test_forecast_outperforms_per_bank_mean_baseline(spark, long_history_dir):
    training, actual = np.hsplit(
        get_hourly_counts(long_history_dir)[1], [TRAINING_HOURS]
    )
    rows = collect_tuples(estimates.hourly_volume_forecast(spark, long_history_dir))
    forecast_error = np.array([row[3] for row in rows]).reshape(actual.shape) - actual
    baseline_error = training.mean(axis=1, keepdims=True) - actual
    assert (
        np.abs(forecast_error.sum(axis=0)).sum()
        <= 0.7 * np.abs(baseline_error.sum(axis=0)).sum()
    )
    assert np.abs(forecast_error).sum() <= 0.9 * np.abs(baseline_error).sum()


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    screened_df = screen(Dataset(awkward_dir).archive.read(spark))
    training_df = screened_df.filter(F.col("event_time") < instant(at("00:00", day=13)))
    full_data_forecast, training_only_forecast = (
        collect_tuples(
            forecast_hourly_volume(df, date(2024, 3, 1), 12, 2).drop("actual")
        )
        for df in (screened_df, training_df)
    )
    assert full_data_forecast == training_only_forecast
    assert full_data_forecast and all(
        0 <= forecast < math.inf for *_, forecast in full_data_forecast
    )


def test_resend_spike_is_not_learned_as_seasonality(spark, history_dir):
    screened_df = screen(Dataset(history_dir).archive.read(spark))
    baseline_df = screened_df.select("source_entity", "event_time")
    spike_df = spark.range(5_000).select(F.lit("Flooding"), instant(at("10:15", day=6)))
    totals = [
        sum(values(forecast_hourly_volume(df, date(2024, 3, 1), 12, 2), "forecast"))
        for df in (baseline_df, baseline_df.union(spike_df))
    ]
    assert totals[1] == pytest.approx(totals[0], rel=0.02)


def make_baseline_windows() -> list[dict]:
    rng = random.Random(8)

    def make_window(minute: int) -> dict:
        base_amounts = {"avg_amount": 500, "min_amount": 10, "max_amount": 9_000}
        return {
            "window_start": at("00:00") + timedelta(minutes=minute),
            "total_transactions": round(
                rng.gauss(1, 0.1) * (100 if minute < 360 else 1_000)
            ),
            "rejected_count": rng.randrange(3),
            **{
                name: amount * rng.gauss(1, 0.1)
                for name, amount in base_amounts.items()
            },
        }

    return [make_window(minute) for minute in range(720)]


def test_injected_anomalies_get_highest_scores(spark):
    windows = make_baseline_windows()
    windows[100]["total_transactions"] = 1_000
    windows[500]["avg_amount"] = 20.0
    windows[600] |= {"avg_amount": math.nan, "min_amount": None, "max_amount": math.inf}
    scored_df = score_windows(create_df(spark, windows, STATISTICS_SCHEMA))
    *others, second_highest, highest = collect_tuples(
        scored_df, "score", "window_start", "oddest_measure", "anomalous"
    )
    assert {second_highest[1:], highest[1:]} == {
        (at("01:40"), "total_transactions", True),
        (at("08:20"), "avg_amount", True),
    }
    assert sum(row[3] for row in others) <= 0.02 * len(windows)


def test_all_windows_of_long_incident_are_flagged_and_ranked_first(spark):
    windows = make_baseline_windows()
    incident_windows = windows[485:521]
    for window in incident_windows:
        window["avg_amount"] *= 8
    flagged_df = score_windows(create_df(spark, windows, STATISTICS_SCHEMA)).filter(
        "anomalous"
    )
    top_window_starts = values(
        flagged_df.filter(F.col("rank") <= len(incident_windows)), "window_start"
    )
    assert top_window_starts == [window["window_start"] for window in incident_windows]


def test_reported_attacks_are_flagged_with_low_false_positive_rate(
    spark, long_history_dir
):
    attacks_sql = """
        SELECT DISTINCT unnest(range(
            date_trunc('minute', make_timestamp(epoch_us(started_at))),
            make_timestamp(epoch_us(ended_at)), INTERVAL 1 MINUTE))
        FROM read_parquet('{}/incident_reports.parquet') WHERE kind IN ('attack', 'card_testing')"""
    attack_minutes = {
        row[0]
        for row in collect_tuples(
            query_duckdb(long_history_dir, attacks_sql.format(long_history_dir))
        )
    }
    scored_df = estimates.window_anomaly_scores(spark, long_history_dir)
    flags = collect_tuples(scored_df, "window_start", "anomalous")
    assert np.mean([flag for start, flag in flags if start in attack_minutes]) >= 0.5
    assert (
        np.mean([flag for start, flag in flags if start not in attack_minutes]) <= 0.05
    )


def test_every_edge_case_window_gets_finite_score(spark, awkward_dir):
    scored_rows = collect_tuples(
        estimates.window_anomaly_scores(spark, awkward_dir), "window_start", "score"
    )
    windows_sql = (
        f"SELECT DISTINCT window_start FROM {ARCHIVE} WHERE event_time IS NOT NULL"
    )
    assert [row[:1] for row in scored_rows] == collect_tuples(
        query_duckdb(awkward_dir, windows_sql)
    )
    assert all(0 <= score < math.inf for _, score in scored_rows)
