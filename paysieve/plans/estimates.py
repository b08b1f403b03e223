"""Approximate aggregations and ML model outputs, tested on error bounds and holdout accuracy."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.jobs.fraud_training import build_labelled_ledger, train_and_evaluate
from paysieve.models.anomalies import score_windows
from paysieve.models.forecast import forecast_hourly_volume
from paysieve.models.scorecard import Scorecard
from paysieve.models.segments import segment_customers
from paysieve.operators import sketches
from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.membership import IdFilter
from paysieve.operators.messages import decode
from paysieve.operators.screening import screen
from paysieve.operators.windows import compute_window_statistics
from paysieve.records import ENGLISH
from paysieve.sources.dataset import Dataset
from paysieve.sources.scratch import materialize, scratch_folder
from paysieve.sources.tables import AppendTable, Delivery
from paysieve.streaming.group import QueryGroup
from paysieve.streaming.running import HeavyHitterTracker
from paysieve.streaming.scoring import FraudScorer

HELD_OUT_FROM = datetime(2024, 3, 11, tzinfo=timezone.utc)
FIRST_TRAINING_DAY = date(2024, 3, 1)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(data_dir).archive.read(spark)


def _load_labelled_ledger(
    spark: SparkSession, data_dir: str, held_out_from: datetime
) -> DataFrame:
    verdicts = Dataset(data_dir).verdicts.read(spark)
    return build_labelled_ledger(
        _read_archive(spark, data_dir), verdicts, held_out_from
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct customers per bank from stored daily sketches."""
    table = AppendTable(
        scratch_folder(spark, "sketches"), sketches.CUSTOMER_SKETCH_SCHEMA
    )
    daily_sketches = sketches.build_daily_customer_sketches(
        screen(_read_archive(spark, data_dir))
    )
    table.append(daily_sketches, Delivery("history"))
    return sketches.estimate_active_customers(table.read(spark))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper amount quantiles per transaction type to help tune the limit."""
    return sketches.estimate_amount_quantiles(_read_archive(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays per bank and day to detect slow gateways and clock skew."""
    return sketches.estimate_arrival_delays(screen(_read_archive(spark, data_dir)))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 0.5% of the stream using a fixed-size heavy-hitter summary."""
    scratch_dir = scratch_folder(spark, "heavy-customers")
    tracker = HeavyHitterTracker(f"{scratch_dir}/summary")
    with QueryGroup(spark, f"{scratch_dir}/checkpoint") as group:
        tracker.start(group, Dataset(data_dir).archive.stream(spark))
    return tracker.read(spark)


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming ids against a stored probabilistic filter of ledger ids (two bytes per id)."""
    dataset = Dataset(data_dir)
    filter_path = f"{scratch_folder(spark, 'known-ids')}/filter"
    IdFilter.of(dataset.opening_ledger.read(spark)).save(filter_path)
    incoming = decode(
        dataset.transactions(ENGLISH).read(spark), ENGLISH.transaction.only("id")
    )
    id_counts = (
        incoming.dropna(subset=["id"]).groupBy("id").agg(F.count("*").alias("messages"))
    )
    return IdFilter.load(spark, filter_path).probe(id_counts)


def fraud_model_scores(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and evaluate a fraud model on a time-based split, then score the ledger."""
    labelled = materialize(_load_labelled_ledger(spark, data_dir, held_out_from))
    model = train_and_evaluate(labelled, scratch_folder(spark, "fraud-model"))
    return model.score(labelled).select("seq", "id", "label", "split", "score")


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a fraud model, then score every transaction in a streaming query."""
    scratch_dir = scratch_folder(spark, "fraud-scoring")
    scorer = FraudScorer(f"{scratch_dir}/scores", model=f"{scratch_dir}/model")
    train_df = _load_labelled_ledger(spark, data_dir, held_out_from).filter(
        F.col("split") == "train"
    )
    Scorecard.train(train_df).save(spark, scorer.model)
    with QueryGroup(spark, f"{scratch_dir}/checkpoint") as group:
        scorer.start(group, screen(Dataset(data_dir).archive.stream(spark)))
    return scorer.table.read(spark)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments as a basis for per-segment limits."""
    return segment_customers(build_current_ledger(_read_archive(spark, data_dir)))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FIRST_TRAINING_DAY
) -> DataFrame:
    """Forecast two days of hourly volume per bank from the prior twelve and compare to actuals."""
    screened = screen(_read_archive(spark, data_dir))
    return forecast_hourly_volume(
        screened, start_date, training_days=12, forecast_days=2
    )


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each one-minute window for anomalies that the rejection count alone would miss."""
    return score_windows(
        compute_window_statistics(screen(_read_archive(spark, data_dir)))
    )
