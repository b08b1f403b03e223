"""Test sketches and sampling against exact results computed in DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from paysieve.operators.ledger import build_current_ledger
from paysieve.operators.membership import IdFilter
from paysieve.operators.reports import stratified_sample
from paysieve.plans import estimates
from paysieve.plans.common_sql import ARCHIVE, ARRIVED_AT, ENGLISH, LEDGER
from paysieve.plans.ledger import review_sample
from paysieve.sources.dataset import Dataset
from tests.support import collect_dicts, query_duckdb, get_file_mtimes, collect_tuples


def is_quantile(
    value: float, sorted_values: list[float], quantile: float, tolerance: float
) -> bool:
    """Return whether `value` occurs in `sorted_values` within the rank tolerance of `quantile`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    max_error = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - max_error <= target_rank <= max_rank + max_error
    )


def test_approx_distinct_customers_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""
        WITH visits AS (
            SELECT source_entity AS bank, event_time::DATE AS day, customer FROM {ARCHIVE}
            WHERE bank IS NOT NULL AND day IS NOT NULL AND customer IS NOT NULL)
        SELECT bank, day, count(*), count(DISTINCT customer),
               (SELECT count(DISTINCT customer) FROM visits w
                WHERE w.bank = v.bank AND w.day BETWEEN v.day - 6 AND v.day)
        FROM visits v GROUP BY bank, day"""
    estimated = collect_tuples(estimates.approx_active_customers(spark, data_dir))
    errors = []
    for actual, expected in zip(
        estimated, collect_tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        errors += [
            (abs(estimate - exact), exact)
            for estimate, exact in zip(actual[3:], expected[3:])
        ]
    assert errors and all(error <= max(1, 0.05 * exact) for error, exact in errors)


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = """
        SELECT transaction_type, count(*), count(*) FILTER (amount > 10000),
               list(amount ORDER BY amount)
        FROM txn_archive WHERE isfinite(amount) GROUP BY ALL"""
    estimated = collect_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    for actual, expected in zip(
        estimated, collect_tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert list(actual[3:]) == sorted(actual[3:])
        for value, quantile in zip(actual[3:], (0.5, 0.9, 0.99, 0.999), strict=True):
            assert is_quantile(value, expected[3], quantile, tolerance=0.0005)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT source_entity, day, count(*), count(*) FILTER (delay > 10),
               count(*) FILTER (delay < 0), list(delay ORDER BY delay)
        FROM (SELECT source_entity, {ARRIVED_AT}::DATE AS day,
                     (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM {ARCHIVE})
        WHERE delay IS NOT NULL GROUP BY ALL"""
    estimated = collect_tuples(estimates.approx_arrival_delays(spark, data_dir))
    for actual, expected in zip(
        estimated, collect_tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert actual[:5] == expected[:5]
        for value, quantile in zip(actual[5:], (0.5, 0.99), strict=True):
            assert is_quantile(value, expected[5], quantile, tolerance=0.002)


def test_heavy_hitters_are_found_with_counts_within_tolerance(spark, data_dir):
    exact_sql = "SELECT customer, count(*) FROM txn_archive WHERE customer IS NOT NULL GROUP BY ALL"
    exact_counts = dict(collect_tuples(query_duckdb(data_dir, exact_sql)))
    total = sum(exact_counts.values())
    heavy_hitters = collect_tuples(estimates.approx_heavy_customers(spark, data_dir))
    assert {row[0] for row in heavy_hitters} >= {
        c for c, count in exact_counts.items() if count >= 0.005 * total
    }
    for customer, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact_counts[customer] >= 0.004 * total
        assert abs(estimate - exact_counts[customer]) <= 0.001 * total


def test_known_ids_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_sql = f"""
        SELECT id, count(*), EXISTS (FROM ledger_opening o WHERE o.id = m.id)
        FROM {ENGLISH} m WHERE id IS NOT NULL GROUP BY id"""
    estimated = collect_tuples(estimates.approx_known_ids(spark, data_dir))
    confusion_matrix = Counter()
    for actual, expected in zip(
        estimated, collect_tuples(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert actual[:2] == expected[:2]
        confusion_matrix[expected[2], actual[2]] += 1
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_saved_id_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    num_ids = 100_000
    IdFilter.of(spark.range(num_ids).select(F.col("id").cast("string"))).save(
        f"{tmp_path}/filter"
    )
    assert sum(file.stat().st_size for file in get_file_mtimes(tmp_path)) < 3 * num_ids


def test_sample_is_uniform_within_each_stratum(spark, data_dir):
    exact_sql = f"""
        SELECT seq, event_time::DATE AS day, status, count(*) OVER stratum,
               row_number() OVER (stratum ORDER BY seq)
        FROM {LEDGER} WINDOW stratum AS (PARTITION BY day, status)"""
    ledger = {
        seq: tuple(rest)
        for seq, *rest in collect_tuples(query_duckdb(data_dir, exact_sql))
    }
    sample = collect_dicts(review_sample(spark, data_dir))

    sample_counts, relative_ranks = Counter(), []
    for row in sorted(sample, key=lambda row: row["seq"]):
        day, status, size, rank = ledger[row["seq"]]
        sample_counts[day, status] += 1
        assert (row["event_date"], row["status"], row["stratum_rows"]) == (
            day,
            status,
            size,
        )
        assert (row["draw"], row["weight"]) == (
            sample_counts[day, status],
            size / min(size, 20),
        )
        relative_ranks.append((rank - 0.5) / size)
    assert sample_counts == {
        (day, status): min(size, 20) for day, status, size, _ in ledger.values()
    }
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    ledger_df = build_current_ledger(Dataset(awkward_dir).archive.read(spark))
    sample = collect_tuples(stratified_sample(ledger_df), "seq")
    assert collect_tuples(stratified_sample(ledger_df.repartition(7)), "seq") == sample
    assert collect_tuples(stratified_sample(ledger_df, seed=1), "seq") != sample
