"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from paysieve.operators import frequent
from paysieve.operators.feed import get_latest_arrivals
from paysieve.plans.catalog import QUERIES
from paysieve.sources.dataset import Dataset
from paysieve.sources.tables import empty_dataframe


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def get_physical_plan(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("screen_transactions", 0),
        ("window_stats", 1),
        ("ledger_latest", 1),
        ("ledger_version_history", 1),
        ("interbank_net_flows", 2),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange\b", plan)) == shuffles
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_window_statistics_use_column_pruning_and_partial_aggregation(plan_of):
    pre_shuffle_plan = plan_of("window_stats").partition("Exchange")[2]
    assert "partial_count" in pre_shuffle_plan
    assert "ReadSchema: struct<ts_text:string,amount:double>" in pre_shuffle_plan


def test_ledger_partially_deduplicates_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of("ledger_latest").partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_backtest_pushes_down_lowest_threshold_filter(plan_of):
    scans = re.findall(r"FileScan .*", plan_of("threshold_backtest"))
    assert scans and all(re.search(r"DataFilters: .*> 1000\.0", scan) for scan in scans)


def test_global_summaries_preserve_scan_partitions_and_merge_by_bucket(
    spark, awkward_dir, capsys
):
    dataset = Dataset(awkward_dir)
    for summary_df in (
        get_latest_arrivals(dataset.decisions.read(spark), 100),
        frequent.update_summary(
            empty_dataframe(spark, frequent.SUMMARY_SCHEMA), dataset.archive.read(spark)
        ),
        QUERIES["approx_amount_quantiles"](spark, awkward_dir),
    ):
        summary_df.explain()
        plan = capsys.readouterr().out
        assert "Coalesce" not in plan
        assert re.search(r"Exchange hashpartitioning\(.*bucket", plan)


def test_empty_dataframe_is_optimized_out_of_joins_and_unions(
    spark, awkward_dir, capsys
):
    table = Dataset(awkward_dir).archive
    archive_df = table.read(spark)
    empty_df = empty_dataframe(spark, table.schema)
    assert empty_df.schema == archive_df.schema
    archive_df.unionByName(empty_df).join(empty_df, "id", "left_anti").explain()
    assert not re.search("Join|Union", capsys.readouterr().out)
