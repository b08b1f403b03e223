"""Compare each deterministic query with its DuckDB reference SQL, row by row."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from paysieve.operators.ordered import MIN_SLICE_ROWS_SETTING
from paysieve.plans import estimates, services_sql, streams_sql
from paysieve.plans.catalog import QUERIES
from tests.support import assert_rows_equal, query_duckdb, collect_tuples

# Queries with one column SQL cannot reproduce: wall-clock time, stored row count or raw payload.
PARTIAL_SQL_REFERENCES = {
    "monitor_job_en": (services_sql.CLOSED_ENGLISH_ALERTS, "detected_at"),
    "alert_service_job": (services_sql.ALERTING_MESSAGES, "detected_at"),
    "publish_transactions_job": (services_sql.PUBLISHED_FIELDS, "payload"),
    "rejection_counts": (streams_sql.CLOSED_REJECTION_COUNTS, "logged_at"),
    "ledger_upkeep_job": (services_sql.DAILY_LEDGER_COUNTS, "stored_rows"),
}
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ != estimates.__name__ and name != "review_sample"
]
CASES = [
    *(
        (name, tables)
        for tables in ("awkward_dir", "history_dir")
        for name in EXACT_QUERIES
    ),
    *((name, "empty_dir") for name in QUERIES),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases four at a time, since a single query leaves most cores idle."""

    def submit_query(name: str, tables: str):
        session = spark.newSession()
        data_dir = request.getfixturevalue(tables)
        if tables == "awkward_dir":
            session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
        return pool.submit(lambda: QUERIES[name](session, data_dir).toArrow())

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {item: submit_query(**item.callspec.params) for item in selected_items}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference(request, results, name, tables):
    actual = results[request.node].result()
    if name in EXACT_QUERIES:
        assert_matches_sql(name, actual, request.getfixturevalue(tables))
        assert actual.num_rows > 0 or tables == "empty_dir"
    else:
        assert actual.num_rows == 0


def assert_matches_sql(name: str, actual: pa.Table, data_dir: str) -> None:
    if name in PARTIAL_SQL_REFERENCES:
        reference_sql, excluded_column = PARTIAL_SQL_REFERENCES[name]
        assert actual[excluded_column].null_count == 0
        if excluded_column == "stored_rows":
            assert_ledger_storage_bounded(actual.sort_by("arrival_date").to_pylist())
        actual = actual.drop_columns(excluded_column)
    else:
        reference_sql = getattr(
            import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
        )
    expected = query_duckdb(data_dir, reference_sql)
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))


def assert_ledger_storage_bounded(daily_counts: list[dict]) -> None:
    """Assert the ledger stores its current rows plus at most those replaced in the last three batches."""
    for end, day in enumerate(daily_counts, 1):
        recently_replaced = sum(row["rows_replaced"] for row in daily_counts[:end][-3:])
        assert 0 <= day["stored_rows"] - day["ledger_rows"] <= recently_replaced
