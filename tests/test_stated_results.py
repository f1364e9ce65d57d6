"""Compare each query that has reference SQL against it on realistic, edge-case and empty datasets."""

from functools import partial

import pytest

from lotbook.concurrency import run_concurrently
from lotbook.queries.index import QUERIES
from lotbook.queries.sql import load_sql_statements
from tests.compare import assert_same_rows, run_duckdb

SQL_STATEMENTS = load_sql_statements()

# These queries return the names of the landing files they just wrote. The reference SQL covers their other columns.
BATCH_STATEMENT_BY_QUERY = {
    "ingest_daily_prices": "daily_batch",
    "ingest_requested_prices": "requested_batch",
}
QUERIES_WITH_REFERENCE_SQL = [
    name
    for name in QUERIES
    if BATCH_STATEMENT_BY_QUERY.get(name, name) in SQL_STATEMENTS
]


@pytest.fixture(scope="module", params=QUERIES_WITH_REFERENCE_SQL)
def results(request, spark, data_dirs):
    """Return the query name and its results by dataset. Runs are concurrent because they spend most time waiting."""

    def run_query(data_dir):
        return QUERIES[request.param](spark, data_dir).toArrow()

    arrow_tables = run_concurrently(
        spark, *(partial(run_query, data_dir) for data_dir in data_dirs.values())
    )
    return request.param, dict(zip(data_dirs, arrow_tables))


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_query_matches_reference_sql(results, data_dirs, tables):
    name, actual = results[0], results[1][tables]
    expected = run_duckdb(
        SQL_STATEMENTS[BATCH_STATEMENT_BY_QUERY.get(name, name)], data_dirs[tables]
    )
    if name in BATCH_STATEMENT_BY_QUERY:
        assert all(
            file.endswith(".snappy.parquet")
            for file in actual["metafile_name"].to_pylist()
        )
        actual = actual.drop_columns("metafile_name")
    assert_same_rows(actual, expected)
    assert len(actual) or tables == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, data_dirs, name):
    expected_row_count = 1 if name == "approx_active_counts" else 0
    assert len(QUERIES[name](spark, data_dirs["empty"]).collect()) == expected_row_count
