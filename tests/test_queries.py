"""Compare queries that have a SQL equivalent against DuckDB, and run every query on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterdeck.queries import all_queries, duckdb_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if duckdb_sql(query)]
QUERIES_REQUIRING_FARE_MODEL = [
    "model_coefficients",
    "quote_fare_ranges",
    "run_raw_to_reports_and_model",
    "score_fare_requests",
    "stream_fare_model_monitor",
    "stream_score_fare_requests",
    "train_fare_model",
    "train_model_on_chosen_columns",
    "tune_fare_model",
]
EMPTY_INPUT_RESULTS = {
    "approx_raw_quartiles": [(0, None)] * 12,
    "model_row_counts": [(0,)] * 4,
}


def run_checks_concurrently(request, check):
    """Run `check(name)` in parallel for the selected tests that use the calling fixture.

    A single query cannot saturate the available cores.
    """
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in sorted(names)}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def sql_checks(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return run_checks_concurrently(
        request, lambda name: assert_matches_sql(spark, QUERIES[name], data_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(sql_checks, name):
    sql_checks[name].result()


@pytest.fixture(scope="module")
def empty_input_checks(spark, empty_dir, request):
    def check(name):
        if name in QUERIES_REQUIRING_FARE_MODEL:
            with pytest.raises(ValueError, match="(no|too few) trips"):
                QUERIES[name](spark, empty_dir)
        elif name in QUERIES_WITH_SQL:
            assert_matches_sql(spark, QUERIES[name], empty_dir)
        else:
            rows = (
                QUERIES[name](spark, empty_dir)
                .drop("measure", "probability", "stage")
                .collect()
            )
            assert rows == EMPTY_INPUT_RESULTS.get(name, [])

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_or_raises_clear_error(empty_input_checks, name):
    empty_input_checks[name].result()
