"""Test that each query with a SQL definition matches DuckDB's result for that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from support import assert_same_table, run_sql

from stakeline.cli import discover_queries
from stakeline.errors import MissingInputError
from stakeline.sql_definitions import build_sql_statement, list_sql_definitions

QUERIES = discover_queries()
QUERIES_REQUIRING_RATINGS = [
    "build_panel",
    "build_from_store",
    "build_quality_only_panel",
    "run_refresh",
]
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def folders(sample, messy, empty):
    return {"sample": sample, "messy": messy, "empty": empty}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield a future per selected case. Running small queries serially leaves most cores idle."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_sql_definitions()]
)
def test_query_matches_sql_definition(runs, folders, name, tables):
    assert_same_table(
        runs[name, tables].result(), run_sql(build_sql_statement(name), folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_RATINGS]
)
def test_query_handles_empty_input(runs, folders, name, tables):
    result = runs[name, tables].result()
    if name in list_sql_definitions():
        assert_same_table(result, run_sql(build_sql_statement(name), folders[tables]))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_REQUIRING_RATINGS)
def test_build_without_ratings_raises_missing_input_error(runs, name, tables):
    with pytest.raises(MissingInputError, match="no snapshot of hha_quality"):
        runs[name, tables].result()
