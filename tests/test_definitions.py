"""Tests that each query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitwall.registry import QUERIES
from pitwall.sql_definitions import has_definition
from tests.support.comparison import assert_same_rows, run_sql_definition
from tests.support.settings import LARGE_DATA_SETTINGS, settings

# Results must not depend on the session time zone, so read the edge-case tables with an unusual UTC offset.
_EDGE_CASE_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def runs(request, spark, data_root, odd_dir):
    """Yield the data directory and a future per selected query. Queries run concurrently, as each uses few cores."""
    is_edge_case = request.param == "odd"
    data_dir = odd_dir if is_edge_case else str(data_root / "sf0.01")
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(
        spark, _EDGE_CASE_SETTINGS if is_edge_case else {}
    ), ThreadPoolExecutor(5) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_sql_definition(runs, name):
    data_dir, futures = runs
    expected = run_sql_definition(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
