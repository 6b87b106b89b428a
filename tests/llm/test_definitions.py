"""Check that each corpus query with a SQL definition returns the same rows as that definition."""

import pytest

from pitwall.llm import queries
from pitwall.sql_definitions import has_definition
from tests.support.comparison import assert_same_rows, run_sql_definition


@pytest.mark.parametrize("name", list(filter(has_definition, vars(queries))))
def test_query_matches_sql_definition(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_sql_definition(name, data_dir)
    )
