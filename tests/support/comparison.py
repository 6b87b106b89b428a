"""Helpers for comparing query results with each other and with their SQL definitions."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.sql_definitions import render_definition
from tests.support.rows import make_dataframe


def run_sql(statement: str, data_dir: object) -> pa.Table:
    """Run a SQL statement in an in-memory DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(str(data_dir)).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: object) -> pa.Table:
    return run_sql(render_definition(name), data_dir)


def _sort_key(row: Sequence) -> list:
    """Return a sort key with non-float values first, so rounding errors do not misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]]


def _to_sorted_tuples(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return sorted(
        zip(*(to_python_values(table[name]) for name in columns)), key=_sort_key
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    columns = expected.column_names
    assert (
        actual.column_names == columns
    ), f"columns {actual.column_names} instead of {columns}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual, columns), _to_sorted_tuples(expected, columns)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}:\n{actual_row}\ninstead of\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, nulls first, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    inputs: Iterable,
    data_type="string",
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    df = make_dataframe(
        spark,
        StructType.fromDDL(f"input {data_type}"),
        ({"input": value} for value in inputs),
    )
    return [row[0] for row in df.select(expression(F.col("input"))).collect()]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
