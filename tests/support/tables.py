"""Helpers for inspecting a stored table as an external reader would."""

from pathlib import Path

from pyspark.sql import DataFrame

from pitwall.sources.tables import BUCKET, Table
from tests.support.comparison import assert_same_rows


def read_as_plain_parquet(table: Table) -> DataFrame:
    """Read the table as plain Parquet and assert that it matches `Table.read()`."""
    df = table.spark.read.parquet(str(table.location)).drop(BUCKET)
    assert_same_rows(df, table.read())
    return df


def data_files(table: Table) -> set[Path]:
    return set(Path(str(table.location)).glob(f"{BUCKET}=*/*.parquet"))
