"""Projections of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Spark pushes a filter below a plain projection by inlining the projected expression, which
    would parse the same text once per condition. It does not push filters through a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
