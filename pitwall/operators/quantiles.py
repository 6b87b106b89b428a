"""Exact quantiles for groups of any size.

Spark's `percentile` holds a group's distinct values in one task's memory. This module builds a
cumulative histogram from map-side counts and a sliced window, so no task holds more than one slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.sliced_window import group_sum, running_sum, sliced_window
from pitwall.scratch import stage


def cumulative_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct non-null `value`, with `frequency`, `at_or_below` and `total`.

    Group the result by `keys` and aggregate it with the functions below.
    """
    frequencies = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    return sliced_window(
        stage(frequencies),
        keys,
        ["value"],
        at_or_below=running_sum("frequency"),
        total=group_sum("frequency"),
    )


def histogram_percentile(percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of the group at or below it."""
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col("value"))
    )


def histogram_median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("total"), F.col("value"))
    )
    return (histogram_percentile(50).cast("double") + upper_median) / 2


def histogram_mean() -> Column:
    """Return the frequency-weighted mean of the values."""
    return F.sum(F.col("value").cast("double") * F.col("frequency")) / F.sum(
        "frequency"
    )
