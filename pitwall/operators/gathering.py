"""Skew-aware repartitioning that lets a chain of transformations share a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sizing import min_slice_rows

# A key is considered skewed if its rows would fill at least this many slices.
_SKEW_THRESHOLD_SLICES = 8


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition `df` by `keys` unless sampling detects a skewed key.

    Downstream windows and aggregations on these keys, or a superset, then need no further shuffle.
    Skewed data is returned unchanged so that each step can reduce it before shuffling. Sampling
    reads the key columns an extra time, so `df` should be little more than a scan.
    """
    return df if _has_skewed_key(df, keys) else df.repartition(*keys)


def _has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has too many rows for a single task."""
    sample_counts = (
        df.select(*keys)
        .sample(1 / min_slice_rows(df.sparkSession), seed=0)
        .groupBy(*keys)
        .count()
    )
    return not sample_counts.filter(F.col("count") >= _SKEW_THRESHOLD_SLICES).isEmpty()
