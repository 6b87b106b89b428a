"""Null-safe, as-of and stream-static joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sizing import can_broadcast

_LOOKUP_SALT_BUCKETS = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality, keeping the left side's join keys.

    Also used to join group aggregates back to their rows. A window would put the whole group in
    one task, whereas adaptive query execution (AQE) broadcasts the aggregates if they are small
    and otherwise splits skewed keys across tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table scan if it is small enough. Otherwise joins shuffle as usual."""
    return F.broadcast(df) if can_broadcast(df) else df


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, valid_from: str
) -> DataFrame:
    """Join each row to the `history` row for its `keys` with the latest `valid_from` on or before `at`.

    `history` has one row per key and `valid_from`; its other columns are added, or null if nothing
    matches. The distinct values of `at`, such as days, are merged into each key's timeline, which
    avoids fanning out a key's rows by its history. `df` is read twice.
    """
    attributes = [name for name in history.columns if name not in (*keys, valid_from)]
    changes = history.select(
        *keys, F.col(valid_from).alias(at), F.struct(*attributes).alias("_change")
    )
    lookup_points = df.select(*keys, at).filter(F.isnotnull(at)).distinct()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(at, F.col("_change").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_states = (
        changes.unionByName(lookup_points, allowMissingColumns=True)
        .withColumn("_state", F.last("_change", ignorenulls=True).over(running_window))
        .filter(F.col("_change").isNull())
        .select(*keys, at, "_state.*")
    )
    return null_safe_join(df, as_of_states, [*keys, at], "left")


def join_dimension(
    stream: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a static dimension to a stream.

    Stateful streams run without AQE, so the join strategy is chosen here: broadcast the dimension
    if it is known to be small, and otherwise salt the join to spread skewed keys across tasks.
    """
    if can_broadcast(dimension):
        return stream.join(F.broadcast(dimension), list(keys), "left")
    salted_dimension = dimension.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_SALT_BUCKETS - 1)))
    )
    salted_stream = stream.withColumn(
        "_copy", F.pmod(F.hash(*stream.columns), F.lit(_LOOKUP_SALT_BUCKETS))
    )
    return salted_stream.join(salted_dimension, [*keys, "_copy"], "left").drop("_copy")
