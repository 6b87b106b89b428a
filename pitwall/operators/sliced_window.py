"""Skew-tolerant ordered window aggregates over groups of any size.

A plain window sorts each group in one task, which does not scale to a topic partition or to a race
that holds a third of all laps. This module samples the rows to find large groups and range-partitions
them into *slices* by sort order. Each slice is an ordinary window, offset by one summary row that
aggregates the preceding slices. Sampling affects only the slice boundaries; the result is exact for
any boundaries, and a row is assigned to a slice solely by its own values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitwall.operators.joins import null_safe_join
from pitwall.scratch import stage
from pitwall.sizing import min_slice_rows

_MAX_BOUNDARIES = 16_384
_BOUNDARIES_PER_TASK = 32
# A group counts as large if it has at least this many sampled rows; smaller groups are not split.
_MIN_BOUNDARIES_PER_GROUP = 4

_SLICE = "_slice"
_BEFORE = -1
_THROUGH = Window.currentRow
_WHOLE = Window.unboundedFollowing

Value = Column | str


@dataclass(frozen=True)
class Measure:
    """An aggregate from the start of a group to `frame_end`, with a function to combine partial results."""

    value: Value
    aggregate: Callable[[Value], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int


def _add(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def position() -> Measure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def running_sum(value: Value) -> Measure:
    """Return the sum of a non-null value up to and including the current row."""
    return Measure(value, F.sum, _add, _THROUGH)


def running_max(value: Value) -> Measure:
    """Return the maximum up to and including the current row."""
    return Measure(value, F.max, F.greatest, _THROUGH)


def min_before(value: Value) -> Measure:
    """Return the minimum over the preceding rows, or null for the first row."""
    return Measure(value, F.min, F.least, _BEFORE)


def max_before(value: Value) -> Measure:
    """Return the maximum over the preceding rows. Equivalent to `lag` for the leading sort column."""
    return Measure(value, F.max, F.greatest, _BEFORE)


def group_sum(value: Value) -> Measure:
    """Return the sum over the entire group."""
    return Measure(value, F.sum, lambda own, carried: F.coalesce(carried, own), _WHOLE)


def group_min(value: Value) -> Measure:
    """Return the minimum over the entire group."""
    return Measure(value, F.min, F.least, _WHOLE)


def group_max(value: Value) -> Measure:
    """Return the maximum over the entire group."""
    return Measure(value, F.max, F.greatest, _WHOLE)


def sliced_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Value], **measures: Measure
) -> DataFrame:
    """Add each measure as a new column, computed per `keys` in ascending `order`.

    Rows that tie in `order` share a slice, so it should end in a tie-breaker. `df` is read more
    than once: materialise it with `stage` unless it is little more than a scan.
    """
    sliced, large_groups = _assign_slices(df, keys, order)
    return _compute_measures(sliced, large_groups, keys, order, measures).drop(_SLICE)


def sliced_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_breaker: str,
    rank_column: str,
    **measures: Measure,
) -> DataFrame:
    """Add each row's rank by ascending `value` within its group as `rank_column`, plus any measures.

    As in SQL `RANK`, ties share a rank and leave gaps, even when `tie_breaker` spreads them across slices.
    """
    order = [value, tie_breaker]
    sliced, large_groups = _assign_slices(df, keys, order)
    helpers = {"_position": position(), "_previous": max_before(value)}
    numbered = stage(
        _compute_measures(sliced, large_groups, keys, order, {**helpers, **measures})
    )
    rank_start = F.when(
        ~F.col(value).eqNullSafe(F.col("_previous")), F.col("_position").cast("int")
    )
    return _compute_measures(
        numbered, large_groups, keys, order, {rank_column: running_max(rank_start)}
    ).drop(_SLICE, *helpers)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Value]
) -> tuple[DataFrame, list[int]]:
    """Return the rows with their slice IDs, and the `_group_hash` of each group that is split."""
    sort_key = _to_struct([*keys, *order])
    boundaries, large_groups = _sample_boundaries(df, keys, sort_key)
    return _with_slice_id(df, sort_key, boundaries), large_groups


def _compute_measures(
    sliced: DataFrame,
    large_groups: list[int],
    keys: Sequence[str],
    order: Sequence[Value],
    measures: Mapping[str, Measure],
) -> DataFrame:
    partials = sliced.withColumns(
        _window_aggregates(Window.partitionBy(_SLICE, *keys).orderBy(*order), measures)
    )
    # Safe to broadcast: only slices next to a boundary have an offset, so at most 2 * `_MAX_BOUNDARIES` rows.
    offsets = F.broadcast(
        _compute_slice_offsets(
            sliced.filter(_group_hash(keys).isin(large_groups)), keys, measures
        )
    )
    return null_safe_join(partials, offsets, [_SLICE, *keys], "left").select(
        *sliced.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(_to_struct(keys))


def _to_struct(values: Sequence[Value]) -> Column:
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )


def _window_aggregates(
    window: WindowSpec, measures: Mapping[str, Measure]
) -> dict[str, Column]:
    return {
        name: measure.aggregate(measure.value).over(
            window.rowsBetween(Window.unboundedPreceding, measure.frame_end)
        )
        for name, measure in measures.items()
    }


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> tuple[list[str], list[int]]:
    """Sample up to `_MAX_BOUNDARIES` slice boundaries from the large groups.

    Returns the boundaries in ascending order as JSON strings, and the hashes of those groups.
    """
    spark = df.sparkSession
    target_boundaries = min(
        _BOUNDARIES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BOUNDARIES // 2,
    )
    row_count = df.count()
    rows_per_slice = max(min_slice_rows(spark), row_count / target_boundaries)
    if row_count < rows_per_slice * _MIN_BOUNDARIES_PER_GROUP:
        return [], []

    sampled = (
        df.select(*keys, sort_key.alias("_cut"))
        .sample(1 / rows_per_slice, seed=0)
        .limit(_MAX_BOUNDARIES)
    )
    large_groups = F.collect_set(_group_hash(keys))
    return (
        sampled.withColumn("_draws", F.count("*").over(Window.partitionBy(*keys)))
        .filter(F.col("_draws") >= _MIN_BOUNDARIES_PER_GROUP)
        .agg(
            F.transform(
                F.sort_array(F.collect_list("_cut")),
                lambda boundary: F.to_json(boundary),
            ),
            large_groups,
        )
        .first()
    )


def _with_slice_id(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Add the slice ID: the number of boundaries at or before the row's sort key, found by binary search.

    Each search step is a separate projection over a constant array of its candidate pivots, so
    the whole search is compiled into the stage and each boundary appears in the plan only once.
    """
    sliced = df.withColumns({"_place": sort_key, _SLICE: F.lit(0)})
    pivots_schema = ArrayType(sliced.schema["_place"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        step = 2**level
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), pivots_schema
        )
        upper_half = F.when(F.get(pivots, _SLICE) <= F.col("_place"), 1).otherwise(0)
        sliced = sliced.withColumn(_SLICE, F.col(_SLICE) * 2 + upper_half)
    return sliced.drop("_place")


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """For each slice of a split group, aggregate over the preceding slices, or all slices for group-wide measures."""
    slice_totals = sliced.groupBy(_SLICE, *keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    offset_measures = {
        f"_carry_{name}": Measure(
            name,
            measure.aggregate,
            measure.combine,
            _WHOLE if measure.frame_end == _WHOLE else _BEFORE,
        )
        for name, measure in measures.items()
    }
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    return (
        slice_totals.withColumns(
            _window_aggregates(
                group_window, {**offset_measures, "_slices": group_sum(F.lit(1))}
            )
        )
        .filter(F.col("_slices") > 1)
        .select(_SLICE, *keys, *offset_measures)
    )
