"""Iterative sigma clipping to compute each driver's pace without outlier laps.

Each iteration removes laps more than a given number of standard deviations from the mean of the remaining laps.
The loop runs until no more laps are removed, with no iteration limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_laps
from pitwall.operators.joins import null_safe_join
from pitwall.schemas import SESSION_DRIVER_KEY
from pitwall.scratch import LoopState, stage

# Prevents floating-point error from clipping a lap that is exactly on the threshold.
_TOLERANCE_MS = 1e-6


def compute_sigma_clipped_pace(laps: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Return current and retained lap counts, rounds that removed laps, and clipped pace per session and driver.

    Retained lap times always form a range, so the loop state is one row per group. Each iteration joins
    and aggregates only the groups that have not converged, and no group has to fit in a single task.
    """
    lap_time = F.col("lap_time_ms")
    mean = F.col("mean")
    has_outlier = F.greatest(F.col("high") - mean, mean - F.col("low")) > F.col("limit")
    lap_times = stage(get_current_laps(laps).select(*SESSION_DRIVER_KEY, lap_time))
    state = LoopState()

    initial_stats = lap_times.groupBy(*SESSION_DRIVER_KEY).agg(
        *_clipping_aggregates(deviations)
    )
    group_stats = state.stage(
        initial_stats.withColumns({"laps": F.col("laps_kept"), "rounds": F.lit(0)})
    )
    while not group_stats.filter(has_outlier).isEmpty():
        clipped_stats = (
            null_safe_join(
                lap_times, group_stats.filter(has_outlier), SESSION_DRIVER_KEY
            )
            .filter(
                lap_time.between(F.col("low"), F.col("high"))
                & (F.abs(lap_time - mean) <= F.col("limit"))
            )
            .groupBy(*SESSION_DRIVER_KEY, "laps", (F.col("rounds") + 1).alias("rounds"))
            .agg(*_clipping_aggregates(deviations))
        )
        group_stats = state.stage(
            group_stats.filter(~has_outlier).unionByName(clipped_stats)
        )
    pace_columns = (
        mean.alias("clipped_avg_ms"),
        F.col("high").alias("slowest_kept_ms"),
    )
    return group_stats.select(
        *SESSION_DRIVER_KEY, "laps", "laps_kept", "rounds", *pace_columns
    )


def _clipping_aggregates(deviations: float) -> list[Column]:
    lap_time = F.col("lap_time_ms")
    return [
        F.count("*").alias("laps_kept"),
        F.avg(lap_time).alias("mean"),
        F.min(lap_time).alias("low"),
        F.max(lap_time).alias("high"),
        (deviations * F.zeroifnull(F.stddev_samp(lap_time)) + _TOLERANCE_MS).alias(
            "limit"
        ),
    ]
