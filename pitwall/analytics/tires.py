"""Tyre stints, degradation, strategies and pit stops.

A *stint* is a sequence of a driver's current laps on the same compound. Missing laps and laps with a
null compound do not end a stint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.corrections import (
    get_current_laps,
    get_current_race_laps,
    driver_lap_window,
    cumulative_lap_window,
)
from pitwall.analytics.pace import QUICK_LAP_PERCENT
from pitwall.analytics.results import rank_finishers
from pitwall.functions.numbers import positive_or_null
from pitwall.schemas import RACE_KEY, RACE_DRIVER_KEY, SESSION_DRIVER_KEY

STINT_KEY = (*SESSION_DRIVER_KEY, "stint_no", "tire_compound")
MIN_TREND_LAPS = 3


def is_stint_start() -> Column:
    """Flag laps whose compound is non-null and differs from the driver's last non-null one. Expects current laps."""
    preceding_window = driver_lap_window().rowsBetween(Window.unboundedPreceding, -1)
    compound = F.col("tire_compound")
    return compound.isNotNull() & ~compound.eqNullSafe(
        F.last(compound, ignorenulls=True).over(preceding_window)
    )


def assign_stint_numbers(current_laps: DataFrame) -> DataFrame:
    """Drop laps with a null compound and assign a `stint_no` to the rest."""
    return (
        current_laps.filter(F.isnotnull("tire_compound"))
        .withColumn("opens", is_stint_start())
        .withColumn(
            "stint_no", F.count_if("opens").over(cumulative_lap_window()).cast("int")
        )
    )


def summarize_stints(laps: DataFrame) -> DataFrame:
    """Return the lap range, lap count and pace of each stint in each session."""
    return (
        assign_stint_numbers(get_current_laps(laps))
        .groupBy(*STINT_KEY)
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("laps"),
            F.avg("lap_time_ms").alias("avg_lap_time_ms"),
            F.min("lap_time_ms").alias("fastest_lap_ms"),
        )
    )


def compute_degradation(laps: DataFrame) -> DataFrame:
    """Fit a linear regression of lap time on tyre age per race stint, using laps within 107% of the stint's best.

    The slope is the time lost per lap and is not corrected for fuel load.
    """
    stint_window = Window.partitionBy(*STINT_KEY)
    lap_time = positive_or_null(F.col("lap_time_ms").cast("double"))
    tire_age = F.col("lap_number").cast("long") - F.min("lap_number").over(stint_window)
    return (
        assign_stint_numbers(get_current_race_laps(laps))
        .withColumns(
            {"best_ms": F.min(lap_time).over(stint_window), "tire_age": tire_age}
        )
        .filter(lap_time * 100 <= F.col("best_ms") * QUICK_LAP_PERCENT)
        .groupBy(*STINT_KEY)
        .agg(
            F.count("*").alias("laps_used"),
            F.regr_slope("lap_time_ms", "tire_age").alias("slope_ms_per_lap"),
            F.regr_intercept("lap_time_ms", "tire_age").alias("start_pace_ms"),
        )
        .filter(F.col("laps_used") >= MIN_TREND_LAPS)
        .drop("session")
    )


def summarize_strategies(laps: DataFrame) -> DataFrame:
    """Summarize finishing positions per race and compound sequence, e.g. `SOFT>HARD`."""
    stint_starts = F.sort_array(
        F.collect_list(F.when(F.col("opens"), F.struct("lap_number", "tire_compound")))
    )
    totals = (
        get_current_race_laps(laps)
        .withColumn("opens", is_stint_start())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.sum("lap_time_ms").alias("race_time_ms"),
            F.when(
                F.bool_or("opens"), F.array_join(stint_starts["tire_compound"], ">")
            ).alias("strategy"),
        )
    )
    return (
        rank_finishers(totals)
        .filter(F.isnotnull("strategy"))
        .groupBy(*RACE_KEY, "strategy")
        .agg(
            F.count("*").alias("drivers"),
            F.min("place").alias("best_place"),
            F.min_by("driver", "place").alias("best_driver"),
            F.avg("place").alias("avg_place"),
        )
    )


def compute_pit_stop_losses(laps: DataFrame) -> DataFrame:
    """Find compound changes between consecutive race laps and the time both laps lost against the driver's median."""
    unbounded_window = driver_lap_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lap_pairs = get_current_race_laps(laps).withColumns(
        {
            "out_lap": F.lead(
                F.struct("lap_number", "tire_compound", "lap_time_ms")
            ).over(driver_lap_window()),
            "median_ms": F.percentile("lap_time_ms", 0.5).over(unbounded_window),
        }
    )
    is_consecutive = F.col("out_lap.lap_number") == F.col("lap_number").cast("long") + 1
    combined_time = F.col("lap_time_ms").cast("double") + F.col("out_lap.lap_time_ms")
    return lap_pairs.filter(
        is_consecutive & (F.col("out_lap.tire_compound") != F.col("tire_compound"))
    ).select(
        *RACE_DRIVER_KEY,
        F.col("lap_number").alias("in_lap"),
        F.col("tire_compound").alias("from_compound"),
        F.col("out_lap.tire_compound").alias("to_compound"),
        (combined_time - 2 * F.col("median_ms")).alias("loss_ms"),
    )
