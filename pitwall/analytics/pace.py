"""Driver and field pace metrics: distributions, trends, ideal laps and slow periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_laps, get_current_race_laps
from pitwall.functions.numbers import positive_or_null
from pitwall.operators.joins import null_safe_join
from pitwall.operators.quantiles import cumulative_histogram, histogram_median
from pitwall.schemas import (
    LAP_KEY,
    RACE_KEY,
    SECTOR_COLUMNS,
    SESSION,
    SESSION_DRIVER_KEY,
)
from pitwall.scratch import stage

QUICK_LAP_PERCENT = 107
SLOW_LAP_PERCENT = 120
SLOW_LAP_MIN_DRIVERS = 3


def compute_driver_totals(laps: DataFrame) -> DataFrame:
    """Compute partial aggregates per session and driver: `laps`, `total_ms` and `fastest_lap_ms`."""
    return laps.groupBy(*SESSION_DRIVER_KEY).agg(
        F.count("*").alias("laps"),
        F.sum(F.col("lap_time_ms").cast("double")).alias("total_ms"),
        F.min("lap_time_ms").alias("fastest_lap_ms"),
    )


def combined_pace_aggregates() -> list[Column]:
    """Return aggregates over `compute_driver_totals`: `laps`, `drivers`, `avg_lap_time_ms` and `fastest_lap_ms`."""
    return [
        F.zeroifnull(F.sum("laps")).alias("laps"),
        F.count_distinct("driver").alias("drivers"),
        (F.sum("total_ms") / F.sum("laps")).alias("avg_lap_time_ms"),
        F.min("fastest_lap_ms").alias("fastest_lap_ms"),
    ]


def compute_pace_rollup(laps: DataFrame) -> DataFrame:
    """Roll up pace metrics over all silver rows at each `grain`: `session`, `race`, `season` and `all`."""
    totals = compute_driver_totals(laps)
    grain = F.get(
        F.lit(["session", "race", "season"]), F.bit_count(F.grouping_id())
    ).alias("grain")
    subtotals = totals.groupingSets([SESSION, RACE_KEY, ["race_year"]], *SESSION).agg(
        grain, *combined_pace_aggregates()
    )
    # Aggregate the grand total separately because a grouping set returns no row for empty input.
    grand_total = totals.agg(F.lit("all").alias("grain"), *combined_pace_aggregates())
    all_grains = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_grains.select("grain", *all_grains.drop("grain").columns)


def compute_approx_quantiles(laps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate lap time percentiles per season, session type and compound, with relative rank error `1 / accuracy`."""
    percentiles = (10, 50, 90, 99)
    estimates = F.percentile_approx(
        "lap_time_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    grouped = laps.groupBy("race_year", "session", "tire_compound").agg(
        F.count("*").alias("laps"), estimates.alias("estimates")
    )
    percentile_columns = {
        f"p{percentile}_ms": F.col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return grouped.withColumns(percentile_columns).drop("estimates")


def compute_pace_distribution(laps: DataFrame) -> DataFrame:
    """Compute exact quartiles per session and driver, plus the average of laps within 107% of the median."""
    lap_time = F.col("lap_time_ms").cast("double")
    lap_time_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lap_time_ms")
    unbounded_window = lap_time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quantile(fraction: float) -> Column:
        """Linearly interpolate a quantile as a weighted sum of the lap times adjacent to the target rank."""
        distance = F.abs(F.col("index") - fraction * (F.col("laps") - 1))
        return F.sum(F.greatest(1 - distance, F.lit(0.0)) * lap_time)

    quick_lap_time = F.when(
        lap_time * 100 <= F.col("median_ms") * QUICK_LAP_PERCENT, lap_time
    )
    return (
        get_current_laps(laps)
        .filter(F.col("lap_time_ms") > 0)
        .withColumns(
            {
                "index": F.row_number().over(lap_time_window) - 1,
                "laps": F.count("*").over(unbounded_window),
            }
        )
        .withColumn("median_ms", quantile(0.5).over(unbounded_window))
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("laps"),
            quantile(0.25).alias("p25_ms"),
            F.first("median_ms").alias("median_ms"),
            quantile(0.75).alias("p75_ms"),
            F.count(quick_lap_time).alias("quick_laps"),
            F.avg(quick_lap_time).alias("avg_quick_ms"),
        )
    )


def compute_rolling_pace(laps: DataFrame, span: int = 5) -> DataFrame:
    """Compute the rolling average over the last `span` lap numbers and the delta from the immediately preceding lap."""
    lap_window = Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("number")
    rolling_window = lap_window.rangeBetween(1 - span, Window.currentRow)
    previous_time = F.when(
        F.lag("number").over(lap_window) == F.col("number") - 1,
        F.lag("lap_time_ms").over(lap_window),
    )
    return (
        get_current_laps(laps)
        .withColumn("number", F.col("lap_number").cast("long"))
        .select(
            *LAP_KEY,
            "lap_time_ms",
            F.count("*").over(rolling_window).alias("recent_laps"),
            F.avg("lap_time_ms").over(rolling_window).alias("rolling_avg_ms"),
            (F.col("lap_time_ms") - previous_time).alias("delta_ms"),
        )
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compare each driver's best lap with the sums of their own best sectors and the session's best sectors."""
    best_sectors = [f"best_{sector}" for sector in SECTOR_COLUMNS]
    source_columns = {
        "best_lap_ms": "lap_time_ms",
        **dict(zip(best_sectors, SECTOR_COLUMNS)),
    }
    min_aggregates = [
        F.min(positive_or_null(F.col(source))).alias(name)
        for name, source in source_columns.items()
    ]
    driver_bests = stage(
        get_current_laps(laps).groupBy(*SESSION_DRIVER_KEY).agg(*min_aggregates)
    )
    session_ideals = driver_bests.groupBy(*SESSION).agg(
        sum(map(F.min, best_sectors)).alias("session_ideal_ms")
    )
    ideal_lap_time = sum(map(F.col, best_sectors))
    return null_safe_join(driver_bests, session_ideals, SESSION).select(
        *driver_bests.columns,
        ideal_lap_time.alias("ideal_lap_ms"),
        (F.col("best_lap_ms") - ideal_lap_time).alias("time_left_ms"),
        "session_ideal_ms",
    )


def find_field_slowdowns(laps: DataFrame) -> DataFrame:
    """Find ranges of consecutive race laps where the field's median lap time exceeds 120% of the race median."""
    # Emit each lap time twice: once for its lap's median and once, with a null lap number, for the race median.
    lap_number_or_null = F.explode(F.array(F.col("lap_number"), F.lit(None))).alias(
        "lap_number"
    )
    lap_times = (
        get_current_race_laps(laps)
        .filter(F.col("lap_time_ms") > 0)
        .select(*RACE_KEY, lap_number_or_null, "lap_time_ms")
    )
    medians = (
        cumulative_histogram(lap_times, [*RACE_KEY, "lap_number"], "lap_time_ms")
        .groupBy(*RACE_KEY, "lap_number")
        .agg(histogram_median().alias("median_ms"), F.sum("frequency").alias("drivers"))
    )

    race_window = Window.partitionBy(*RACE_KEY).orderBy(F.asc_nulls_first("lap_number"))
    is_slow = F.col("median_ms") * 100 > F.col("normal_ms") * SLOW_LAP_PERCENT
    return (
        medians.withColumn("normal_ms", F.first("median_ms").over(race_window))
        .filter(is_slow & (F.col("drivers") >= SLOW_LAP_MIN_DRIVERS))
        .withColumn(
            "period",
            F.col("lap_number").cast("long") - F.row_number().over(race_window),
        )
        .groupBy(*RACE_KEY, "period")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.first("normal_ms").alias("normal_ms"),
            F.max("median_ms").alias("slowest_median_ms"),
        )
        .drop("period")
    )
