"""Iterative driver ratings. Each iteration joins, aggregates and stages its result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.corrections import get_current_laps
from pitwall.analytics.results import compute_race_classification
from pitwall.dimensions.races import get_latest_calendar_entries
from pitwall.operators.joins import null_safe_join
from pitwall.plans.quality import has_plausible_time
from pitwall.schemas import RACE_KEY, RACE_DRIVER_KEY, SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import LoopState, stage

ELO_START = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400


def pace_factors(laps: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each driver's `pace_factor` (lower is faster), controlling for circuit and conditions.

    A best lap time is modelled as a session baseline times a driver factor. The two are fitted
    alternately as geometric means, with factors initialized to 1. Sessions with a single driver are
    excluded because they provide no comparison.
    """
    best_laps = stage(
        get_current_laps(laps.dropna(subset=list(SESSION)))
        .filter(has_plausible_time())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(F.log(F.min("lap_time_ms")).alias("log_best"))
    )
    laps_with_factors = best_laps.withColumn("log_factor", F.lit(0.0))
    state = LoopState()
    for _ in range(iterations):
        session_baselines = (
            laps_with_factors.groupBy(*SESSION)
            .agg(
                F.avg(F.col("log_best") - F.col("log_factor")).alias("log_level"),
                F.count("*").alias("drivers"),
            )
            .filter(F.col("drivers") > 1)
        )
        factors = state.stage(
            null_safe_join(best_laps, session_baselines, SESSION)
            .groupBy("driver")
            .agg(
                F.count("*").alias("sessions"),
                F.avg(F.col("log_best") - F.col("log_level")).alias("log_factor"),
            )
        )
        laps_with_factors = best_laps.join(factors, "driver")
    return factors.select(
        "driver", "sessions", F.exp("log_factor").alias("pace_factor")
    )


def elo_ratings(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each driver's final and peak Elo rating, updated monthly from races with at least two drivers.

    The actual score is the fraction of opponents beaten. The expected score compares the driver's rating
    with the mean opponent rating, which is derived from the race total to avoid a pairwise self-join.
    """
    month = (F.year("race_date") * 12 + F.month("race_date")).alias("month")
    race_months = (
        get_latest_calendar_entries(calendar)
        .filter(F.isnotnull("race_date"))
        .select(*RACE_KEY, month)
    )
    positions = compute_race_classification(laps).select(*RACE_DRIVER_KEY, "place")
    results = stage(
        positions.join(race_months, list(RACE_KEY)).hint("rebalance", "month"),
        partition_by="month",
    )

    ratings = results.limit(0).select(
        "driver",
        F.lit(0).cast("long").alias("races"),
        F.lit(0.0).alias("gain"),
        F.lit(0.0).alias("peak_gain"),
    )
    state = LoopState()
    for (month_index,) in sorted(results.select("month").distinct().collect()):
        ratings = state.stage(
            _apply_monthly_update(
                ratings, results.filter(F.col("month") == month_index)
            )
        )
    rating, peak_rating = (ELO_START + F.col(name) for name in ("gain", "peak_gain"))
    return ratings.select(
        "driver", "races", rating.alias("rating"), peak_rating.alias("peak_rating")
    )


def _apply_monthly_update(ratings: DataFrame, results: DataFrame) -> DataFrame:
    """Apply one month of results. Ratings are stored as `gain` over `ELO_START`, so new drivers need no initial row."""
    driver_gain = F.zeroifnull("gain")
    field_size = F.col("field_size")
    entries = results.join(ratings.select("driver", "gain"), "driver", "left")
    race_totals = entries.groupBy(*RACE_KEY).agg(
        F.count("*").alias("field_size"), F.sum(driver_gain).alias("field_gain")
    )
    avg_opponent_gain = (F.col("field_gain") - driver_gain) / (field_size - 1)
    actual_score = (field_size - F.col("place")) / (field_size - 1)
    expected_score = 1 / (
        1 + F.pow(10.0, (avg_opponent_gain - driver_gain) / ELO_SCALE)
    )
    rating_deltas = null_safe_join(
        entries, race_totals.filter(field_size > 1), RACE_KEY
    ).select(
        "driver",
        F.lit(1).alias("races"),
        (ELO_K_FACTOR * (actual_score - expected_score)).alias("gain"),
    )
    return (
        ratings.unionByName(rating_deltas, allowMissingColumns=True)
        .groupBy("driver")
        .agg(
            F.sum("races").alias("races"),
            F.sum("gain").alias("gain"),
            F.greatest(F.sum("gain"), F.zeroifnull(F.max("peak_gain"))).alias(
                "peak_gain"
            ),
        )
    )
