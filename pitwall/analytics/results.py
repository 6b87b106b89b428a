"""Session and race results: leaderboards, finishing orders, lap charts and overtakes.

All results use current laps. The number of drivers is unbounded, so ranking uses sliced windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.corrections import (
    get_current_laps,
    get_current_race_laps,
    driver_lap_window,
    cumulative_lap_window,
)
from pitwall.operators.inversions import count_position_changes
from pitwall.operators.sliced_window import (
    group_min,
    max_before,
    position,
    sliced_rank,
    sliced_window,
)
from pitwall.schemas import (
    QUALIFYING_SESSION,
    RACE_KEY,
    RACE_DRIVER_KEY,
    SESSION,
    SESSION_DRIVER_KEY,
)
from pitwall.scratch import stage


def build_leaderboard(laps: DataFrame) -> DataFrame:
    """Rank the drivers in each session by their best positive lap time. Ties share a rank."""
    best_lap = F.struct(
        F.col("lap_time_ms").alias("best_lap_ms"), "lap_number", "tire_compound"
    )
    driver_bests = (
        get_current_laps(laps)
        .filter(F.col("lap_time_ms") > 0)
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(F.min(best_lap).alias("best"))
        .select(*SESSION_DRIVER_KEY, "best.*")
    )
    ranked = sliced_rank(
        stage(driver_bests),
        SESSION,
        "best_lap_ms",
        "driver",
        "place",
        fastest=group_min("best_lap_ms"),
    )
    gap = (F.col("best_lap_ms") - F.col("fastest")).alias("gap_ms")
    return ranked.select(
        *SESSION_DRIVER_KEY, "place", "best_lap_ms", "lap_number", "tire_compound", gap
    )


def rank_finishers(totals: DataFrame) -> DataFrame:
    """Add `place`, `laps_behind` and `gap_ms` to per-driver race totals (`laps` and `race_time_ms`).

    Drivers are ordered by lap count descending, then race time, then driver code. `gap_ms` is null for lapped drivers.
    """
    sort_keys = [(-F.col("laps")).alias("negated_laps"), F.col("race_time_ms")]
    ranked = sliced_window(
        stage(totals),
        RACE_KEY,
        [-F.col("laps"), "race_time_ms", "driver"],
        place=position(),
        winner=group_min(F.struct(*sort_keys)),
    )
    laps_behind = -F.col("winner.negated_laps") - F.col("laps")
    gap = F.when(laps_behind == 0, F.col("race_time_ms") - F.col("winner.race_time_ms"))
    result_columns = {
        "place": F.col("place").cast("int"),
        "laps_behind": laps_behind,
        "gap_ms": gap,
    }
    return ranked.withColumns(result_columns).drop("winner")


def compute_race_classification(laps: DataFrame) -> DataFrame:
    """Compute each race's finishing order by timed lap count and total time. Missing laps add to neither."""
    totals = (
        get_current_race_laps(laps)
        .groupBy(*RACE_DRIVER_KEY)
        .agg(F.count("*").alias("laps"), F.sum("lap_time_ms").alias("race_time_ms"))
    )
    return rank_finishers(totals).select(
        *RACE_DRIVER_KEY, "place", "laps", "race_time_ms", "laps_behind", "gap_ms"
    )


def _compute_race_progress(laps: DataFrame) -> DataFrame:
    """Return current race laps with a gapless `lap_index` (missing laps are ignored) and cumulative `race_time_ms`."""
    return get_current_race_laps(laps).withColumns(
        {
            "lap_index": F.row_number().over(driver_lap_window()),
            "race_time_ms": F.sum("lap_time_ms").over(cumulative_lap_window()),
        }
    )


def compute_running_order(laps: DataFrame) -> DataFrame:
    """Compute each driver's position, gaps to the leader and the car ahead, and places gained on each race lap."""
    progress = stage(
        _compute_race_progress(laps).select(
            *RACE_DRIVER_KEY, "lap_index", "lap_number", "race_time_ms"
        )
    )
    ranked = sliced_window(
        progress,
        [*RACE_KEY, "lap_index"],
        ["race_time_ms", "driver"],
        place=position(),
        leader_ms=group_min("race_time_ms"),
        ahead_ms=max_before("race_time_ms"),
    )
    place = F.col("place").cast("int")
    previous_place = F.lag(place).over(
        Window.partitionBy(*RACE_DRIVER_KEY).orderBy("lap_index")
    )
    return ranked.select(
        *progress.columns,
        place.alias("place"),
        (F.col("race_time_ms") - F.col("leader_ms")).alias("gap_to_leader_ms"),
        (F.col("race_time_ms") - F.col("ahead_ms")).alias("gap_ahead_ms"),
        (previous_place - place).alias("places_gained"),
    )


def find_lead_periods(laps: DataFrame) -> DataFrame:
    """Return one row per range of consecutive laps led by a driver, consistent with `compute_running_order`.

    Each lap's leader is found with `min_by`, which avoids sorting all drivers.
    """
    leader = F.min_by("driver", F.struct("race_time_ms", "driver")).alias("driver")
    leaders = _compute_race_progress(laps).groupBy(*RACE_KEY, "lap_index").agg(leader)
    race_window = Window.partitionBy(*RACE_KEY).orderBy("lap_index")
    return (
        leaders.withColumn(
            "takes_lead", ~F.col("driver").eqNullSafe(F.lag("driver").over(race_window))
        )
        .withColumn("spell_no", F.count_if("takes_lead").over(race_window).cast("int"))
        .groupBy(*RACE_KEY, "spell_no", "driver")
        .agg(
            F.min("lap_index").alias("first_lap_index"),
            F.max("lap_index").alias("last_lap_index"),
            F.count("*").alias("laps_led"),
        )
    )


def count_overtakes(laps: DataFrame) -> DataFrame:
    """Count how often each driver overtook or was overtaken per race. Passes during pit stops count; ties do not."""
    # All drivers are tied at time zero, so the first lap produces no overtakes.
    lap_intervals = _compute_race_progress(laps).withColumn(
        "started_ms", F.col("race_time_ms") - F.col("lap_time_ms")
    )
    changes = count_position_changes(
        lap_intervals,
        [*RACE_KEY, "lap_index"],
        "driver",
        before="started_ms",
        after="race_time_ms",
    )
    return changes.groupBy(*RACE_DRIVER_KEY).agg(
        F.sum("passed").alias("passes_made"),
        F.sum("passed_by").alias("passes_suffered"),
    )


def summarize_seasons(laps: DataFrame) -> DataFrame:
    """Summarize races, wins, podiums, poles and average places gained from start to finish per season and driver."""
    laps_with_race_key = laps.dropna(subset=list(RACE_KEY))
    qualifying_laps = laps_with_race_key.filter(F.col("session") == QUALIFYING_SESSION)
    finishes = compute_race_classification(laps_with_race_key).select(
        *RACE_DRIVER_KEY, F.col("place").alias("finish")
    )
    starts = build_leaderboard(qualifying_laps).select(
        *RACE_DRIVER_KEY, F.col("place").alias("start")
    )
    start, finish = F.col("start"), F.col("finish")
    return (
        finishes.join(starts, list(RACE_DRIVER_KEY), "full")
        .groupBy("race_year", "driver")
        .agg(
            F.count(finish).alias("races"),
            F.count_if(finish == 1).alias("wins"),
            F.count_if(finish <= 3).alias("podiums"),
            F.count_if(start == 1).alias("poles"),
            F.avg(finish).alias("avg_finish"),
            F.avg(start - finish).alias("avg_places_gained"),
        )
    )
