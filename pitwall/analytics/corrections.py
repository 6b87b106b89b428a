"""Timing corrections.

A corrected lap gets a new id, so silver stores both it and the original. The *current* version of a lap
is the one with the latest event timestamp, with ties broken by the highest id.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.gathering import repartition_unless_skewed
from pitwall.operators.picks import first_per_key
from pitwall.schemas import (
    LAP_KEY,
    RACE_DRIVER_KEY,
    RACE_SESSION,
    SECTOR_COLUMNS,
    SESSION_DRIVER_KEY,
)

_VERSION_ORDER = ("event_timestamp", "record_id")


def get_latest_versions(laps: DataFrame) -> DataFrame:
    """Deduplicate silver laps, keeping the latest version of each."""
    return first_per_key(laps, LAP_KEY, [F.desc(name) for name in _VERSION_ORDER])


def get_current_laps(laps: DataFrame, session: str | None = None) -> DataFrame:
    """Return current laps, optionally for one session type, repartitioned by race and driver unless skewed."""
    if session is not None:
        laps = laps.filter(F.col("session") == session)
    return get_latest_versions(repartition_unless_skewed(laps, RACE_DRIVER_KEY))


def get_current_race_laps(laps: DataFrame) -> DataFrame:
    """Return current laps for race sessions, excluding practice, qualifying and sprints."""
    return get_current_laps(laps, RACE_SESSION)


def driver_lap_window() -> WindowSpec:
    """Return a window partitioned by session and driver, ordered by lap number.

    On current laps, each partition has one row per lap number, so it stays small regardless of
    the number of drivers or duplicate deliveries.
    """
    return Window.partitionBy(*SESSION_DRIVER_KEY).orderBy("lap_number")


def cumulative_lap_window() -> WindowSpec:
    """Return `driver_lap_window` with a frame from the first lap through the current row."""
    return driver_lap_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def resolve_corrections(laps: DataFrame) -> DataFrame:
    """Return each lap's current version, its `versions` count, and `correction_ms` relative to the first version."""
    version_order = F.struct(*_VERSION_ORDER)
    version = F.struct(
        "record_id", "event_timestamp", "lap_time_ms", *SECTOR_COLUMNS, "tire_compound"
    )
    resolved = _group_by_lap(laps).agg(
        F.max_by(version, version_order).alias("latest"),
        F.min_by("lap_time_ms", version_order).alias("first_ms"),
        F.count("*").alias("versions"),
    )
    correction = F.col("latest.lap_time_ms") - F.col("first_ms")
    return resolved.select(
        *LAP_KEY, "latest.*", "versions", correction.alias("correction_ms")
    )


def compute_correction_impact(laps: DataFrame) -> DataFrame:
    """Compare pace in gold with pace on current laps for each session and driver with a corrected lap.

    Gold counts every version of a lap, so it may show a fastest lap that was later superseded.
    """
    lap_totals = _group_by_lap(laps).agg(
        F.count("*").alias("versions"),
        F.sum(F.col("lap_time_ms").cast("double")).alias("total_ms"),
        F.min("lap_time_ms").alias("least_ms"),
        F.max_by("lap_time_ms", F.struct(*_VERSION_ORDER)).alias("current_ms"),
    )
    return (
        lap_totals.groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count_if(F.col("versions") > 1).alias("corrected_laps"),
            F.sum("versions").alias("gold_laps"),
            F.count("*").alias("current_laps"),
            (F.sum("total_ms") / F.sum("versions")).alias("gold_avg_ms"),
            F.avg("current_ms").alias("current_avg_ms"),
            F.min("least_ms").alias("gold_fastest_ms"),
            F.min("current_ms").alias("current_fastest_ms"),
        )
        .filter(F.col("corrected_laps") > 0)
    )


def _group_by_lap(laps: DataFrame) -> GroupedData:
    return repartition_unless_skewed(laps, RACE_DRIVER_KEY).groupBy(*LAP_KEY)
