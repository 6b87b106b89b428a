"""Data quality checks for silver laps, and their enforcement before gold is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import null_safe_join
from pitwall.plans.gold import GoldFolder, aggregate_gold
from pitwall.plans.silver import matching_condition_names
from pitwall.schemas import (
    COMPOUNDS,
    LAP_KEY,
    PLAUSIBLE_LAP_MS,
    SECTOR_SUM_TOLERANCE_MS,
    SECTOR_COLUMNS,
    SESSION,
    SILVER_SCHEMA,
    require_schema,
)
from pitwall.scratch import stage
from pitwall.sources.tables import Table

# Failing any of these checks excludes a lap from gold. The other checks are only reported.
BLOCKING_CHECKS = ("session_key", "lap_number_range", "lap_time_range", "sector_sum")


def has_plausible_time() -> Column:
    """Check whether the lap time is within `PLAUSIBLE_LAP_MS`, inclusive."""
    return F.col("lap_time_ms").between(*PLAUSIBLE_LAP_MS)


def sector_sum_error_ms() -> Column:
    """Return the absolute difference between the sector sum and the lap time, or null if a sector is missing.

    Computed as a double to avoid overflow.
    """
    sector1, sector2, sector3 = SECTOR_COLUMNS
    return F.abs(
        F.col(sector1).cast("double")
        + F.col(sector2)
        + F.col(sector3)
        - F.col("lap_time_ms")
    )


def has_valid_sectors() -> Column:
    """Check whether all three sector times are positive and sum to the lap time within tolerance."""
    return (F.least(*SECTOR_COLUMNS) > 0) & (
        sector_sum_error_ms() <= SECTOR_SUM_TOLERANCE_MS
    )


def failed_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, by name. The conditions are never null."""
    failure_conditions = {
        "session_key": F.greatest(*map(F.isnull, SESSION)),
        "sectors_present": F.greatest(*map(F.isnull, SECTOR_COLUMNS)),
        "compound_known": F.isnull("tire_compound")
        | ~F.col("tire_compound").isin(*COMPOUNDS),
        "lap_number_range": F.col("lap_number") < 1,
        "lap_time_range": ~has_plausible_time(),
        "sector_range": F.least(*SECTOR_COLUMNS) <= 0,
        "sector_sum": sector_sum_error_ms() > SECTOR_SUM_TOLERANCE_MS,
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in failure_conditions.items()
    }


def quality_report(laps: DataFrame) -> DataFrame:
    """Count the failed rows for each row-level check and for `lap_unique`.

    Raises `SchemaMismatch` if `laps` does not match the silver schema.
    """
    require_schema(laps.schema, SILVER_SCHEMA)

    def build_result(name: str, failed_rows: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"), failed_rows.alias("failed_rows")
        )

    check_results = [
        build_result(name, F.count_if(condition))
        for name, condition in failed_checks().items()
    ]
    row_level_report = laps.agg(
        F.count("*").alias("checked_rows"), F.array(*check_results).alias("checks")
    )

    version_count = F.col("count")
    uniqueness_result = build_result(
        "lap_unique", F.zeroifnull(F.sum(F.when(version_count > 1, version_count)))
    )
    uniqueness_report = (
        laps.groupBy(*LAP_KEY)
        .count()
        .agg(F.zeroifnull(F.sum(version_count)), F.array(uniqueness_result))
    )
    return (
        row_level_report.union(uniqueness_report)
        .select("checked_rows", F.inline("checks"))
        .select(
            "check_name",
            "checked_rows",
            "failed_rows",
            (F.col("failed_rows") == 0).alias("passed"),
        )
    )


def rebuild_validated_gold(
    laps: DataFrame,
    gold: GoldFolder,
    quarantine: Table,
    max_failed_percent: float = 5,
    num_files: int | None = None,
) -> DataFrame:
    """Overwrite gold from the valid laps of passing sessions, and return each session's validation result.

    Nothing is written if `laps` does not match the silver schema. Laps that fail a blocking check go to
    `quarantine` with their `reasons`, and sessions that exceed `max_failed_percent` are excluded entirely.
    """
    require_schema(laps.schema, SILVER_SCHEMA)
    failure_conditions = failed_checks()
    blocking_conditions = {name: failure_conditions[name] for name in BLOCKING_CHECKS}
    is_invalid = F.greatest(*blocking_conditions.values())

    session_results = stage(
        laps.groupBy(*SESSION)
        .agg(F.count("*").alias("laps"), F.count_if(is_invalid).alias("failed_laps"))
        .withColumn(
            "published",
            F.col("failed_laps") * 100 <= F.col("laps") * max_failed_percent,
        )
    )
    quarantine.overwrite(
        laps.filter(is_invalid).withColumn(
            "reasons", matching_condition_names(blocking_conditions)
        )
    )
    # Gold groups never span sessions, so rejected sessions can be filtered out after aggregation.
    rejected_sessions = session_results.filter(~F.col("published"))
    gold.overwrite(
        null_safe_join(
            aggregate_gold(laps.filter(~is_invalid)),
            rejected_sessions,
            SESSION,
            "left_anti",
        ),
        num_files,
    )
    return session_results
