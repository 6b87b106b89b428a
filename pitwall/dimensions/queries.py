"""Dimension jobs and reports that read their input tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.dimensions import drivers, races, reports
from pitwall.scratch import work_folder
from pitwall.sources.catalog import load
from pitwall.sources.replay import DEFAULT_BATCHES, split_in_order
from pitwall.sources.tables import Table


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def dim_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the race dimension from the calendar and circuit tables."""
    table = Table(spark, work_folder(spark, "dim-race"))
    table.overwrite(
        races.build_race_dimension(
            *_load_tables(spark, data_dir, "race_calendar", "circuits")
        )
    )
    return table.read()


def dim_driver_upsert(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Upsert the roster change feed in batches into a table of each driver's latest state."""
    table = Table(spark, work_folder(spark, "dim-driver") / "table")
    for changes in split_in_order(
        load(spark, data_dir, "driver_roster"), "change_id", batches
    ):
        drivers.upsert_drivers(changes, table)
    return table.read()


def dim_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 driver history, with each version's effective date range."""
    table = Table(spark, work_folder(spark, "dim-driver-history"))
    table.overwrite(
        drivers.build_driver_history(load(spark, data_dir, "driver_roster"))
    )
    return table.read()


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of drivers who can be compared through chains of shared teams."""
    return drivers.find_teammate_networks(load(spark, data_dir, "driver_roster"))


def pace_with_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver pace enriched with race, circuit, driver name, race-day team and average speed."""
    tables = _load_tables(
        spark, data_dir, "lap_times", "race_calendar", "circuits", "driver_roster"
    )
    return reports.enrich_driver_pace(*tables)


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers, races and circuits referenced in silver but missing from the dimension sources."""
    return reports.find_orphan_keys(
        *_load_tables(
            spark, data_dir, "lap_times", "race_calendar", "circuits", "driver_roster"
        )
    )


def team_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace and rank per session."""
    return reports.compute_team_pace(
        *_load_tables(spark, data_dir, "lap_times", "race_calendar", "driver_roster")
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head qualifying results between teammates per season."""
    return reports.compare_teammate_qualifying(
        *_load_tables(spark, data_dir, "lap_times", "race_calendar", "driver_roster")
    )


def circuit_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest race laps at each circuit."""
    return reports.get_fastest_laps_by_circuit(
        *_load_tables(spark, data_dir, "lap_times", "race_calendar", "circuits")
    )


def compound_pace_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of tire compounds at each circuit, using only drivers who ran both in the same session."""
    return reports.compute_compound_gaps(
        *_load_tables(spark, data_dir, "lap_times", "race_calendar")
    )
