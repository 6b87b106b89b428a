"""The race dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import RACE_KEY


def get_latest_calendar_entries(calendar: DataFrame) -> DataFrame:
    """Return the latest calendar entry for each race, with an `entries` count and a `rescheduled` flag."""
    return (
        calendar.groupBy(*RACE_KEY)
        .agg(
            F.max_by(
                F.struct("race_name", "race_date", "circuit_id"), "entry_id"
            ).alias("newest"),
            F.count("*").alias("entries"),
            (~F.min("race_date").eqNullSafe(F.max("race_date"))).alias("rescheduled"),
        )
        .select(*RACE_KEY, "newest.*", "entries", "rescheduled")
    )


def build_race_dimension(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return every race with its circuit's name, country and length, which are null if the circuit is unknown."""
    return (
        get_latest_calendar_entries(calendar)
        .join(circuits, "circuit_id", "left")
        .select(
            *RACE_KEY,
            "race_name",
            "race_date",
            *circuits.columns,
            "entries",
            "rescheduled"
        )
    )


def get_race_circuits(calendar: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return the `circuit_id` and `circuit_name` for each race with a known circuit."""
    return (
        get_latest_calendar_entries(calendar)
        .join(circuits, "circuit_id")
        .select(*RACE_KEY, "circuit_id", "circuit_name")
    )
