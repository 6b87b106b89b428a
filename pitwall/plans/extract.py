"""Producer that publishes laps from the timing source to a topic as lap events."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import format_duration
from pitwall.functions.identity import lap_record_id
from pitwall.functions.timestamps import current_timestamp_iso
from pitwall.operators.sliced_window import (
    max_before,
    position,
    running_sum,
    sliced_window,
)
from pitwall.schemas import SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import scratch_scope, stage
from pitwall.sources.topics import Topic

LAP_COLUMNS = (
    "driver",
    "lapnumber",
    "laptime_us",
    "sector1_us",
    "sector2_us",
    "sector3_us",
    "compound",
)
SEND_ORDER = ("race_time_us", "driver", "lapnumber", "source_row")

# Maps each internal duration column to its name in the timing tool's export.
_EXPORTED_DURATIONS = {
    "laptime_us": "LapTime",
    "sector1_us": "Sector1Time",
    "sector2_us": "Sector2Time",
    "sector3_us": "Sector3Time",
}


def from_export(export: DataFrame) -> DataFrame:
    """Convert a timing tool's export (`Driver`, `LapNumber`, `Compound` and four intervals) to source laps.

    An Arrow table with duration columns loads with this schema. Non-numeric lap numbers are treated as
    missing. Row order is preserved in `source_row`; use `filter_session` to add the session columns.
    """
    seconds = {
        name: F.col(export_name).cast("decimal(20,6)")
        for name, export_name in _EXPORTED_DURATIONS.items()
    }
    return export.select(
        F.monotonically_increasing_id().alias("source_row"),
        F.col("Driver").alias("driver"),
        F.col("LapNumber").try_cast("double").alias("lapnumber"),
        *(
            (value * 1_000_000).cast("long").alias(name)
            for name, value in seconds.items()
        ),
        F.col("Compound").alias("compound"),
    )


def is_missing(column: str) -> Column:
    """Check whether the given column of `LAP_COLUMNS` is null or NaN. Blank strings do not count as missing."""
    return (
        F.isnull(column) | F.isnan(column)
        if column == "lapnumber"
        else F.isnull(column)
    )


def is_incomplete() -> Column:
    """Check whether a source lap is missing any of `LAP_COLUMNS`. Incomplete laps are not published."""
    return reduce(or_, map(is_missing, LAP_COLUMNS))


def filter_session(
    laps: DataFrame, race_year: int, race_round: int, session: str
) -> DataFrame:
    """Filter laps to one session. Session columns missing from the input are added with the given values."""
    for column, value in zip(SESSION, (race_year, race_round, session)):
        laps = (
            laps.filter(F.col(column) == value)
            if column in laps.columns
            else laps.withColumn(column, F.lit(value))
        )
    return laps


def with_race_time(source_laps: DataFrame) -> DataFrame:
    """Return complete laps with `race_time_us`, the driver's cumulative session time at the end of each lap."""
    complete_laps = source_laps.select("source_row", *SESSION, *LAP_COLUMNS).filter(
        ~is_incomplete()
    )
    return sliced_window(
        complete_laps,
        SESSION_DRIVER_KEY,
        ["lapnumber", "source_row"],
        race_time_us=running_sum("laptime_us"),
    )


def race_times(source_laps: DataFrame) -> DataFrame:
    """Return each complete lap's time in seconds and the driver's cumulative race time."""
    lap_seconds = (F.col("laptime_us") / 1e6).alias("lap_seconds")
    return with_race_time(source_laps).select(
        "source_row", *SESSION_DRIVER_KEY, "lapnumber", lap_seconds, "race_time_us"
    )


def send_schedule(source_laps: DataFrame) -> DataFrame:
    """Number each session's complete laps in order of completion and add the gap to the previous lap."""
    laps = stage(race_times(source_laps).drop("lap_seconds"))
    ordered = sliced_window(
        laps,
        SESSION,
        SEND_ORDER,
        send_order=position(),
        previous_us=max_before("race_time_us"),
    )
    gap = F.col("race_time_us") - F.coalesce("previous_us", F.lit(0))
    return ordered.select(*laps.columns, "send_order", gap.alias("gap_us"))


def lap_event_json() -> Column:
    """Serialise a source lap as a JSON lap event, including null fields."""
    lap_time = format_duration(F.col("laptime_us"))
    event = F.struct(
        F.col("driver").alias("Driver"),
        F.col("lapnumber").alias("LapNumber"),
        lap_time.alias("LapTime"),
        *(
            format_duration(F.col(f"sector{sector}_us")).alias(f"Sector{sector}Time")
            for sector in (1, 2, 3)
        ),
        F.col("compound").alias("Compound"),
        current_timestamp_iso().alias("event_ts"),
        *SESSION,
        lap_record_id(lap_time).alias("record_id"),
    )
    return F.to_json(event, {"ignoreNullFields": "false"})


@scratch_scope()
def publish_laps(source_laps: DataFrame, topic: Topic) -> None:
    """Publish the complete laps of any number of sessions, in order of completion within each session."""
    topic.publish(
        with_race_time(source_laps), lap_event_json(), route=SESSION, order=SEND_ORDER
    )
