"""Streaming pace aggregations over event-time windows.

Windows are upserted on every update instead of appended when they close, so the latest windows
are visible immediately and the result does not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.joins import join_dimension
from pitwall.plans.gold import gold_measures
from pitwall.schemas import RACE_KEY, SESSION
from pitwall.scratch import stage
from pitwall.sources.tables import Table
from pitwall.streaming.runner import (
    checkpoint_location,
    build_stream_writer,
    upsert_into,
)


def maintain_minute_pace(
    laps: DataFrame,
    pace_table: Table,
    late_path: object,
    lateness_minutes: int = 10,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain per-minute pace for each session and append laps exceeding the allowed lateness to `late_path`.

    Lateness is based on each lap's event and ingestion times, not a watermark, so reruns flag the same laps.
    """
    delay_us = F.unix_micros("bronze_written_at") - F.unix_micros("event_timestamp")
    is_late = F.coalesce(delay_us > lateness_minutes * 60_000_000, F.lit(False))
    on_time_lap_ms = F.when(~is_late, F.col("lap_time_ms"))
    pace_df = laps.groupBy(
        F.window("event_timestamp", "1 minute")["start"].alias("window_start"), *SESSION
    ).agg(
        F.count_if(~is_late).alias("laps"),
        F.avg(on_time_lap_ms).alias("avg_lap_time_ms"),
        F.min(on_time_lap_ms).alias("fastest_lap_ms"),
        F.count_if(is_late).alias("late_laps"),
    )
    return (
        upsert_into(
            pace_df,
            pace_table.bucketed_by(SESSION),
            ["window_start", *SESSION],
            interval,
        ),
        build_stream_writer(
            laps.filter(is_late), checkpoint_location(late_path), interval
        ).start(str(late_path), format="parquet"),
    )


def maintain_circuit_tire_pace(
    laps: DataFrame,
    race_circuits: DataFrame,
    pace_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain pace per circuit and tire compound over one-hour windows that slide every 15 minutes.

    `race_circuits` is read once at job startup. Laps with no matching race are grouped under a null circuit.
    """
    window_start = F.window("event_timestamp", "60 minutes", "15 minutes")[
        "start"
    ].alias("window_start")
    projected_df = laps.select(
        *RACE_KEY, "event_timestamp", "tire_compound", "lap_time_ms"
    )
    pace_df = (
        join_dimension(projected_df, stage(race_circuits), RACE_KEY)
        .groupBy(window_start, "circuit_id", "circuit_name", "tire_compound")
        .agg(*gold_measures(["laps_run", "avg_lap_time_ms"]))
    )
    keys = ["window_start", "circuit_id", "circuit_name", "tire_compound"]
    return upsert_into(
        pace_df, pace_table.bucketed_by(["window_start"]), keys, interval
    )
