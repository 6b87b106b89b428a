"""Streaming jobs for the per-driver timing board and fastest-lap alerts.

Corrections and late-arriving laps can change both retroactively, which a streaming aggregation cannot
express. Each micro-batch is therefore merged with the stored rows of the affected drivers or sessions,
scanning only their buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.analytics.corrections import get_latest_versions
from pitwall.functions.numbers import positive_or_null
from pitwall.operators.sliced_window import min_before, sliced_window
from pitwall.schemas import LAP_KEY, PLAUSIBLE_LAP_MS, SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import stage
from pitwall.sources.tables import Table
from pitwall.streaming.runner import checkpoint_location, for_each_batch

ALERT_INPUT_COLUMNS = ("record_id", *LAP_KEY, "event_timestamp", "lap_time_ms")
BOARD_INPUT_COLUMNS = (*ALERT_INPUT_COLUMNS, "tire_compound")


def timing_board(current_laps: DataFrame) -> DataFrame:
    """Compute the lap count, total race time, best lap and latest lap per session and driver."""
    return current_laps.groupBy(*SESSION_DRIVER_KEY).agg(
        F.count("*").alias("laps"),
        F.sum("lap_time_ms").alias("race_time_ms"),
        F.min(positive_or_null(F.col("lap_time_ms"))).alias("best_lap_ms"),
        F.max("lap_number").alias("last_lap_number"),
        F.max_by("lap_time_ms", "lap_number").alias("last_lap_ms"),
        F.max_by("tire_compound", "lap_number").alias("tire_compound"),
    )


def maintain_timing_board(
    laps: DataFrame, board_table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert `timing_board` results from a stream of silver laps. Lap state is stored under the table's directory."""
    state_table = Table(
        board_table.spark,
        board_table.location / "_state/current_laps",
        bucket_by=SESSION_DRIVER_KEY,
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lap_versions = batch_df.withColumn("just_arrived", F.lit(True))
        if state_table.exists():
            existing_laps = state_table.read(
                matching=batch_df.select(*SESSION_DRIVER_KEY).distinct()
            )
            lap_versions = lap_versions.unionByName(
                existing_laps, allowMissingColumns=True
            )
        current_laps = stage(get_latest_versions(lap_versions))
        board_table.upsert(timing_board(current_laps), SESSION_DRIVER_KEY)
        updated_laps = current_laps.filter("just_arrived")
        state_table.replace(
            updated_laps.select(*LAP_KEY), updated_laps.select(*BOARD_INPUT_COLUMNS)
        )

    return for_each_batch(
        laps.select(*BOARD_INPUT_COLUMNS),
        checkpoint_location(board_table.location),
        write_batch,
        interval,
    )


def find_record_breaking_laps(laps: DataFrame) -> DataFrame:
    """Return laps strictly faster than all previously published laps in their session, with `previous_best_ms`."""
    windowed_df = sliced_window(
        laps,
        SESSION,
        ["event_timestamp", "record_id"],
        previous_best_ms=min_before("lap_time_ms"),
    )
    return windowed_df.filter(
        F.isnull("previous_best_ms")
        | (F.col("lap_time_ms") < F.col("previous_best_ms"))
    )


def maintain_best_lap_alerts(
    laps: DataFrame, alerts_table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain `find_record_breaking_laps` results for a stream of silver laps, ignoring implausibly short laps.

    New data can invalidate an alert but never turn a previously seen lap into one, so the current alerts
    are the only state needed. A late-arriving lap updates or retracts subsequent alerts.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        session_keys = stage(batch_df.select(*SESSION).distinct())
        candidates_df = (
            alerts_table.read(matching=session_keys)
            .select(*ALERT_INPUT_COLUMNS)
            .union(batch_df)
            if alerts_table.exists()
            else batch_df
        )
        alerts_table.replace(
            session_keys, stage(find_record_breaking_laps(stage(candidates_df)))
        )

    plausible_laps = laps.filter(F.col("lap_time_ms") >= PLAUSIBLE_LAP_MS[0]).select(
        *ALERT_INPUT_COLUMNS
    )
    return for_each_batch(
        plausible_laps,
        checkpoint_location(alerts_table.location),
        write_batch,
        interval,
    )
