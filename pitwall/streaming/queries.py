"""Entry points that run the streaming jobs on the input tables in a data directory.

Each function replays its inputs as micro-batches, runs the job to completion in a new working
directory and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.dimensions.races import get_race_circuits
from pitwall.plans.gold import DRIVER_PACE, GOLD_INPUT_COLUMNS, GoldFolder
from pitwall.plans.medallion import Lakehouse
from pitwall.schemas import MESSAGE_ID_COLUMNS, RACE_KEY, SESSION, TRANSPORT_SCHEMA
from pitwall.scratch import scratch_scope, work_folder
from pitwall.sources.catalog import load
from pitwall.sources.replay import (
    DEFAULT_BATCHES,
    replay_in_send_order,
    replay_table,
    replay_topic,
)
from pitwall.sources.tables import Table
from pitwall.streaming import layers, live_timing, monitors, windows
from pitwall.streaming.runner import finish


def _create_empty_table(spark: SparkSession) -> Table:
    return Table(spark, work_folder(spark, "live") / "table")


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze records into silver, deduplicating across micro-batches."""
    silver = Lakehouse(spark, work_folder(spark, "lake")).silver
    with scratch_scope():
        finish(
            layers.maintain_silver(replay_table(spark, data_dir, "bronze_laps"), silver)
        )
    return silver.read()


def stream_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three gold tables from a stream of silver laps and return their union."""
    gold = GoldFolder(spark, work_folder(spark, "gold"))
    with scratch_scope():
        finish(
            layers.maintain_gold(
                replay_table(spark, data_dir, "lap_times", GOLD_INPUT_COLUMNS), gold
            )
        )
    return gold.stacked()


def stream_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through bronze, silver and gold in one job and return the driver pace table."""
    lake = Lakehouse(spark, work_folder(spark, "lake"))
    with scratch_scope():
        layers.live_consumer(replay_topic(spark, data_dir), lake).run()
    return lake.gold.table(DRIVER_PACE).read()


def stream_windowed_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute pace for each session, routing laps ingested over ten minutes late to a separate output."""
    table = _create_empty_table(spark)
    late_path = work_folder(spark, "late-laps")
    with scratch_scope():
        finish(
            *windows.maintain_minute_pace(
                replay_table(spark, data_dir, "lap_times"), table, late_path
            )
        )
    return table.read()


def stream_circuit_tire_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace per circuit and tire compound over one-hour sliding windows."""
    table = _create_empty_table(spark)
    circuits = get_race_circuits(
        load(spark, data_dir, "race_calendar"), load(spark, data_dir, "circuits")
    )
    with scratch_scope():
        laps = replay_table(
            spark,
            data_dir,
            "lap_times",
            [*RACE_KEY, "event_timestamp", "tire_compound", "lap_time_ms"],
        )
        finish(windows.maintain_circuit_tire_pace(laps, circuits, table))
    return table.read()


def stream_timing_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's latest lap, tire compound, best lap and race time, applying corrections as they arrive."""
    board_table = _create_empty_table(spark)
    with scratch_scope():
        laps = replay_table(
            spark, data_dir, "lap_times", live_timing.BOARD_INPUT_COLUMNS
        )
        finish(live_timing.maintain_timing_board(laps, board_table))
    return board_table.read()


def stream_best_lap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps that set a new fastest time in their session."""
    alerts_table = _create_empty_table(spark)
    with scratch_scope():
        laps = replay_table(
            spark, data_dir, "lap_times", live_timing.ALERT_INPUT_COLUMNS
        )
        finish(live_timing.maintain_best_lap_alerts(laps, alerts_table))
    return alerts_table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undecodable, rejected and accepted messages per topic and hour, flagging error rates above 2%."""
    quality_table = _create_empty_table(spark)
    with scratch_scope():
        finish(
            monitors.maintain_hourly_quality(
                replay_table(spark, data_dir, "lap_messages"), quality_table
            )
        )
    return quality_table.read()


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each topic message reached bronze on time, late or not at all."""
    deliveries_table = _create_empty_table(spark)
    with scratch_scope():
        messages = replay_table(
            spark, data_dir, "lap_messages", [*MESSAGE_ID_COLUMNS, "msg_timestamp"]
        )
        records = replay_table(spark, data_dir, "bronze_laps", TRANSPORT_SCHEMA.names)
        finish(monitors.maintain_deliveries(messages, records, deliveries_table))
    return deliveries_table.read()


def stream_replay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's publishing bursts (one per replay), using a 20-second inactivity gap."""
    activity_table = _create_empty_table(spark)
    with scratch_scope():
        records = replay_table(
            spark, data_dir, "bronze_laps", [*SESSION, "_kafka_timestamp"]
        )
        finish(monitors.maintain_activity(records, activity_table))
    return monitors.sessionize_bursts(activity_table.read())
