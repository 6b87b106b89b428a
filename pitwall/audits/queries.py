"""Audit queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.audits import bronze, laps, topic, volume
from pitwall.scratch import work_folder
from pitwall.sources.catalog import load
from pitwall.sources.tables import Table


def incomplete_lap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source laps dropped by the producer per session, broken down by missing column."""
    return laps.summarize_incomplete_laps(load(spark, data_dir, "source_laps"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, null, incorrectly typed and unknown fields in the topic's payloads."""
    return topic.detect_schema_drift(load(spark, data_dir, "lap_messages"))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lateness of out-of-order events to help choose a streaming watermark."""
    return topic.profile_event_lateness(load(spark, data_dir, "lap_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and whether retention has deleted messages it has not consumed."""
    return topic.compute_consumer_lag(
        load(spark, data_dir, "consumer_commits"), load(spark, data_dir, "lap_messages")
    )


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the bronze archive with their malformed and misrouted line counts."""
    return bronze.build_file_inventory(load(spark, data_dir, "shard_lines"))


def duration_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct duration string in bronze to exact milliseconds, or flag it as invalid."""
    return bronze.profile_duration_strings(load(spark, data_dir, "bronze_laps"))


def record_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze records whose id does not match the hash of their key fields."""
    return bronze.find_invalid_ids(load(spark, data_dir, "bronze_laps"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in bronze with counts of redelivered messages, replayed laps and payload versions."""
    return bronze.find_duplicate_deliveries(load(spark, data_dir, "bronze_laps"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Kafka offset ranges missing from bronze."""
    return bronze.find_offset_gaps(load(spark, data_dir, "bronze_laps"))


def ingest_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily record counts and broker-to-bronze latency per Kafka partition."""
    return bronze.compute_daily_latency(load(spark, data_dir, "bronze_laps"))


def approx_distinct_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of bronze and use them to estimate distinct laps and drivers per day and overall."""
    summary_table = Table(spark, work_folder(spark, "daily-summaries"))
    summary_table.overwrite(
        volume.daily_summaries(load(spark, data_dir, "bronze_laps"))
    )
    return volume.estimate_distinct_counts(summary_table.read())


def approx_hot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that account for at least 0.5% of bronze records."""
    return volume.find_hot_sessions(load(spark, data_dir, "bronze_laps"))


def lost_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, count rejected laps that reach silver through a valid duplicate and those that are lost."""
    return laps.summarize_rejected_laps(load(spark, data_dir, "bronze_laps"))


def missing_lap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each driver's lap sequence in silver as ranges to backfill."""
    return laps.find_missing_laps(load(spark, data_dir, "lap_times"))


def sector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver laps with a missing sector, imputed from the lap time and the other two sectors where possible."""
    return laps.repair_sectors(load(spark, data_dir, "lap_times"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the laps per session that have not yet reached the next layer."""
    layers = (
        load(spark, data_dir, name)
        for name in ("lap_messages", "bronze_laps", "lap_times")
    )
    return laps.reconcile_layers(*layers)
