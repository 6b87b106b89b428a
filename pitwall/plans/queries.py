"""Batch jobs for each layer, run against the input tables in a data directory.

Each function writes to a new scratch directory and reads its output back. To write to a custom
location, call the underlying jobs directly or use the CLI.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.audits.bronze import find_offset_gaps
from pitwall.functions.identity import ID_FIELDS
from pitwall.functions.text import sanitize_argument
from pitwall.operators.joins import null_safe_join
from pitwall.plans import (
    extract,
    gold,
    maintenance,
    medallion,
    messages,
    quality,
    repairs,
    silver,
)
from pitwall.schemas import (
    DURATION_COLUMNS,
    LAP_EVENT_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SESSION,
    SESSION_DRIVER_KEY,
    TOPIC_PARTITION_KEY,
    TRANSPORT_SCHEMA,
)
from pitwall.scratch import scratch_scope, stage, work_folder
from pitwall.sources.bronze_folder import BronzeFolder, parse_lines
from pitwall.sources.catalog import load, table_path
from pitwall.sources.growing_files import read_all_lines
from pitwall.sources.listing import list_files
from pitwall.sources.replay import replay_topic
from pitwall.sources.shard_names import (
    DEFAULT_PREFIX,
    SHARD_KEY,
    is_session_file,
    is_shard_file,
    parse_name_tokens,
)
from pitwall.sources.tables import Table

_SCHEDULED_RUN = datetime(2026, 11, 20, tzinfo=timezone.utc)


def _create_empty_lake(spark: SparkSession) -> medallion.Lakehouse:
    return medallion.Lakehouse(spark, work_folder(spark, "lake"))


def _create_lake_with_history(
    spark: SparkSession, data_dir: str
) -> medallion.Lakehouse:
    """Create a lakehouse with silver seeded from `lap_times` and gold built from the same laps."""
    lake = _create_empty_lake(spark)
    laps = load(spark, data_dir, "lap_times")
    lake.silver.overwrite(laps)
    gold.rebuild_gold(laps, lake.gold)
    return lake


def race_time_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative race time after every complete lap in the timing source."""
    return extract.race_times(load(spark, data_dir, "source_laps"))


def replay_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's send order for each session's laps and the delays between them."""
    return extract.send_schedule(load(spark, data_dir, "source_laps"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not a single UTF-8 JSON object and return them with the failure reason."""
    quarantine = Table(spark, work_folder(spark, "quarantine"))
    quarantine.overwrite(
        messages.undecodable(
            messages.decode(load(spark, data_dir, "lap_messages"), fields=())
        )
    )
    value_bytes = F.octet_length("msg_value").cast("long").alias("value_bytes")
    return quarantine.read().select(
        *MESSAGE_ID_COLUMNS, "msg_timestamp", "reason", value_bytes
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair truncated messages that still identify their lap, write them to bronze, and return those records."""
    bronze = _create_empty_lake(spark).bronze
    decoded = messages.decode(load(spark, data_dir, "lap_messages"), fields=())
    maintenance.recover_quarantine(messages.undecodable(decoded), bronze)
    return bronze.records().select(
        "_kafka_topic", "_kafka_partition", "_kafka_offset", "record_id", *ID_FIELDS
    )


def bronze_shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived bronze folder and read its shards with the fixed schema."""
    bronze = _create_empty_lake(spark).bronze
    bronze.restore(load(spark, data_dir, "shard_lines"))
    return bronze.records()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived bronze folder and return before and after statistics for each shard."""
    archive = load(spark, data_dir, "shard_lines")
    compacted = _create_empty_lake(spark).bronze
    maintenance.compact_shards(archive, compacted)
    stats_before = maintenance.file_sizes(archive).select(
        "file_name",
        F.lit(1).alias("files_before"),
        F.col("lines").alias("lines_before"),
    )
    stats_after = maintenance.file_sizes(compacted.lines()).select(
        "file_name",
        F.col("lines").alias("lines_after"),
        F.col("bytes").alias("bytes_after"),
    )
    return maintenance.sum_per_shard(stats_before, stats_after)


def bronze_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archived bronze folder, routing each record to its correct shard, and count the moved lines."""
    lines = stage(maintenance.rerouted(load(spark, data_dir, "shard_lines")))
    target_bronze = _create_empty_lake(spark).bronze
    target_bronze.append(lines, "rerouted", ["line_id"])

    route_counts = lines.groupBy("old_file_name", "file_name").count()
    moved_count = F.when(F.col("file_name") != F.col("old_file_name"), F.col("count"))
    outgoing = route_counts.select("old_file_name", "count", moved_count).toDF(
        "file_name", "lines_before", "moved_out"
    )
    incoming = route_counts.select("file_name", moved_count.alias("moved_in"))
    counts_after = (
        target_bronze.lines()
        .groupBy("file_name")
        .agg(F.count("*").alias("lines_after"))
    )
    return maintenance.sum_per_shard(outgoing, incoming, counts_after)


def legacy_duration_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of bronze with legacy durations migrated and return the changed records."""
    records = load(spark, data_dir, "bronze_laps")
    flagged = records.withColumns(
        {
            "old_record_id": F.col("record_id"),
            "migrated": maintenance.has_legacy_duration(),
        }
    )
    target_table = Table(spark, work_folder(spark, "migrated"))
    target_table.overwrite(maintenance.migrate_durations(flagged))
    changed = target_table.read().filter("migrated")
    return changed.select(
        "old_record_id",
        "record_id",
        *DURATION_COLUMNS,
        "_kafka_partition",
        "_kafka_offset"
    )


def silver_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, validated and deduplicated laps from the bronze records."""
    return silver.silver_laps(load(spark, data_dir, "bronze_laps"))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze records that fail silver validation and return them with their rejection reasons."""
    quarantine = _create_empty_lake(spark).rejected_records
    quarantine.overwrite(silver.rejected_records(load(spark, data_dir, "bronze_laps")))
    return quarantine.read().select(
        "record_id",
        "driver",
        "lapnumber",
        "laptime",
        "event_ts",
        "_kafka_partition",
        "_kafka_offset",
        "reasons",
    )


def silver_rebuild(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Restore the archived bronze folder and build the silver table from its shards."""
    lake = _create_empty_lake(spark)
    with scratch_scope():
        bronze = _create_empty_lake(spark).bronze
        bronze.restore(load(spark, data_dir, "shard_lines"))
        silver.rebuild_silver(bronze, lake.silver, files)
    return lake.silver.read()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze records into the existing silver table; `action` holds each row's merge outcome."""
    table = _create_empty_lake(spark).silver
    table.overwrite(load(spark, data_dir, "lap_times"))
    changes = silver.merge_into_silver(load(spark, data_dir, "bronze_laps"), table)
    return (
        table.read()
        .join(changes.select("record_id", "action"), "record_id", "left")
        .fillna("kept", ["action"])
    )


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver's stored schema, then count the failures of each null, range and consistency check."""
    return quality.quality_report(spark.read.parquet(table_path(data_dir, "lap_times")))


def gold_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, best and spread of lap times per driver and session."""
    return gold.DRIVER_PACE.aggregate(load(spark, data_dir, "lap_times"))


def gold_tire_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean lap time and lap count per tire compound and session."""
    return gold.TIRE_PERFORMANCE.aggregate(load(spark, data_dir, "lap_times"))


def gold_sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean time in each of the three sectors per driver and session."""
    return gold.SECTOR_ANALYSIS.aggregate(load(spark, data_dir, "lap_times"))


def gold_rebuild(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Rebuild the three gold tables from silver and return their union."""
    gold_folder = _create_empty_lake(spark).gold
    gold.rebuild_gold(load(spark, data_dir, "lap_times"), gold_folder, files)
    return gold_folder.stacked()


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the data that passes the quality gate and summarize the results per session."""
    lake = _create_empty_lake(spark)
    laps = spark.read.parquet(table_path(data_dir, "lap_times"))
    quality_results = quality.rebuild_validated_gold(laps, lake.gold, lake.failed_laps)
    pace = lake.gold.table(gold.DRIVER_PACE).read()
    gold_stats = pace.groupBy(*SESSION).agg(
        F.count("*").alias("gold_drivers"),
        F.sum("laps_completed").alias("gold_laps"),
        F.min("fastest_lap_ms").alias("fastest_lap_ms"),
    )
    return null_safe_join(quality_results, gold_stats, SESSION, "left").fillna(
        0, ["gold_drivers", "gold_laps"]
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new bronze laps into silver and gold; return driver pace, flagging `refreshed` sessions."""
    lake = _create_lake_with_history(spark, data_dir)
    new_laps = medallion.add_new_laps(load(spark, data_dir, "bronze_laps"), lake)
    refreshed_sessions = new_laps.select(
        *SESSION, F.lit(True).alias("refreshed")
    ).distinct()
    return null_safe_join(
        lake.gold.table(gold.DRIVER_PACE).read(), refreshed_sessions, SESSION, "left"
    ).fillna(False, ["refreshed"])


def bronze_gap_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze offset gaps from messages still on the topic and report the results per gap."""
    records = load(spark, data_dir, "bronze_laps")
    topic_messages = load(spark, data_dir, "lap_messages")
    lake = _create_empty_lake(spark)
    gaps = stage(find_offset_gaps(records).toDF(*repairs.GAP_KEY, "length"))
    missing_offsets = stage(repairs.messages_in_gaps(topic_messages, gaps))
    repairs.backfill_gaps(topic_messages, missing_offsets, lake)

    backfilled = stage(lake.bronze.records(repairs.BACKFILL_RUN))
    report = gaps
    new_laps = silver.valid_laps(backfilled).join(
        silver.valid_laps(records), "record_id", "left_anti"
    )
    for df, count_expr in (
        (repairs.message_ids(backfilled), F.count("*").alias("landed")),
        (lake.undecodable_messages.read(), F.count("*").alias("quarantined")),
        (
            repairs.message_ids(new_laps, "record_id"),
            F.count_distinct("record_id").alias("laps_gained"),
        ),
    ):
        gap_counts = (
            df.join(missing_offsets, list(MESSAGE_ID_COLUMNS))
            .groupBy(*repairs.GAP_KEY)
            .agg(count_expr)
        )
        report = report.join(gap_counts, list(repairs.GAP_KEY), "left")
    unavailable = (F.col("length") - F.col("landed") - F.col("quarantined")).alias(
        "unavailable"
    )
    counts = report.fillna(0).select(
        *repairs.GAP_KEY, "landed", "quarantined", unavailable, "laps_gained"
    )
    return counts.withColumnsRenamed(
        {"topic": "_kafka_topic", "msg_partition": "_kafka_partition"}
    )


def gold_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze records into silver only, repair gold, and return the drifted groups with their new values."""
    lake = _create_lake_with_history(spark, data_dir)
    silver.merge_into_silver(load(spark, data_dir, "bronze_laps"), lake.silver)
    join_keys = ["gold_table", *SESSION_DRIVER_KEY, "tire_compound"]
    findings = repairs.repair_gold(lake).select(*join_keys, "finding")
    return null_safe_join(findings, lake.gold.stacked(), join_keys, "left")


def session_retraction(
    spark: SparkSession,
    data_dir: str,
    race_year: int = 2026,
    race_round: int = 1,
    session: str = "Q",
) -> DataFrame:
    """Build all layers from the archived bronze folder, retract one session, and count remaining rows per session."""
    lake = _create_empty_lake(spark)
    target_bronze = _create_empty_lake(spark).bronze
    lake.bronze.restore(load(spark, data_dir, "shard_lines"))
    silver.rebuild_silver(lake.bronze, lake.silver)
    gold.rebuild_gold(lake.silver.read(), lake.gold)
    repairs.retract_session(lake, target_bronze, race_year, race_round, session)

    layers = {
        "before": lake.bronze.records(),
        "bronze_records": target_bronze.records(),
        "silver_laps": lake.silver.read(),
        "pace_rows": lake.gold.table(gold.DRIVER_PACE).read(),
        "tire_rows": lake.gold.table(gold.TIRE_PERFORMANCE).read(),
        "sector_rows": lake.gold.table(gold.SECTOR_ANALYSIS).read(),
    }
    labelled_dfs = (
        df.select(*SESSION, F.lit(name).alias("layer")) for name, df in layers.items()
    )
    count_exprs = (F.count_if(F.col("layer") == name).alias(name) for name in layers)
    counts = reduce(DataFrame.union, labelled_dfs).groupBy(*SESSION).agg(*count_exprs)
    removed_count = (F.col("before") - F.col("bronze_records")).alias("records_removed")
    return counts.select(*SESSION, removed_count, *layers).drop("before")
