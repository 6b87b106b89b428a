"""Streaming ingestion monitors for message quality, delivery to bronze and publishing bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.timestamps import parse_timestamp
from pitwall.plans.messages import decode, is_decodable
from pitwall.plans.silver import is_rejected, with_required_fields
from pitwall.schemas import MESSAGE_ID_COLUMNS, SESSION, TOPIC_PARTITION_KEY
from pitwall.sources.tables import Table
from pitwall.streaming.runner import upsert_into

BURST_IDLE_MS = 20_000

_OFFSETS_PER_RANGE = 1_000_000


def maintain_hourly_quality(
    messages: DataFrame,
    quality_table: Table,
    alert_percent: float = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts per topic of messages that are undecodable, fail silver validation or are accepted."""
    decoded_df = with_required_fields(
        decode(messages, ["record_id", "event_ts", "Driver", "LapNumber", "LapTime"])
    )
    counts_df = decoded_df.groupBy(
        "topic", F.window("msg_timestamp", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(~is_decodable()).alias("undecodable"),
        F.count_if(is_decodable() & is_rejected()).alias("rejected"),
        F.count_if(is_decodable() & ~is_rejected()).alias("accepted"),
    )
    exceeds_threshold = (F.col("undecodable") + F.col("rejected")) * 100 > F.col(
        "messages"
    ) * alert_percent
    return upsert_into(
        counts_df.withColumn("alert", exceeds_threshold),
        quality_table,
        ["topic", "hour_start"],
        interval,
    )


def maintain_deliveries(
    messages: DataFrame,
    records: DataFrame,
    deliveries_table: Table,
    deadline_seconds: int = 60,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each message's bronze record count (`copies`) and `status`: `on_time`, `late`, `untimed` or `missing`.

    Both streams are unioned and aggregated per offset. Unlike a stream-stream outer join, this needs no
    watermark: a message is reported as missing immediately and updated whenever its record arrives.
    """
    sent_df = messages.select(*MESSAGE_ID_COLUMNS, "msg_timestamp")
    ingested_df = records.select(
        F.col("_kafka_topic").alias("topic"),
        F.col("_kafka_partition").alias("msg_partition"),
        F.col("_kafka_offset").alias("msg_offset"),
        parse_timestamp(F.col("_bronze_written_at")).alias("written_at"),
    ).dropna(subset=list(MESSAGE_ID_COLUMNS))
    reconciled_df = (
        sent_df.unionByName(ingested_df, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID_COLUMNS)
        .agg(
            F.max("msg_timestamp").alias("sent_at"),
            F.count_if(F.isnull("msg_timestamp")).alias("copies"),
            F.min("written_at").alias("first_written_at"),
        )
    )
    delay_us = F.unix_micros("first_written_at") - F.unix_micros("sent_at")
    status = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.isnull("first_written_at"), "untimed")
        .when(delay_us <= deadline_seconds * 1_000_000, "on_time")
        .otherwise("late")
    )
    status_df = (
        reconciled_df.filter(F.isnotnull("sent_at"))
        .withColumn("status", status)
        .drop("sent_at")
    )
    # Offsets in a micro-batch are close together, so bucketing by offset range limits each write to a few buckets.
    bucketed_table = deliveries_table.bucketed_by(
        [*TOPIC_PARTITION_KEY, f"msg_offset div {_OFFSETS_PER_RANGE}"]
    )
    return upsert_into(status_df, bucketed_table, MESSAGE_ID_COLUMNS, interval)


def maintain_activity(
    records: DataFrame, activity_table: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain each session's record count and first and last send times in tumbling windows of `BURST_IDLE_MS`.

    A gap within a window is too short to end a burst, so these aggregates are all `sessionize_bursts` needs. They
    are pre-aggregated before the shuffle, whereas a session window would send all of a session's records to one task.
    """
    sent_ms = F.col("_kafka_timestamp")
    activity_df = (
        records.filter(sent_ms.isNotNull())
        .groupBy(
            *SESSION, (sent_ms - F.pmod(sent_ms, F.lit(BURST_IDLE_MS))).alias("slot_ms")
        )
        .agg(
            F.min(sent_ms).alias("first_sent_ms"),
            F.max(sent_ms).alias("last_sent_ms"),
            F.count("*").alias("records"),
        )
    )
    return upsert_into(
        activity_df,
        activity_table.bucketed_by(SESSION),
        [*SESSION, "slot_ms"],
        interval,
    )


def sessionize_bursts(activity_df: DataFrame) -> DataFrame:
    """Merge each session's activity windows into publishing bursts wherever the gap is under `BURST_IDLE_MS`."""
    window_spec = Window.partitionBy(*SESSION).orderBy("slot_ms")
    gap_ms = F.col("first_sent_ms") - F.lag("last_sent_ms").over(window_spec)
    return (
        activity_df.withColumn("after_pause", gap_ms >= BURST_IDLE_MS)
        .withColumn("burst", F.count_if("after_pause").over(window_spec))
        .groupBy(*SESSION, "burst")
        .agg(
            F.min("first_sent_ms").alias("first_sent_ms"),
            F.max("last_sent_ms").alias("last_sent_ms"),
            F.sum("records").alias("records"),
        )
        .drop("burst")
    )
