"""Topic audits: payload schema drift, event lateness and consumer lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from pitwall.functions.json_text import object_members, outline
from pitwall.functions.numbers import quotient
from pitwall.functions.timestamps import parse_timestamp
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.operators.sliced_window import (
    group_max,
    group_min,
    max_before,
    min_before,
    running_sum,
    sliced_window,
)
from pitwall.plans.messages import decode, is_decodable, message_text
from pitwall.schemas import LAP_EVENT_SCHEMA, MESSAGE_ID_COLUMNS, TOPIC_PARTITION_KEY
from pitwall.scratch import stage
from pitwall.sources.topics import committed_positions

ALLOWED_LATENESS_SECONDS = (1, 10, 60, 600, 3600, 86400)

_ALLOWED_JSON_TYPES = {
    StringType(): ["string"],
    IntegerType(): ["integer"],
    DoubleType(): ["integer", "number"],
}
_OFFSETS_PER_BLOCK = 1024


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the schema `status`, message count and first/last seen times per payload field and JSON type.

    Fields are checked against the lap event schema. Messages are first aggregated by JSON structure
    (`outline`), so only the few distinct structures need to be exploded into fields.
    """
    outline_counts = (
        decode(messages, fields=())
        .filter(is_decodable())
        .groupBy(outline(message_text()).alias("outline"))
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn("members", object_members(F.col("outline")))
    )

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice("names", index + 2, F.size("names")), member["name"]
        )

    def build_missing_field(name: Column) -> Column:
        return F.struct(name.alias("name"), F.lit("missing").alias("json_type"))

    present_fields = F.filter("members", is_last_occurrence)
    missing_fields = F.transform(
        F.array_except(F.lit(LAP_EVENT_SCHEMA.names), "names"), build_missing_field
    )
    return (
        outline_counts.withColumn("names", F.col("members.name"))
        .select(
            "messages",
            "first_seen",
            "last_seen",
            F.inline(F.concat(present_fields, missing_fields)),
        )
        .groupBy(
            F.col("name").alias("field_name"),
            "json_type",
            _field_status().alias("status"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _field_status() -> Column:
    name = F.col("name")
    json_type = F.col("json_type")
    status = F.when(~name.isin(LAP_EVENT_SCHEMA.names), "unknown").when(
        json_type.isin("null", "missing"), "absent"
    )
    for field in LAP_EVENT_SCHEMA:
        status = status.when(
            (name == field.name) & json_type.isin(_ALLOWED_JSON_TYPES[field.dataType]),
            "ok",
        )
    return status.otherwise("wrong_type")


def profile_event_lateness(
    messages: DataFrame, allowed_seconds: tuple[int, ...] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the events that each watermark delay would drop, per partition.

    Lateness is how far an event lags the maximum event time at earlier offsets in the same partition.
    """
    event_us = F.unix_micros(parse_timestamp(F.col("event_ts")))
    events = (
        with_pushdown_barrier(decode(messages, ["event_ts"]), event_us=event_us)
        .select(*MESSAGE_ID_COLUMNS, "event_us")
        .dropna()
    )
    with_running_max = sliced_window(
        stage(events),
        TOPIC_PARTITION_KEY,
        ["msg_offset"],
        newest_us=max_before("event_us"),
    )
    lateness = F.greatest(F.col("newest_us") - F.col("event_us"), F.lit(0))
    late_counts = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.count_if(lateness > seconds * 10**6).alias("late_messages"),
        )
        for seconds in allowed_seconds
    ]
    return (
        with_running_max.groupBy(*TOPIC_PARTITION_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.max(lateness).alias("max_lateness_us"),
            F.array(*late_counts).alias("losses"),
        )
        .select("*", F.inline("losses"))
        .select(
            *TOPIC_PARTITION_KEY,
            "allowed_seconds",
            "messages",
            "late_messages",
            "max_lateness_us"
        )
    )


def compute_consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the lag and the unread offsets lost to retention per consumer group and committed partition.

    Committed offsets and messages are unioned and summed per partition in descending offset order,
    so the cost scales with groups plus messages rather than groups times messages. Offset blocks
    that contain no committed offset are pre-aggregated to a single row.
    """
    partition_key = list(TOPIC_PARTITION_KEY)
    positions = stage(committed_positions(commits))
    commit_blocks = positions.select(
        *partition_key,
        quotient(F.col("next_offset"), _OFFSETS_PER_BLOCK).alias("block")
    ).distinct()
    offset_ranges = (
        messages.withColumn("block", quotient(F.col("msg_offset"), _OFFSETS_PER_BLOCK))
        .join(
            commit_blocks.withColumn("is_entered", F.lit(True)),
            [*partition_key, "block"],
            "left",
        )
        .groupBy(
            *partition_key,
            "block",
            F.when(F.col("is_entered"), F.col("msg_offset")).alias("single")
        )
        .agg(
            F.min("msg_offset").alias("next_offset"),
            (F.max("msg_offset") + 1).alias("stretch_end"),
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("oldest"),
        )
        .drop("block", "single")
    )
    ranges_and_positions = offset_ranges.unionByName(
        positions.withColumn("messages", F.lit(0)), allowMissingColumns=True
    )
    running_totals = sliced_window(
        stage(ranges_and_positions),
        partition_key,
        # Sort by descending offset. Ranges have a null group name, so they sort before groups at the same offset.
        [F.bitwise_not("next_offset"), "group_name"],
        end_offset=group_max("stretch_end"),
        unread_messages=running_sum("messages"),
        oldest_unread_at=min_before("oldest"),
        first_retained=group_min(F.when(F.col("messages") > 0, F.col("next_offset"))),
    )
    expired_offsets = F.col("first_retained") - F.least("next_offset", "first_retained")
    return running_totals.filter(F.isnotnull("group_name")).select(
        *positions.columns,
        "end_offset",
        "unread_messages",
        "oldest_unread_at",
        expired_offsets.alias("expired_offsets")
    )
