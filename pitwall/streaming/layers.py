"""Streaming jobs for silver and gold. Each converges to its batch equivalent, regardless of late-arriving laps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.gold import GoldFolder, aggregate_gold
from pitwall.plans.medallion import Lakehouse, refresh_gold
from pitwall.plans.silver import (
    ARRIVAL_ORDER,
    SILVER_KEY,
    SilverTable,
    arrival_sort_key,
    deduplicate_laps,
    tie_breakers,
    valid_laps,
)
from pitwall.schemas import SESSION, SILVER_SCHEMA
from pitwall.scratch import stage
from pitwall.sources.topics import Topic
from pitwall.streaming.ingest import BronzeConsumer, Downstream
from pitwall.streaming.runner import checkpoint_location, for_each_batch

# Ingestion time depends on micro-batch boundaries, so it must not decide which duplicate is kept here.
_SEND_ORDER = ("_kafka_timestamp", "_kafka_partition", "_kafka_offset", "_kafka_topic")


def maintain_silver(
    records: DataFrame, silver: SilverTable, interval: str | None = None
) -> StreamingQuery:
    """Stream bronze records into silver, keeping the earliest valid record for each lap."""

    def write_batch(updates_df: DataFrame, _: int) -> None:
        updates_df = stage(updates_df)
        silver.replace(_candidate_session_keys(updates_df), updates_df.drop("sessions"))

    silver.prepare(SILVER_SCHEMA)
    return for_each_batch(
        _deduplicate_stream(records, ARRIVAL_ORDER),
        checkpoint_location(silver.location),
        write_batch,
        interval,
    )


def maintain_gold(
    laps: DataFrame, gold: GoldFolder, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of silver laps into the three gold tables, upserting only changed groups."""
    return for_each_batch(
        aggregate_gold(laps),
        checkpoint_location(gold.path),
        lambda batch_df, _: gold.upsert(batch_df),
        interval,
    )


def live_consumer(topic: Topic, lake: Lakehouse, group: str = "live") -> BronzeConsumer:
    """Create a bronze consumer that propagates each micro-batch to silver and the three gold tables.

    A batch scans only the buckets of the sessions it references. A duplicate written by another job is
    therefore detected if it has the same session, which is true of every record with a correct ID.
    """

    def write_batch(updates_df: DataFrame) -> None:
        existing_df = lake.silver.read(matching=_candidate_session_keys(updates_df))
        deduplicated_df = stage(
            deduplicate_laps(
                existing_df.unionByName(updates_df.drop("sessions")), _SEND_ORDER
            )
        )
        lake.silver.replace(_candidate_session_keys(updates_df), deduplicated_df)
        refresh_gold(lake)

    lake.silver.prepare(SILVER_SCHEMA)
    downstream = Downstream(
        lambda records: _deduplicate_stream(records, _SEND_ORDER), write_batch
    )
    return BronzeConsumer(topic, lake.bronze, group, downstream=downstream)


def _deduplicate_stream(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return a stream of the earliest valid record per ID, with all `sessions` seen across its duplicates.

    Both are held in Spark's state store, so a batch needs one lookup per ID instead of a table scan.
    There is no watermark because duplicates that arrive weeks later must still be detected.
    """
    earliest_lap = F.min(arrival_sort_key(order_by, then=tie_breakers(order_by))).alias(
        "lap"
    )
    deduplicated_df = (
        valid_laps(records)
        .groupBy(*SILVER_KEY)
        .agg(earliest_lap, F.collect_set(F.struct(*SESSION)).alias("sessions"))
    )
    return deduplicated_df.select(*SILVER_KEY, "lap.*", "sessions").select(
        *SILVER_SCHEMA.names, "sessions"
    )


def _candidate_session_keys(updates_df: DataFrame) -> DataFrame:
    """Return every (ID, session) key under which a stale record may be stored."""
    return updates_df.select(*SILVER_KEY, F.inline("sessions"))
