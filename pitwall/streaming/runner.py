"""Helpers for starting, awaiting and stopping streaming queries.

Every job checkpoints its progress and writes through an idempotent function.
Spark commits a micro-batch only after that function returns, so a job interrupted at any point
resumes without losing or duplicating rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitwall.scratch import scratch_scope
from pitwall.sources.tables import Table

_STATE_DEFAULTS = {
    # Keep state on executor disks instead of the heap, and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle, so a hot key emits one row per task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def checkpoint_location(output_dir: object) -> str:
    """Return a checkpoint path inside the output directory, so both are moved or deleted together."""
    return f"{output_dir}/_checkpoint"


def build_stream_writer(
    stream_df: DataFrame, checkpoint: object, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every `interval` (e.g. "3 seconds") or, if unset, processes available data and stops."""
    writer = stream_df.writeStream.option("checkpointLocation", str(checkpoint))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: object,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch (new rows or updated aggregates) and its ID."""
    writer = (
        build_stream_writer(stream_df, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(scratch_scope()(write_batch))
    )
    with _temporary_conf_defaults(
        stream_df.sparkSession, _state_defaults(stream_df.sparkSession)
    ):
        return writer.start()


def upsert_into(
    stream_df: DataFrame, table: Table, keys: Sequence[str], interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into `table`."""
    return for_each_batch(
        stream_df,
        checkpoint_location(table.location),
        lambda batch_df, _: table.upsert(batch_df, keys),
        interval,
    )


def finish(
    *queries: StreamingQuery, stop_when: Callable[[], bool] = lambda: False
) -> None:
    """Wait for the queries to terminate. Stop them all on failure, on interrupt or when `stop_when` returns true."""
    try:
        active_queries = list(queries)
        while active_queries and not stop_when():
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for stateful queries.

    Local mode uses one shuffle partition per core, because each partition has a state store and is never coalesced.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        return _STATE_DEFAULTS
    return {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys the user has not set. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
