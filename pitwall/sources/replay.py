"""Replay stored tables as streams to backfill a streaming job from historical data.

A file stream cannot split a file across micro-batches. A table with enough files is streamed in
place; otherwise its rows are first copied unchanged into more files in a working directory.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.timestamps import parse_timestamp
from pitwall.scratch import work_folder
from pitwall.sources.catalog import load, table_path
from pitwall.sources.file_streams import file_stream_reader
from pitwall.sources.topics import FolderTopic

DEFAULT_BATCHES = 3

_MAX_BATCH_FILES = 10_000
_MIN_FILE_ROWS, _MAX_FILE_ROWS = 4_000, 250_000


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the given columns of an input table in about `num_batches` micro-batches, in no particular order."""
    df = load(spark, data_dir, name).select(*columns)
    return _file_stream(
        df, *_prepare_batch_files(df, table_path(data_dir, name), num_batches)
    )


def replay_topic(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> FolderTopic:
    """Return the `lap_messages` table as a topic that is read in about `num_batches` micro-batches."""
    messages_df = load(spark, data_dir, "lap_messages")
    path, files_per_batch = _prepare_batch_files(
        messages_df, table_path(data_dir, "lap_messages"), num_batches
    )
    return FolderTopic(spark, path, batch_files=files_per_batch)


def replay_in_send_order(
    bronze_df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream bronze records in micro-batches ordered by send time, as required for watermarking.

    A missing send time falls back to ingestion time, then to event time. Within a batch,
    duplicates of a lap are adjacent and also sorted in send order.
    """
    fallback_times = (
        F.unix_millis(parse_timestamp(F.col(name)))
        for name in ("_bronze_written_at", "event_ts")
    )
    timestamped_df = bronze_df.withColumn(
        "sent_ms", F.coalesce("_kafka_timestamp", *fallback_times)
    )
    replay_dir = work_folder(bronze_df.sparkSession, "replay")
    files_per_batch, _ = _copy_layout(bronze_df, num_batches)
    sort_columns = ("record_id", "sent_ms", "_kafka_offset")
    for batch_df in split_in_order(timestamped_df, "sent_ms", num_batches):
        batch_df.repartitionByRange(
            files_per_batch, *sort_columns
        ).sortWithinPartitions(*sort_columns).write.parquet(str(replay_dir), "append")
    return _file_stream(bronze_df, str(replay_dir), files_per_batch)


def split_in_order(df: DataFrame, column: str, num_batches: int) -> Iterator[DataFrame]:
    """Split `df` into similarly sized batches over consecutive ranges of a numeric column, with nulls first."""
    value = F.col(column)
    fractions = [index / num_batches for index in range(num_batches)]
    lower_bounds = df.agg(F.percentile_approx(value, fractions, 100)).first()[0] or []
    boundaries = sorted(set(lower_bounds))[1:]
    remaining_df = df
    for boundary in boundaries:
        yield remaining_df.filter(value.isNull() | (value < boundary))
        remaining_df = df.filter(value >= boundary)
    yield remaining_df


def _prepare_batch_files(df: DataFrame, path: str, num_batches: int) -> tuple[str, int]:
    """Return the path to stream `df` from and the files per batch, copying it first if `path` has too few files."""
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        replay_dir = work_folder(df.sparkSession, "replay") / "rows"
        _, rows_per_file = _copy_layout(df, num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(str(replay_dir))
        path = str(replay_dir)
        num_files = len(replay_dir.names())
    return path, min(math.ceil(num_files / num_batches), _MAX_BATCH_FILES)


def _copy_layout(df: DataFrame, num_batches: int) -> tuple[int, int]:
    """Return the files per batch and rows per file for a copy, targeting one file per core within file size limits."""
    rows_per_batch = max(df.count(), 1) / num_batches
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows_per_batch / _MIN_FILE_ROWS),
    )
    files_per_batch = max(parallelism, math.ceil(rows_per_batch / _MAX_FILE_ROWS))
    return files_per_batch, math.ceil(rows_per_batch / files_per_batch)


def _file_stream(df: DataFrame, path: str, files_per_batch: int) -> DataFrame:
    return (
        file_stream_reader(df.sparkSession, files_per_batch)
        .schema(df.schema)
        .parquet(path)
    )
