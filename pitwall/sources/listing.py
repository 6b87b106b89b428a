"""Distributed file listing. A Spark scan would collect the status of every file on the driver."""

from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.filesystem import Location

# Subdirectories up to this depth are repartitioned across tasks; deeper ones are listed by the task that finds them.
_REPARTITION_LEVELS = 2
_BATCH_ENTRIES = 10_000
_ENTRY_SCHEMA = "path string, length long"

_Batches = Iterator[pa.RecordBatch]


def list_files(directory: Location, recursive: bool = True) -> DataFrame:
    """Return the URL-decoded `path`, `length` and Spark-style `_metadata` of each file that a scan would read.

    Empty and hidden files are excluded. The storage must be accessible through Arrow.
    """
    spark = directory.spark
    root_df = spark.range(1, numPartitions=1).select(
        F.lit(unquote(directory.uri())), F.lit(None).cast("long")
    )
    entries_df = root_df.toDF("path", "length").mapInArrow(
        _folder_lister(False), _ENTRY_SCHEMA
    )
    for level in range(1, _REPARTITION_LEVELS + 1) if recursive else ():
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = repartitioned_df.mapInArrow(
            _folder_lister(level == _REPARTITION_LEVELS), _ENTRY_SCHEMA
        )
    return with_metadata(entries_df.filter(F.col("length") > 0))


def with_metadata(df: DataFrame) -> DataFrame:
    """Add a `_metadata` column derived from `path`, so that file scan predicates also work on these rows."""
    metadata = F.struct(
        F.col("path").alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
    )
    return df.withColumn("_metadata", metadata)


def _folder_lister(recursive: bool) -> Callable[[_Batches], _Batches]:
    """Return a `mapInArrow` function that replaces each directory (an entry with a null length) with its contents."""

    def is_hidden(name: str) -> bool:
        return (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )

    def list_directory(directory: str) -> Iterator[tuple[str, int | None]]:
        fs, path = FileSystem.from_uri(quote(directory, safe="/:@"))
        for entry in fs.get_file_info(FileSelector(path)):
            if is_hidden(name := entry.base_name):
                continue
            if entry.is_file:
                yield f"{directory}/{name}", entry.size
            elif entry.type == FileType.Directory:
                yield from (
                    list_directory(f"{directory}/{name}")
                    if recursive
                    else [(f"{directory}/{name}", None)]
                )

    def expand_directories(batches: _Batches) -> _Batches:
        input_entries = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["length"].to_pylist())
        )
        expanded_entries = (
            entry
            for path, length in input_entries
            for entry in (list_directory(path) if length is None else [(path, length)])
        )
        while entries := list(islice(expanded_entries, _BATCH_ENTRIES)):
            paths, lengths = zip(*entries)
            yield pa.record_batch(
                {"path": pa.array(paths), "length": pa.array(lengths, pa.int64())}
            )

    return expand_directories
