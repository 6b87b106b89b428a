"""A text sink that routes each row to the file given by its `file_name` column.

Bronze shards are identified by file name, which Spark's text writer cannot set. It can only create a
partition directory per name, and creating, committing and later listing a directory for every driver of
every session costs far more than the data itself. Tasks therefore write the files directly wherever Arrow
can rename a directory. Other storage, including object stores, falls back to Spark's writer and committer.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.filesystem import Location, ManagedPath

_TASK_FOLDER = "part-"
_NAME_FOLDER = "file_name="

_Batches = Iterator[pa.RecordBatch]


def write_named_files(
    lines: DataFrame, output_dir: Location, order: Sequence[str] = ()
) -> None:
    """Write each `line_text` to its `file_name` in a new directory, sorted by `order` within each file.

    Lines are shuffled by file name, and AQE splits a skewed name across several tasks. Each task attempt
    writes to its own hidden directory, and the first to finish renames it to the task's output path.
    `output_dir` is committed only after all tasks finish, so executor loss and speculative execution
    cannot drop or duplicate lines.
    """
    sorted_df = lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", *order
    )
    with output_dir.draft() as staging_dir:
        attempts_dir = ManagedPath(output_dir.spark, staging_dir, "_attempts")
        attempts_dir.make_folder()
        if uri := _arrow_uri(attempts_dir):
            encoded_df = sorted_df.select(
                "file_name",
                F.concat("line_text", F.lit("\n")).cast("binary").alias("line"),
            )
            encoded_df.mapInArrow(_part_writer(uri), "part string").write.format(
                "noop"
            ).mode("append").save()
        else:
            sorted_df.select("file_name", "line_text").write.mode("append").partitionBy(
                "file_name"
            ).text(str(staging_dir))
        attempts_dir.remove()


def scanned_file_name() -> Column:
    """Return the file name that a scanned row was written under, by this sink or by any other tool."""
    parent = _path_segment(2)
    partition_value = F.substr(parent, F.lit(len(_NAME_FOLDER) + 1))
    return F.when(parent.startswith(_NAME_FOLDER), partition_value).otherwise(
        F.col("_metadata.file_name")
    )


def scanned_folder() -> Column:
    """Return the name of this sink's output directory for a scanned row, or null if this sink did not write it."""
    parent = _path_segment(2)
    return F.when(
        parent.startswith(_TASK_FOLDER) | parent.startswith(_NAME_FOLDER),
        _path_segment(3),
    )


def arrow_reaches(directory: Location) -> bool:
    """Return whether tasks can access the directory's files through Arrow."""
    return _arrow_uri(directory) is not None


def _path_segment(index_from_end: int) -> Column:
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -index_from_end), "/", 1
    )


def _arrow_uri(directory: Location) -> str | None:
    """Return a Spark-created directory's URI if Arrow finds it on a filesystem that supports renames, else None."""
    uri = directory.uri()
    if not uri.startswith(("file:", "hdfs:", "viewfs:")):
        return None
    try:
        fs, path = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(path).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def _part_writer(attempts_uri: str) -> Callable[[_Batches], _Batches]:
    """Return a `mapInArrow` function that writes sorted lines to a new attempt directory and commits it by rename."""

    def iter_chunks(batches: _Batches) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"].cast(pa.binary())
            )
            yield from zip(
                runs.values.to_pylist(), pc.binary_join(lines, b"").to_pylist()
            )

    def write_partition(batches: _Batches) -> _Batches:
        fs, attempts_dir = FileSystem.from_uri(attempts_uri)
        # Use a hidden name: if two attempts race to commit, HDFS moves the second directory inside the first.
        attempt_dir = f"{attempts_dir}/_{uuid.uuid4().hex}"
        fs.create_dir(attempt_dir)
        for name, chunks in groupby(iter_chunks(batches), key=lambda chunk: chunk[0]):
            with fs.open_output_stream(
                f"{attempt_dir}/{name}", compression=None
            ) as stream:
                for _, content in chunks:
                    stream.write(content)

        part_dir = f"{attempts_dir.rpartition('/')[0]}/{_TASK_FOLDER}{TaskContext.get().partitionId():05d}"
        if fs.get_file_info(part_dir).type == FileType.NotFound:
            fs.move(attempt_dir, part_dir)
        yield pa.record_batch({"part": [part_dir]})

    return write_partition
