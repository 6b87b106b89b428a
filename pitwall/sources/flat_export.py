"""Export a snapshot of text files to a flat directory, for tools that discover files with a simple glob."""

import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.filesystem import Location, ManagedPath
from pitwall.sources.growing_files import block_reader

FILE_BYTES = 32 * 1024 * 1024

_TASKS_PER_CORE = 2

_Batches = Iterator[pa.RecordBatch]


def write_flat_folder(
    files: DataFrame, output_dir: Location, file_bytes: int = FILE_BYTES
) -> None:
    """Copy the lines of each file, given by `path` and `length`, directly into `output_dir` under its `file_name`.

    Files with the same name are concatenated in path order. Output larger than `file_bytes` is split at line
    boundaries into `NAME.EXT`, `NAME+1.EXT` and so on, which bounds the data a task holds. Only byte ranges are
    shuffled, never lines. Each file is committed atomically, so tasks can safely run twice. The storage must
    be accessible through Arrow.
    """
    attempts_dir = ManagedPath(output_dir.spark, output_dir, "_attempts")
    attempts_dir.make_folder()
    # AQE would size partitions by these small metadata rows instead of by the byte ranges they describe.
    num_partitions = output_dir.spark.sparkContext.defaultParallelism * _TASKS_PER_CORE
    blocks_df = _assign_output_files(files, file_bytes).repartition(
        num_partitions, "file_name"
    )
    sorted_df = blocks_df.sortWithinPartitions("file_name", "path", "start")
    sorted_df.mapInArrow(
        _file_writer(attempts_dir.uri()), "file_name string"
    ).write.format("noop").mode("append").save()
    attempts_dir.remove()


def _assign_output_files(files: DataFrame, file_bytes: int) -> DataFrame:
    """Split the input files into blocks and assign each block an output `file_name`."""
    offset = F.col("before")
    length = F.col("length")
    part = F.col("part")
    offsets_df = files.withColumn(
        "before",
        F.sum(length).over(Window.partitionBy("file_name").orderBy("path")) - length,
    )
    parts = F.sequence(
        F.floor(offset / file_bytes), F.floor((offset + length - 1) / file_bytes)
    )
    part_name = F.regexp_replace(
        "file_name",
        F.lit(r"\A(.*?)(\.[^.]*)?\z"),
        F.concat(F.lit("$1+"), part, F.lit("$2")),
    )
    return offsets_df.withColumn("part", F.explode(parts)).select(
        F.when(part > 0, part_name).otherwise(F.col("file_name")).alias("file_name"),
        "path",
        "length",
        F.lit(0).alias("position"),
        F.greatest(part * file_bytes - offset, F.lit(0)).alias("start"),
        F.least((part + 1) * file_bytes - offset, length).alias("end"),
    )


def _file_writer(attempts_uri: str) -> Callable[[_Batches], _Batches]:
    """Return a `mapInArrow` function that writes sorted blocks to an attempt directory and commits each file by rename."""
    read_block = block_reader(as_scan=True)

    def write_files(batches: _Batches) -> _Batches:
        fs, attempts_dir = FileSystem.from_uri(attempts_uri)
        attempt_dir = f"{attempts_dir}/{uuid.uuid4().hex}"
        output_dir = attempts_dir.rpartition("/")[0]
        written_names = []
        fs.create_dir(attempt_dir)
        for name, blocks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file_name"),
        ):
            chunks = (chunk for block in blocks for chunk, _ in read_block(block))
            if first_chunk := next(chunks, None):
                with fs.open_output_stream(
                    f"{attempt_dir}/{name}", compression=None
                ) as stream:
                    stream.write(first_chunk)
                    stream.writelines(chunks)
                written_names.append(name)
        # All tasks move files into the same directory, so renaming after every write would cause contention.
        for name in written_names:
            if fs.get_file_info(f"{output_dir}/{name}").type == FileType.NotFound:
                fs.move(f"{attempt_dir}/{name}", f"{output_dir}/{name}")
        yield from ()

    return write_files
