"""Read lines from listed text files, including files another process appends to, which Spark would never reread."""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 * 1024 * 1024

_READ_AHEAD_BYTES = 64 * 1024
_BATCH_BYTES = 1024 * 1024


def read_complete_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read newline-terminated lines as `path`, `line_text` and `position`, the end offset of the line's chunk.

    `files` holds each file's `path`, the `position` of its first unread line and its current `length`. Only that
    byte range is read, in blocks distributed across tasks. A line belongs to the block it starts in.
    """
    return _read_lines(files, block_bytes, as_scan=False).drop("number")


def read_all_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read files given by `path` and `length` like a Spark text scan, with much lower per-file overhead.

    Returns the columns of `read_complete_lines`, plus a `number` that orders lines with the same `position`.
    """
    return _read_lines(
        files.select("path", "length", F.lit(0).cast("long").alias("position")),
        block_bytes,
        as_scan=True,
    )


def block_reader(as_scan: bool) -> Callable[[dict], Iterator[tuple[bytes, int]]]:
    """Return a function that yields chunks of the complete lines beginning between a block's `start` and `end`.

    Each chunk is non-empty, exceeds `_BATCH_BYTES` by at most one line, and is paired with its end offset.
    A block also includes its file's `path`, `position` and `length`. With `as_scan`, reading matches Spark's text
    source: the last line needs no trailing newline, and a leading byte order mark is stripped.
    """

    def read_block(block: dict) -> Iterator[tuple[bytes, int]]:
        fs, path = FileSystem.from_uri(quote(block["path"], safe="/:@"))
        is_first_block = block["start"] == block["position"]
        end = block["end"]
        with BufferedReader(fs.open_input_file(path), _READ_AHEAD_BYTES) as file:
            # For later blocks, seek back one byte to detect whether the block starts on a line boundary.
            file.seek(block["start"] - (not is_first_block))
            if not is_first_block:
                file.readline(end - file.tell())
            while (start := file.tell()) < end:
                chunk = file.read(min(_BATCH_BYTES, end - start) - 1)
                chunk += file.readline(block["length"] - file.tell())
                if as_scan and start == 0:
                    chunk = chunk.removeprefix(BOM_UTF8)
                partial_line_bytes = len(chunk) - chunk.rfind(b"\n") - 1
                if as_scan and partial_line_bytes:
                    yield chunk + b"\n", file.tell()
                elif len(chunk) > partial_line_bytes:
                    yield chunk[
                        : len(chunk) - partial_line_bytes
                    ], file.tell() - partial_line_bytes
                if not chunk.endswith(b"\n"):
                    break

    return read_block


def _read_lines(files: DataFrame, block_bytes: int, as_scan: bool) -> DataFrame:
    read_block = block_reader(as_scan)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            for chunk, position in read_block(block):
                rows.append(
                    {
                        "path": block["path"],
                        "lines": chunk.split(b"\n")[:-1],
                        "position": position,
                    }
                )
                buffered_bytes += len(block["path"]) + len(chunk)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    blocks_df = (
        files.filter(F.col("length") > F.col("position"))
        .withColumn(
            "start",
            F.explode(F.sequence("position", F.col("length") - 1, F.lit(block_bytes))),
        )
        .withColumn("end", F.least(F.col("start") + block_bytes, "length"))
    )
    return (
        blocks_df.repartition(
            files.sparkSession.sparkContext.defaultParallelism, "path", "start"
        )
        .mapInArrow(read_partition, "path string, lines array<binary>, position long")
        .select(
            "path",
            F.posexplode(F.col("lines").cast("array<string>")).alias(
                "number", "line_text"
            ),
            "position",
        )
    )
