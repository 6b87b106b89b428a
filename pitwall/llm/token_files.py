"""Per-document token counts for flat, unindexed token files with a separator after each document.

Files are scanned in blocks, and each task reads only its own byte ranges. A document may span any number
of blocks, so a prefix scan over one summary row per block gives each block the number of documents that
ended before it and the end offset of the last one.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import list_column
from pitwall.scratch import stage

BLOCK_TOKENS = 4 * 1024 * 1024

_MAX_BLOCKS_PER_TASK = 32


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `length` in bytes of the files in a directory or glob without reading their contents."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def document_token_counts(
    files: DataFrame,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in `files` (from `list_token_files`), reading IDs as the NumPy `token_dtype`.

    Each row has the file `path`, the document's zero-based `ordinal` in that file, its `start` token offset,
    `n_tokens` excluding the separator, and whether it is `terminated` by a separator. Only the last document
    in a file can be unterminated.

    Two consecutive separators delimit an empty document. Empty files, incomplete trailing token IDs and rows
    with a null path or length are ignored. Files are deduplicated by path.
    """
    bytes_per_token = np.dtype(token_dtype).itemsize
    blocks = stage(
        files.groupBy("path")
        .agg(F.expr(f"max(length) div {bytes_per_token}").alias("file_tokens"))
        .filter(F.col("path").isNotNull() & (F.col("file_tokens") > 0))
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            block_start = block["first"]
            block_end = min(block["first"] + block_tokens, block["file_tokens"])
            token_ids = np.frombuffer(
                _read(
                    block["path"],
                    block_start * bytes_per_token,
                    block_end * bytes_per_token,
                ),
                token_dtype,
            )
            ends = block_start + np.flatnonzero(token_ids == separator)
            if block_end == block["file_tokens"] and token_ids[-1] != separator:
                ends = np.append(ends, block_end)
            summary = {
                **block,
                "n_ends": len(ends),
                "last_end": int(ends.max(initial=-1)),
            }
            yield pa.RecordBatch.from_pylist([summary]).append_column(
                "ends", list_column(ends, [0, len(ends)])
            )

    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _MAX_BLOCKS_PER_TASK,
    )
    scanned_df = blocks.repartition(num_partitions, "path", "first").mapInArrow(
        find_document_ends,
        "path string, file_tokens long, first long, n_ends long, last_end long, ends array<long>",
    )
    return _merge_block_counts(stage(scanned_df))


def _read(uri: str, start: int, end: int) -> bytes:
    filesystem, path = FileSystem.from_uri(quote(uri, safe="/:@"))
    with filesystem.open_input_file(path) as file:
        data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise OSError(f"{uri} is shorter than its listed length")
    return data


def _merge_block_counts(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan_df = blocks.select(
        "path",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "ended_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    start = F.coalesce(F.get("ends", F.col("index") - 1), "end_before") + 1
    return (
        blocks.join(prefix_scan_df, ["path", "first"])
        .select("*", F.posexplode("ends").alias("index", "end"))
        .select(
            "path",
            (F.col("ended_before") + F.col("index")).alias("ordinal"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
    )
