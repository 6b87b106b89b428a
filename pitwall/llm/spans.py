"""Removal of byte spans from texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    binary_column,
    flatten_to_bytes,
    list_column,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from pitwall.llm.corpus import map_texts

_BATCH_BYTES = 8 * 1024 * 1024
_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `spans` from `documents`. Each span has a `doc_id`, `start` and exclusive `end` in UTF-8 bytes.

    Spans may overlap. Each input row yields `doc_id`, `n_bytes`, `n_removed`, the merged `removed` spans
    with their offsets in the original text, and the remaining bytes in `kept`.
    """
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(packed_span).alias("spans")
    )
    return map_texts(
        documents.join(spans_by_doc, "doc_id", "left"), _cut, _SPAN_REMOVAL_SCHEMA
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Results are sorted by group ID and start."""
    unique_ids, group_indices = np.unique(group_ids, return_inverse=True)
    starts = np.sort((group_indices << 32) + starts)
    ends = np.sort((group_indices << 32) + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return unique_ids[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        data, offsets = flatten_to_bytes(batch["text"])
        packed_spans = batch["spans"].flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        row_indices, starts, ends = merge_spans(
            row_indices, packed_spans >> 32, packed_spans & 0xFFFFFFFF
        )

        boundaries = np.column_stack(
            [offsets[row_indices] + starts, offsets[row_indices] + ends]
        ).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(cumulative_removed),
                "removed": list_column(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_offsets,
                ),
                "kept": binary_column(retained_bytes, offsets - cumulative_removed),
            }
        )
