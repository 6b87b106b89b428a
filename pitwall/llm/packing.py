"""Sequence packing that minimizes padding and balances compute cost across training sequences.

With attention restricted to each chunk, a chunk of n tokens costs n for the dense layers plus a multiple of
n squared. A training step waits for its most expensive sequence, so chunks are assigned, longest first, to
the lowest-cost sequence with enough capacity. Chunks are hash-partitioned into *pools* of bounded size, each
a representative sample of the corpus, and the pools are packed independently.
"""

import heapq
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    binary_column,
    flatten_to_bytes,
    lengths_to_offsets,
    ranges,
    rebatch_by_text_size,
)
from pitwall.llm.corpus import map_texts, count_text_bytes, deduplicate_texts_by_id
from pitwall.llm.dealing import group_round_robin
from pitwall.llm.tokenizing import Encoder

SEQUENCE_TOKENS = 1024
# A layer of width d costs 24 d^2 operations per token and 4 d per token pair; here d is 768.
ATTENTION_WEIGHT = 1 / (6 * 768)
POOL_BYTES = 8 * 1024 * 1024

_BATCH_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 64
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and pack the result into sequences of up to `capacity` tokens.

    Each output row is a chunk with its `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    assigned `sequence_id` and `offset`, and its token `ids` as little-endian 32-bit integers. Sequence ids are
    unique but not consecutive. A pool holds about `pool_bytes` of text and less than one sequence of padding.

    A null or empty text produces only `eos_token_id`. Rows with the same id are deduplicated to the one with the
    maximum text. Rows with a null id are packed as separate documents and keep their null id.
    """
    texts_df = deduplicate_texts_by_id(documents)
    encoder = Encoder(texts_df.sparkSession, tokenizer_file)
    n_pools = max(1, ceil(count_text_bytes(texts_df, per_row=_ROW_BYTES) / pool_bytes))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], eos_token_id)
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            text_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = ranges(0, chunk_counts) * capacity
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "start": starts,
                    "doc_tokens": token_counts[text_indices],
                    "ids": binary_column(
                        ids, np.append(offsets[text_indices] + starts, len(ids))
                    ),
                }
            )

    def pack_pool(pool_key: tuple[pa.Scalar], chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        data, bounds = flatten_to_bytes(chunks["ids"].combine_chunks())
        ids = data.view(encoder.id_type)
        bounds = bounds // encoder.id_type.itemsize
        assignments = pack_pieces(np.diff(bounds).tolist(), capacity, attention_weight)
        chunk_idx, chunk_offset, length, sequence_idx, sequence_offset = np.array(
            sorted(assignments), np.int64
        ).T
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk_idx),
                "start": chunks["start"].to_numpy()[chunk_idx] + chunk_offset,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk_idx),
                "sequence_id": sequence_idx * n_pools + pool_key[0].as_py(),
                "offset": sequence_offset,
                "ids": binary_column(ids.astype("<u4"), lengths_to_offsets(length)),
            }
        )

    chunks_df = map_texts(
        texts_df,
        tokenize_and_chunk,
        "doc_id long, start long, doc_tokens long, ids binary",
    )
    pooled_df = chunks_df.withColumn(
        "pool", F.pmod(F.hash("doc_id", "start", "ids"), F.lit(n_pools))
    )
    return group_round_robin(pooled_df, "pool", n_pools).applyInArrow(
        pack_pool, _PIECE_SCHEMA
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Concatenate chunks into sequences with `sequence_id`, token `ids`, and chunk `lengths` for attention masking."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_pieces(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack chunks into the fewest sequences, yielding (chunk_idx, chunk_offset, length, sequence_idx, sequence_offset).

    If a chunk fits in no sequence, it fills the one with the most free capacity and the remainder is requeued.
    """
    pending = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Chunks are processed longest first, so an available sequence stays available until it is assigned a chunk.
    unavailable = [
        (0, 0.0, sequence_idx) for sequence_idx in range(ceil(sum(lengths) / capacity))
    ]
    available: list[tuple[float, int, int]] = []

    while pending:
        neg_length, chunk_idx, chunk_offset = heapq.heappop(pending)
        remaining = -neg_length
        while unavailable and (
            unavailable[0][0] + remaining <= capacity or not available
        ):
            used, cost, sequence_idx = heapq.heappop(unavailable)
            heapq.heappush(available, (cost, used, sequence_idx))
        cost, used, sequence_idx = heapq.heappop(available)
        length = min(remaining, capacity - used)
        yield chunk_idx, chunk_offset, length, sequence_idx, used
        heapq.heappush(
            unavailable,
            (used + length, cost + length + attention_weight * length**2, sequence_idx),
        )
        if length < remaining:
            heapq.heappush(
                pending, (length - remaining, chunk_idx, chunk_offset + length)
            )
