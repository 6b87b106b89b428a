"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. Those that share an LSH band become candidates,
which are then filtered using 64-byte odd sketches. Only the remaining candidates are shingled again, and each
shingle set is shuffled to its single candidate cluster, where matches are verified exactly.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import list_column, rebatch_by_text_size
from pitwall.llm.corpus import map_texts, deduplicate_texts_by_id, exclude_documents
from pitwall.llm.group_links import assign_blocks, find_spanning_edges
from pitwall.llm.sketches import (
    JaccardThreshold,
    compute_minhash_samples,
    build_odd_sketches,
    build_shingle_sets,
)
from pitwall.operators.components import component_roots
from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.picks import first_per_key
from pitwall.scratch import stage, staged_result

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
BLOCK_DOCUMENTS = 256

# A set of this many shingles adds the weight of one extra document to a block.
_TYPICAL_SHINGLES = 512
_BATCH_BYTES = 2 * 1024 * 1024
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


@staged_result
def near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the connected components of documents whose shingle sets meet the Jaccard `similarity` threshold.

    Each document gets `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept`
    (whether that id is its own). There are no false positives. The false negative rate is about one in a million
    at the threshold and far lower above it. `block_documents` limits task memory without affecting the result.

    A null text or one without words has no shingles and no matches. Rows with the same id are deduplicated to
    the one with the maximum text. Rows with a null id are never matched and always kept.
    """
    threshold = JaccardThreshold(similarity)
    texts_df = deduplicate_texts_by_id(documents)
    signatures_df = stage(_compute_signatures(texts_df, threshold, shingle_words))
    unique_df = stage(
        first_per_key(
            signatures_df.filter(F.col("digest").isNotNull()), ["digest"], ["doc_id"]
        )
    )

    bands_df = unique_df.select(
        F.explode("bands").alias("group"),
        "doc_id",
        F.lit(1 / block_documents).alias("weight"),
    )
    sketches_df = unique_df.select("doc_id", F.col("sketch").alias("payload")).join(
        _stage_block_assignments(bands_df), "doc_id"
    )
    clusters_df = component_roots(
        find_spanning_edges(sketches_df, threshold.sketches_agree)
    )

    candidates_df = clusters_df.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("doc_id")
    )
    weight = F.least(
        (1 + F.col("n_shingles") / _TYPICAL_SHINGLES) / block_documents, F.lit(1.0)
    )
    members_df = stage(
        candidates_df.distinct().join(
            unique_df.select("doc_id", weight.alias("weight")), "doc_id"
        )
    )
    shingles_df = _with_shingle_sets(
        texts_df.join(_stage_block_assignments(members_df), "doc_id"), shingle_words
    )
    components_df = component_roots(
        find_spanning_edges(shingles_df, threshold.sets_agree)
    )

    roots_df = unique_df.select("digest", F.col("doc_id").alias("node")).join(
        components_df, "node", "left"
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return signatures_df.join(roots_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows of the documents that `near_duplicates` marks as `kept`, preserving all columns."""
    return exclude_documents(
        documents, near_duplicates(documents, similarity).filter(~F.col("kept"))
    )


def _compute_signatures(
    texts_df: DataFrame, threshold: JaccardThreshold, shingle_words: int
) -> DataFrame:
    """Compute each row's band keys, sketch and shingle set `digest` (null if the id is null or the set is empty)."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            samples = compute_minhash_samples(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "bands": _rows_as_lists(threshold.band_keys(samples)),
                    "sketch": _rows_as_lists(build_odd_sketches(samples)),
                }
            )

    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return map_texts(texts_df, compute_batch_signatures, _SIGNATURE_SCHEMA).withColumn(
        "digest", F.when(is_matchable, F.col("digest"))
    )


def _stage_block_assignments(members_df: DataFrame) -> DataFrame:
    return broadcast_if_small(stage(assign_blocks(members_df)))


def _with_shingle_sets(candidates_df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `text` column with a `payload` column containing its shingle set."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
            yield batch.drop_columns("text").append_column(
                "payload", list_column(shingles.view(np.int64), offsets)
            )

    return map_texts(
        candidates_df,
        add_shingles,
        f"{candidates_df.drop('text').schema.toDDL()}, payload array<long>",
    )


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
