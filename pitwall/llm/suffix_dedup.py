"""Cross-document exact substring deduplication using a sample sort of all suffixes.

Sampled suffixes serve as splitters that range-partition the others by their leading key, so bucket size
stays bounded however often a passage repeats. Each bucket is sorted with multikey quicksort, which makes
equal suffixes adjacent. Duplicates that cross a bucket boundary are detected by comparing them with the
splitter, which is the last suffix of the previous bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import flatten_to_bytes, is_run_start, rebatch_by_text_size
from pitwall.llm.corpus import map_texts, deduplicate_texts_by_id
from pitwall.llm.dealing import group_round_robin
from pitwall.llm.multikey_sort import DIGIT_BYTES, view_as_digits, rank_strings
from pitwall.llm.spans import merge_spans, remove_spans
from pitwall.llm.suffix_runs import KEY_BYTES, MAX_WIDTH, Runs
from pitwall.scratch import staged_result

MATCH_BYTES = 50
BUCKET_SUFFIXES = 2_000_000
MAX_SPLITTERS = 16_383

_SAMPLES_PER_SPLITTER = 32
_BATCH_BYTES = 8 * 1024 * 1024
_RUN_SPLIT_BATCH_SIZE = 16_384


def remove_repeated_strings(
    documents: DataFrame,
    width: int = MATCH_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    max_splitters: int = MAX_SPLITTERS,
) -> DataFrame:
    """Remove all bytes covered by a `width`-byte substring that also occurs in a document with a smaller ID.

    Matches are computed on the original input and never span documents; repeats within a single document
    are retained. The output schema is that of `remove_spans`. The `kept` column is binary because a match
    may end inside a multibyte character.

    Rows are deduplicated by ID, keeping the maximum text. Rows with a null ID are excluded from matching and
    returned intact, and null text is treated as empty. `bucket_suffixes` bounds per-task memory and
    `max_splitters` bounds the sample size; neither affects the result.
    """
    if not KEY_BYTES <= width <= MAX_WIDTH:
        raise ValueError(f"width must be between {KEY_BYTES} and {MAX_WIDTH} bytes")
    rows = deduplicate_texts_by_id(documents)
    rows_with_id = rows.filter(F.col("doc_id").isNotNull())
    return remove_spans(
        rows,
        _find_repeated_spans(
            rows_with_id,
            _sample_splitters(rows_with_id, width, bucket_suffixes, max_splitters),
        ),
    )


@dataclass(frozen=True)
class _Splitters:
    """Sorted suffixes that mark the inclusive upper bound of each bucket.

    If the corpus needs more buckets than the splitter limit allows, each bucket is hash-partitioned by key
    into `parts` partitions.
    """

    suffixes: Runs
    parts: int

    def all_parts(self) -> int:
        return (len(self.suffixes) + 1) * self.parts

    def deal(self, runs: Runs) -> Iterator[tuple[Runs, np.ndarray]]:
        """Yield batches of runs with the target partition ID of each run."""
        boundaries = self.suffixes.keys()
        keys = runs.keys()
        buckets = np.searchsorted(boundaries, keys)
        on_boundary = buckets < len(boundaries)
        on_boundary[on_boundary] = boundaries[buckets[on_boundary]] == keys[on_boundary]
        yield self._in_parts(runs[~on_boundary], buckets[~on_boundary])

        # Runs that share a splitter's key are partitioned suffix by suffix. They include heavily repeated
        # passages, so resolve duplicates within the batch first.
        runs = runs[on_boundary]
        is_duplicate = _is_duplicate_run(runs, buckets[on_boundary])
        yield runs[is_duplicate].settled(), runs.fields["doc"][
            is_duplicate
        ] % self.all_parts()
        runs = runs[~is_duplicate]
        boundaries = self.suffixes.sort_keys()
        for start in range(0, len(runs), _RUN_SPLIT_BATCH_SIZE):
            suffixes = runs[start : start + _RUN_SPLIT_BATCH_SIZE].singles()
            yield self._in_parts(
                suffixes, np.searchsorted(boundaries, suffixes.sort_keys())
            )

    def before(self, partition_id: int) -> Runs:
        """Return the splitter preceding this partition's bucket. The result is empty for the first bucket."""
        bucket = partition_id // self.parts
        return self.suffixes[max(bucket - 1, 0) : bucket]

    def _in_parts(self, runs: Runs, buckets: np.ndarray) -> tuple[Runs, np.ndarray]:
        key_tails = view_as_digits(runs.data)[
            runs.places + runs.fields["key"] + (KEY_BYTES - DIGIT_BYTES)
        ]
        key_hashes = (key_tails % np.uint64(2**31 - 1)).astype(np.int64)
        return runs, buckets * self.parts + key_hashes % self.parts


def _sample_splitters(
    rows: DataFrame, width: int, bucket_suffixes: int, max_splitters: int
) -> _Splitters:
    """Select evenly spaced suffixes from a bounded, sorted sample. Sampling affects only the bucket boundaries."""
    suffix_counts_df = rows.withColumn(
        "suffixes", F.octet_length("text").cast("long") - (width - 1)
    ).filter("suffixes > 0")
    total_suffixes = suffix_counts_df.agg(F.sum("suffixes")).first()[0] or 1
    num_buckets = min(ceil(total_suffixes / bucket_suffixes), max_splitters + 1)
    sample_size = num_buckets * _SAMPLES_PER_SPLITTER
    stride = ceil(total_suffixes / sample_size)
    sample = (
        suffix_counts_df.withColumn("first", F.floor(F.rand(0) * stride) + 1)
        .filter(F.col("first") <= F.col("suffixes"))
        .withColumn("place", F.explode(F.sequence("first", "suffixes", F.lit(stride))))
        .select(
            "doc_id",
            F.substring(
                F.col("text").cast("binary"), F.col("place").cast("int"), width
            ).alias("suffix"),
        )
        .limit(2 * sample_size)
        .toArrow()
    )
    sampled_runs = Runs.of_texts(
        sample["doc_id"].to_numpy(),
        *flatten_to_bytes(sample["suffix"].combine_chunks()),
        width,
    )
    splitter_indices = np.unique(
        np.arange(1, min(num_buckets, len(sampled_runs)))
        * len(sampled_runs)
        // num_buckets
    )
    splitters = Runs.unpack(
        [sampled_runs[np.argsort(sampled_runs.sort_keys())[splitter_indices]].pack()],
        width,
    )
    return _Splitters(
        splitters, parts=ceil(total_suffixes / bucket_suffixes / num_buckets)
    )


@staged_result
def _find_repeated_spans(rows: DataFrame, splitters: _Splitters) -> DataFrame:
    width = splitters.suffixes.width

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            suffixes = Runs.of_texts(
                batch["doc_id"].to_numpy(), *flatten_to_bytes(batch["text"]), width
            )
            yield from (
                _pack_runs_by_part(runs, partition_ids)
                for runs, partition_ids in splitters.deal(suffixes)
                if len(runs)
            )

    def find_partition_duplicates(
        group_key: tuple[pa.Scalar], blocks: pa.Table
    ) -> pa.Table:
        packed_runs = zip(blocks["fields"].to_pylist(), blocks["text"].to_pylist())
        duplicates = _find_bucket_duplicates(
            Runs.unpack(
                [splitters.before(group_key[0].as_py()).pack(), *packed_runs], width
            )
        )
        starts = duplicates["start"].astype(np.int64)
        spans = merge_spans(
            duplicates["doc"], starts, starts + duplicates["suffixes"] + (width - 1)
        )
        return pa.table(spans, ["doc_id", "start", "end"])

    blocks = map_texts(rows, partition_suffixes, "part int, fields binary, text binary")
    grouped_blocks = group_round_robin(blocks, "part", splitters.all_parts())
    return grouped_blocks.applyInArrow(
        find_partition_duplicates, "doc_id long, start long, end long"
    )


def _pack_runs_by_part(runs: Runs, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize the runs into one row per target partition."""
    order = np.argsort(partition_ids, kind="stable")
    group_starts = np.flatnonzero(is_run_start(partition_ids[order]))
    fields, text = zip(
        *(
            runs[order[start:end]].pack()
            for start, end in pairwise([*group_starts, len(order)])
        )
    )
    return pa.record_batch(
        {
            "part": partition_ids[order[group_starts]].astype(np.int32),
            "fields": fields,
            "text": text,
        }
    )


def _find_bucket_duplicates(runs: Runs) -> np.ndarray:
    """Return the fields of a bucket's runs and individual suffixes that also occur in an earlier document.

    The bucket is sorted by key, then by whole runs. Only unresolved runs are sorted suffix by suffix.
    """
    known_duplicates = runs[runs.fields["settled"]]
    runs = runs[~runs.fields["settled"]]
    key_ranks = rank_strings(
        runs.data,
        runs.places + runs.fields["key"],
        KEY_BYTES,
        np.zeros(len(runs), np.int8),
    )
    runs, key_ranks = _filter_shared_key_runs(runs, key_ranks)

    is_duplicate = _is_duplicate_run(runs, key_ranks)
    duplicate_runs, (runs, key_ranks) = runs[is_duplicate], _filter_shared_key_runs(
        runs[~is_duplicate], key_ranks[~is_duplicate]
    )

    suffixes = runs.singles()
    group_ids = (
        np.repeat(key_ranks, runs.fields["suffixes"]) * MAX_WIDTH
        + suffixes.fields["key"]
    )
    duplicate_suffixes = suffixes[
        _has_earlier_match(
            suffixes,
            rank_strings(suffixes.data, suffixes.places, suffixes.width, group_ids),
        )
    ]
    return np.concatenate(
        [known_duplicates.fields, duplicate_runs.fields, duplicate_suffixes.fields]
    )


def _is_duplicate_run(runs: Runs, key_ids: np.ndarray) -> np.ndarray:
    """Flag runs that occur in full in an earlier document. Runs with equal keys must have equal `key_ids`."""
    group_ids = key_ids * MAX_WIDTH + runs.fields["suffixes"]
    return _has_earlier_match(
        runs, rank_strings(runs.data, runs.places, runs.lengths(), group_ids)
    )


def _filter_shared_key_runs(
    runs: Runs, key_ranks: np.ndarray
) -> tuple[Runs, np.ndarray]:
    """Return the runs whose key occurs in more than one document, along with their key ranks."""
    is_shared = np.isin(
        key_ranks, key_ranks[_has_earlier_match(runs, key_ranks)], kind="table"
    )
    return runs[is_shared], key_ranks[is_shared]


def _has_earlier_match(runs: Runs, ranks: np.ndarray) -> np.ndarray:
    """Flag runs whose rank also occurs in a document with a smaller ID."""
    doc_ids = np.ascontiguousarray(runs.fields["doc"])
    min_doc_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return doc_ids > min_doc_ids[ranks]
