"""Corpus-wide deduplication of lines or paragraphs by content hash.

Text pasted into the middle of a line changes that line's hash, so selected word n-grams are also treated as
units. These *passages* are selected by content (winnowing; Schleimer et al., 2003), so the same ones are
picked wherever the text occurs. They can miss the ends of a duplicated span, so a second pass hashes every
n-gram that overlaps a duplicate passage whose context differs between occurrences.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    flatten_to_bytes,
    is_run_start,
    rebatch_by_text_size,
    sliding_window_argmin,
)
from pitwall.llm.corpus import map_texts, deduplicate_texts_by_id
from pitwall.llm.spans import remove_spans
from pitwall.llm.words import Words, mix64, rolling_hashes
from pitwall.operators.joins import broadcast_if_small, null_safe_join
from pitwall.scratch import stage, staged_result

MIN_WORDS = 4
SHORT_COPIES = 3
PASSAGE_WORDS = 20

# A unit includes its trailing newlines, so removing it does not leave a blank line.
_UNIT_DELIMITERS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+"),
}
_BATCH_BYTES = 4 * 1024 * 1024
_UNIT_SCHEMA = "doc_id long, start long, end long, high long, low long"


def remove_repeated_units(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    short_copies: int = SHORT_COPIES,
) -> DataFrame:
    """Keep only the first occurrence of each `line` or `paragraph`, ordered by `doc_id` and then by offset.

    Units are compared by their lowercased words. Those with fewer than `min_words` words may match by chance,
    so they count as duplicates only if they occur at least `short_copies` times. Blank units are kept.
    Unless `passage_words` is None, any duplicated span of at least twice that many words is also removed in
    full, regardless of position; spans of at least `passage_words` words may be removed. The output is that
    of `remove_spans`, with the remaining bytes decoded as `text`.

    Rows with the same id are deduplicated to the one with the maximum text. Rows with a null id are excluded
    from matching and returned intact. A null text is treated as empty.
    """
    rows = deduplicate_texts_by_id(documents)
    with_id_df = rows.filter(F.col("doc_id").isNotNull())
    duplicates_df = _find_duplicate_units(
        with_id_df, _UNIT_DELIMITERS[unit], min_words, passage_words, short_copies
    )
    spans_df = duplicates_df.filter("is_later").select("doc_id", "start", "end")
    if passage_words:
        spans_df = spans_df.union(
            _find_overlapping_duplicate_ngrams(
                with_id_df, duplicates_df.filter("at_edge"), passage_words
            )
        )
    return (
        remove_spans(rows, spans_df)
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )


@staged_result
def _find_duplicate_units(
    rows: DataFrame,
    unit_end: re.Pattern,
    min_words: int,
    passage_words: int | None,
    short_copies: int,
) -> DataFrame:
    """Return spans of units that repeat an earlier one (`is_later`) or lie at a duplicate's boundary (`at_edge`)."""

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            data, offsets = flatten_to_bytes(batch["text"])
            words = Words.of(data, offsets, _lower_case)
            starts, ends = _find_unit_spans(data, offsets, words, unit_end)
            is_short = (
                np.searchsorted(words.starts, ends)
                - np.searchsorted(words.starts, starts)
                < min_words
            )
            columns = _build_unit_columns(batch, offsets, words, starts, ends, seed=0)
            yield pa.record_batch(
                {
                    **columns,
                    "short": is_short,
                    "around": np.zeros(len(starts), np.int64),
                }
            )
            if passage_words:
                word_indices, context_hashes = _winnow_passages(words, passage_words)
                starts, ends = _find_ngram_spans(
                    data, offsets, words, word_indices, passage_words
                )
                columns = _build_unit_columns(
                    batch, offsets, words, starts, ends, seed=1
                )
                yield pa.record_batch(
                    {
                        **columns,
                        "short": np.zeros(len(word_indices), bool),
                        "around": context_hashes,
                    }
                )

    units_df = stage(
        map_texts(rows, hash_units, f"{_UNIT_SCHEMA}, short boolean, around long")
    )
    candidates_df = _filter_duplicate_candidates(units_df)
    sort_key = F.struct("doc_id", "start")
    count = F.count("*")
    groups_df = candidates_df.groupBy("high", "low").agg(
        F.min(sort_key).alias("first"),
        (F.bool_or("short") & (count < short_copies)).alias("by_chance"),
        ((F.count("around") < count) | (F.min("around") != F.max("around"))).alias(
            "at_edge"
        ),
    )
    return (
        null_safe_join(
            candidates_df, groups_df.filter(~F.col("by_chance")), ["high", "low"]
        )
        .select(
            "doc_id",
            "start",
            "end",
            (sort_key > F.col("first")).alias("is_later"),
            "at_edge",
        )
        .filter(F.col("is_later") | F.col("at_edge"))
    )


@staged_result
def _find_overlapping_duplicate_ngrams(
    rows: DataFrame, passages: DataFrame, size: int
) -> DataFrame:
    """Among the `size`-word n-grams that overlap `passages`, return the spans of those that repeat an earlier one."""

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES // 4):
            data, offsets = flatten_to_bytes(batch["text"])
            words = Words.of(data, offsets, _lower_case)
            starts = batch["starts"].flatten().to_numpy() + np.repeat(
                offsets[:-1], batch["starts"].value_lengths()
            )
            anchors = np.sort(np.searchsorted(words.starts, starts))
            ngrams = np.flatnonzero(
                words.owners[: len(words.owners) - size + 1] == words.owners[size - 1 :]
            )
            overlaps = ngrams[
                np.searchsorted(anchors, ngrams - size, "right")
                < np.searchsorted(anchors, ngrams + size)
            ]
            starts, ends = _find_ngram_spans(data, offsets, words, overlaps, size)
            yield pa.record_batch(
                _build_unit_columns(batch, offsets, words, starts, ends, seed=1)
            )

    starts_df = stage(
        passages.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    )
    ngrams_df = stage(
        map_texts(
            rows.join(broadcast_if_small(starts_df), "doc_id"),
            hash_ngrams,
            _UNIT_SCHEMA,
        )
    )
    sort_key = F.struct("doc_id", "start")
    groups_df = ngrams_df.groupBy("high", "low").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    first_df = stage(groups_df.filter(F.col("copies") > 1).drop("copies"))
    return (
        ngrams_df.join(first_df, ["high", "low"])
        .filter(sort_key > F.col("first"))
        .select("doc_id", "start", "end")
    )


def _filter_duplicate_candidates(units_df: DataFrame) -> DataFrame:
    """Keep units whose `high` hash is repeated. Most units are unique, and half the digest rules them out."""
    duplicate_keys_df = stage(
        units_df.groupBy("high").count().filter(F.col("count") > 1).select("high")
    )
    return stage(units_df.join(duplicate_keys_df, "high", "left_semi"))


def _lower_case(word: bytes) -> bytes:
    return (
        word.decode(errors="surrogateescape").lower().encode(errors="surrogateescape")
    )


def _find_unit_spans(
    data: np.ndarray, offsets: np.ndarray, words: Words, unit_end: re.Pattern
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of non-blank lines or paragraphs."""
    split_points = [
        match.end()
        for span in pairwise(offsets.tolist())
        for match in unit_end.finditer(data, *span)
    ]
    bounds = np.sort(np.concatenate([offsets, np.array(split_points, np.int64)]))
    has_words = np.diff(np.searchsorted(words.starts, bounds)) > 0
    return bounds[:-1][has_words], bounds[1:][has_words]


def _winnow_passages(words: Words, size: int) -> tuple[np.ndarray, pa.Array]:
    """Return the first word index of the minimum-hash `size`-word n-gram in each window of `size` n-grams.

    Also return a context hash of the `size` words on each side, which is null if either side has fewer words.
    """
    hashes = rolling_hashes(words.hashes, size)
    min_indices = sliding_window_argmin(hashes, size)
    starts = min_indices[
        words.owners[: len(min_indices)] == words.owners[2 * size - 2 :]
    ]
    starts = starts[is_run_start(starts)]
    # Removing adjacent passages would leave the whitespace between them, so add an n-gram that covers it.
    is_adjacent = (np.diff(starts) == size) & (np.diff(words.owners[starts]) == 0)
    starts = np.union1d(starts, starts[:-1][is_adjacent] + 1)

    text_idx = np.pad(words.owners, size, constant_values=-1)
    has_context = (text_idx[starts] == words.owners[starts]) & (
        text_idx[starts + 3 * size - 1] == words.owners[starts]
    )
    context_hashes = mix64(hashes.take(starts - size, mode="clip")) + hashes.take(
        starts + size, mode="clip"
    )
    return starts, pa.array(context_hashes.view(np.int64), mask=~has_context)


def _find_ngram_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    words: Words,
    word_indices: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans of the `size`-word n-grams at `word_indices`, including one trailing space if present."""
    ends = words.ends[word_indices + size - 1]
    has_trailing_space = (ends < offsets[words.owners[word_indices] + 1]) & (
        data.take(ends, mode="clip") == ord(" ")
    )
    return words.starts[word_indices], ends + has_trailing_space


def _build_unit_columns(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    seed: int,
) -> dict:
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    high, low = _hash_spans(words, starts, ends, seed)
    span_columns = {
        "start": starts - offsets[text_indices],
        "end": ends - offsets[text_indices],
    }
    return {
        "doc_id": batch["doc_id"].take(text_indices),
        **span_columns,
        "high": high,
        "low": low,
    }


def _hash_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return a 128-bit digest of the words in each byte span, as two 64-bit halves."""
    bounds = zip(
        *(
            np.searchsorted(words.starts, positions).tolist()
            for positions in (starts, ends)
        )
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(words.hashes[start:end], seed) for start, end in bounds]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T
