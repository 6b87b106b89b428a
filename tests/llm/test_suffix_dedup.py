import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.corpus import load_documents
from pitwall.llm.multikey_sort import rank_strings
from pitwall.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import (
    deduplicate_by_id,
    make_corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def expected_dedup_rows(rows, width):
    seen = set()
    for doc_id, text in deduplicate_by_id(rows):
        data = text.encode()
        windows = (
            [data[start : start + width] for start in range(len(data) - width + 1)]
            if doc_id is not None
            else []
        )
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), sum(duplicate_mask), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def found(documents_df, **options):
    rows = remove_repeated_strings(documents_df, **options).collect()
    return sorted_rows(
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


def make_overlapping_rows():
    """Build many copies of one passage, excerpts of every length near the window width, and texts over a two-letter alphabet."""
    rng = random.Random(5)
    passage = random_text(5, 60)
    duplicate_rows = [
        (100 + n, f"{random_text(n, n % 7)} {passage} {random_text(-n, n % 5)}")
        for n in range(150)
    ]
    excerpt_rows = [
        (300 + size, f"#{passage[size : 2 * size]}#") for size in range(44, 57)
    ]
    two_letter_rows = [
        (400 + n, "".join(rng.choices("ab", [30, 1], k=300))) for n in range(30)
    ]
    return [
        *duplicate_rows,
        *excerpt_rows,
        *two_letter_rows,
        (50, random_text(77, 30) * 3),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"bucket_suffixes": 1500},
        {"bucket_suffixes": 4000, "max_splitters": 9},
        {"width": 16},
        {"width": 256},
    ],
    ids=["one bucket", "many boundaries", "buckets in parts", "narrowest", "widest"],
)
def test_deduplication_matches_brute_force(spark, options):
    rows = edge_case_rows() + make_overlapping_rows()
    assert found(make_corpus(spark, rows), **options) == sorted_rows(
        expected_dedup_rows(rows, options.get("width", 50))
    )


def test_detects_duplicate_suffixes_across_buckets(spark):
    rows = [(doc_id, random_text(1, 8)) for doc_id in range(60)]
    assert found(
        make_corpus(spark, rows).repartition(20), bucket_suffixes=7
    ) == sorted_rows(expected_dedup_rows(rows, 50))


def test_matches_brute_force_on_sample_data(spark, data_root):
    documents_df = load_documents(spark, str(data_root / "sf0.001"))
    rows = documents_df.select("doc_id", "text").collect()
    assert found(documents_df, bucket_suffixes=20_000) == sorted_rows(
        expected_dedup_rows(rows, 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_removes_nothing_from_empty_corpus_or_short_texts(spark, rows):
    assert found(make_corpus(spark, rows)) == sorted_rows(expected_dedup_rows(rows, 50))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_multikey_quicksort_ranks_match_builtin_sort(values, length):
    offsets = np.arange(len(values) - length + 1)
    sort_keys = [(offset % 2, values[offset : offset + length]) for offset in offsets]
    sorted_keys = sorted(sort_keys)
    ranks = rank_strings(np.array(values, np.uint8), offsets, length, offsets % 2)
    assert ranks.tolist() == [sorted_keys.index(key) for key in sort_keys]
