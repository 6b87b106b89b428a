import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import sketches
from pitwall.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    deduplicate_by_id,
    make_corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def shingles(text):
    words = text.encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_clusters(rows, threshold):
    documents = deduplicate_by_id(rows)
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in documents if doc_id is not None
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        if intersection_size and Fraction(
            intersection_size, len(shingle_sets[left_id] | shingle_sets[right_id])
        ) >= Fraction(str(threshold)):
            min_root, max_root = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in cluster_ids.items()
            }
    for doc_id, text in documents:
        yield doc_id, len(shingles(text)), cluster_ids.get(doc_id), cluster_ids.get(
            doc_id
        ) == doc_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build variants above and below the similarity threshold, a transitive chain with dissimilar ends, and boundary cases."""
    variant_rows = [
        (100 + n, apply_random_edits(random_text(1, 150), 1 + n % 4, n))
        for n in range(120)
    ]
    chain_rows = [
        (400 - n, " ".join(random_text(2, 400).split()[6 * n : 6 * n + 100]))
        for n in range(40)
    ]
    boundary_rows = [
        (500, random_text(3, 104)),
        (501, random_text(3, 89)),
        (502, random_text(4, 104)),
        (503, random_text(4, 88)),
    ]
    return [
        *variant_rows,
        *chain_rows,
        *boundary_rows,
        (600, "Two WORDS"),
        (601, "two\nwords "),
        (602, "words two"),
        (603, "É"),
        (604, "é"),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_documents"), [(0.85, 1024), (0.85, 8), (0.8, 20)]
)
def test_clusters_match_all_pairs_comparison(spark, similarity, block_documents):
    rows = edge_case_rows() + make_near_duplicate_rows()
    actual_df = near_duplicates(
        make_corpus(spark, rows), similarity, block_documents=block_documents
    )
    assert sorted_rows(actual_df) == sorted_rows(expected_clusters(rows, similarity))


def test_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    documents_df = make_corpus(
        spark,
        [
            (3, random_text(1, 200)),
            (2, apply_random_edits(random_text(1, 200), 1, 0)),
            (4, random_text(2, 9)),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == [(2,), (4,), (None,)]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(make_corpus(spark, [])).count() == 0


def test_odd_sketches_estimate_high_similarities_within_tolerance():
    texts = [
        random_text(7, 1000),
        *(apply_random_edits(random_text(7, 1000), 1 + n % 20, n) for n in range(200)),
    ]
    bitmaps = sketches.build_odd_sketches(
        sketches.compute_minhash_samples(
            *sketches.build_shingle_sets(pa.array(texts), 5)
        )
    )
    hamming_distances = np.bitwise_count((bitmaps ^ bitmaps[0]).view(np.uint64)).sum(
        axis=1
    )
    reference_set, *_ = shingle_sets = list(map(shingles, texts))
    errors = sketches.estimate_similarity(hamming_distances) - [
        len(reference_set & shingle_set) / len(reference_set | shingle_set)
        for shingle_set in shingle_sets
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.025
