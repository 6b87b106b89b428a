import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, sorted_rows

TEXT = random_text(1, 400)
ROWS = [
    *edge_case_rows(),
    (20, TEXT),
    (19, TEXT.replace(" ", " \r\n\x0b\x0c")),
    (21, TEXT.replace(" ", "\t")),
    (22, TEXT + " "),
    (23, " " + TEXT),
    (24, TEXT.upper()),
    (25, TEXT.replace(" ", " ")),
    (26, " ".join(reversed(TEXT.split()))),
    (27, " "),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"chunk_words": 1},
        {"chunk_words": 50, "fingerprint": lambda chunk: F.length(chunk) % 2},
    ],
    ids=["default", "one-word chunks", "colliding fingerprints"],
)
def test_duplicate_groups_match_full_text_grouping(spark, options):
    actual_df = exact_duplicates(make_corpus(spark, ROWS), **options).drop(
        "n_chunks", "text_key"
    )
    assert sorted_rows(actual_df) == sorted_rows(expected_duplicate_groups(ROWS))


def test_keeps_one_row_per_group_and_preserves_columns(spark, either_plan):
    documents_df = make_corpus(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        row[:1] for row in expected_duplicate_groups(ROWS) if row[3]
    )


def test_remaining_columns_break_ties_on_id_and_text(spark):
    documents_df = make_corpus(
        spark,
        [
            (1, TEXT, "fr"),
            (1, TEXT, "de"),
            (2, TEXT, "de"),
            (2, TEXT, "de"),
            (3, "lone", "en"),
        ],
    )
    assert sorted_rows(
        drop_exact_duplicates(documents_df).select("doc_id", "lang")
    ) == [(1, "de"), (3, "en")]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).count() == 0
