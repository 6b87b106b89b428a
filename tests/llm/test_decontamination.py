import pytest
from pyspark.sql import functions as F

from pitwall.llm.corpus import load_benchmark, load_documents
from pitwall.llm.decontamination import (
    benchmark_matches,
    summarize_contamination,
    drop_contaminated,
)
from pitwall.llm.queries import benchmark_contamination
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, sorted_rows
from tests.support.settings import LARGE_DATA_SETTINGS, settings

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {2} {4} to the market and {1} walks {3} {4}. How much farther does {5} walk than {1} today?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mara", "Tom", 12, 5, "miles", "Mara")
SHORT_ITEM = "which river runs through the oldest town on the coast"
LONG_ITEM = random_text(1, 60)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, LONG_ITEM),
    (4, None),
    (5, "too short"),
    (None, random_text(2, 20)),
]

CASES = {
    "verbatim": (
        f"{random_text(3, 30)}\n{BENCHMARK_ITEM} {random_text(4, 30)}",
        1,
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format("Éva", "Li", "1,200.5", 7, "km", "Éva"),
        1,
        True,
    ),
    "numbers in words": (
        QUESTION_TEMPLATE.format("Éva", "Li", "forty", "seven", "yards", "Éva"),
        1,
        True,
    ),
    "capitals and punctuation": (BENCHMARK_ITEM.upper().replace(" ", " | "), 1, False),
    "small letters": (BENCHMARK_ITEM.lower(), 1, False),
    "whole short item": (f"so, {SHORT_ITEM}?", 2, False),
    "thirteen words": (" ".join(LONG_ITEM.split()[20:33]), 3, False),
    "twelve words": (" ".join(LONG_ITEM.split()[20:32]), None, False),
    "part of a short item": (SHORT_ITEM.removesuffix(" coast"), None, False),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Éva", "Li", 9, 7, "km", "Noor"),
        None,
        False,
    ),
    "same slots, other words": (
        "Mara buys 12 miles of rope and Tom sells 5 miles. Who has more?",
        None,
        False,
    ),
}


@pytest.fixture(
    scope="module",
    params=[{}, LARGE_DATA_SETTINGS],
    ids=["small benchmark", "large benchmark"],
)
def verdicts(spark, request):
    documents_df = make_corpus(spark, enumerate(text for text, *_ in CASES.values()))
    with settings(spark, request.param):
        rows = (
            summarize_contamination(
                documents_df, make_corpus(spark, BENCHMARK, "item_id")
            )
            .orderBy("doc_id")
            .collect()
        )
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_classifies_contamination(verdicts, case):
    _, item_id, reparameterised = CASES[case]
    row = verdicts[case]
    assert (row.contaminated, row.top_item, row.reparameterised) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_different_number_sequence_is_not_contaminated(spark):
    number_sequences = [
        " ".join(map(str, range(start, start + 20))) for start in (0, 100)
    ]
    clean_df = drop_contaminated(
        make_corpus(spark, enumerate(number_sequences)),
        make_corpus(spark, [(1, number_sequences[0])], "item_id"),
    )
    assert sorted_rows(clean_df.select("doc_id")) == [(1,)]


def test_detects_reparameterised_questions_with_many_values(spark, either_plan):
    # These questions are synthetic test data.
    savings_template = "{} has {} dollars and {} has {} dollars. How much do they have?"
    debts_template = (
        "{} owes {} {} euros, {} owes {} {} euros and {} pays {} {} euros back"
    )
    items = [
        savings_template.format("Tom", 5, "Mary", 7),
        debts_template.format("Tom", "Mary", 5, "Mary", "Bo", 7, "Bo", "Tom", 3),
    ]
    documents = [
        savings_template.format("Ana", 9, "Li", 4),
        debts_template.format("Ana", "Li", 9, "Li", "Noor", 4, "Noor", "Ana", 2),
        debts_template.format("Ana", "Li", 9, "Kim", "Noor", 4, "Ravi", "Éva", 2),
    ]
    matches_df = benchmark_matches(
        make_corpus(spark, enumerate(documents)),
        make_corpus(spark, enumerate(items), "item_id"),
    )
    counts_df = matches_df.select(
        "doc_id", "item_id", "matched_windows", "verbatim_windows"
    )
    assert sorted_rows(counts_df) == [(0, 0, 7, 0), (1, 1, 10, 0)]


def test_detects_every_copy_of_heavily_duplicated_item(spark):
    documents_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit(BENCHMARK_ITEM).alias("text")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        matches_df = benchmark_matches(
            documents_df, make_corpus(spark, BENCHMARK, "item_id")
        )
    assert sorted_rows(matches_df.select("doc_id", "item_id")) == sorted_rows(
        (doc_id, 1) for doc_id in range(3000)
    )


def test_drops_contaminated_documents_and_keeps_edge_case_rows(spark):
    documents_df = make_corpus(
        spark,
        [
            *edge_case_rows(),
            (20, BENCHMARK_ITEM),
            (20, BENCHMARK_ITEM),
            (21, random_text(2, 20)),
        ],
    )
    clean_df = drop_contaminated(documents_df, make_corpus(spark, BENCHMARK, "item_id"))
    assert sorted_rows(clean_df) == sorted_rows(make_corpus(spark, edge_case_rows()))


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert (
        summarize_contamination(
            make_corpus(spark, []), make_corpus(spark, BENCHMARK, "item_id")
        ).count()
        == 0
    )
    assert (
        not summarize_contamination(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), make_corpus(spark, [], "item_id")
        )
        .first()
        .contaminated
    )


def test_detects_all_quoted_items_in_sample_data(spark, data_root):
    def normalize(text):
        return "".join(filter(str.isalpha, text.upper()))

    data_dir = str(data_root / "sf0.01")
    items = [normalize(row.text) for row in load_benchmark(spark, data_dir).collect()]
    documents = {
        row.doc_id: normalize(row.text)
        for row in load_documents(spark, data_dir).collect()
    }
    expected_ids = {
        doc_id
        for doc_id, text in documents.items()
        if any(item in text for item in items)
    }
    assert expected_ids == {
        row.doc_id
        for row in benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert expected_ids
