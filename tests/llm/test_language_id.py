import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.corpus import load_documents
from pitwall.llm.gru import PADDING_ID, ByteGru
from pitwall.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from pitwall.llm.queries import predicted_languages
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, sorted_rows

# Synthetic languages. The first two have identical letter frequencies, so only letter order distinguishes them.
ALPHABETS_BY_LANGUAGE = {"ab": "abc def", "ba": "cba fed", "xy": "xé yö zz"}
LABELLED_DOCUMENTS = [
    (n, random_text(n, 30, ALPHABETS_BY_LANGUAGE[lang]), lang)
    for n, lang in enumerate(list(ALPHABETS_BY_LANGUAGE) * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus(
            spark,
            [*LABELLED_DOCUMENTS, (50, None, "no"), (51, "123", "no"), (52, "abc")],
        ),
        steps=80,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(
            weights.astype(np.float64)
            for weights in ByteGru.untrained(3, 2, rng).weights()
        )
    )
    symbols = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 0] = PADDING_ID

    def compute_loss():
        return -np.log(network.probabilities(symbols)[:, labels, np.arange(3)])[
            symbols != PADDING_ID
        ].mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(symbols, labels).weights()
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_identifies_language_from_byte_sequence_of_full_text(spark, model):
    unseen_rows = [
        (n, random_text(100 + n, 12, syllables))
        for n, syllables in enumerate(ALPHABETS_BY_LANGUAGE.values())
    ]
    mixed_row = (
        3,
        f"{random_text(1, 5000, ALPHABETS_BY_LANGUAGE['ab'])} {random_text(2, 15_000, ALPHABETS_BY_LANGUAGE['ba'])}",
    )
    predictions = (
        identify_languages(make_corpus(spark, [*unseen_rows, mixed_row]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == list(ALPHABETS_BY_LANGUAGE)
    assert [row.lang_pred for row in predictions] == [*ALPHABETS_BY_LANGUAGE, "ba"]
    assert predictions[3].score == pytest.approx(0.75, abs=0.05) and predictions[
        3
    ].byte_share == pytest.approx(0.75, abs=0.02)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*edge_case_rows(), (20, "12 + 3 = 15 😀")]
    predictions = identify_languages(make_corpus(spark, rows), model).collect()
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    assert sorted_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sorted_rows(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )


def test_filters_out_texts_without_letters_or_dominant_language(spark, model):
    multilingual_text = " ".join(
        random_text(1, 300, syllables) for syllables in ALPHABETS_BY_LANGUAGE.values()
    )
    documents_df = make_corpus(
        spark, [LABELLED_DOCUMENTS[0], (1, multilingual_text), (2, "42"), (3, None)]
    )
    assert sorted_rows(filter_by_language_score(documents_df, model)) == sorted_rows(
        make_corpus(spark, LABELLED_DOCUMENTS[:1])
    )


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained_model = fit_language_model(
        make_corpus(spark, LABELLED_DOCUMENTS[::-1] + LABELLED_DOCUMENTS[:4]), steps=80
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights(), model.network.weights())
    )


def test_handles_empty_input_and_missing_model(spark, model):
    assert fit_language_model(make_corpus(spark, [])) is None
    assert sorted_rows(identify_languages(make_corpus(spark, [(1, "abc")]), None)) == [
        (1, "und", 0.0, 0.0)
    ]
    assert identify_languages(make_corpus(spark, []), model).count() == 0


def test_predicts_held_out_languages_despite_incorrect_labels(
    spark, data_root, tmp_path
):
    documents_df = load_documents(spark, str(data_root / "sf0.01"))
    true_labels = {
        row.doc_id: row.lang
        for row in documents_df.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    mislabelled_lang = F.when(F.col("doc_id").isin(*true_labels), "false").otherwise(
        F.col("lang")
    )
    documents_df.withColumn("lang", mislabelled_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = {
        row.doc_id: row.lang_pred
        for row in predicted_languages(spark, str(tmp_path)).collect()
        if row.held_out
    }
    assert (
        predictions.keys() == true_labels.keys() and "false" not in predictions.values()
    )
    assert len(predictions.items() & true_labels.items()) >= 0.98 * len(true_labels)
