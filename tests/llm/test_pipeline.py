import pytest

import corpus_pipeline
from pitwall.scratch import stage
from tests.llm.corpora import make_corpus, edge_case_rows, random_text

BENCHMARK_ITEM = random_text(50, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    make_corpus(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return tmp_path


def test_each_stage_drops_expected_documents(spark, data_dir):
    text = random_text(1, 300)
    injected_rows = [
        (20, text, "xx"),
        (21, text.replace(" ", "\n")),
        (22, f"{text} more"),
        (23, f"{random_text(2, 200)} {BENCHMARK_ITEM}"),
    ]
    documents_df = make_corpus(spark, edge_case_rows() + injected_rows)
    columns = documents_df.columns
    dropped_ids_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        previous_df, documents_df = documents_df, stage(
            transform(spark, documents_df, str(data_dir))
        )
        assert documents_df.columns == columns or stage_name == "packing"
        dropped_ids_by_stage[stage_name] = {
            row.doc_id
            for row in previous_df.select("doc_id")
            .subtract(documents_df.select("doc_id"))
            .collect()
        }
    assert dropped_ids_by_stage == {
        "language_id": {1, 2, 3},
        "exact_dedup": {21, None},
        "near_dedup": {22, 2**63 - 1},
        "decontamination": {23},
        "packing": set(),
    }


def test_empty_corpus_returns_no_rows(spark, data_dir):
    make_corpus(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(data_dir)).count() == 0
