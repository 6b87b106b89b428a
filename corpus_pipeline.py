"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage except the
last filters the documents and preserves their schema. Handling of nulls and duplicate rows is defined by
each stage's underlying operator. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from pitwall.llm.corpus import load_benchmark, load_documents
from pitwall.scratch import LoopState


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, then drop documents with no letters or no dominant language."""
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingle similarity >= 0.8) and keep the smallest id per connected component."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in the data directory."""
    return decontamination.drop_contaminated(docs, load_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1024-token sequences, returning the chunks with their ids and positions."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet for the next stage to read."""
    docs = load_documents(spark, sf_dir)
    state = LoopState()
    for _, stage_fn in STAGES:
        docs = state.stage(stage_fn(spark, docs, sf_dir))
    return docs
