"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    secret_scan,
    suffix_dedup,
)
from pitwall.llm.corpus import load_benchmark, load_documents

NEAR_DUPLICATE_THRESHOLD = 0.85


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, with the position and text of each notice."""
    return license_scan.find_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        "notices",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return decontamination.summarize_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier document."""
    return suffix_dedup.remove_repeated_strings(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    documents = load_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(documents.filter(~is_held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "byte_share"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token ID checksum."""
    return packing.pack_documents(load_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_dedup.near_duplicates(
        load_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report their original byte offsets."""
    max_span_length = F.array_max(
        F.transform("removed", lambda span: span["end"] - span["start"])
    )
    deduplicated_df = line_dedup.remove_repeated_units(load_documents(spark, data_dir))
    return deduplicated_df.withColumn("longest_removed", F.zeroifnull(max_span_length))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets as full-match spans. `base_sha256` hashes only the pattern-based spans."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(
        load_documents(spark, data_dir), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace and identify the one retained from each group."""
    return exact_dedup.exact_duplicates(load_documents(spark, data_dir)).drop(
        "n_chunks", "text_key"
    )
