"""Corpus table loaders and shared input transformations for the operators."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from pitwall.operators.joins import broadcast_if_small
from pitwall.operators.picks import first_per_key
from pitwall.scratch import stage
from pitwall.sources.catalog import table_path

DOCUMENT_SCHEMA = (
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType())
)
BENCHMARK_ITEM_SCHEMA = (
    StructType().add("item_id", LongType()).add("text", StringType())
)

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 1024 * 1024


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(data_dir, "documents"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_ITEM_SCHEMA).parquet(
        table_path(data_dir, "benchmark")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_texts_by_id(documents: DataFrame) -> DataFrame:
    """Like `select_texts`, but deduplicate by `doc_id`, keeping the lexicographically greatest text.

    Rows with a null ID are all kept. IDs are counted first to avoid shuffling text when there are no duplicates.
    """
    texts = select_texts(documents)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    if texts_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return texts
    return first_per_key(texts_with_id, ["doc_id"], [F.desc("text")]).unionByName(
        texts.filter(F.col("doc_id").isNull())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `ARROW_BATCH_BYTES`, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch, and Spark's default is tuned for short rows. The
    setting is only read at execution time, so it is left set on the session. It does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def map_texts(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size, for rows that contain full document text."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def count_text_bytes(df: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 size of `text`, plus `per_row` bytes of overhead for each row."""
    return df.agg(F.sum(F.octet_length("text").cast("long") + per_row)).first()[0] or 0


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` against `excluded` on `doc_id`, preserving all columns."""
    excluded_ids = broadcast_if_small(
        stage(excluded.select(F.col("doc_id").alias("dropped_id")))
    )
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )
