import pytest
from pyspark.sql import functions as F

from pitwall.llm.key_filter import apply_bloom_filter


def make_hashed_keys_df(spark, num_rows):
    return spark.range(num_rows).select(
        "id", F.xxhash64("id").alias("key"), F.lit("other").alias("word")
    )


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 100_000), (1000, 2000), (2**21, 5)]
)
def test_known_keys_pass_exactly_once_at_any_filter_size(spark, words, most_others):
    input_df = make_hashed_keys_df(spark, 100_000)
    known_keys_df = make_hashed_keys_df(spark, 5000)
    filtered_df = apply_bloom_filter(
        input_df, known_keys_df.union(known_keys_df), "key", words
    )
    assert filtered_df.columns == input_df.columns
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < 5000), F.count_if(F.col("id") >= 5000)
    ).first()
    assert true_positives == 5000 and false_positives <= most_others


def test_empty_or_all_null_key_set_matches_no_rows(spark):
    null_keys_df = make_hashed_keys_df(spark, 3).withColumn(
        "key", F.lit(None).cast("long")
    )
    assert apply_bloom_filter(
        make_hashed_keys_df(spark, 3).union(null_keys_df), null_keys_df, "key"
    ).isEmpty()
    assert apply_bloom_filter(
        make_hashed_keys_df(spark, 3), make_hashed_keys_df(spark, 0), "key"
    ).isEmpty()
