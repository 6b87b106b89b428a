import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm.token_files import document_token_counts, list_token_files
from tests.llm.corpora import sorted_rows

SEPARATOR_TOKEN_ID = 0x0100
# Each file's document lengths, and whether its last document ends with a separator.
FILES = {
    "ordinary.bin": ([3, 6, 1, 7, 14], True),
    "with space.bin": ([0, 0, 2, 0], True),
    "cut.bin": ([5, 100], False),
    "unbroken.bin": ([60], False),
    "empty.bin": ([], True),
}


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 7), ("<u4", 1), (">u2", 1000)]
)
def test_token_counts_match_written_documents(spark, tmp_path, id_type, block_tokens):
    expected = []
    for name, (lengths, is_terminated) in FILES.items():
        # The separator's bytes also appear unaligned across two adjacent tokens with ID 1 and must not match there.
        token_ids = [
            token_id
            for length in lengths
            for token_id in [1] * length + [SEPARATOR_TOKEN_ID]
        ]
        (tmp_path / name).write_bytes(
            np.array(token_ids if is_terminated else token_ids[:-1], id_type).tobytes()
            + b"\1" * (not is_terminated)
        )
        for ordinal, length in enumerate(lengths):
            start = sum(lengths[:ordinal]) + ordinal
            expected.append(
                (
                    name,
                    ordinal,
                    start,
                    length,
                    is_terminated or ordinal < len(lengths) - 1,
                )
            )

    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("missing", None)], "path string, length long"
    )
    input_df = (
        files_df.union(files_df)
        .union(nulls_df)
        .withColumns({"first": F.lit("other"), "ends": F.lit("other")})
    )
    counts_df = document_token_counts(
        input_df, SEPARATOR_TOKEN_ID, id_type, block_tokens
    )
    assert sorted_rows(
        counts_df.withColumn("path", F.substring_index("path", "/", -1))
    ) == sorted_rows(expected)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        document_token_counts(
            list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
        ).count()
        == 0
    )
