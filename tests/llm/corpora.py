"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept key row digest start end spans group tokens score found dropped_id place chunks".split()


def random_text(
    seed: int, num_words: int, syllables: str = "ka ro mi te su lan vo pe dri no ul esh"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, lang]) rows, adding `CONFLICTING_COLUMNS` to test name collisions."""
    schema = pa.schema(
        {id_column: pa.int64(), "text": pa.string(), "lang": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})
    )


def edge_case_rows() -> Rows:
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and a very long text."""
    shared_text = random_text(900, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, shared_text),
        (4, shared_text),
        (5, random_text(901, 30)),
        (5, random_text(902, 30)),
        (None, shared_text),
        (None, None),
        (-(2**63), f"{random_text(903, 20)}\n{shared_text}"),
        (2**63 - 1, f"{shared_text}\n{random_text(903, 20)}"),
        (6, "𝔘ñï\x00çode 日本語 😀 " * 12),
        (7, "é𝔘ñï\x00çode 日本語 😀 " * 12),
        (8, "\n".join(random_text(seed, 300) for seed in range(1000, 1150))),
        (9, "a" * 5000),
        (10, "a" * 70),
    ]


def deduplicate_by_id(rows: Rows) -> Rows:
    """Return the lexicographically greatest text per ID, sorted by ID, followed by all rows with a null ID."""
    text_by_id = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    return [
        *text_by_id.items(),
        *((None, text or "") for doc_id, text in rows if doc_id is None),
    ]


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
