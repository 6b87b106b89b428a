"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Chunk boundaries depend only on content, so identical texts produce identical chunks. Chunks are shuffled
once to detect fingerprint collisions by comparing bytes. Each document is then represented by its
*recipe*, the ordered list of its chunk IDs, and only recipes are shuffled from that point on.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import select_texts, text_or_empty
from pitwall.operators.joins import broadcast_if_small, null_safe_join
from pitwall.operators.picks import first_per_key
from pitwall.scratch import stage, staged_result

CHUNK_WORDS = 128

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


@staged_result
def exact_duplicates(
    documents: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group rows whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest ID), `group_size`, `kept`,
    `text_sha256` (of the normalised text), `n_chunks` and `text_key` (a hash of the raw text).
    Exactly one row per group is kept, even if that row is duplicated. Null IDs sort last, and null and
    empty texts form one group. `chunk_words` sets the average number of words per chunk. Neither the
    chunk size nor `fingerprint` collisions affect the grouping.
    """
    chunked = stage(_chunk_texts(select_texts(documents), chunk_words))
    chunks = chunked.select("row", F.posexplode("chunks").alias("place", "chunk"))
    chunks = chunks.withColumn("fingerprint", fingerprint(F.col("chunk")))

    chunk_id = F.struct(
        "place", "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    recipes = stage(
        chunks.join(_number_colliding_chunks(chunks), ["fingerprint", "chunk"], "left")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(chunk_id)).alias("recipe"))
        .join(chunked.drop("chunks"), "row")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row"
    )
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return null_safe_join(recipes, groups, ["recipe"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
        F.size("recipe").cast("long").alias("n_chunks"),
        "text_key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the row that `exact_duplicates` keeps for each group, preserving all columns.

    Rows are identified by ID and text, with the remaining columns as a tiebreaker. Only the text of tied
    rows is shuffled for this step, provided the keys of the dropped rows are small enough to broadcast.
    """
    drop_keys = stage(
        exact_duplicates(documents)
        .filter(F.col("group_size") > 1)
        .groupBy(_row_key(F.col("text_key")).alias("key"))
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    tied_keys = stage(drop_keys.filter("one_stays").select("key"))
    keyed_rows = documents.select(
        _row_key(F.xxhash64(text_or_empty())).alias("key"), F.struct("*").alias("row")
    )
    tied_rows = keyed_rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
    deduplicated_rows = first_per_key(
        tied_rows, ["key"], [F.to_json(F.col("row").dropFields("text"))]
    )
    return (
        keyed_rows.join(broadcast_if_small(drop_keys), "key", "left_anti")
        .union(deduplicated_rows)
        .select("row.*")
    )


def _row_key(text_key: Column) -> Column:
    return F.concat_ws(":", text_key, F.col("doc_id").cast("long"))


def _chunk_texts(df: DataFrame, chunk_words: int) -> DataFrame:
    """Normalise each text and split it into one or more `chunks`, choosing boundaries by hashing adjacent words."""
    words, boundaries = F.col("words"), F.col("cuts")

    def is_boundary(position: Column) -> Column:
        return (
            F.hash(F.get(words, position - 1), F.get(words, position)) % chunk_words
            == 0
        )

    def extract_chunk(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(boundaries, index + 1), F.size(words))
        return F.concat_ws(" ", F.slice(words, start + 1, end - start))

    inner_boundaries = F.array_remove(
        F.filter(F.sequence(F.lit(1), F.size(words)), is_boundary), F.size(words)
    )
    return (
        df.withColumn(
            "normalised", F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
        )
        .withColumn("words", F.split("normalised", " "))
        .withColumn("cuts", F.concat(F.array(F.lit(0)), inner_boundaries))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.sha2("normalised", 256).alias("text_sha256"),
            F.transform(boundaries, extract_chunk).alias("chunks"),
        )
    )


def _number_colliding_chunks(chunks: DataFrame) -> DataFrame:
    """Assign a 1-based `variant` number to each distinct chunk whose fingerprint collides with another's."""
    collisions = stage(
        chunks.groupBy("fingerprint")
        .agg((F.min("chunk") != F.max("chunk")).alias("collided"))
        .filter("collided")
        .select("fingerprint")
    )
    colliding_chunks = (
        chunks.join(collisions, "fingerprint").select("fingerprint", "chunk").distinct()
    )
    return stage(
        colliding_chunks.withColumn(
            "variant",
            F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")),
        )
    )
