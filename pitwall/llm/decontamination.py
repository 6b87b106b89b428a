"""Benchmark contamination detection that tolerates changed numbers, names and units, using only DataFrame functions.

Documents and benchmark items are normalised to *templates*: lowercase tokens without punctuation, with a
typed placeholder for each number, name and unit. Sliding windows over the templates are joined by hash.
Windows that match at the same document-to-item offset must then bind their slots consistently: wherever
the item repeats a value, the document must repeat its corresponding value.

Corpus windows are prefiltered with a Bloom filter built from the benchmark windows, so few non-matching
windows are shuffled even when the benchmark is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import select_texts, text_or_empty, exclude_documents
from pitwall.llm.key_filter import apply_bloom_filter
from pitwall.operators.joins import broadcast_if_small, null_safe_join
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.scratch import stage, staged_result

WINDOW_TOKENS = 8
PASSAGE_TOKENS = 13

_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°]"

# Single-word English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed and currency, and their common symbols.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year degree dollar cent euro
""".split()
_UNIT_SYMBOLS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph percent yen % $ € £ ¥ °".split()
_UNITS = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_UNIT_SYMBOLS]

# Common English sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    the an this that these those there each every all some he she it we you they his her its their
    if when while after before then and but so in on at of for to from by with as
    what which who where why how is are was were do does did find calculate compute solve suppose let
""".split()


@staged_result
def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    passage: int = PASSAGE_TOKENS,
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) pair where the benchmark item leaked into the document.

    An item has leaked if the document matches at least `passage - window + 1` of its windows, or all of
    them for a shorter item. `matched_windows` counts the matches out of `item_windows`, and
    `verbatim_windows` counts those with the item's original values. Windows with substituted values count
    only if the matches at their alignment together cover more than `window / 2` non-placeholder tokens, so
    a plain list of different numbers is not flagged. All-lowercase and all-uppercase copies are also detected.

    Null texts and texts shorter than `window` tokens never match. In both inputs, rows with the same ID
    are treated as parts of a single text, as are all rows with a null ID.
    """
    benchmark_windows = stage(_build_benchmark_windows(benchmark, window))

    def bind_slot(slot: Column) -> Column:
        return F.struct(
            slot["value"].alias("given"),
            F.lower(F.get("tokens", slot["index"])).alias("found"),
        )

    literal_indices = F.array_except(
        F.sequence(F.lit(0), F.lit(window - 1)), F.col("slots.index")
    )
    window_matches = (
        apply_bloom_filter(
            _explode_windows(select_texts(documents), window), benchmark_windows, "key"
        )
        .join(broadcast_if_small(benchmark_windows), "key")
        .withColumn("fillings", F.transform("slots", bind_slot))
        .withColumn(
            "verbatim",
            F.forall("fillings", lambda binding: binding["given"] == binding["found"]),
        )
        .withColumn(
            "literals",
            F.transform(literal_indices, lambda index: F.col("item_place") + index),
        )
    )
    pair_keys = ["doc_id", "item_id", "item_windows"]
    alignments = window_matches.groupBy(
        *pair_keys, (F.col("place") - F.col("item_place")).alias("shift")
    ).agg(
        F.collect_set("item_place").alias("places"),
        F.collect_set(F.when(F.col("verbatim"), F.col("item_place"))).alias(
            "verbatim_places"
        ),
        _collect_distinct_elements("fillings").alias("fillings"),
        F.size(_collect_distinct_elements("literals")).alias("literal_words"),
    )
    is_consistent = F.size("fillings") == F.size(
        F.array_distinct(F.col("fillings.given"))
    )
    has_enough_literals = 2 * F.col("literal_words") > window
    matched_positions = F.when(
        is_consistent & has_enough_literals, F.col("places")
    ).otherwise(F.col("verbatim_places"))
    return (
        alignments.groupBy(*pair_keys)
        .agg(
            F.size(_collect_distinct_elements(matched_positions)).alias(
                "matched_windows"
            ),
            F.size(_collect_distinct_elements("verbatim_places")).alias(
                "verbatim_windows"
            ),
        )
        .filter(
            F.col("matched_windows")
            >= F.least(F.lit(passage - window + 1), "item_windows")
        )
    )


def summarize_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Aggregate `benchmark_matches` into one row per distinct `doc_id` in `documents`.

    The output includes `contaminated`, `n_items`, `matched_windows`, `reparameterised` (a window matched with
    substituted values) and `top_item` (the item with the most matched windows, with ties broken by smallest ID).
    """
    sort_key = F.struct((-F.col("matched_windows")).alias("rank"), "item_id")
    match_stats = (
        benchmark_matches(documents, benchmark)
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.sum("matched_windows").alias("matched_windows"),
            F.bool_or(F.col("verbatim_windows") < F.col("matched_windows")).alias(
                "reparameterised"
            ),
            F.min(sort_key)["item_id"].alias("top_item"),
        )
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "matched_windows": 0,
        "reparameterised": False,
    }
    return null_safe_join(
        select_texts(documents).select("doc_id").distinct(),
        match_stats,
        ["doc_id"],
        "left",
    ).fillna(defaults)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is contaminated, preserving all columns. Rows with a null ID are kept."""
    return exclude_documents(documents, benchmark_matches(documents, benchmark))


def template(tokens: Column) -> Column:
    """Lowercase the tokens, replacing numbers (digits or words), units and capitalised names with placeholders."""

    def normalize_token(token: Column, lowered: Column) -> Column:
        is_name = (
            (token != lowered)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~lowered.isin(_SENTENCE_STARTERS)
        )
        return (
            F.when(
                ((token >= "0") & (token < ":")) | lowered.isin(_NUMBER_WORDS), _NUMBER
            )
            .when(lowered.isin(_UNITS), _UNIT)
            .when(is_name, _NAME)
            .otherwise(lowered)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalize_token
    )


def _explode_windows(df: DataFrame, window: int) -> DataFrame:
    """Explode `text` into one row per sliding window, with its `place`, `tokens`, `template` and template hash `key`."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    tokenized = with_pushdown_barrier(
        df, tokens=F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    templated = with_pushdown_barrier(
        tokenized.filter(F.size("tokens") >= window), template=template(F.col("tokens"))
    )
    position = F.col("place")
    return templated.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("tokens") - window))
    ).select(
        *passthrough_cols,
        position,
        F.xxhash64(
            *(F.get("template", position + index) for index in range(window))
        ).alias("key"),
        *(
            F.slice(name, position + 1, window).alias(name)
            for name in ("tokens", "template")
        ),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows and `slots` values across its original, lowercase and uppercase text."""

    def extract_slot(token: Column, index: Column) -> Column:
        slot = F.struct(
            index.alias("index"), F.lower(F.get("tokens", index)).alias("value")
        )
        return F.when(token.isin(_NUMBER, _NAME, _UNIT), slot)

    case_variants = F.array(
        text_or_empty(), F.lower(text_or_empty()), F.upper(text_or_empty())
    )
    windows = _explode_windows(
        benchmark.select("item_id", F.explode(case_variants).alias("text")), window
    )
    slots = F.array_compact(F.transform("template", extract_slot))
    return (
        windows.groupBy("item_id")
        .agg(
            (F.max("place") + 1).alias("item_windows"),
            F.collect_set(
                F.struct(
                    "key", F.col("place").alias("item_place"), slots.alias("slots")
                )
            ).alias("windows"),
        )
        .select("item_id", "item_windows", F.inline("windows"))
    )


def _collect_distinct_elements(array_col: Column | str) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(array_col)))
