"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table, using only DataFrame functions.

Use it as a prefilter for a selective join. Its size is bounded regardless of the number of keys, so it can
be broadcast to drop non-matching rows before the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A 16 MiB bit array. The false positive rate is about 1% at ten million keys.
FILTER_WORDS = 2**21

_BIT_INDEX_WIDTH = 6
_BITS_PER_KEY = 3


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows of `probe_df` whose `key` (a 64-bit hash) is in `build_df`, plus some false positives.

    Null keys never match. The broadcast table holds at most `num_words` (word index, bit mask) pairs.
    """
    filter_df = build_df.groupBy(
        _word_index(build_df[key], num_words).alias("word")
    ).agg(F.bit_or(_bit_mask(build_df[key])).alias("bits"))
    missing_bits = _bit_mask(probe_df[key]).bitwiseAND(F.bitwise_not(filter_df["bits"]))
    candidates = probe_df.join(
        F.broadcast(filter_df),
        (_word_index(probe_df[key], num_words) == filter_df["word"])
        & (missing_bits == 0),
    )
    return candidates.drop(filter_df["word"], filter_df["bits"])


def _word_index(key: Column, num_words: int) -> Column:
    return F.shiftrightunsigned(key, _BIT_INDEX_WIDTH * _BITS_PER_KEY) % num_words


def _bit_mask(key: Column) -> Column:
    """Return the mask a key sets in its filter word, with bit positions taken from the key's low-order bits."""
    positions = (
        F.shiftright(key, _BIT_INDEX_WIDTH * index).bitwiseAND(2**_BIT_INDEX_WIDTH - 1)
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
