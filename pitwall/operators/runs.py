"""Gaps and islands: runs of consecutive integers and the gaps between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import power_of_two

_WORD_BITS = 64


def find_consecutive_runs(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Collapse a non-null integer column into disjoint runs per key, from `run_first` to `run_last`.

    Values are packed into 64-bit words before the shuffle, so duplicates cost nothing and a dense
    sequence shrinks 64-fold. Runs never cross a word boundary, so two runs may be contiguous.
    """
    value = F.col(column).cast("long")
    bit = F.pmod(value, F.lit(_WORD_BITS))
    bitmaps = df.groupBy(*keys, (value - bit).alias("base")).agg(
        F.bit_or(power_of_two(bit)).alias("word")
    )

    def find_edges(neighbour_mask: Column) -> Column:
        edge_mask = F.col("word").bitwiseAND(F.bitwise_not(neighbour_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
            lambda index: F.bit_get(edge_mask, index) == 1,
        )

    runs = F.arrays_zip(
        find_edges(F.shiftleft("word", 1)).alias("first"),
        find_edges(F.shiftrightunsigned("word", 1)).alias("last"),
    )
    return bitmaps.select(*keys, "base", F.inline(runs)).select(
        *keys,
        (F.col("base") + F.col("first")).alias("run_first"),
        (F.col("base") + F.col("last")).alias("run_last"),
    )


def gaps_before_runs(
    runs: DataFrame, keys: Sequence[str], previous_last: Column, length_column: str
) -> DataFrame:
    """Return the gap between each run and the previous one as `first_missing`, `last_missing` and `length_column`."""
    return (
        runs.withColumn("_previous_last", previous_last)
        .filter(F.col("run_first") > F.col("_previous_last") + 1)
        .select(
            *keys,
            (F.col("_previous_last") + 1).alias("first_missing"),
            (F.col("run_first") - 1).alias("last_missing"),
            (F.col("run_first") - F.col("_previous_last") - 1).alias(length_column),
        )
    )
