"""Count inversions between two orderings without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import power_of_two, quotient
from pitwall.operators.sliced_window import (
    group_sum,
    position,
    running_sum,
    sliced_window,
)
from pitwall.scratch import stage

# The smallest blocks have 2 ** 6 members, one per bit of a 64-bit word.
_WORD_LEVEL = 6


def count_position_changes(
    df: DataFrame, keys: Sequence[str], member_col: str, before: str, after: str
) -> DataFrame:
    """Return partial `passed` and `passed_by` counts, to be summed by `keys` and `member_col`.

    A member passes another in its group if its `before` is strictly greater and its `after` strictly
    less. As in merge sort, members are ranked by `before` and assigned to blocks of 64, 128, 256 and
    so on, and each block is scanned in `after` order. Blocks of 64 count all their inversions using
    a bitmask of the members seen so far. Larger blocks count inversions between their two halves
    using a running count of left-half members. A group of n members therefore produces n rows for
    n <= 64, and O(n log n) rows otherwise.
    """
    ranked = sliced_window(
        stage(df.select(*keys, member_col, before, after)),
        keys,
        [before, after, member_col],
        old_place=position(),
        members=group_sum(F.lit(1)),
    )
    max_level = F.greatest(F.length(F.bin(F.col("members") - 1)), F.lit(_WORD_LEVEL))
    block_size = power_of_two(F.col("level"))
    blocks = ranked.withColumn(
        "level", F.explode(F.sequence(F.lit(_WORD_LEVEL), max_level))
    ).select(
        *keys,
        member_col,
        after,
        "level",
        quotient(F.col("old_place") - 1, block_size).alias("block"),
        ((F.col("old_place") - 1) % block_size).alias("slot"),
    )

    slot = F.col("slot")
    seen = F.col("seen")
    new_place = F.col("new_place")
    is_bitmask_level = F.col("level") == _WORD_LEVEL
    half_size = quotient(block_size, 2)
    in_left_half = slot < half_size
    running_totals = sliced_window(
        stage(blocks),
        [*keys, "level", "block"],
        [after, "slot"],
        new_place=position(),
        seen=running_sum(
            F.when(is_bitmask_level, power_of_two(slot)).otherwise(
                in_left_half.cast("long")
            )
        ),
    )

    ahead_mask = F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("long"), slot.cast("int"))
    )
    num_still_ahead = F.bit_count(seen.bitwiseAND(ahead_mask))
    passed = (
        F.when(is_bitmask_level, slot - num_still_ahead)
        .when(in_left_half, 0)
        .otherwise(half_size - seen)
    )
    passed_by = (
        F.when(is_bitmask_level, new_place - 1 - num_still_ahead)
        .when(in_left_half, new_place - seen)
        .otherwise(0)
    )
    return running_totals.select(
        *keys, member_col, passed.alias("passed"), passed_by.alias("passed_by")
    )
