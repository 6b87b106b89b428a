"""Top-N selection per key.

Spark applies a small limit on `row_number` in every map task before the shuffle, so a key with
billions of rows shuffles only a few of them per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in the column `place`."""
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(place) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`, with all its columns."""
    return top_n_per_key(df, keys, order, 1, place="_place").drop("_place")
