"""Balanced partitioning of sequentially numbered groups of similar size."""

from math import ceil

from pyspark.sql import DataFrame, GroupedData

_GROUPS_PER_TASK = 2
_MAX_TASKS = 200_000


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an int column with values in [0, `num_groups`), assigning groups to partitions round-robin.

    Hash partitioning a small number of large groups would cause significant task skew.
    """
    num_partitions = max(
        ceil(num_groups / _GROUPS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartitionById(
        min(num_partitions, num_groups, _MAX_TASKS), group_col
    ).groupBy(group_col)
