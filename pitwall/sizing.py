"""Input size estimates from plan statistics, and thresholds for broadcasting and splitting large groups."""

from pyspark.sql import DataFrame, SparkSession

BROADCAST_SETTING = "spark.pitwall.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024
SLICE_ROWS_SETTING = "spark.pitwall.minSliceRows"
DEFAULT_SLICE_ROWS = 8192


def input_bytes(df: DataFrame) -> int:
    """Return the stored size in bytes of the largest input to `df`. Unknown sizes are treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaf_nodes.apply(index).computeStats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether every input to `df` is known to be within the broadcast threshold."""
    return input_bytes(df) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a large group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
