"""Temporary Spark session config overrides for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pitwall.sizing import BROADCAST_SETTING, SLICE_ROWS_SETTING

# Force the large-data code paths: disable broadcast joins and slice even groups of a dozen rows.
LARGE_DATA_SETTINGS = {
    BROADCAST_SETTING: "-1",
    SLICE_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
