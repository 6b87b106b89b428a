"""Catalog of the input tables in a data directory. Each is a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas

INPUT_SCHEMAS = {
    "source_laps": schemas.SOURCE_LAP_SCHEMA,
    "lap_messages": schemas.MESSAGE_SCHEMA,
    "consumer_commits": schemas.CONSUMER_COMMIT_SCHEMA,
    "shard_lines": schemas.SHARD_LINE_SCHEMA,
    "bronze_laps": schemas.BRONZE_SCHEMA,
    "lap_times": schemas.SILVER_SCHEMA,
    "driver_roster": schemas.ROSTER_CHANGE_SCHEMA,
    "race_calendar": schemas.CALENDAR_ENTRY_SCHEMA,
    "circuits": schemas.CIRCUIT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; columns outside that schema are not read."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
