"""Structured Streaming file source configuration."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark silently skips files a week older than the newest one, which can include restored files.
_UNLIMITED_FILE_AGE = f"{1000 * 366}d"


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a reader that processes each file once regardless of age, at most `files_per_batch` per micro-batch."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
