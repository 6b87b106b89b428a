"""SparkSession builders for the CLI and local development. The library accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on session, race or driver rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single batch of a multi-layer job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession using the master set by `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName("pitwall")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for a single machine, with minimal logging."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Let streaming queries reuse the session's generated code instead of recompiling it.
        "spark.sql.artifact.isolation.enabled": "false",
        # On a local filesystem, the default checkpoint file manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    return build_session({**local_settings, **(settings or {})})
