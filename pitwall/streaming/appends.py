"""Incremental ingestion into silver from bronze files that an external process appends to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.filesystem import NumberedEntries
from pitwall.plans.silver import SILVER_KEY, SilverTable, merge_into_silver, valid_laps
from pitwall.schemas import SILVER_SCHEMA
from pitwall.scratch import scratch_scope, stage
from pitwall.sources.bronze_folder import BronzeFolder, parse_lines
from pitwall.sources.growing_files import BLOCK_BYTES, read_complete_lines


class ShardTailer:
    """Tails bronze shards in passes, ingesting each complete line exactly once without modifying the files.

    Each pass commits its file offsets only after the idempotent merge into silver succeeds.
    """

    def __init__(
        self, bronze: BronzeFolder, silver: SilverTable, block_bytes: int = BLOCK_BYTES
    ):
        self._bronze = bronze
        self._silver = silver
        self._block_bytes = block_bytes
        self._folder = silver.location / "_passes"
        self._passes = NumberedEntries(self._folder, "pass")

    @scratch_scope()
    def run_pass(self) -> int:
        """Ingest the lines completed since the last pass and return the line count."""
        self._silver.prepare(SILVER_SCHEMA)
        files = self._bronze.files()
        last_pass = self._passes.last()
        initial_offsets = files.select("path", F.lit(0).cast("long").alias("position"))
        committed_offsets = (
            self._bronze.spark.read.parquet(str(last_pass / "positions"))
            if last_pass
            else initial_offsets.limit(0)
        )
        files = stage(
            files.join(committed_offsets, "path", "left").fillna(0, ["position"])
        )
        lines = stage(read_complete_lines(files, self._block_bytes))
        records = stage(parse_lines(self._bronze.without_cleared(lines)))
        merge_into_silver(records, self._silver)

        record_counts = (
            valid_laps(records)
            .groupBy(*SILVER_KEY)
            .count()
            .withColumn("pass", F.lit(len(self._passes) + 1))
        )
        all_offsets = committed_offsets.union(lines.select("path", "position"))
        latest_offsets = all_offsets.groupBy("path").agg(
            F.max("position").alias("position")
        )
        with self._passes.next().draft() as staging_dir:
            record_counts.write.parquet(str(staging_dir / "copies"))
            latest_offsets.write.parquet(str(staging_dir / "positions"))
        return lines.count()

    def intake(self) -> DataFrame:
        """Return each ID's first pass with a valid record (`first_pass`, 1-based) and total valid records (`copies`)."""
        record_counts = self._bronze.spark.read.parquet(f"{self._folder}/pass-*/copies")
        return record_counts.groupBy(*SILVER_KEY).agg(
            F.min("pass").alias("first_pass"), F.sum("count").alias("copies")
        )
