"""A log of a table's changed keys, used to incrementally sync a downstream table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitwall.filesystem import Location, NumberedEntries


class ChangeLog:
    """Write-ahead log of changed keys. A job that fails before updating rows may log extra keys, but never misses one."""

    def __init__(self, log_dir: Location):
        self._spark = log_dir.spark
        self._notes = NumberedEntries(log_dir, "keys")
        self._positions = NumberedEntries(log_dir, "position")

    def note(self, keys_df: DataFrame) -> None:
        with self._notes.next().draft() as staging_dir:
            keys_df.distinct().write.parquet(str(staging_dir))

    def catch_up(self, process_changes: Callable[[DataFrame], None]) -> None:
        """Call `process_changes` with the keys logged since the last successful call, if there are any."""
        checkpoint = self._positions.last()
        end_offset = len(self._notes)
        pending_paths = [
            str(self._notes[offset])
            for offset in range(checkpoint.read_json() if checkpoint else 0, end_offset)
        ]
        if pending_paths:
            process_changes(self._spark.read.parquet(*pending_paths))
            self._positions.next().write_json(end_offset)
