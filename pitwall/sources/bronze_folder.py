"""The bronze layer: an append-only directory of NDJSON shards."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.filesystem import Location, ManagedPath
from pitwall.functions.json_text import parse_object
from pitwall.functions.text import sanitize_argument, is_blank
from pitwall.operators.joins import null_safe_join
from pitwall.operators.projection import with_pushdown_barrier
from pitwall.schemas import BRONZE_RECORD_SCHEMA
from pitwall.scratch import scratch_scope, stage
from pitwall.sizing import input_bytes
from pitwall.sources import shard_names
from pitwall.sources.file_streams import file_stream_reader
from pitwall.sources.flat_export import FILE_BYTES, write_flat_folder
from pitwall.sources.growing_files import read_all_lines
from pitwall.sources.listing import list_files, with_metadata
from pitwall.sources.named_files import (
    arrow_reaches,
    scanned_folder,
    scanned_file_name,
    write_named_files,
)

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_MIN_TASK_BYTES = 16 * 1024 * 1024


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the 17 bronze columns. Malformed lines yield nulls; blank lines are dropped."""
    text = F.col("line_text")
    parsed_df = with_pushdown_barrier(
        lines.filter(~is_blank(text)), _record=parse_object(text, BRONZE_RECORD_SCHEMA)
    )
    fields = (
        F.col("_record")[name].alias(name.lower())
        for name in BRONZE_RECORD_SCHEMA.names
    )
    return parsed_df.select(*lines.drop("line_text").columns, *fields)


class BronzeFolder:
    """Reads and writes the shards whose names start with `prefix`, at any depth under one directory.

    Files are immutable. Each append adds a *segment*, a subdirectory with its own files for the
    affected shards. Shards written to the directory by external tools are read as well. Names that
    are not filesystem-safe are stored under an alias, which `lines` resolves to the original name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        prefix: str = shard_names.DEFAULT_PREFIX,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.prefix = shard_names.validate_prefix(prefix)
        self._aliases = self.location / "_aliases"
        self._clearings = self.location / "_cleared"
        self._folded = self.location / "_folded.json"

    def append(self, lines: DataFrame, segment: str, order: Sequence[str] = ()) -> None:
        """Write `file_name` and `line_text` rows as one segment, unless it already exists or was compacted."""
        if (self.location / segment).exists() or segment in self._folded_segments():
            return
        file_name = F.col("file_name")
        is_aliased = shard_names.needs_alias(file_name)
        alias = shard_names.alias(file_name, self.prefix)
        aliases_df = lines.filter(is_aliased).select(
            alias.alias("file_name"), file_name.alias("true_name")
        )
        if aliases_df.count():
            aliases_df.distinct().write.parquet(str(self._aliases), "append")
        output_df = lines.withColumn(
            "file_name", F.when(is_aliased, alias).otherwise(file_name)
        )
        write_named_files(output_df, self.location / segment, order)

    def restore(self, archive_df: DataFrame) -> None:
        """Recreate a directory's files from an archive of `file_name`, `line_id` and `line_text` rows."""
        self.append(archive_df, "restored", ["line_id"])

    def archive(self) -> DataFrame:
        """Return the non-deleted lines of all files, including non-shard files. The inverse of `restore`."""
        lines = self._stored_lines(F.lit(True)).withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        return self._with_true_names(lines)

    @scratch_scope()
    def export(self, target: Location, file_bytes: int = FILE_BYTES) -> None:
        """Export files of every prefix to a new flat directory, merging segments and excluding soft-deleted lines.

        In the output, the glob `PREFIX.session-*.driver-*.ndjson` matches all shards, including aliased ones.
        The directory is committed atomically.
        """
        if target.exists():
            raise FileExistsError(str(target))
        with target.draft() as staging_dir:
            rewrite_dir = ManagedPath(self.spark, staging_dir, "_rewritten")
            write_flat_folder(
                self._exportable(rewrite_dir).withColumn(
                    "file_name", scanned_file_name()
                ),
                staging_dir,
                file_bytes,
            )
            rewrite_dir.remove()

    def succeed(self, source: "BronzeFolder") -> None:
        """Record all segments of `source` as compacted into this directory, so they are not appended again."""
        if not self._folded.exists():
            self._folded.write_json(source._segments() + source._folded_segments())

    def lines(self, run_id: str | None = None) -> DataFrame:
        """Return the `file_name` and `line_text` of every shard line, optionally filtered to one run."""
        return self._with_true_names(self._stored_lines(self._is_shard(run_id)))

    def files(self) -> DataFrame:
        """Return each shard file's `path` and current `length`. Filter lines read from them with `without_cleared`."""
        files = (
            self.spark.read.format("binaryFile")
            .options(**_READ_OPTIONS)
            .load(str(self.location))
        )
        return files.filter(self._is_shard() & ~self._cleared_files()[0]).select(
            "path", "length"
        )

    def without_cleared(self, lines: DataFrame) -> DataFrame:
        """Drop the `path` and `line_text` rows that match a soft-deleted line of their file's session."""
        if not self._clearings.names():
            return lines
        tombstones_df = self.spark.read.schema("digest binary").parquet(
            str(self._clearings), recursiveFileLookup=True
        )
        file_name = F.substring_index("path", "/", -1)
        return lines.join(
            tombstones_df, _line_digest(file_name) == F.col("digest"), "left_anti"
        )

    def records(self, run_id: str | None = None) -> DataFrame:
        """Return uncleaned bronze records parsed with the fixed schema, optionally filtered to one run."""
        return parse_lines(
            self._stored_lines(self._is_shard(run_id)).select("line_text")
        )

    def stream_records(self, batch_files: int = 10_000) -> DataFrame:
        """Return `records` as a stream that picks up each new file."""
        text = (
            file_stream_reader(self.spark, batch_files)
            .options(**_READ_OPTIONS)
            .text(str(self.location))
        )
        return parse_lines(self._visible(text, self._is_shard()).select("line_text"))

    @scratch_scope()
    def clear_session(self, session: str | None) -> int:
        """Soft-delete a session's lines for every driver and run, and return the number of affected files.

        A blank session is a no-op. The files stay in storage, but all readers in this class skip them and
        compaction does not copy them. Segments are skipped by name. External tools may append to or copy
        their own files, so deleted lines in those files are identified by digest.
        """
        token = sanitize_argument(session)
        if token is None or not self.location.exists():
            return 0
        segments = self._segments()
        lines = self._current_lines(
            shard_names.is_session_file(scanned_file_name(), token, self.prefix)
        )
        digests_df = stage(
            lines.select("path", _line_digest(F.col("file_name")).alias("digest"))
        )
        file_count = digests_df.select("path").distinct().count()
        if file_count:
            with (self._clearings / uuid.uuid4().hex).draft() as staging_dir:
                digests_df.select("digest").distinct().write.parquet(str(staging_dir))
                (staging_dir / "_note.json").write_json(
                    {
                        "prefix": self.prefix,
                        "session_token": token,
                        "segments": segments,
                    }
                )
        return file_count

    def _segments(self) -> list[str]:
        return [name for name in self.location.names() if not name.endswith(".ndjson")]

    def _folded_segments(self) -> list[str]:
        return self._folded.read_json() if self._folded.exists() else []

    def _text(self) -> DataFrame:
        return self.spark.read.options(**_READ_OPTIONS).text(str(self.location))

    def _is_shard(self, run_id: str | None = None) -> Column:
        return shard_names.is_shard_file(scanned_file_name(), run_id, self.prefix)

    def _stored_lines(self, file_filter: Column) -> DataFrame:
        text = self._text()
        # Spark packs only a few dozen files into a task regardless of how small they are, and most shards are tiny.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism * 2,
            math.ceil(input_bytes(text) / _MIN_TASK_BYTES),
        )
        return self._visible(text, file_filter).drop("path").coalesce(num_partitions)

    def _visible(self, text: DataFrame, file_filter: Column) -> DataFrame:
        """Return the non-deleted lines of matching files. Files are pruned by path without being opened."""

        def select_lines(condition: Column) -> DataFrame:
            path = F.col("_metadata.file_path").alias("path")
            file_name = scanned_file_name().alias("file_name")
            return text.filter(file_filter & condition).select(
                path, file_name, F.col("value").alias("line_text")
            )

        return self._uncleared(select_lines)

    def _current_lines(self, file_filter: Column) -> DataFrame:
        """Return the `_visible` lines of the current files, listing and opening them on executors where possible."""
        if not arrow_reaches(self.location):
            return self._visible(self._text(), file_filter)
        files = stage(list_files(self.location).filter(file_filter))
        return self._uncleared(
            lambda condition: _read_lines_with_file_name(files.filter(condition))
        )

    def _exportable(self, rewrite_dir: Location) -> DataFrame:
        """Return a listing of Arrow-accessible files that contain exactly the non-deleted lines.

        Original files are used where possible. The rest are first rewritten to `rewrite_dir`.
        """
        if not arrow_reaches(self.location):
            decoded_name = F.url_decode(
                F.replace("file_name", F.lit("+"), F.lit("%2B"))
            )
            columns = {
                "file_name": decoded_name,
                "line_id": F.monotonically_increasing_id(),
            }
            write_named_files(
                stage(self._stored_lines(F.lit(True)).withColumns(columns)),
                rewrite_dir,
                ["line_id"],
            )
            return list_files(rewrite_dir)
        is_deleted, may_have_deletes = self._cleared_files()
        files = stage(list_files(self.location).filter(~is_deleted))
        if files.filter(may_have_deletes).isEmpty():
            return files
        remaining_df = self.without_cleared(
            _read_lines_with_file_name(files.filter(may_have_deletes))
        )
        write_named_files(remaining_df, rewrite_dir, ["path", "position", "number"])
        return files.filter(~may_have_deletes).union(list_files(rewrite_dir))

    def _uncleared(self, select_lines: Callable[[Column], DataFrame]) -> DataFrame:
        is_deleted, may_have_deletes = self._cleared_files()
        unaffected_df = select_lines(~is_deleted & ~may_have_deletes)
        return (
            unaffected_df.union(self.without_cleared(select_lines(may_have_deletes)))
            if self._clearings.names()
            else unaffected_df
        )

    def _cleared_files(self) -> tuple[Column, Column]:
        """Return two scan predicates: whether a file is fully soft-deleted, and whether it may contain deleted lines."""
        is_deleted = may_have_deletes = F.lit(False)
        for tombstone in (
            (self._clearings / name / "_note.json").read_json()
            for name in self._clearings.names()
        ):
            in_session = shard_names.is_session_file(
                scanned_file_name(), tombstone["session_token"], tombstone["prefix"]
            )
            is_deleted |= (
                in_session
                & scanned_folder().isNotNull()
                & scanned_folder().isin(tombstone["segments"])
            )
            may_have_deletes |= in_session & scanned_folder().isNull()
        return is_deleted, may_have_deletes

    def _with_true_names(self, lines: DataFrame) -> DataFrame:
        if not self._aliases.exists():
            return lines
        aliases_df = (
            self.spark.read.schema("file_name string, true_name string")
            .parquet(str(self._aliases))
            .distinct()
        )
        joined_df = null_safe_join(lines, aliases_df, ["file_name"], "left")
        return joined_df.withColumn(
            "file_name", F.coalesce("true_name", "file_name")
        ).drop("true_name")


def _read_lines_with_file_name(files: DataFrame) -> DataFrame:
    return (
        with_metadata(read_all_lines(files))
        .withColumn("file_name", scanned_file_name())
        .drop("_metadata")
    )


def _line_digest(file_name: Column) -> Column:
    """Hash a line together with the prefix and session from its file name."""
    return F.unhex(
        F.sha1(
            F.concat_ws("\n", F.substring_index(file_name, ".driver-", 1), "line_text")
        )
    )
