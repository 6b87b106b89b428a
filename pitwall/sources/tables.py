"""Plain Parquet tables that support full overwrites and bucket-level updates."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from pitwall.filesystem import Location, ManagedPath
from pitwall.operators.joins import null_safe_join
from pitwall.scratch import scratch_scope, stage
from pitwall.sizing import can_broadcast

BUCKET = "bucket"
BUCKETS_SETTING = "spark.pitwall.tableBuckets"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class _BucketLayout:
    bucket_by: Sequence[str]
    buckets: int
    schema: dict

    def bucket(self) -> Column:
        # Cast keys to string so the hash does not depend on the width of their numeric types.
        key_hash = F.hash(*(F.expr(expr).cast("string") for expr in self.bucket_by))
        return F.pmod(key_hash, F.lit(self.buckets)).alias(BUCKET)

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns().names, self.bucket())

    def locates(self, df: DataFrame) -> bool:
        return {expr.split()[0] for expr in self.bucket_by} <= set(df.columns)


class Table:
    """A Parquet table partitioned into `bucket=N` by a hash of `bucket_by` (columns, or `column div N` for ranges).

    Any Parquet reader sees the current rows plus a `bucket` column. Updates overwrite only the affected
    buckets. The new bucket contents are first staged in a sibling directory, so the next write can complete
    an interrupted update. Concurrent writers are not supported.

    The bucket count is fixed when the table is built. It comes from `spark.pitwall.tableBuckets` and defaults
    to one per core. An unbucketed table is bucketed on its first update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._bucket_by = list(bucket_by)
        self._sort_by = list(sort_by)
        self._layout_file = self.location / "_layout.json"
        self._changes = self.location.beside("_pending")

    def bucketed_by(self, columns: Sequence[str]) -> "Table":
        """Return this table with `columns` as its bucket keys, unless it already has bucket keys."""
        return Table(
            self.spark, self.location, self._bucket_by or columns, self._sort_by
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return (
            self._layout_file.exists()
            or bool(self.location.names())
            or self._unfinished() is not None
        )

    def overwrite(self, df: DataFrame, num_files: int | None = None) -> None:
        """Overwrite the table. If `num_files` is set, write exactly that many files without bucketing."""
        self._finish_change()
        if self._bucket_by and num_files is None:
            layout = self._new_layout(df.schema)
            self._rebuild(self._arranged(df, layout), layout)
            return
        # Unlike `coalesce`, repartitioning preserves upstream parallelism.
        if num_files is not None and self._sort_by:
            df = df.repartitionByRange(num_files, *self._sort_by).sortWithinPartitions(
                *self._sort_by
            )
        elif num_files is not None:
            df = df.repartition(num_files)
        df.write.mode("overwrite").parquet(str(self.location))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a null-safe semi join on all columns of `matching`.

        If those columns include the bucket keys, only the matching buckets are scanned.
        """
        df, layout = self._stored()
        if matching is None:
            return df.drop(BUCKET)
        if layout and layout.locates(matching):
            df = df.filter(
                _in_buckets(_collect_buckets(matching.select(layout.bucket())))
            )
        return null_safe_join(df.drop(BUCKET), matching, matching.columns, "left_semi")

    @scratch_scope()
    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys` using null-safe equality. `df` must have one row per key."""
        df = stage(df)
        self.replace(df.select(*keys), df)

    def replace(self, matching: DataFrame, df: DataFrame) -> None:
        """Replace the rows returned by `read(matching)` with `df`. Both inputs are evaluated more than once."""
        layout = self.bucketed_by(matching.columns).prepare(df.schema)
        existing_df, _ = self._stored()
        if not existing_df.inputFiles():
            self._write(self._arranged(df, layout), "dynamic")
            self._keep_readable(layout)
            return

        deletes_df = matching if layout.locates(matching) else self.read(matching)
        affected_df = deletes_df.select(layout.bucket(), F.lit(False)).union(
            df.select(layout.bucket(), F.lit(True))
        )
        affected_buckets = dict(
            affected_df.toDF(BUCKET, "gains")
            .groupBy(BUCKET)
            .agg(F.bool_or("gains"))
            .collect()
        )
        if affected_buckets:
            retained_df = null_safe_join(
                existing_df.filter(_in_buckets(affected_buckets)).drop(BUCKET),
                matching,
                matching.columns,
                "left_anti",
            )
            delete_only_buckets = [
                bucket
                for bucket, has_inserts in affected_buckets.items()
                if not has_inserts
            ]
            if can_broadcast(existing_df):
                bucketed_df = self._arranged(retained_df.unionByName(df), layout)
            else:
                # Retained rows are already bucketed. Shuffling them to compact files is only worthwhile for small tables.
                bucketed_df = layout.with_bucket(retained_df).union(
                    self._arranged(df, layout)
                )
            self._change(
                bucketed_df,
                layout,
                {"buckets": list(affected_buckets), "may_empty": delete_only_buckets},
            )

    def prepare(self, schema: StructType) -> _BucketLayout:
        """Prepare the table for updates. An unbucketed table is rebuilt, deleting everything else in its directory."""
        self._finish_change()
        if not self._layout_file.exists():
            if self.location.names():
                df = self.read()
                layout = self._new_layout(df.schema)
                self._change(self._arranged(df, layout), layout, {})
            else:
                self._layout_file.write_json(asdict(self._new_layout(schema)))
        return _BucketLayout(**self._layout_file.read_json())

    def _new_layout(self, schema: StructType) -> _BucketLayout:
        num_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        return _BucketLayout(self._bucket_by, num_buckets, schema.jsonValue())

    def _stored(self) -> tuple[DataFrame, _BucketLayout | None]:
        """Return all rows and the bucket layout, with any pending change applied."""
        if change_dir := self._unfinished():
            plan = (change_dir / "plan.json").read_json()
            layout = _BucketLayout(**plan["layout"])
            df = self._scan(change_dir / "rows", layout)
            if "buckets" in plan:
                df = df.union(
                    self._scan(self.location, layout).filter(
                        ~_in_buckets(plan["buckets"])
                    )
                )
            return df, layout
        if not self._layout_file.exists():
            return self.spark.read.parquet(str(self.location)), None
        layout = _BucketLayout(**self._layout_file.read_json())
        return self._scan(self.location, layout), layout

    def _scan(self, directory: Location, layout: _BucketLayout) -> DataFrame:
        return self.spark.read.schema(
            layout.columns().add(BUCKET, IntegerType())
        ).parquet(str(directory))

    def _arranged(self, df: DataFrame, layout: _BucketLayout) -> DataFrame:
        """Rebalance rows by bucket. Adaptive query execution splits large buckets across tasks."""
        return layout.with_bucket(df).hint("rebalance", BUCKET)

    def _codec(self) -> str:
        """Return the configured codec, falling back to zstd because Spark's default cannot compress hex IDs."""
        return self.spark.conf.get(_CODEC_SETTING, None) or "zstd"

    def _change(
        self, bucketed_df: DataFrame, layout: _BucketLayout, plan: dict
    ) -> None:
        """Stage `bucketed_df`, then overwrite the plan's `buckets`, or the whole table if that key is absent."""
        change_dir = ManagedPath(self.spark, self._changes, "change")
        try:
            bucketed_df.write.parquet(
                str(change_dir / "rows"), compression=self._codec()
            )
        except Exception:
            change_dir.remove()
            raise
        (change_dir / "plan.json").write_json({**plan, "layout": asdict(layout)})
        self._finish_change()
        change_dir.remove()

    def _unfinished(self) -> Location | None:
        change_dirs = (self._changes / name for name in self._changes.names())
        return next(
            (
                path
                for path in change_dirs
                if (path / "plan.json").exists() and not (path / "done").exists()
            ),
            None,
        )

    def _finish_change(self) -> None:
        if not (change_dir := self._unfinished()):
            return
        plan = (change_dir / "plan.json").read_json()
        layout = _BucketLayout(**plan["layout"])
        staged_df = self._scan(change_dir / "rows", layout)
        if "buckets" not in plan:
            self._rebuild(staged_df, layout)
        else:
            self._write(staged_df, "dynamic")
            if delete_only_buckets := set(plan["may_empty"]):
                for bucket in delete_only_buckets - _collect_buckets(
                    staged_df.filter(_in_buckets(delete_only_buckets))
                ):
                    self._empty(bucket, layout)
        (change_dir / "done").make_folder()

    def _rebuild(self, bucketed_df: DataFrame, layout: _BucketLayout) -> None:
        self._write(bucketed_df, "static")
        self._keep_readable(layout)
        self._layout_file.write_json(asdict(layout))

    def _write(self, bucketed_df: DataFrame, overwrite_mode: str) -> None:
        writer = bucketed_df.sortWithinPartitions(
            BUCKET, *self._sort_by
        ).write.partitionBy(BUCKET)
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "compression": self._codec(),
        }
        writer.options(**options).parquet(str(self.location), "overwrite")

    def _keep_readable(self, layout: _BucketLayout) -> None:
        """Write an empty Parquet file if the table has no data, so external readers can infer the schema."""
        if not self.location.names():
            self._empty(0, layout)

    def _empty(self, bucket: int, layout: _BucketLayout) -> None:
        empty_df = self.spark.range(0).to(layout.columns().toNullable())
        empty_df.write.parquet(f"{self.location}/{BUCKET}={bucket}", "overwrite")


def _collect_buckets(df: DataFrame) -> set[int]:
    return {bucket for (bucket,) in df.select(BUCKET).distinct().collect()}


def _in_buckets(buckets: Collection[int]) -> Column:
    return F.col(BUCKET).isin(sorted(buckets))
