"""Scratch storage for intermediate results, kept in the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pitwall.filesystem import Location, ManagedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[ManagedPath] | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def work_folder(spark: SparkSession, label: str) -> ManagedPath:
    """Return a new scratch directory, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    folder = ManagedPath(spark, _shared_folder(spark), f"pitwall-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block or decorated function when it exits."""
    folders: list[ManagedPath] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialize `rows` as a Parquet table and return a DataFrame that reads it.

    Like a checkpoint, this truncates the lineage. It also lets downstream plans prune columns
    and choose join strategies based on the table's actual size.
    """
    return _stage_in(work_folder(rows.sparkSession, "stage"), rows, partition_by)


def _stage_in(
    folder: Location, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    path = str(folder / "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """Staged state carried between loop iterations. Staging an iteration deletes the previous one's files."""

    def __init__(self) -> None:
        self._folder: ManagedPath | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, work_folder(rows.sparkSession, "loop")
        staged = _stage_in(self._folder, rows)
        if previous is not None:
            previous.remove()
        return staged


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and clean up its intermediate data.

    Tables staged by the job are deleted when it returns. Each step's shuffle files are deleted when that step ends.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = work_folder(spark, "result")
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            with scratch_scope():
                return _stage_in(folder, job(rows, *args, **kwargs))
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
