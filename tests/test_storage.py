"""Tests for updatable tables, the bronze folder and scratch space."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pitwall.filesystem import Location
from pitwall.plans.maintenance import compact_shards, rerouted
from pitwall.scratch import (
    SHARED_FOLDER_SETTING,
    LoopState,
    scratch_scope,
    stage,
    staged_result,
    work_folder,
)
from pitwall.sources import named_files
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.tables import BUCKETS_SETTING, Table
from tests.support.comparison import physical_plan, values
from tests.support.failures import CRASH_MESSAGE, crash_after
from tests.support.rows import event, landed, table
from tests.support.settings import settings
from tests.support.tables import data_files, read_as_plain_parquet

RACE_A_SHARD = "laps.ndjson.session-R.driver-A.ndjson"
RACE_A_RUN_SHARD = "laps.ndjson.session-R.driver-A.run-7.ndjson"
QUALIFYING_A_SHARD = "laps.ndjson.session-Q.driver-A.ndjson"
QUALIFYING_B_RUN_SHARD = "laps.ndjson.session-Q.driver-B.run-7.ndjson"


def make_keyed_df(spark, *rows: tuple):
    return table(spark, "key int, text string", rows)


def lines(spark, *rows: tuple):
    return table(spark, "file_name string, line_text string, line_id int", rows)


@pytest.fixture
def stored(spark, tmp_path) -> Table:
    target = Table(spark, tmp_path / "table")
    target.overwrite(make_keyed_df(spark, (None, "old"), (1, "old"), (2, "old")))
    return target


@pytest.fixture(params=["written by tasks", "written by Spark"])
def bronze(request, spark, tmp_path, monkeypatch) -> BronzeFolder:
    """Return an empty bronze folder, parametrized with and without Arrow filesystem support."""
    if request.param == "written by Spark":
        monkeypatch.setattr(named_files, "_arrow_uri", lambda folder: None)
    return BronzeFolder(spark, tmp_path / "bronze layer")


def test_upsert_and_replace_keep_latest_write_per_key(spark, stored, either_plan):
    stored.upsert(make_keyed_df(spark, (None, "first"), (3, "first")), ["key"])
    stored.upsert(make_keyed_df(spark, (3, "second")), ["key"])
    stored.replace(
        table(spark, "key int", [(1,), (2,)]), make_keyed_df(spark, (2, "third"))
    )
    assert values(read_as_plain_parquet(stored), "key", "text") == [
        (None, "first"),
        (2, "third"),
        (3, "second"),
    ]
    assert values(
        stored.read(matching=table(spark, "key int", [(None,), (1,), (3,), (3,)])),
        "key",
    ) == [None, 3]
    assert values(
        stored.read(matching=table(spark, "text string", [("first",), ("old",)])), "key"
    ) == [None]


def test_failed_upsert_leaves_table_unchanged(spark, stored):
    text = F.when(F.col("id") < 4, "new").otherwise(F.raise_error(CRASH_MESSAGE))
    failing_df = spark.range(1, 5, numPartitions=4).select(
        F.col("id").cast("int").alias("key"), text.alias("text")
    )
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        stored.upsert(failing_df, ["key"])
    assert values(stored.read(), "text") == ["old"] * 3


def test_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    target = Table(spark, tmp_path / "table", bucket_by=["key"])
    with settings(spark, {BUCKETS_SETTING: "5"}):
        target.overwrite(make_keyed_df(spark, *((key, "old") for key in range(50))))
    files_before = data_files(target)
    target.upsert(make_keyed_df(spark, (7, "new")), ["key"])
    assert (len(files_before), len(files_before - data_files(target))) == (5, 1)
    assert values(read_as_plain_parquet(target), "text") == ["new"] + ["old"] * 49
    assert "PartitionFilters: [isnotnull(bucket" in physical_plan(
        target.read(matching=table(spark, "key int", [(7,)]))
    )


def test_table_is_readable_after_deleting_all_rows(spark, stored):
    stored.bucketed_by(["key"]).replace(
        table(spark, "text string", [("old",)]), make_keyed_df(spark)
    )
    assert read_as_plain_parquet(stored).count() == 0


@pytest.mark.parametrize(
    "stopped_write", [1, 2], ids=["while getting buckets", "while changing one"]
)
def test_recovers_rows_when_crash_leaves_bucket_without_files(
    spark, stored, monkeypatch, stopped_write
):
    crash_after(monkeypatch, Table, "_write", stopped_write)
    with settings(spark, {BUCKETS_SETTING: "1"}), pytest.raises(
        RuntimeError, match=CRASH_MESSAGE
    ):
        stored.upsert(make_keyed_df(spark, (1, "new")), ["key"])
    for file in data_files(stored):
        file.unlink()
    assert values(stored.read(), "key") == [None, 1, 2]
    stored.upsert(make_keyed_df(spark, (1, "new")), ["key"])
    assert values(read_as_plain_parquet(stored), "key", "text") == [
        (None, "old"),
        (1, "new"),
        (2, "old"),
    ]


def test_overwrite_discards_previous_upserts(spark, stored):
    stored.upsert(make_keyed_df(spark, (1, "new")), ["key"])
    stored.overwrite(make_keyed_df(spark, (1, "rebuilt")))
    assert values(stored.read(), "key", "text") == [(1, "rebuilt")]


def test_reads_only_shard_files_and_preserves_lines(spark, bronze):
    shard_rows = [
        (RACE_A_SHARD, "", 0),
        (RACE_A_SHARD, "cut\roff {", 1),
        (RACE_A_RUN_SHARD, "é\u2028", 2),
    ]
    non_shard_rows = [
        (name, "stray", 3)
        for name in (
            f"{RACE_A_SHARD}.tmp",
            RACE_A_SHARD.upper(),
            "_notes",
            "../escape",
            "x" * 400,
        )
    ]
    bronze.restore(lines(spark, *shard_rows, *non_shard_rows))
    assert values(bronze.lines(), "file_name", "line_text") == [
        row[:2] for row in shard_rows
    ]
    assert values(bronze.lines(run_id="7"), "file_name") == [RACE_A_RUN_SHARD]
    assert [set(row) for row in bronze.records().collect()] == [{None}] * 2


def test_append_skips_existing_segment(spark, bronze):
    for text in ("first", "repeated"):
        bronze.append(lines(spark, (RACE_A_SHARD, text)), "batch-0")
    assert values(bronze.lines(), "line_text") == ["first"]


def test_clear_session_preserves_other_sessions_and_later_appends(spark, bronze):
    bronze.append(
        lines(
            spark,
            (RACE_A_SHARD, "kept"),
            (QUALIFYING_A_SHARD, "old"),
            (QUALIFYING_B_RUN_SHARD, "old"),
        ),
        "before",
    )
    external_shard = Path(str(bronze.location), QUALIFYING_A_SHARD)
    external_shard.write_text("old\n")
    assert [
        bronze.clear_session(session) for session in (None, " ", "q", "Q", "Q")
    ] == [0, 0, 0, 3, 0]

    bronze.append(lines(spark, (QUALIFYING_A_SHARD, "replayed")), "after")
    assert values(bronze.lines(), "line_text") == ["kept", "replayed"]
    external_shard.write_text("old\nappended\n")
    assert values(bronze.lines(), "line_text") == ["appended", "kept", "replayed"]


def test_copying_cleared_shards_does_not_restore_deleted_lines(spark, bronze, tmp_path):
    bronze.append(
        lines(spark, (RACE_A_SHARD, "kept"), (QUALIFYING_A_SHARD, "own")), "before"
    )
    Path(str(bronze.location), QUALIFYING_A_SHARD).write_text("foreign\n")
    bronze.clear_session("Q")
    copy_dir = shutil.copytree(
        str(bronze.location), tmp_path / "copy", copy_function=shutil.copy
    )
    (copy_dir / QUALIFYING_B_RUN_SHARD).write_text("own\nforeign\n")
    assert values(BronzeFolder(spark, copy_dir).lines(), "line_text") == ["kept"]


def test_long_shard_names_round_trip_and_can_be_cleared(spark, bronze):
    long_session, long_driver, long_run_id = (letter * 300 for letter in "SDR")
    names = [
        f"laps.ndjson.session-{session}.driver-{long_driver}.run-{long_run_id}.ndjson"
        for session in ("Q", long_session, long_session + "2")
    ]
    bronze.append(lines(spark, *((name, "line") for name in names)), "long")
    assert values(bronze.lines(run_id=long_run_id), "file_name") == names
    assert [bronze.clear_session(session) for session in (long_session, "Q")] == [1, 1]
    assert values(bronze.lines(), "file_name") == names[2:]


def test_prefixes_in_same_folder_are_isolated(spark, bronze):
    replay_bronze = BronzeFolder(spark, bronze.location, "replay.ndjson")
    bronze.append(
        lines(
            spark,
            (QUALIFYING_A_SHARD, "laps"),
            (QUALIFYING_A_SHARD.replace("laps", "replay"), "replay"),
        ),
        "both",
    )
    assert values(replay_bronze.lines(), "line_text") == ["replay"]
    assert replay_bronze.clear_session("Q") == 1
    assert (values(bronze.lines(), "line_text"), replay_bronze.lines().count()) == (
        ["laps"],
        0,
    )


def test_native_json_reader_loads_shards_as_documented_in_readme(spark, bronze):
    bronze.restore(
        lines(
            spark,
            (RACE_A_SHARD, '{"Driver":"A"}', 0),
            ("notes", '{"Driver":"stray"}', 1),
        )
    )
    records = spark.read.json(str(bronze.location), recursiveFileLookup=True)
    shard_records = records.filter(
        F.col("_metadata.file_path").rlike(
            r"[/=]laps\.ndjson\.session-.*\.driver-.*\.ndjson(/|$)"
        )
    )
    assert values(shard_records, "Driver") == ["A"]


def test_recompaction_preserves_lines_of_multi_file_shard(spark, bronze, tmp_path):
    df = (
        spark.range(3000, numPartitions=6)
        .select(F.lit(RACE_A_SHARD), F.sha1(F.bin("id")))
        .toDF("file_name", "line_text")
    )
    recompacted = BronzeFolder(spark, tmp_path / "again")
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{setting}": "4k" for setting in size_settings}
    ):
        compact_shards(df, bronze)
        compact_shards(bronze.lines(), recompacted)
    assert len(bronze.lines().inputFiles()) > 1
    assert values(recompacted.lines(), "file_name", "line_text") == values(
        df, "file_name", "line_text"
    )


def test_compaction_merges_runs_and_is_idempotent(spark, bronze, tmp_path):
    lap_json = json.dumps(landed(event()))
    compact_shards(
        lines(
            spark,
            (RACE_A_SHARD, lap_json),
            (RACE_A_RUN_SHARD, lap_json),
            (RACE_A_RUN_SHARD, " "),
            (RACE_A_RUN_SHARD, "cut"),
        ),
        bronze,
    )
    recompacted = BronzeFolder(spark, tmp_path / "again")
    compact_shards(bronze.lines(), recompacted)
    for folder in (bronze, recompacted):
        assert values(folder.lines(), "file_name", "line_text") == [
            (RACE_A_SHARD, "cut"),
            (RACE_A_SHARD, lap_json),
        ]
    assert values(recompacted.records(), "driver") == [None, "AAA"]
    with pytest.raises(FileExistsError):
        compact_shards(bronze.lines(), recompacted)


def test_rerouting_preserves_run_id_and_leaves_malformed_lines_in_place(spark):
    misrouted = lines(
        spark,
        (QUALIFYING_B_RUN_SHARD, json.dumps(event("A"))),
        (QUALIFYING_B_RUN_SHARD, "cut"),
    )
    assert values(rerouted(misrouted), "file_name") == [
        QUALIFYING_B_RUN_SHARD,
        RACE_A_RUN_SHARD,
    ]


def test_discards_output_of_failed_task_attempt(spark, tmp_path, monkeypatch):
    original_part_writer = named_files._part_writer

    def make_flaky_writer(uri: str):
        write_part = original_part_writer(uri)

        def write_and_fail_once(batches):
            written = list(write_part(batches))
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError(CRASH_MESSAGE)
            yield from written

        return write_and_fail_once

    monkeypatch.setattr(named_files, "_part_writer", make_flaky_writer)
    df = lines(spark, (RACE_A_SHARD, "second", 2), (RACE_A_SHARD, "first", 1))
    named_files.write_named_files(df, Location(spark, tmp_path / "out"), ["line_id"])
    assert [path.read_text() for path in tmp_path.rglob(RACE_A_SHARD)] == [
        "first\nsecond\n"
    ]


def test_stage_writes_to_shared_folder_and_cleans_up_on_scope_exit(spark):
    with scratch_scope():
        [file] = stage(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )
    assert not path.exists()


def test_loop_state_and_staged_result_retain_only_latest_table(spark):
    @staged_result
    def increment_ids(df):
        state = LoopState()
        for _ in range(3):
            df = state.stage(df.withColumn("id", F.col("id") + 1))
            assert len(set(shared_dir.glob("*-loop-*")) - paths_before) == 1
        return df

    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(shared_dir.iterdir())
    assert values(increment_ids(spark.range(1)), "id") == [3]
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_cluster_requires_shared_folder_setting():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
