"""Tests for the CLI workflows described in the README."""

import json
import os
import shlex
import time

import pytest

from pitwall.cli import main
from pitwall.plans.gold import GOLD_TABLES
from pitwall.plans.silver import silver_laps
from pitwall.sources.bronze_folder import BronzeFolder
from tests.support.comparison import assert_same_rows, run_sql_definition, values
from tests.support.rows import event, landed, make_source_lap, write_tables
from tests.support.tables import read_as_plain_parquet


@pytest.fixture
def pitwall(spark, tmp_path, lake, capsys):
    """Provide a function that runs a CLI command on a synthetic race lap and qualifying lap and returns its stdout."""
    write_tables(
        tmp_path, source_laps=[make_source_lap(), make_source_lap(session="Q")]
    )
    placeholder_args = {
        "SOURCE": ["--source", f"{tmp_path}/source_laps.parquet"],
        "TOPIC": ["--topic-folder", f"{tmp_path}/topic"],
        "LAKE": ["--lake", str(lake.root)],
    }

    def run_command(command: str) -> str:
        main(
            [
                arg
                for token in shlex.split(command)
                for arg in placeholder_args.get(token, [token])
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_stages_run_individually(pitwall, spark, lake):
    pitwall("publish SOURCE TOPIC")
    assert "received=2, written=2" in pitwall("ingest TOPIC LAKE --recover")
    pitwall("silver LAKE --keep-rejects")
    assert "held back: 0" in pitwall("gold LAKE --gate 5")
    assert values(spark.read.parquet(f"{lake.root}/gold/driver_pace"), "session") == [
        "Q",
        "R",
    ]
    assert lake.rejected_records.read().isEmpty()


def test_incremental_load_compaction_and_export(pitwall, spark, lake, tmp_path):
    pitwall("run SOURCE TOPIC LAKE --session 2026/1/R")
    assert "laps added: 1" in pitwall("backfill SOURCE TOPIC LAKE --session 2026/1/Q")
    assert "laps added: 0" in pitwall("refresh LAKE")
    for table in (lake.silver, *map(lake.gold.table, GOLD_TABLES)):
        assert values(read_as_plain_parquet(table), "session") == ["Q", "R"]
    pitwall(f"compact LAKE --bronze-copy {tmp_path}/copy --reroute")
    assert BronzeFolder(spark, tmp_path / "copy").records().count() == 2
    pitwall(f"export LAKE --to {tmp_path}/flat")
    assert values(
        spark.read.json(f"{tmp_path}/flat/laps.ndjson.session-*.driver-*.ndjson"),
        "session",
    ) == ["Q", "R"]


def test_follow_loads_new_shards_into_silver(pitwall, lake):
    for session in "RQ":
        pitwall(f"publish SOURCE TOPIC --session 2026/1/{session}")
        pitwall("ingest TOPIC LAKE")
        pitwall("follow LAKE")
    assert values(lake.silver.read(), "session") == ["Q", "R"]


def test_follow_loads_month_old_shard_into_silver(pitwall, lake):
    pitwall("deliver SOURCE TOPIC LAKE --prefix own")
    pitwall("follow LAKE --prefix own")
    old_shard = lake.root / "bronze/own.session-S.driver-AAA.ndjson"
    old_shard.write_text(json.dumps(landed(event(session="S"))))
    os.utime(old_shard, (time.time() - 31 * 86_400,) * 2)
    pitwall("follow LAKE --prefix own")
    assert values(read_as_plain_parquet(lake.silver), "session") == ["Q", "R", "S"]


def test_live_job_on_existing_lake_matches_full_gold_rebuild(pitwall, lake):
    pitwall("run SOURCE TOPIC LAKE --session 2026/1/R --files 1")
    pitwall("publish SOURCE TOPIC")
    pitwall("live TOPIC LAKE")
    for gold_table in GOLD_TABLES:
        assert_same_rows(
            read_as_plain_parquet(lake.gold.table(gold_table)),
            gold_table.aggregate(silver_laps(lake.bronze.records())),
        )


def test_publish_to_kafka_requires_partition_count(pitwall):
    with pytest.raises(SystemExit):
        pitwall("publish SOURCE --servers broker.invalid:9092")


def test_named_query_writes_parquet_output(pitwall, spark, odd_dir, tmp_path):
    pitwall(f"query tire_stints --data {odd_dir} --output {tmp_path}/stints")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stints"),
        run_sql_definition("tire_stints", odd_dir),
    )
