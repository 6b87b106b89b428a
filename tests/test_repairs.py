"""Idempotency tests for gap backfills, gold repair, session retraction and shard tailing.

Lines and messages containing "cut {" are intentionally malformed.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.cli import main
from pitwall.plans import gold, silver
from pitwall.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.growing_files import read_complete_lines
from pitwall.streaming import appends
from tests.support.comparison import assert_same_rows, values
from tests.support.failures import CRASH_MESSAGE, crash_after
from tests.support.rows import event, make_dataframe, landed, lap, table
from tests.support.tables import read_as_plain_parquet


def line(offset: int, **fields) -> str:
    return json.dumps(landed(event(**fields), offset)) + "\n"


@pytest.fixture
def shard(lake) -> Path:
    lake.bronze.location.make_folder()
    return lake.root / "bronze/laps.ndjson.session-R.driver-AAA.ndjson"


def test_repair_fixes_drifted_groups_and_ignores_rounding_errors(spark, lake, capsys):
    lake.silver.overwrite(
        make_dataframe(spark, SILVER_SCHEMA, [lap("A"), lap("B", session=None)])
    )
    gold.rebuild_gold(lake.silver.read(), lake.gold)
    drifted = gold.DRIVER_PACE.aggregate(
        make_dataframe(spark, SILVER_SCHEMA, [lap("A"), lap("C")])
    )
    pace_table = lake.gold.table(gold.DRIVER_PACE)
    pace_table.overwrite(
        drifted.withColumn("avg_lap_time_ms", F.col("avg_lap_time_ms") + 1e-6)
    )
    for expected_repairs in (2, 0):
        main(["repair", "--lake", str(lake.root)])
        assert f"groups repaired: {expected_repairs}" in capsys.readouterr().out
    assert values(read_as_plain_parquet(pace_table), "driver", "avg_lap_time_ms") == [
        ("A", 90_000 + 1e-6),
        ("B", 90_000),
    ]


def test_retraction_restores_previously_dropped_duplicate(spark, lake, shard, tmp_path):
    retained_text = (
        line(2, record_id="both") + "cut {\n" + line(3, session="Q", race_round=2)
    )
    shard.write_text(line(1, session="Q", record_id="both") + retained_text)
    shard.with_name("notes.txt").write_text(line(4, session="Q"))
    silver.rebuild_silver(lake.bronze, lake.silver)
    gold.rebuild_gold(lake.silver.read(), lake.gold)
    for _ in range(2):
        main(
            [
                "retract",
                "2026/1/Q",
                "--lake",
                str(lake.root),
                "--bronze-copy",
                str(tmp_path / "copy"),
            ]
        )

    copied_files = {
        file.name: file.read_text() for file in (tmp_path / "copy").glob("retained/*/*")
    }
    assert copied_files == {
        shard.name: retained_text,
        "notes.txt": line(4, session="Q"),
    }
    assert_same_rows(
        read_as_plain_parquet(lake.silver),
        silver.silver_laps(BronzeFolder(spark, tmp_path / "copy").records()),
    )
    assert (
        values(lake.gold.stacked(), "race_round", "session")
        == [(1, "R")] * 3 + [(2, "Q")] * 3
    )


def test_tailer_ingests_complete_lines_exactly_once(lake, shard, monkeypatch):
    text = line(5) + line(5) + line(3) + line(6, number=3.0)
    tailer = appends.ShardTailer(lake.bronze, lake.silver)
    shard.write_text(text[: len(line(5)) * 2 - 1])
    assert tailer.run_pass() == 1

    shard.write_text(text)
    crash_after(monkeypatch, appends, "merge_into_silver", 1)
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        tailer.run_pass()
    assert [tailer.run_pass(), tailer.run_pass()] == [3, 0]
    laps = read_as_plain_parquet(lake.silver).join(tailer.intake(), "record_id")
    assert values(laps, "_kafka_offset", "first_pass", "copies") == [
        (3, 1, 3),
        (6, 2, 1),
    ]


@pytest.mark.parametrize("block_bytes", [1, 3, 100])
def test_complete_lines_are_read_once_across_block_boundaries(
    spark, tmp_path, block_bytes
):
    content = "old\n\nlong line é\nb\nunfinished".encode()
    (tmp_path / "file").write_bytes(content + b" after the listing\n")
    files = table(
        spark,
        "path string, position long, length long",
        [(f"file:{tmp_path}/file", 4, len(content))],
    )
    lines = read_complete_lines(files, block_bytes)
    assert values(lines, "line_text") == ["", "b", "long line é"]
    assert max(values(lines, "position")) == content.index(b"unfinished")
