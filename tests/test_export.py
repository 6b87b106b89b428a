"""Tests for exporting bronze as a flat snapshot for external tools."""

from pathlib import Path

import pytest

from pitwall.filesystem import Location
from pitwall.sources import bronze_folder
from pitwall.sources.bronze_folder import BronzeFolder
from pitwall.sources.growing_files import read_all_lines
from pitwall.sources.listing import list_files
from tests.support.comparison import values
from tests.support.rows import table

RACE, QUALIFYING = (
    f"laps.ndjson.session-{session}.driver-A.ndjson" for session in "RQ"
)
OWN_QUALIFYING_SHARD = "own.session-Q.driver-A.run-1.ndjson"


def lines(spark, *rows: tuple):
    return table(spark, "file_name string, line_text string, line_id int", rows)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.iterdir()}


@pytest.fixture
def bronze(spark, tmp_path) -> BronzeFolder:
    bronze = BronzeFolder(spark, tmp_path / "bronze", "own")
    bronze.location.make_folder()
    return bronze


def test_export_omits_cleared_files_and_preserves_others(spark, bronze, tmp_path):
    external_files = {
        QUALIFYING: b"z\n\na\r\n\xff\n",
        "notes 100%25 ..%2F.txt": b"stray\n",
    }
    for name, content in external_files.items():
        (tmp_path / "bronze" / name).write_bytes(content)
    bronze.append(
        lines(spark, (OWN_QUALIFYING_SHARD, "old", 0), (RACE, "é", 1), (RACE, "b", 2)),
        "first",
        ["line_id"],
    )
    bronze.clear_session("Q")
    bronze.export(Location(spark, tmp_path / "flat copy"))
    assert read_folder_contents(tmp_path / "flat copy") == {
        **external_files,
        RACE: "é\nb\n".encode(),
    }


def test_large_or_long_named_shard_matches_glob_after_export(spark, tmp_path):
    bronze = BronzeFolder(spark, tmp_path / "bronze")
    long_name = RACE.replace("-A", "-" + "A" * 300)
    for segment in ("first", "second"):
        bronze.append(
            lines(spark, *[(RACE, "same", 0)] * 200, (long_name, "long", 0)), segment
        )
    bronze.export(Location(spark, tmp_path / "flat"), file_bytes=500)
    exported_df = spark.read.text(
        f"{tmp_path}/flat/laps.ndjson.session-*.driver-*.ndjson"
    )
    assert values(exported_df, "value") == ["long"] * 2 + ["same"] * 400
    assert len(exported_df.inputFiles()) == 5


def test_export_allows_empty_source_and_rejects_existing_target(
    spark, bronze, tmp_path
):
    bronze.export(Location(spark, tmp_path / "flat"))
    assert read_folder_contents(tmp_path / "flat") == {}
    with pytest.raises(FileExistsError):
        bronze.export(Location(spark, tmp_path / "flat"))


def test_clear_and_export_list_files_on_executors(spark, bronze, tmp_path, monkeypatch):
    monkeypatch.setattr(
        BronzeFolder,
        "_text",
        lambda _: pytest.fail("the folder was listed and scanned as text"),
    )
    bronze.append(
        lines(spark, (OWN_QUALIFYING_SHARD, "old", 0), (RACE, "kept", 1)), "first"
    )
    external_shard = tmp_path / "bronze/own.session-Q.driver-B.ndjson"
    external_shard.write_text("old\n")
    assert bronze.clear_session("Q") == 2
    external_shard.write_text("old\nz\na")
    bronze.export(Location(spark, tmp_path / "flat"))
    assert read_folder_contents(tmp_path / "flat") == {
        RACE: b"kept\n",
        external_shard.name: b"z\na\n",
    }


def test_export_splits_large_shard_at_line_boundaries_in_order(spark, bronze, tmp_path):
    for segment, text in {"1": "a\nlonger than a file\nb", "2": "c\nd\ne\n"}.items():
        (tmp_path / "bronze" / segment).mkdir()
        (tmp_path / "bronze" / segment / "shard.txt").write_text(text)
    bronze.export(Location(spark, tmp_path / "flat"), file_bytes=8)
    expected_files = {
        "shard.txt": b"a\nlonger than a file\n",
        "shard+2.txt": b"b\nc\n",
        "shard+3.txt": b"d\ne\n",
    }
    assert read_folder_contents(tmp_path / "flat") == expected_files


def test_export_falls_back_to_spark_when_arrow_cannot_access_folder(
    spark, bronze, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze_folder, "arrow_reaches", lambda folder: False)
    (tmp_path / "bronze/a+b 100%25.txt").write_text("z\na\n")
    bronze.export(Location(spark, tmp_path / "flat"))
    assert read_folder_contents(tmp_path / "flat") == {"a+b 100%25.txt": b"z\na\n"}


@pytest.mark.parametrize("block_bytes", [1, 100])
def test_reading_listed_files_matches_spark_text_scan(spark, tmp_path, block_bytes):
    visible_files = {
        "marked": "\ufeffa\n\ufeffb\n",
        "1/2/3/4/deep é%20": "\nc\r\nunended",
        "empty": "",
        "_key=1/seen": "d\n",
    }
    hidden_files = dict.fromkeys(
        ("_notes", ".crc", "1/2/_draft/file", "file._COPYING_"), "hidden\n"
    )
    for name, text in {**visible_files, **hidden_files}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected_df = spark.read.text(str(tmp_path), lineSep="\n", recursiveFileLookup=True)
    actual_df = read_all_lines(list_files(Location(spark, tmp_path)), block_bytes)
    assert (
        values(actual_df, "line_text")
        == values(expected_df, "value")
        == ["", "a", "c\r", "d", "unended", "\ufeffb"]
    )
