"""Tests for reading large files in chunks."""

import tracemalloc
from importlib import import_module
from pathlib import Path

import pytest

from pitwall.filesystem import Location
from pitwall.sources import growing_files
from pitwall.sources.bronze_folder import BronzeFolder
from tests.support.rows import table

FILES_SCHEMA = "path string, position long, length long"


@pytest.fixture
def long_shard(spark, tmp_path, monkeypatch) -> Path:
    """Create a 20 MB shard and make `mapInArrow` tasks fail if their peak Python memory exceeds 10 MB."""
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def map_with_memory_limit(df, func, schema):
        def run_with_memory_limit(batches):
            # Arrow imports pandas lazily. Import it first so it does not count toward the task's memory.
            import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(batches)
                _, peak_bytes = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            if peak_bytes > 10_000_000:
                raise MemoryError(f"the task held {peak_bytes} bytes")

        return original_map_in_arrow(df, run_with_memory_limit, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_memory_limit)
    shard = tmp_path / "bronze/shard.txt"
    shard.parent.mkdir()
    shard.write_bytes(b"".join(b"%0999d\n" % number for number in range(20_000)))
    return shard


def test_incremental_read_of_large_shard_uses_bounded_memory(spark, long_shard):
    files_df = table(spark, FILES_SCHEMA, [(f"file:{long_shard}", 1000, 19_999_999)])
    lines = growing_files.read_complete_lines(files_df).sort("line_text").collect()
    assert [line.line_text for line in lines] == long_shard.read_text().splitlines()[
        1:-1
    ]
    assert max(line.position for line in lines) == 19_999_000


def test_export_of_large_shard_uses_bounded_memory(spark, long_shard, tmp_path):
    BronzeFolder(spark, long_shard.parent).export(Location(spark, tmp_path / "flat"))
    assert [file.read_bytes() for file in (tmp_path / "flat").iterdir()] == [
        long_shard.read_bytes()
    ]


@pytest.mark.parametrize("piece_bytes", [1, 2, 7])
def test_chunked_read_preserves_line_boundaries_and_order(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(growing_files, "_BATCH_BYTES", piece_bytes)
    length = (tmp_path / "file").write_bytes(
        "\ufeffz\n\n\ufefflonger than a piece é\nb\r\na\nunended".encode()
    )
    lines_df = growing_files.read_all_lines(
        table(spark, FILES_SCHEMA, [(f"file:{tmp_path}/file", 0, length)]),
        block_bytes=16,
    )
    actual = [line.line_text for line in lines_df.sort("position", "number").collect()]
    assert actual == ["z", "", "\ufefflonger than a piece é", "b\r", "a", "unended"]
