"""Test streaming tables across failures, restarts, late-arriving data and corrections."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from pitwall.filesystem import Location
from pitwall.plans.gold import DRIVER_PACE, GOLD_TABLES, TIRE_PERFORMANCE
from pitwall.registry import QUERIES
from pitwall.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from pitwall.sources.catalog import INPUT_SCHEMAS, table_path
from pitwall.sources.tables import Table
from pitwall.sql_definitions import has_definition
from pitwall.streaming import live_timing, monitors, queries, windows
from pitwall.streaming.runner import finish
from tests.support.comparison import assert_same_rows, run_sql_definition, values
from tests.support.failures import CRASH_MESSAGE, crash_after
from tests.support.rows import BASE_TIME_MS, timestamp_at, deliver, event, lap, record
from tests.support.settings import settings

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def shuffled_dir(odd_dir, tmp_path_factory) -> str:
    """Randomly split each edge-case table into three files, to be streamed one per micro-batch."""
    output_dir = str(tmp_path_factory.mktemp("shuffled"))
    for table_name, schema in INPUT_SCHEMAS.items():
        rows = pq.read_table(table_path(odd_dir, table_name)).to_pylist()
        Random(4).shuffle(rows)
        for file_index in range(3):
            deliver(table_path(output_dir, table_name), schema, rows[file_index::3])
    return output_dir


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends an input batch and returns a streaming DataFrame over all batches."""

    def append_and_read_stream(schema, *rows: dict):
        deliver(tmp_path / "input", schema, rows)
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "input"))
        )

    return append_and_read_stream


@pytest.fixture
def live(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "live")


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name.startswith("stream_") and has_definition(name)],
)
def test_restart_after_crash_between_write_and_commit_matches_sql_definition(
    spark, odd_dir, shuffled_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(
        queries,
        "work_folder",
        lambda session, label: Location(session, tmp_path / label),
    )
    crash_after(monkeypatch, Table, "replace", 3)
    with pytest.raises(Exception, match=CRASH_MESSAGE):
        QUERIES[name](spark, shuffled_dir)
    assert_same_rows(
        QUERIES[name](spark, shuffled_dir), run_sql_definition(name, odd_dir)
    )


def test_timing_board_applies_slower_best_lap_correction_and_ignores_stale_version(
    arrive, live
):
    def ingest_and_get_board(*laps: dict) -> list[tuple]:
        finish(live_timing.maintain_timing_board(arrive(SILVER_SCHEMA, *laps), live))
        return values(
            live.read(), "laps", "best_lap_ms", "last_lap_ms", "tire_compound"
        )

    assert ingest_and_get_board(lap(number=1, ms=91_000), lap(number=2, ms=80_000)) == [
        (2, 80_000, 80_000, "SOFT")
    ]
    corrected = [(2, 91_000, 95_000, None)]
    assert (
        ingest_and_get_board(
            lap(number=2, ms=95_000, compound=None, event_timestamp=timestamp_at(9))
        )
        == corrected
    )
    assert (
        ingest_and_get_board(lap(number=2, ms=70_000, event_timestamp=timestamp_at(5)))
        == corrected
    )


def test_late_lap_retracts_and_updates_subsequent_alerts(arrive, live):
    def ingest_and_get_alerts(*laps: tuple[int, int]) -> list[tuple]:
        stream_df = arrive(
            SILVER_SCHEMA,
            *(
                lap(ms=ms, event_timestamp=timestamp_at(seconds))
                for seconds, ms in laps
            ),
        )
        finish(live_timing.maintain_best_lap_alerts(stream_df, live))
        return values(live.read(), "lap_time_ms", "previous_best_ms")

    assert ingest_and_get_alerts(
        (2, 92_000), (3, 90_000), (4, 90_000), (5, 29_999)
    ) == [(90_000, 92_000), (92_000, None)]
    assert ingest_and_get_alerts((1, 91_000)) == [(90_000, 91_000), (91_000, None)]


def test_late_record_merges_two_bursts(arrive, live):
    def ingest_and_get_burst_sizes(*offsets_ms: int) -> list[int]:
        stream_df = arrive(
            BRONZE_SCHEMA,
            *(record(event(), _kafka_timestamp=BASE_TIME_MS + ms) for ms in offsets_ms),
        )
        finish(monitors.maintain_activity(stream_df, live))
        return values(monitors.sessionize_bursts(live.read()), "records")

    assert ingest_and_get_burst_sizes(0, 20_000) == [1, 1]
    assert ingest_and_get_burst_sizes(1) == [3]


def test_uses_rocksdb_state_store_without_changing_caller_session_config(
    spark, arrive, live
):
    original_conf = dict(spark.conf.getAll)
    query = monitors.maintain_activity(arrive(BRONZE_SCHEMA, record(event())), live)
    finish(query)
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_late_laps_are_written_to_side_output_exactly_once(
    spark, arrive, live, tmp_path: Path
):
    for seconds in (601, 600):
        stream_df = arrive(
            SILVER_SCHEMA, lap(number=seconds, bronze_written_at=timestamp_at(seconds))
        )
        finish(*windows.maintain_minute_pace(stream_df, live, tmp_path / "late"))
    assert values(live.read(), "laps", "late_laps") == [(1, 1)]
    assert values(spark.read.parquet(str(tmp_path / "late")), "lap_number") == [601]
