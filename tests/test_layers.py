"""Tests for silver, gold and cross-layer jobs: transformation rules, idempotency and failure recovery."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.plans import gold, maintenance, medallion, quality, silver
from pitwall.schemas import (
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    SOURCE_LAP_SCHEMA,
    SchemaMismatch,
    require_schema,
)
from pitwall.sources.catalog import load
from pitwall.sources.tables import BUCKETS_SETTING, Table
from tests.support.comparison import assert_same_rows, values
from tests.support.failures import CRASH_MESSAGE, crash_after
from tests.support.rows import BASE_TIME_MS, event, make_dataframe, landed, lap, record
from tests.support.settings import settings
from tests.support.tables import data_files, read_as_plain_parquet


def count_parquet_files(table: Table) -> int:
    return len(list(Path(str(table.location)).glob("*.parquet")))


def read_driver_pace(lake) -> list[tuple]:
    return values(
        lake.gold.table(gold.DRIVER_PACE).read(),
        "session",
        "driver",
        "laps_completed",
        "avg_lap_time_ms",
    )


def assert_gold_matches_silver(lake) -> None:
    laps = read_as_plain_parquet(lake.silver)
    for spec in gold.GOLD_TABLES:
        assert_same_rows(
            read_as_plain_parquet(lake.gold.table(spec)), spec.aggregate(laps)
        )


@pytest.fixture
def stored_lake(spark, lake):
    """Return a lake with one race lap, one qualifying lap and one lap with a null session."""
    laps = [lap(record_id=event()["record_id"]), lap(session="Q"), lap(session=None)]
    with settings(spark, {BUCKETS_SETTING: "100"}):
        lake.silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, laps))
        gold.rebuild_gold(lake.silver.read(), lake.gold)
    return lake


def test_silver_casts_and_normalizes_columns(spark):
    raw = event(
        " ver ",
        2.9,
        LapTime="0 days 00:00:01.001000",
        Sector1Time="?",
        Compound=" soft",
        race_year=None,
    )
    laps = silver.silver_laps(make_dataframe(spark, BRONZE_SCHEMA, [record(raw)]))
    require_schema(laps.schema, SILVER_SCHEMA)
    columns = (
        "driver_id",
        "driver",
        "lap_number",
        "lap_time_ms",
        "lap_time",
        "sector1_ms",
        "tire_compound",
    )
    assert values(laps, *columns) == [("VER", "VER", 2, 1001, 1001, None, "SOFT")]


def test_deduplication_keeps_earliest_valid_record_and_corrections(spark):
    records = [
        record(event(event_ts="nope"), 0, _kafka_timestamp=BASE_TIME_MS - 1),
        record(event(), 1, _kafka_timestamp=None),
        record(event(), 3),
        record(event(), 2),
        record(event(ms=89_000), 4),
    ]
    assert values(
        silver.silver_laps(make_dataframe(spark, BRONZE_SCHEMA, records * 2)),
        "_kafka_offset",
    ) == [2, 4]


def test_rejected_records_list_all_failed_rules(spark):
    records = [
        {},
        record(event("  ", math.nan)),
        record(event(number=3e9)),
        record(event(record_id="")),
    ]
    assert values(
        silver.rejected_records(make_dataframe(spark, BRONZE_SCHEMA, records)),
        "reasons",
    ) == [
        "bad_lap_number",
        "no_driver,bad_lap_number",
        "no_record_id,bad_event_ts,no_driver,bad_lap_number,bad_lap_time",
    ]


def test_rebuild_reads_external_shards_and_writes_requested_file_count(lake):
    bronze_dir = Path(str(lake.bronze.location))
    bronze_dir.mkdir(parents=True)
    lines = [json.dumps(landed(event(f"D{number}"))) for number in range(30)]
    (bronze_dir / "laps.ndjson.session-R.driver-X.ndjson").write_text(
        "\r\n".join([*lines, *lines, "not json", ""])
    )
    for num_files in (3, 1):
        silver.rebuild_silver(lake.bronze, lake.silver, num_files)
        gold.rebuild_gold(lake.silver.read(), lake.gold, num_files)
        assert lake.silver.read().count() == 30
        assert (
            count_parquet_files(lake.silver)
            == count_parquet_files(lake.gold.table(gold.DRIVER_PACE))
            == num_files
        )
    assert_gold_matches_silver(lake)


def test_gold_aggregates_match_expected_values(spark):
    laps = [
        lap("A", 2, 90_000),
        lap("A", 3, 93_000, None, sector1_ms=None),
        lap("B", 2, 96_000, sector1_ms=None),
    ]
    laps_df = make_dataframe(spark, SILVER_SCHEMA, laps)
    assert [
        values(spec.aggregate(laps_df), spec.keys[-1], *spec.measures)
        for spec in gold.GOLD_TABLES
    ] == [
        [
            ("A", 91_500, 90_000, pytest.approx(1500 * math.sqrt(2)), 2),
            ("B", 96_000, 96_000, None, 1),
        ],
        [(None, 93_000, 1), ("SOFT", 93_000, 2)],
        [("A", 30_000, 30_500, 30_500), ("B", None, 32_000, 32_000)],
    ]


def test_merge_updates_only_from_strictly_earlier_duplicates_and_is_idempotent(
    spark, lake
):
    lake.silver.overwrite(
        make_dataframe(
            spark,
            SILVER_SCHEMA,
            [
                lap(record_id=record_id, _kafka_offset=5)
                for record_id in ("early", "tied")
            ],
        )
    )
    offsets = {"early": 4, "tied": 5, "new": 6}
    records = make_dataframe(
        spark,
        BRONZE_SCHEMA,
        [
            record(event("NEW", record_id=record_id), offset)
            for record_id, offset in offsets.items()
        ],
    )
    for expected_actions in ([("early", "updated"), ("new", "inserted")], []):
        assert (
            values(
                silver.merge_into_silver(records, lake.silver), "record_id", "action"
            )
            == expected_actions
        )
        merged = values(read_as_plain_parquet(lake.silver), "record_id", "driver")
        assert merged == [("early", "NEW"), ("new", "NEW"), ("tied", "AAA")]


def test_refresh_syncs_gold_after_merge_empties_session(spark, stored_lake):
    moved_record = record(event("BBB", session="S", record_id=event()["record_id"]), 0)
    records = make_dataframe(spark, BRONZE_SCHEMA, [moved_record])
    silver.merge_into_silver(records, stored_lake.silver)
    assert medallion.add_new_laps(records, stored_lake).count() == 0
    assert [row[:2] for row in read_driver_pace(stored_lake)] == [
        (None, "AAA"),
        ("Q", "AAA"),
        ("S", "BBB"),
    ]
    assert_gold_matches_silver(stored_lake)


@pytest.mark.parametrize("writes_before_the_stop", [1, 3, 4])
def test_refresh_can_be_retried_after_partial_failure(
    spark, stored_lake, monkeypatch, writes_before_the_stop
):
    records = make_dataframe(
        spark,
        BRONZE_SCHEMA,
        map(record, [event(), event(number=3.0, ms=92_000), event(session=None)]),
    )
    tables = [stored_lake.silver, *map(stored_lake.gold.table, gold.GOLD_TABLES)]
    files_before = list(map(data_files, tables))
    crash_after(monkeypatch, Table, "_write", writes_before_the_stop)
    with pytest.raises(RuntimeError, match=CRASH_MESSAGE):
        medallion.add_new_laps(records, stored_lake)
    medallion.add_new_laps(records, stored_lake)

    assert read_driver_pace(stored_lake) == [
        (None, "AAA", 2, 90_000),
        ("Q", "AAA", 1, 90_000),
        ("R", "AAA", 2, 91_000),
    ]
    assert_gold_matches_silver(stored_lake)
    for table, files in zip(tables, files_before):
        [unchanged_file] = files & data_files(table)
        assert values(spark.read.parquet(str(unchanged_file)), "session") == ["Q"]


def test_quality_gate_blocks_session_just_above_failure_threshold(spark, lake):
    valid_laps = [
        lap(number=n, session=session)
        for session, last_lap in (("R", 19), ("Q", 18))
        for n in range(1, last_lap + 1)
    ]
    invalid_laps = [
        lap(number=0, ms=5, session="R"),
        lap(sector1_ms=30_002, session="Q"),
    ]
    results = quality.rebuild_validated_gold(
        make_dataframe(spark, SILVER_SCHEMA, valid_laps + invalid_laps),
        lake.gold,
        lake.failed_laps,
    )
    assert values(results, "session", "published") == [("Q", False), ("R", True)]
    assert read_driver_pace(lake) == [("R", "AAA", 19, 90_000)]
    assert values(lake.failed_laps.read(), "reasons") == [
        "lap_number_range,lap_time_range",
        "sector_sum",
    ]


def test_quality_gate_writes_nothing_on_schema_mismatch(spark, lake):
    laps = (
        make_dataframe(spark, SILVER_SCHEMA, [lap()])
        .drop("lap_time")
        .withColumn("lap_number", F.lit("2"))
    )
    with pytest.raises(
        SchemaMismatch,
        match="lap_number: expected int, found string; lap_time: expected bigint",
    ):
        quality.rebuild_validated_gold(laps, lake.gold, lake.failed_laps)
    assert not lake.root.exists()


def test_migrated_lap_is_deduplicated_against_its_replay(spark):
    records = make_dataframe(
        spark,
        BRONZE_SCHEMA,
        [record(event(LapTime="0 days 00:01:30")), record(event())],
    )
    assert silver.silver_laps(records).count() == 2
    assert values(
        silver.silver_laps(maintenance.migrate_durations(records)), "record_id"
    ) == [event()["record_id"]]


def test_migration_preserves_row_count_and_is_idempotent(spark, odd_dir):
    records = load(spark, odd_dir, "bronze_laps")
    migrated = maintenance.migrate_durations(records)
    assert migrated.count() == records.count()
    assert_same_rows(maintenance.migrate_durations(migrated), migrated)
