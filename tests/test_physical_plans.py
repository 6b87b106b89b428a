"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pyarrow.parquet as pq
import pytest

from pitwall import scratch
from pitwall.analytics import queries as analytics
from pitwall.analytics import tires
from pitwall.audits import queries as audits
from pitwall.dimensions import queries as dimensions
from pitwall.plans import gold, messages, silver
from pitwall.registry import QUERIES
from pitwall.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from pitwall.sizing import BROADCAST_SETTING
from pitwall.sources.catalog import load
from pitwall.sources.tables import Table
from tests.support.comparison import physical_plan, values
from tests.support.rows import timestamp_at, event, make_dataframe, lap, record
from tests.support.settings import LARGE_DATA_SETTINGS, settings
from tests.support.tables import data_files, read_as_plain_parquet

_REPORT_MODULES = {module.__name__ for module in (analytics, audits, dimensions)}


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.fixture
def all_plans(spark, odd_dir, monkeypatch):
    """Return a function that concatenates the physical plans of a query's result and every table it stages."""
    plans, original_stage_in = [], scratch._stage_in

    def capture_plan(folder, df, *args):
        plans.append(physical_plan(df))
        return original_stage_in(folder, df, *args)

    monkeypatch.setattr(scratch, "_stage_in", capture_plan)
    return lambda query: "".join([physical_plan(query(spark, odd_dir)), *plans])


def test_gold_tables_share_one_column_pruned_scan_and_one_shuffle(spark, odd_dir):
    plan = physical_plan(gold.aggregate_gold(load(spark, odd_dir, "lap_times")))
    assert count_operators(plan, "Scan") == count_operators(plan, "Exchange") == 1
    assert set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])) == set(
        gold.GOLD_INPUT_COLUMNS
    )
    assert "partial_avg" in plan


def test_silver_partially_deduplicates_before_single_shuffle(spark, odd_dir):
    plan = physical_plan(silver.silver_laps(load(spark, odd_dir, "bronze_laps")))
    assert count_operators(plan, "Exchange") == 1
    assert "row_number(), 1, Partial" in plan and "IsNotNull(record_id)" in plan


@pytest.mark.parametrize(("stored_laps", "picks_matches"), [(2, False), (5000, True)])
def test_merge_uses_semi_join_only_for_relatively_small_batches(
    spark, lake, all_plans, stored_laps, picks_matches
):
    laps = [lap(_kafka_offset=5) for _ in range(stored_laps)]
    lake.silver.overwrite(make_dataframe(spark, SILVER_SCHEMA, laps))
    offsets = {laps[0]["record_id"]: 4, laps[1]["record_id"]: 5, "new": 6}
    duplicates = [
        record(event("NEW", record_id=record_id), offset)
        for record_id, offset in offsets.items()
    ] * 2
    records = scratch.stage(
        make_dataframe(spark, BRONZE_SCHEMA, duplicates).coalesce(1)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            "LeftSemi"
            in all_plans(lambda *_: silver.merge_into_silver(records, lake.silver))
        ) == picks_matches
    expected = [("AAA", 5)] * (stored_laps - 1) + [("NEW", 4), ("NEW", 6)]
    assert (
        values(read_as_plain_parquet(lake.silver), "driver", "_kafka_offset")
        == expected
    )


def test_large_table_merge_compresses_unchanged_rows_without_shuffling_them(
    spark, lake, monkeypatch
):
    lake.silver.overwrite(
        make_dataframe(
            spark,
            SILVER_SCHEMA,
            [
                lap(record_id=record_id, _kafka_offset=5)
                for record_id in ("goes", "stays")
            ],
        )
    )
    plans, original_change = [], Table._change

    def capture_plan(table, df, *args):
        plans.append(physical_plan(df))
        original_change(table, df, *args)

    monkeypatch.setattr(Table, "_change", capture_plan)
    with settings(spark, {BROADCAST_SETTING: "-1"}):
        silver.merge_into_silver(
            make_dataframe(spark, BRONZE_SCHEMA, [record(event(record_id="goes"), 4)]),
            lake.silver,
        )
    [plan] = plans
    assert re.findall(r"^\(\d+\) (Exchange|Union|\w+Join)", plan, re.MULTILINE) == [
        "BroadcastHashJoin",
        "Exchange",
        "Union",
    ]
    assert values(read_as_plain_parquet(lake.silver), "record_id", "_kafka_offset") == [
        ("goes", 4),
        ("stays", 5),
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in data_files(lake.silver)
    } == {"ZSTD"}


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_dir):
    decoded = messages.decode(load(spark, odd_dir, "lap_messages")).where(
        messages.is_decodable()
    )
    assert physical_plan(decoded).count("from_json(StructField(Driver") == 1


@pytest.mark.parametrize(("versions", "shuffles"), [(2, 1), (300, 2)])
def test_stint_summary_shuffles_once_unless_lap_versions_are_skewed(
    spark, versions, shuffles
):
    corrections = [
        lap(ms=80_000 + second, event_timestamp=timestamp_at(second))
        for second in range(versions)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        stints = tires.summarize_stints(
            make_dataframe(
                spark, SILVER_SCHEMA, [*corrections, lap(number=3), lap("B")]
            )
        )
        assert count_operators(physical_plan(stints), "Exchange") == shuffles
        assert values(stints, "laps", "fastest_lap_ms") == [
            (1, 90_000),
            (2, 80_000 + versions - 1),
        ]


def test_race_reports_push_down_session_filter(all_plans):
    assert "EqualTo(session,R)" in all_plans(analytics.lap_chart)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in _REPORT_MODULES],
)
def test_reports_avoid_cross_joins_and_python_udfs(all_plans, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", all_plans(QUERIES[name])
    )
