"""Tests for the driver dimension with out-of-order or duplicate input, and for reports on very large teams."""

from datetime import date

from pitwall.dimensions import drivers, reports
from pitwall.schemas import CALENDAR_ENTRY_SCHEMA, ROSTER_CHANGE_SCHEMA, SILVER_SCHEMA
from pitwall.sources.catalog import load
from pitwall.sources.replay import split_in_order
from pitwall.sources.tables import Table
from tests.support.comparison import assert_same_rows, run_sql_definition, values
from tests.support.rows import DEFAULT_SESSION, make_dataframe, lap


def make_roster_df(spark, *changes: tuple[str, str, int]):
    """Build a roster DataFrame from (driver, team, day of January) tuples, assigning change IDs in order."""
    rows = (
        {
            "change_id": change_id,
            "driver_code": driver,
            "team": team,
            "valid_from": date(2026, 1, day),
        }
        for change_id, (driver, team, day) in enumerate(changes)
    )
    return make_dataframe(spark, ROSTER_CHANGE_SCHEMA, rows)


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, odd_dir, tmp_path):
    first, second, third = split_in_order(
        load(spark, odd_dir, "driver_roster"), "change_id", 3
    )
    dimension = Table(spark, tmp_path / "drivers")
    for batch_df in (third, first, second, first):
        drivers.upsert_drivers(batch_df, dimension)
    assert_same_rows(dimension.read(), run_sql_definition("dim_driver_upsert", odd_dir))


def test_history_adds_version_for_team_return_but_not_unchanged_row(spark):
    changes_df = make_roster_df(
        spark,
        ("a", "Red", 9),
        (" A", "Red", 1),
        ("A", "Red", 3),
        ("A", "Typo", 5),
        ("A", "Blue", 5),
    )
    assert values(
        drivers.build_driver_history(changes_df),
        "version_no",
        "team",
        "valid_to",
        "is_current",
    ) == [
        (1, "Red", date(2026, 1, 5), False),
        (2, "Blue", date(2026, 1, 9), False),
        (3, "Red", None, True),
    ]


def test_team_split_into_blocks_compares_each_pair_once(spark):
    driver_codes = [f"D{number:03d}" for number in range(300)]
    laps_df = make_dataframe(
        spark,
        SILVER_SCHEMA,
        [
            lap(code, ms=90_000 + index, session="Q")
            for index, code in enumerate(driver_codes)
        ],
    )
    calendar_df = make_dataframe(
        spark,
        CALENDAR_ENTRY_SCHEMA,
        [{"entry_id": 1, **DEFAULT_SESSION, "race_date": date(2026, 3, 1)}],
    )
    pairs_df = reports.compare_teammate_qualifying(
        laps_df,
        calendar_df,
        make_roster_df(spark, *((code, "Open", 1) for code in driver_codes)),
    )
    assert values(
        pairs_df.groupBy("meetings", "a_faster").count(),
        "meetings",
        "a_faster",
        "count",
    ) == [(1, 1, 44_850)]
