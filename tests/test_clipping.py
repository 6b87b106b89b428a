"""Tests for sigma clipping with masked outliers and large groups."""

from pitwall.analytics import clipping
from pitwall.schemas import SILVER_SCHEMA
from tests.support.comparison import physical_plan, values
from tests.support.rows import make_dataframe, lap
from tests.support.settings import LARGE_DATA_SETTINGS, settings


def test_masked_outliers_are_removed_in_separate_iterations(spark):
    lap_times_by_driver = {
        "HIDDEN": [90_000] * 9 + [91_000, 110_000, 900_000],
        "EVEN": [90_000] * 3,
        "ONCE": [0],
    }
    laps = [
        lap(driver, number, ms)
        for driver, lap_times in lap_times_by_driver.items()
        for number, ms in enumerate(lap_times)
    ]
    pace_df = clipping.compute_sigma_clipped_pace(
        make_dataframe(spark, SILVER_SCHEMA, laps)
    )
    assert values(pace_df, "driver", "laps_kept", "rounds", "slowest_kept_ms") == [
        ("EVEN", 3, 0, 90_000),
        ("HIDDEN", 9, 3, 90_000),
        ("ONCE", 1, 0, 0),
    ]


def test_large_group_avoids_collect_list(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        pace_df = clipping.compute_sigma_clipped_pace(
            make_dataframe(
                spark, SILVER_SCHEMA, [lap(number=number) for number in range(300)]
            )
        )
        assert "collect_list" not in physical_plan(pace_df)
        assert values(pace_df, "laps_kept") == [300]
