"""Tests that approximate results stay within their documented error bounds."""

import pandas as pd
import pytest

from pitwall.analytics.queries import approx_lap_quantiles
from pitwall.audits.queries import approx_distinct_laps
from tests.support.comparison import run_sql

EXACT_DISTINCT_COUNTS = """
    SELECT if(grouping(sent_date) = 0, 'day', 'all') AS grain, sent_date, count(*) AS records,
           count(DISTINCT record_id) AS distinct_laps,
           count(DISTINCT nullif(upper(trim(driver, ' ')), '')) AS distinct_drivers
    FROM (SELECT *, epoch_ms(_kafka_timestamp)::DATE AS sent_date FROM bronze_laps) GROUP BY ROLLUP (sent_date)
"""
LAP_TIMES_PER_GROUP = "SELECT race_year, session, tire_compound, list(lap_time_ms) AS times FROM lap_times GROUP BY ALL"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def index_by_key(table, *key_columns: str) -> dict[tuple, dict]:
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    key_columns = ("race_year", "session", "tire_compound")
    approximate = index_by_key(
        approx_lap_quantiles(spark, data_dir).toArrow(), *key_columns
    )
    exact = index_by_key(run_sql(LAP_TIMES_PER_GROUP, data_dir), *key_columns)
    assert approximate.keys() == exact.keys()
    for key, estimates in approximate.items():
        lap_times = pd.Series(exact[key]["times"])
        assert estimates["laps"] == len(lap_times)
        for percentile in (10, 50, 90, 99):
            estimate = estimates[f"p{percentile}_ms"]
            rank = len(lap_times) * percentile / 100
            tolerance = len(lap_times) / 200 + 1
            assert (lap_times == estimate).any()
            assert (
                (lap_times < estimate).sum() - tolerance
                <= rank
                <= (lap_times <= estimate).sum() + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    approximate = index_by_key(
        approx_distinct_laps(spark, data_dir).toArrow(), "grain", "sent_date"
    )
    exact = index_by_key(run_sql(EXACT_DISTINCT_COUNTS, data_dir), "grain", "sent_date")
    assert approximate.keys() == exact.keys()
    for key, counts in exact.items():
        assert approximate[key]["records"] == counts["records"]
        for column in ("distinct_laps", "distinct_drivers"):
            assert approximate[key][column] == pytest.approx(
                counts[column], rel=0.05, abs=2
            )
