"""Tests for the producer and the topics it publishes to."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest

from pitwall.plans import extract, queries
from pitwall.schemas import MESSAGE_SCHEMA, SESSION, SOURCE_LAP_SCHEMA
from pitwall.sources.catalog import load
from tests.support.comparison import values
from tests.support.rows import make_dataframe, make_source_lap, table

# In order of completion: B1 at 80 s, A1 at 90 s, A2 at 175 s, B2 at 180 s.
_RACE_LAPS = [("A", 2.0, 85), ("B", 2.0, 100), ("A", 1.0, 90), ("B", 1.0, 80)]
_SEND_ORDER = [("B", 1.0), ("A", 1.0), ("A", 2.0), ("B", 2.0)]
_SESSIONS = ("R", "Q", "S", "FP1")


@pytest.fixture
def source_laps(spark):
    laps = [
        make_source_lap(driver, n, seconds * 10**6, session=session)
        for driver, n, seconds in _RACE_LAPS
        for session in _SESSIONS
    ]
    return make_dataframe(spark, SOURCE_LAP_SCHEMA, laps)


def extract_lap_keys(payloads: list[bytes], session: str) -> list[tuple]:
    return [
        (event["Driver"], event["LapNumber"])
        for event in map(json.loads, payloads)
        if event["session"] == session
    ]


def test_converts_timing_export_to_source_laps(spark):
    sectors = dict.fromkeys(
        ("Sector1Time", "Sector2Time", "Sector3Time"), timedelta(seconds=30)
    )
    lap_times = {
        "2": timedelta(days=1, microseconds=7),
        "?": timedelta(seconds=90),
        "4": None,
    }
    export = pa.Table.from_pylist(
        [
            {"Driver": "A", "LapNumber": n, "LapTime": time, **sectors, "Compound": ""}
            for n, time in lap_times.items()
        ]
    )
    laps = extract.filter_session(
        extract.from_export(spark.createDataFrame(export)), 2026, 1, "Q"
    )
    actual = values(
        extract.with_race_time(laps), *SESSION, "lapnumber", "laptime_us", "sector3_us"
    )
    assert actual == [(2026, 1, "Q", 2.0, 86_400_000_007, 30_000_000)]
