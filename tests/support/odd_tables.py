"""Small input tables covering the data quality issues that the jobs must tolerate.

All data is synthetic, including the corrupted messages and lines. Values are sampled from short
lists, so ties, duplicates and null keys are common, and each table is skewed toward one key.
"""

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support.rows import (
    BASE_TIME_MS,
    DEFAULT_SESSION,
    timestamp_at,
    event,
    landed,
    lap,
    make_message,
    record,
    make_source_lap,
    write_tables,
)

_DRIVERS = [*(f"D{number}" for number in range(14)), "ÄBC", "A\tB", "Ｚ", "𝒵"]
_RAW_DRIVERS = [*_DRIVERS[:6], " d1 ", "äbc", "\tD2", "a/b c", "", "  ", None]
_COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "WET", "INTERMEDIATE"]
_SESSIONS = [
    *[DEFAULT_SESSION] * 3,
    {**DEFAULT_SESSION, "session": "Q"},
    {"race_year": 2025, "race_round": 5, "session": "R"},
    {"race_year": 2025, "race_round": 5, "session": "Sprint Qualifying"},
]
_EDGE_CASE_SESSIONS = [{**DEFAULT_SESSION, name: None} for name in DEFAULT_SESSION] + [
    {**DEFAULT_SESSION, "session": text} for text in ("", " r")
]

_EDGE_CASE_DURATIONS = [
    *(
        "00:01:27:7809",
        "00:99:99:0000",
        "0 days 00:00:01.001000",
        "00:01:27.5",
        "3  days\t01:02:3",
        "00:00:59.99995",
    ),
    *(
        "00:00:01.00005",
        "00:00:01.00015",
        "00:00:01.000051",
        "5 days 00:00:00",
        "1 day 00:00:01",
        " 00:01:27:7800",
    ),
    *("00:01:27:7800\n", "100:00:00:0000", "٠٠:٠١:٢٧:٧٨٠٠", "NaT", "", None),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2026-11-19T14:00:00+02:00",
        "2026-11-19 11:59:00.5",
        " 2026-11-19T10:00:00Z ",
        "2026-11-17",
    ),
    *(
        "2026-11-19T12:01:00.000001",
        "2026-02-30T00:00:00Z",
        "12:00",
        "pending",
        "",
        None,
    ),
]
_FIELD_FAULTS = {
    "LapNumber": [2.5, 0.0, -1.0, 3e9, None],
    "LapTime": _EDGE_CASE_DURATIONS,
    "Sector1Time": _EDGE_CASE_DURATIONS,
    "Sector3Time": _EDGE_CASE_DURATIONS,
    "Compound": [" soft", "", "x" * 500, None],
    "event_ts": _EDGE_CASE_TIMESTAMPS,
    "record_id": ["", "ABC", None],
}
_PAYLOAD_FAULTS = [
    {"race_year": "2026"},
    {"race_round": 1.5},
    {"race_round": 2**31},
    {"LapNumber": "2"},
    {"LapNumber": 7},
    {"Driver": 44},
    {"Compound": True},
    {"driver": "wrong case"},
    {"weather": {"rain": [1, 2], "note": "a } in text"}},
    {"_kafka_offset": -5, "_kafka_topic": "own", "flags": []},
    {"note": 'quoted " and \\ and \n'},
]
_MALFORMED_PAYLOADS = [
    *("", "  ", "not json", '{"Driver": "D1", "LapNumber"', "[1]", "[]"),
    *("null", "7", '"text"', "{} {}", "{'a': 1}"),
]


def _generate_events(rng: Random, num_events: int, typed: bool) -> list[dict]:
    """Generate lap events with some invalid fields. If `typed` is false, some also violate the schema."""
    events = []
    for _ in range(num_events):
        session = rng.choice(_SESSIONS * 2 + _EDGE_CASE_SESSIONS)
        faults = {
            name: rng.choice(options)
            for name, options in _FIELD_FAULTS.items()
            if rng.random() < 0.12
        }
        fields = {
            **session,
            "event_ts": timestamp_at(rng.randrange(-4000, 100)).isoformat(),
            **faults,
        }
        driver = rng.choice(_RAW_DRIVERS)
        lap_number = float(rng.randint(1, 5))
        lap_event = event(driver, lap_number, rng.choice([90_000, 91_001]), **fields)
        if rng.random() < 0.33:
            lap_event["record_id"] = "much-copied"
        if not typed and rng.random() < 0.2:
            lap_event.pop(rng.choice(list(lap_event)))
            lap_event.update(rng.choice(_PAYLOAD_FAULTS))
        events.append(lap_event)
    return events


def _generate_source_laps(rng: Random) -> list[dict]:
    lap_times_us = [
        90_000_000,
        91_000_050,
        91_000_150,
        91_000_151,
        59_999_950,
        3_599_999_999,
        0,
        49,
        -5,
        101 * 3_600_000_000,
    ]
    laps = [
        make_source_lap(
            rng.choice(_RAW_DRIVERS + ["D0"] * 12),
            rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 2.5, 3e9, math.nan, None]),
            rng.choice(lap_times_us),
            **rng.choice(_SESSIONS),
        )
        for _ in range(400)
    ]
    for row in rng.sample(laps, 60):
        row[
            rng.choice(
                ["laptime_us", "sector1_us", "sector2_us", "sector3_us", "compound"]
            )
        ] = None
    return [*laps, make_source_lap("LOST", None)]


def _generate_messages(rng: Random) -> list[dict]:
    payloads = [
        *_generate_events(rng, 250, typed=False),
        *_MALFORMED_PAYLOADS,
        None,
        b'{"Driver": "\xff"}',
        "{}",
        '\n{"a":\r\n1} ',
    ]
    rng.shuffle(payloads)
    start_offsets = {0: 6_000_000_000, 1: 0, 2: 1000}
    messages = []
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 2])
        sent_seconds = index * 200 + rng.choice([0, 0.0005, -9000])
        messages.append(
            make_message(
                payload, start_offsets[partition] + index, partition, sent_seconds
            )
        )
    burst_messages = [
        make_message(event("D0", float(offset)), offset, 0, offset / 100, topic="other")
        for offset in range(45)
    ]
    full_payload = json.dumps(event("ÄBC", race_round=12), ensure_ascii=False).encode()
    truncated_messages = [
        make_message(full_payload[:length], length, 1, topic="other")
        for length in range(len(full_payload))
    ]
    return messages + burst_messages + truncated_messages


def _generate_commits(rng: Random) -> list[dict]:
    partition_offsets = [
        (0, 5),
        (0, 6_000_000_100),
        (0, 7_000_000_000),
        (1, 0),
        (1, 120),
        (1, 121),
        (9, 3),
    ]
    return [
        {
            "commit_id": commit_id,
            "group_name": rng.choice(
                [
                    "bronze-consumer-v1",
                    "Bronze-Consumer-V1",
                    *(f"run-{n}" for n in range(6)),
                ]
            ),
            "topic": "lap_events",
            **dict(
                zip(("msg_partition", "next_offset"), rng.choice(partition_offsets))
            ),
            "committed_at": timestamp_at(rng.randrange(3)),
        }
        for commit_id in range(70)
    ]


def _generate_kafka_metadata(rng: Random) -> dict:
    return {
        "_kafka_topic": rng.choice(["lap_events"] * 8 + ["other", None]),
        "_kafka_partition": rng.choice([1] * 6 + [0, 2, None]),
        "_kafka_offset": rng.choice([*range(300), 2**40, None, None, None]),
        "_kafka_timestamp": rng.choice(
            [BASE_TIME_MS + ms for ms in (0, 0, -1, 19_999, 39_999, 86_400_000)]
            + [None]
        ),
        "_bronze_written_at": rng.choice(
            [timestamp_at(rng.randrange(40_000)).isoformat()] * 20
            + _EDGE_CASE_TIMESTAMPS
        ),
    }


def _generate_bronze_records(rng: Random) -> list[dict]:
    records = [
        record(fields, **_generate_kafka_metadata(rng))
        for fields in _generate_events(rng, 500, typed=True)
    ]
    conflicting_duplicates = [
        {**row, "driver": "TWIN", "compound": None} for row in rng.sample(records, 30)
    ]
    uppercase_id_record = record(event(record_id=event()["record_id"].upper()))
    return [
        *records,
        *rng.sample(records, 30),
        *conflicting_duplicates,
        uppercase_id_record,
        record(event(number=math.nan)),
        {},
        {},
    ]


def _generate_shard_lines(rng: Random) -> list[dict]:
    file_names = [
        *["laps.ndjson.session-R.driver-D1.ndjson"] * 6,
        "laps.ndjson.session-R.driver-D1.run-7.ndjson",
        "laps.ndjson.session-Q.driver-D2.ndjson",
        "laps.ndjson.session-Q.driver-GONE.run-7.ndjson",
        "laps.ndjson.session-q.driver-D2.ndjson",
        "laps.ndjson.session-Q.driver-a b:c.ndjson",
        "laps.ndjson.session-.driver-.ndjson",
        "laps.ndjson.session-R.driver-D1.ndjson.tmp",
        "_notes.txt",
    ]
    json_lines = [
        json.dumps(landed(fields, **_generate_kafka_metadata(rng)))
        for fields in _generate_events(rng, 200, typed=False)
    ]
    lines = [
        (rng.choice(file_names), text) for text in json_lines + _MALFORMED_PAYLOADS * 2
    ]
    lines += [
        *rng.sample(lines, 30),
        ("laps.ndjson.session-R.driver-EMPTY.ndjson", " "),
    ]
    return [
        {"line_id": index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]


def _generate_laps(rng: Random) -> list[dict]:
    other_races = [
        {"race_year": 2025, "race_round": n, "session": session_type}
        for n in range(2, 7)
        for session_type in "RQ"
    ]
    session_drivers = [
        (DEFAULT_SESSION, [*_DRIVERS, *(f"OPEN{number}" for number in range(60))])
    ]
    session_drivers += [
        (session, rng.sample(_DRIVERS, 9))
        for session in [_SESSIONS[3], *other_races, *_EDGE_CASE_SESSIONS]
    ]
    laps = []
    for session, drivers in session_drivers:
        for driver in drivers:
            compound = rng.choice(_COMPOUNDS)
            for lap_number in range(rng.randint(1, 2), rng.choice([3, 12, 12, 12])):
                if rng.random() < 0.2:
                    compound = rng.choice([*_COMPOUNDS, "", "PROTO"])
                lap_time_ms = (
                    130_000 if lap_number in (5, 6, 9) else 90_000
                ) + 500 * rng.randrange(5)
                timestamps = {
                    "event_timestamp": timestamp_at(20 * lap_number),
                    "bronze_written_at": timestamp_at(rng.choice([0, 700, 701])),
                }
                laps.append(
                    lap(
                        driver,
                        lap_number,
                        lap_time_ms,
                        compound,
                        **session,
                        **timestamps,
                    )
                )

    faults = [
        *(
            {"lap_time_ms": lap_time_ms, "lap_time": lap_time_ms}
            for lap_time_ms in (0, -5, 29_999, 30_000, 600_000, 6_039_000)
        ),
        *({"lap_number": lap_number} for lap_number in (-1, 0, 64, 999, 2**31 - 1)),
        *(
            {name: None}
            for name in (
                "tire_compound",
                "sector1_ms",
                "bronze_written_at",
                "_kafka_timestamp",
            )
        ),
        {"sector1_ms": None, "sector3_ms": None},
        {"sector1_ms": None, "sector2_ms": 500_000},
        {"sector2_ms": 0},
    ]
    for row in rng.sample(laps, 110):
        row.update(rng.choice(faults))
    corrections = [
        {
            **row,
            "record_id": f"8-{index}",
            "lap_time_ms": 89_000,
            "lap_time": 89_000,
            "event_timestamp": timestamp_at(100),
        }
        for index, row in enumerate(rng.sample(laps, 80))
    ]
    replayed_laps = [
        lap(f"D{n}", k, record_id=event(f"D{n}", float(k))["record_id"])
        for n in range(6)
        for k in range(1, 6)
    ]
    return [*laps, *corrections, *replayed_laps, lap("ALONE", race_round=8)]


def _random_date(rng: Random) -> date | None:
    return rng.choice(
        [date(2025, 1, 1) + timedelta(days=40 * step) for step in range(8)] + [None]
    )


def _generate_roster_changes(rng: Random) -> list[dict]:
    def make_change(
        driver_code: str | None, team: str | None, valid_from: date | None
    ) -> dict:
        country = rng.choice(["North", "North", "North", None])
        return {
            "driver_code": driver_code,
            "full_name": "Made Up",
            "team": team,
            "country": country,
            "valid_from": valid_from,
        }

    teams = ["Large", "Large", "Large", "Small", "small", None]
    changes = [
        make_change(driver, rng.choice(teams), date(2025, 1, 1))
        for driver in _DRIVERS[3:]
    ]
    changes += [
        make_change(rng.choice(_RAW_DRIVERS), rng.choice(teams), _random_date(rng))
        for _ in range(80)
    ]
    for index, driver_number in enumerate(rng.sample(range(20), 20)):
        changes += [
            make_change(f"LINK{driver_number}", f"Chain {index + team_offset}", None)
            for team_offset in (0, 1)
        ]
    rng.shuffle(changes)
    return [{"change_id": change_id, **row} for change_id, row in enumerate(changes)]


def _generate_calendar_entries(rng: Random) -> list[dict]:
    outdated_entries = [
        (2025, rng.choice([2, 3, 4, 5, 70]), _random_date(rng), 2) for _ in range(12)
    ]
    latest_entries = [
        (2026, 1, date(2026, 3, 8), 1),
        (2026, 8, date(2026, 3, 1), 2),
        (2025, 2, date(2025, 2, 10), 1),
        (2025, 3, date(2025, 2, 28), 99),
        (2025, 4, None, None),
        (2025, 5, date(2024, 12, 31), 2),
    ]
    columns = ("race_year", "race_round", "race_date", "circuit_id")
    return [
        {
            "entry_id": entry_id,
            "race_name": rng.choice(["Made Up Prize", None]),
            **dict(zip(columns, entry)),
        }
        for entry_id, entry in enumerate(outdated_entries + latest_entries)
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = Random(0)
    write_tables(
        data_dir,
        source_laps=_generate_source_laps(rng),
        lap_messages=_generate_messages(rng),
        consumer_commits=_generate_commits(rng),
        shard_lines=_generate_shard_lines(rng),
        bronze_laps=_generate_bronze_records(rng),
        lap_times=_generate_laps(rng),
        driver_roster=_generate_roster_changes(rng),
        race_calendar=_generate_calendar_entries(rng),
        circuits=[
            {
                "circuit_id": 1,
                "circuit_name": "Ring",
                "country": "North",
                "length_m": 5000,
            },
            {
                "circuit_id": 2,
                "circuit_name": "Park",
                "country": None,
                "length_m": None,
            },
        ],
    )
