"""Factories for synthetic input rows. Each returns a default row with the given fields overridden."""

import hashlib
import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.sources.catalog import INPUT_SCHEMAS

BASE_TIME = datetime(2026, 11, 19, 12, tzinfo=timezone.utc)
BASE_TIME_MS = int(BASE_TIME.timestamp() * 1000)
DEFAULT_SESSION = {"race_year": 2026, "race_round": 1, "session": "R"}

_id_counter = count(1)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def duration_text(ms: int) -> str:
    return f"{ms // 3_600_000:02d}:{ms // 60_000 % 60:02d}:{ms // 1000 % 60:02d}:{ms % 1000:03d}0"


def sha1_of(*parts: object) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()


def _split_into_sectors(total: int) -> tuple[int, int, int]:
    return total // 3, total // 3, total - 2 * (total // 3)


def make_source_lap(
    driver: str | None = "AAA",
    number: float | None = 2.0,
    lap_time_us: int = 90_000_000,
    **changes,
) -> dict:
    sectors = {
        f"sector{index}_us": sector_us
        for index, sector_us in enumerate(_split_into_sectors(lap_time_us), start=1)
    }
    lap_fields = {
        "source_row": next(_id_counter),
        "driver": driver,
        "lapnumber": number,
        "laptime_us": lap_time_us,
        "compound": "SOFT",
    }
    return {**DEFAULT_SESSION, **lap_fields, **sectors, **changes}


def event(
    driver: object = "AAA", number: object = 2.0, ms: int = 90_000, **changes
) -> dict:
    """Build a lap event. `record_id` defaults to a hash of the key fields."""
    sectors = {
        f"Sector{index}Time": duration_text(sector_ms)
        for index, sector_ms in enumerate(_split_into_sectors(ms), start=1)
    }
    lap_fields = {
        "Driver": driver,
        "LapNumber": number,
        "LapTime": duration_text(ms),
        **sectors,
        "Compound": "SOFT",
    }
    fields = {
        **lap_fields,
        "event_ts": BASE_TIME.isoformat(),
        **DEFAULT_SESSION,
        **changes,
    }
    key_values = (
        fields[name] for name in (*DEFAULT_SESSION, "Driver", "LapNumber", "LapTime")
    )
    return {**fields, "record_id": fields.get("record_id", sha1_of(*key_values))}


def landed(fields: dict, offset: int | None = None, **changes) -> dict:
    """Add Kafka and ingestion metadata to an event to build its bronze JSON object."""
    metadata = {
        "_kafka_topic": "lap_events",
        "_kafka_partition": 0,
        "_kafka_offset": next(_id_counter) if offset is None else offset,
        "_kafka_timestamp": BASE_TIME_MS,
        "_bronze_written_at": timestamp_at(1).isoformat(),
    }
    return {**fields, **metadata, **changes}


def record(fields: dict, offset: int | None = None, **changes) -> dict:
    """Convert an event to a row matching `schemas.BRONZE_SCHEMA`."""
    return {
        name.lower(): value for name, value in landed(fields, offset, **changes).items()
    }


def make_message(
    payload: dict | str | bytes | None,
    offset: int,
    partition: int = 0,
    sent_seconds: float = 0,
    **changes,
) -> dict:
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    metadata = {
        "topic": "lap_events",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": timestamp_at(sent_seconds),
    }
    return {
        **metadata,
        "msg_value": serialized.encode() if isinstance(serialized, str) else serialized,
        **changes,
    }


def lap(
    driver: str = "AAA",
    number: int = 2,
    ms: int = 90_000,
    compound: str | None = "SOFT",
    **changes,
) -> dict:
    """Build a row matching `schemas.SILVER_SCHEMA`."""
    row_id = next(_id_counter)
    return {
        "record_id": sha1_of(row_id),
        **DEFAULT_SESSION,
        "event_timestamp": BASE_TIME,
        "bronze_written_at": timestamp_at(1),
        **dict.fromkeys(("driver_id", "driver"), driver),
        "lap_number": number,
        **dict.fromkeys(("lap_time_ms", "lap_time"), ms),
        **{
            f"sector{index}_ms": sector_ms
            for index, sector_ms in enumerate(_split_into_sectors(ms), start=1)
        },
        "tire_compound": compound,
        "_kafka_topic": "lap_events",
        "_kafka_partition": 0,
        "_kafka_offset": row_id,
        "_kafka_timestamp": BASE_TIME_MS,
        **changes,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_dataframe(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given input tables to `data_dir` as Parquet files and return its path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(source_dir: object, schema: StructType, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a streaming source directory, with the latest mtime so that it is read last."""
    path = Path(str(source_dir))
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    file = path / f"delivery-{file_index}.parquet"
    pq.write_table(make_arrow_table(schema, rows), file)
    os.utime(file, (file.stat().st_mtime + file_index,) * 2)
