"""Schemas for every layer, grouping keys, and lap validation thresholds."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()
_DATE = DateType()
_BYTES = BinaryType()

RACE_KEY = ("race_year", "race_round")
RACE_DRIVER_KEY = (*RACE_KEY, "driver")
SESSION = (*RACE_KEY, "session")
SESSION_DRIVER_KEY = (*SESSION, "driver")
LAP_KEY = (*SESSION_DRIVER_KEY, "lap_number")
TOPIC_PARTITION_KEY = ("topic", "msg_partition")
MESSAGE_ID_COLUMNS = (*TOPIC_PARTITION_KEY, "msg_offset")

SECTOR_COLUMNS = ("sector1_ms", "sector2_ms", "sector3_ms")
DURATION_COLUMNS = ("laptime", "sector1time", "sector2time", "sector3time")

RACE_SESSION = "R"
QUALIFYING_SESSION = "Q"
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

# No circuit has a lap time under 30 seconds, and a lap over 10 minutes means the car stopped.
PLAUSIBLE_LAP_MS = (30_000, 600_000)
# Sector times are truncated to whole milliseconds, so their sum may differ from the lap time by this much.
SECTOR_SUM_TOLERANCE_MS = 1


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SOURCE_LAP_SCHEMA = _struct(
    source_row=_LONG,
    race_year=_INT,
    race_round=_INT,
    session=_TEXT,
    driver=_TEXT,
    lapnumber=_DOUBLE,
    laptime_us=_LONG,
    sector1_us=_LONG,
    sector2_us=_LONG,
    sector3_us=_LONG,
    compound=_TEXT,
)

# The JSON fields of a lap event on the topic. The exact field names are part of the wire format.
LAP_EVENT_SCHEMA = _struct(
    Driver=_TEXT,
    LapNumber=_DOUBLE,
    LapTime=_TEXT,
    Sector1Time=_TEXT,
    Sector2Time=_TEXT,
    Sector3Time=_TEXT,
    Compound=_TEXT,
    event_ts=_TEXT,
    race_year=_INT,
    race_round=_INT,
    session=_TEXT,
    record_id=_TEXT,
)

# The JSON metadata fields that the consumer adds to a lap event when writing it to bronze.
TRANSPORT_SCHEMA = _struct(
    _kafka_topic=_TEXT,
    _kafka_partition=_INT,
    _kafka_offset=_LONG,
    _kafka_timestamp=_LONG,
    _bronze_written_at=_TEXT,
)

BRONZE_RECORD_SCHEMA = StructType([*LAP_EVENT_SCHEMA, *TRANSPORT_SCHEMA])

# The DataFrame schema for bronze records: the same fields with lowercase names.
BRONZE_SCHEMA = _struct(
    **{field.name.lower(): field.dataType for field in BRONZE_RECORD_SCHEMA}
)

SILVER_SCHEMA = _struct(
    record_id=_TEXT,
    race_year=_INT,
    race_round=_INT,
    session=_TEXT,
    event_timestamp=_INSTANT,
    bronze_written_at=_INSTANT,
    driver_id=_TEXT,
    driver=_TEXT,
    lap_number=_INT,
    lap_time_ms=_LONG,
    lap_time=_LONG,
    sector1_ms=_LONG,
    sector2_ms=_LONG,
    sector3_ms=_LONG,
    tire_compound=_TEXT,
    _kafka_topic=_TEXT,
    _kafka_partition=_INT,
    _kafka_offset=_LONG,
    _kafka_timestamp=_LONG,
)

MESSAGE_SCHEMA = _struct(
    msg_offset=_LONG,
    msg_partition=_INT,
    topic=_TEXT,
    msg_timestamp=_INSTANT,
    msg_key=_BYTES,
    msg_value=_BYTES,
)

CONSUMER_COMMIT_SCHEMA = _struct(
    commit_id=_LONG,
    group_name=_TEXT,
    topic=_TEXT,
    msg_partition=_INT,
    next_offset=_LONG,
    committed_at=_INSTANT,
)

SHARD_LINE_SCHEMA = _struct(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)

ROSTER_CHANGE_SCHEMA = _struct(
    change_id=_LONG,
    driver_code=_TEXT,
    full_name=_TEXT,
    team=_TEXT,
    country=_TEXT,
    valid_from=_DATE,
)

CALENDAR_ENTRY_SCHEMA = _struct(
    entry_id=_LONG,
    race_year=_INT,
    race_round=_INT,
    race_name=_TEXT,
    circuit_id=_LONG,
    race_date=_DATE,
)

CIRCUIT_SCHEMA = _struct(
    circuit_id=_LONG, circuit_name=_TEXT, country=_TEXT, length_m=_INT
)


class SchemaMismatch(ValueError):
    """Raised when a table's column names or types do not match the expected schema."""


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` listing any missing columns, unexpected columns or type mismatches."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
    if differences:
        raise SchemaMismatch("; ".join(differences))
