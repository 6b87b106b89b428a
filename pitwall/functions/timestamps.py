"""ISO 8601 and UTC date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"[T ]\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"(?:[+-]\d\d(?::?\d\d)?|Z)"
_MIDNIGHT_TEMPLATE = "yyyy-mm-ddT00:00:00"
_WHITESPACE = " \t\r\n\f\v"
_MS_PER_DAY = 86_400_000


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp, or null if it is invalid.

    Surrounding whitespace is ignored, the time defaults to midnight and the offset defaults to UTC.
    A plain cast would use the session time zone instead, and would parse `12:00` as noon today.
    """

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A\s*{pattern}\s*\z")

    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    utc_text = F.concat(
        trimmed, F.substr(F.lit(_MIDNIGHT_TEMPLATE), F.length(trimmed) + 1), F.lit("Z")
    )
    return (
        F.when(matches_format(_DATE + _MINUTE + _SECOND + _UTC_OFFSET_PATTERN), text)
        .when(matches_format(f"{_DATE}(?:{_MINUTE}(?:{_SECOND})?)?"), utc_text)
        .when(
            matches_format(_DATE + _MINUTE + _UTC_OFFSET_PATTERN),
            F.overlay(trimmed, F.lit(":00"), len("yyyy-mm-ddThh:mm") + 1, 0),
        )
        .try_cast("timestamp")
    )


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / _MS_PER_DAY).try_cast("int"))


def current_timestamp_iso() -> Column:
    """Return the query or micro-batch start time as an ISO 8601 UTC string, stable across task and batch retries."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_now = F.timestamp_add(
        "MICROSECOND", F.unix_micros(F.current_timestamp()), epoch
    )
    return F.concat(
        F.replace(utc_now.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )
