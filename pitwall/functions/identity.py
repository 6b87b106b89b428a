"""Deterministic record IDs for deduplicating laps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.numbers import decimal_text

# The hash input is these fields joined by the separator, with nulls encoded as "None".
ID_FIELDS = ("race_year", "race_round", "session", "driver", "lapnumber", "laptime")
_SEPARATOR = "|"
_NULL_TEXT = "None"


def lap_record_id(lap_time_text: Column) -> Column:
    """Return the SHA-1 hex digest of the raw session key, `driver`, `lapnumber` and lap time values.

    Sectors, compound and timestamps are excluded: a replayed lap keeps its ID, while a lap with a
    corrected time gets a new one.
    """
    formatted_fields = {
        "lapnumber": decimal_text(F.col("lapnumber")),
        "laptime": lap_time_text,
    }
    parts = (
        formatted_fields.get(name, F.col(name).cast("string")) for name in ID_FIELDS
    )
    return F.sha1(
        F.concat_ws(
            _SEPARATOR, *(F.coalesce(part, F.lit(_NULL_TEXT)) for part in parts)
        )
    )
