"""Convert lap and sector durations between strings and exact integers.

No floating-point arithmetic is used, so 1.001 seconds is always 1001 milliseconds, never 1000. A *tick*
is a tenth of a millisecond, the unit of the last field in the modern format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.binding import let
from pitwall.functions.numbers import quotient

# Supported duration formats: HH:MM:SS:FFFF (modern) and [D days ]HH:MM:SS[.fraction] (legacy).
MODERN_PATTERN = r"\A\d{2}:\d{2}:\d{2}:\d{4}\z"
LEGACY_PATTERN = r"\A(?:\d+\s+days\s+)?\d{2}:\d{2}:\d+(?:\.\d+)?\z"

_TICKS_PER_SECOND = 10_000
_TICKS_PER_MINUTE = 60 * _TICKS_PER_SECOND
_TICKS_PER_HOUR = 60 * _TICKS_PER_MINUTE


def duration_form(text: Column) -> Column:
    """Classify the format as `modern`, `legacy` or `invalid`. The entire string must match, without trimming."""
    return (
        F.when(text.rlike(MODERN_PATTERN), "modern")
        .when(is_legacy(text), "legacy")
        .otherwise("invalid")
    )


def is_legacy(text: Column) -> Column:
    """Return whether `text` matches the legacy format, or false if it is null."""
    return text.isNotNull() & text.rlike(LEGACY_PATTERN)


def duration_ms(text: Column) -> Column:
    """Parse either format, truncating to whole milliseconds.

    Returns null on invalid input or 64-bit overflow. Field ranges are not validated.
    """
    modern_digits = F.concat(F.substring(text, 7, 2), F.substring(text, 10, 3))
    scaled_seconds = F.when(text.rlike(MODERN_PATTERN), modern_digits).when(
        text.rlike(LEGACY_PATTERN), _legacy_seconds(text, decimals=3)
    )
    return _total_duration(text, scaled_seconds, "long", per_second=1000)


def format_duration(micros: Column) -> Column:
    """Convert microseconds to the modern format, rounding half to even. Returns null for negative values."""
    rounds_up = (micros % 100 > 50) | (micros % 200 == 150)
    ticks = F.when(micros >= 0, quotient(micros, 100) + rounds_up.cast("int"))
    return _format_modern_duration(
        quotient(ticks, _TICKS_PER_HOUR), ticks % _TICKS_PER_HOUR
    )


def modernize_duration(text: Column) -> Column:
    """Convert legacy durations to the modern format, rounding half to even. Other values are unchanged."""
    whole_ticks = _total_duration(
        text, _legacy_seconds(text, decimals=4), "decimal(38,0)", _TICKS_PER_SECOND
    )
    extra_digits = F.regexp_extract(text, r"\.\d{4}(\d*[1-9])", 1)
    rounds_up = (extra_digits > "5") | (
        (extra_digits == "5") & text.rlike(r"\.\d{3}[13579]")
    )

    def format_ticks(ticks: Column) -> Column:
        within_hour = ticks % _TICKS_PER_HOUR
        hours = ((ticks - within_hour) / _TICKS_PER_HOUR).cast("decimal(38,0)")
        return _format_modern_duration(hours, within_hour.cast("long"))

    modern_text = let(whole_ticks + rounds_up.cast("int"), format_ticks)
    return F.coalesce(F.when(is_legacy(text), modern_text), text)


def _legacy_seconds(text: Column, decimals: int) -> Column:
    """Extract a legacy duration's seconds with exactly `decimals` fractional digits and no decimal point."""
    whole_seconds = F.substring_index(F.substring_index(text, ":", -1), ".", 1)
    fraction = F.when(text.contains("."), F.substring_index(text, ".", -1)).otherwise(
        ""
    )
    return F.concat(whole_seconds, F.rpad(fraction, decimals, "0"))


def _total_duration(
    text: Column, scaled_seconds: Column, data_type: str, per_second: int
) -> Column:
    """Add the days, hours and minutes in `text` to `scaled_seconds`, in units of 1 / `per_second` seconds.

    Returns null if the result overflows `data_type`.
    """
    hours, minutes = (
        F.substring(F.substring_index(text, ":", field), -2, 2).try_cast("long")
        for field in (1, 2)
    )
    days = F.when(
        text.contains("d"), F.substring_index(text, "d", 1).try_cast(data_type)
    ).otherwise(0)
    within_day = F.try_add(
        scaled_seconds.try_cast(data_type), (hours * 60 + minutes) * (60 * per_second)
    )
    return F.try_add(within_day, F.try_multiply(days, F.lit(86_400 * per_second)))


def _format_modern_duration(hours: Column, ticks_within_hour: Column) -> Column:
    def zero_pad(number: Column, width: int) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    colon = F.lit(":")
    return F.concat(
        F.when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        colon,
        zero_pad(quotient(ticks_within_hour, _TICKS_PER_MINUTE), 2),
        colon,
        zero_pad(quotient(ticks_within_hour, _TICKS_PER_SECOND) % 60, 2),
        colon,
        zero_pad(ticks_within_hour % _TICKS_PER_SECOND, 4),
    )
