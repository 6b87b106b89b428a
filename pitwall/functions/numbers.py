"""Integer arithmetic and number formatting available in SQL but missing from the Column API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)(\d)\.(\d*?)0*E(-?\d+)\z"


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def power_of_two(exponent: Column) -> Column:
    """Return a 64-bit integer with only the bit at position `exponent` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def positive_or_null(value: Column) -> Column:
    """Return `value` if it is greater than zero, otherwise null."""
    return F.when(value > 0, value)


def decimal_text(number: Column) -> Column:
    """Format a double as its shortest decimal with a fractional part: `2.0`, `2.5`, `30000000.0`, `nan`, `inf`.

    Spark's string cast uses scientific notation for magnitudes of at least 1e7 or below 1e-3.
    """
    text = number.cast("string")
    sign, first_digit, other_digits, exponent = (
        F.regexp_extract(text, _SCIENTIFIC_NOTATION_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    exponent = exponent.try_cast("int")
    zero = F.lit("0")
    fraction = F.when(
        F.length(other_digits) > exponent, F.substr(other_digits, exponent + 1)
    ).otherwise(zero)
    return (
        F.when(F.isnan(number), "nan")
        .when(~text.contains("E"), F.replace(text, F.lit("Infinity"), F.lit("inf")))
        .when(
            exponent < 0,
            F.concat(
                sign,
                F.lit("0."),
                F.repeat(zero, -exponent - 1),
                first_digit,
                other_digits,
            ),
        )
        .otherwise(
            F.concat(
                sign,
                first_digit,
                F.rpad(other_digits, exponent, zero),
                F.lit("."),
                fraction,
            )
        )
    )
