"""Column expressions that test whether a string could be uniformly random in its encoding."""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.binding import let

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# (name, full-token regex, alphabet); the first match determines the encoding. Base32 and base36
# require a digit, because any single-case word would otherwise match them.
_ENCODINGS = (
    ("hex", "[0-9a-f]+", string.digits + "abcdef"),
    ("hex", "[0-9A-F]+", string.digits + "ABCDEF"),
    ("base32", "(?=.*[0-9])[A-Z2-7]+", "234567" + string.ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", string.digits + string.ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", string.digits + string.ascii_lowercase),
    ("base62", "[0-9A-Za-z]+", _BASE62),
    ("base64", "[0-9A-Za-z+/]+", "+/" + _BASE62),
    ("base64url", "[0-9A-Za-z_-]+", "-_" + _BASE62),
)
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/-_",
)

# P-values are rounded up to discrete levels so that all candidates aggregate into a fixed-size histogram.
_LEVELS_PER_DECADE = 32
_LAST_LEVEL = 20 * _LEVELS_PER_DECADE


def infer_encoding(token: Column) -> Column:
    """Return the `name` and `alphabet` of the narrowest encoding that matches the token, or null if none does."""
    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^{pattern}$"),
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
            for name, pattern, alphabet in _ENCODINGS
        )
    )


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Return the p-value for the hypothesis that `token` is uniformly random, combining four tests by Simes' method."""
    alphabet_size = F.length(alphabet)
    centered = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    lag_products = let(
        centered,
        lambda values: F.transform(values, lambda x, i: x * F.get(values, i + 1)),
    )
    p_values = let(
        F.array_compact(lag_products),
        lambda products: F.array(
            _symbol_uniformity_test(token, alphabet_size),
            _class_uniformity_test(token, alphabet),
            _runs_test(products),
            _serial_correlation_test(products, alphabet_size),
        ),
    )
    return F.array_min(
        F.transform(F.sort_array(p_values), lambda p, rank: p * 4 / (rank + 1))
    )


def level(p_value: Column) -> Column:
    """Bucket a p-value on a log scale. A p-value of 1 maps to level 0, and smaller values to higher levels."""
    raw_level = F.floor(
        -F.log10(F.greatest(p_value, F.lit(1e-300))) * _LEVELS_PER_DECADE
    )
    return F.greatest(F.lit(0), F.least(raw_level, F.lit(_LAST_LEVEL))).cast("int")


def compute_rejection_levels(
    scores_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum `level` per `stratum` at which the Benjamini-Hochberg procedure rejects randomness.

    Strata with no rejections are omitted.
    """
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(window)
    return dict(
        scores_df.groupBy("stratum", "level")
        .count()
        .withColumn("bound", cumulative_fraction * false_discovery_rate)
        .filter(F.pow(10.0, -F.col("level") / _LEVELS_PER_DECADE) <= F.col("bound"))
        .groupBy("stratum")
        .agg(F.min("level"))
        .collect()
    )


def _symbol_uniformity_test(token: Column, alphabet_size: Column) -> Column:
    """Run a chi-squared test that all symbols of the alphabet are equally frequent."""
    length = F.length(token)
    counts = F.transform(
        F.array_distinct(F.split(token, "")),
        lambda char: length - F.length(F.replace(token, char)),
    )
    sum_of_squares = _array_sum(F.transform(counts, lambda count: F.pow(count, 2)))
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """The same test over digits, capitals, small letters and signs, which has power on short tokens."""

    def chi_squared_term(chars: str) -> Column:
        observed, class_size = (
            F.length(text) - F.length(F.translate(text, chars, ""))
            for text in (token, alphabet)
        )
        expected = class_size / F.length(alphabet) * F.length(token)
        return F.try_divide(F.pow(observed - expected, 2), expected)

    terms = F.array_compact(F.array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return let(
        terms,
        lambda valid_terms: _chi_squared_tail(
            _array_sum(valid_terms), F.size(valid_terms) - 1
        ),
    )


def _runs_test(products: Column) -> Column:
    """Test that adjacent symbols fall in different halves of the alphabet half of the time."""
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_tail(
        F.greatest(F.abs(2 * sign_changes - F.size(products)) - 1, F.lit(0))
        / F.sqrt(F.size(products))
    )


def _serial_correlation_test(products: Column, alphabet_size: Column) -> Column:
    """Test that the alphabet positions of adjacent symbols are uncorrelated."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    return 2 * _normal_tail(
        F.abs(_array_sum(products)) / variance / F.sqrt(F.size(products))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper-tail probability with under 0.3% relative error (Börjesson and Sundberg, 1979)."""

    def survival_function(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, survival_function)
