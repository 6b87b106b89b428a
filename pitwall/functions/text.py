"""String helpers for normalising codes and sanitising file name tokens."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a path token.
TOKEN_CHARACTERS = "A-Za-z0-9_-"

_UNSAFE_CHARACTERS_PATTERN = f"[^{TOKEN_CHARACTERS}]+"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def clean_code(text: Column) -> Column:
    """Trim spaces from a driver code or compound and convert it to uppercase. Tabs are not trimmed."""
    return F.upper(F.trim(text))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}*\z")


def sanitize_path_token(text: Column, fallback: str) -> Column:
    """Trim the text and replace each run of unsafe characters with an underscore; use `fallback` if null or blank."""
    stripped = F.regexp_replace(
        text, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return (
        F.when(text.rlike(rf"\A[{TOKEN_CHARACTERS}]+\z"), text)
        .when(
            ~is_blank(text), F.regexp_replace(stripped, _UNSAFE_CHARACTERS_PATTERN, "_")
        )
        .otherwise(fallback)
    )


def sanitize_argument(text: str | None) -> str | None:
    """Apply the `sanitize_path_token` rules to a job argument, such as a run ID. Return None if missing or blank."""
    return "_".join(re.split(_UNSAFE_CHARACTERS_PATTERN, (text or "").strip())) or None
