"""Build and parse bronze shard file names: `PREFIX.session-S.driver-D[.run-R].ndjson`."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.json_text import parse_object
from pitwall.functions.text import (
    TOKEN_CHARACTERS,
    sanitize_argument,
    sanitize_path_token,
)
from pitwall.schemas import LAP_EVENT_SCHEMA

DEFAULT_PREFIX = "laps.ndjson"
# Fallback tokens for records with a missing session or driver.
UNKNOWN_SESSION = "UNKNOWN_SESSION"
UNKNOWN_DRIVER = "UNKNOWN_DRIVER"

SHARD_KEY = ("session_token", "driver_token")
# The fields that determine which shard a lap event is routed to.
ROUTING_FIELDS = ("session", "Driver")

_TOKEN_PATTERN = f"([{TOKEN_CHARACTERS}]+)"
_MAX_NAME_LENGTH = 240
_MAX_PREFIX_LENGTH = 80
_HASH_LENGTH = 40


def validate_prefix(prefix: str) -> str:
    if not re.fullmatch(_safe_name_pattern(_MAX_PREFIX_LENGTH), prefix):
        raise ValueError(f"{prefix!r} cannot begin the name of a file")
    return prefix


def parse_routing_fields(line: Column) -> Column:
    """Parse a bronze line's `ROUTING_FIELDS` into a struct, or null if the line is not a single JSON object."""
    return parse_object(
        line, StructType([LAP_EVENT_SCHEMA[name] for name in ROUTING_FIELDS])
    )


def routing_tokens(session: Column, driver: Column) -> dict[str, Column]:
    """Return the `session_token` and `driver_token` that identify a record's shard."""
    return {
        "session_token": sanitize_path_token(session, UNKNOWN_SESSION),
        "driver_token": sanitize_path_token(driver, UNKNOWN_DRIVER),
    }


def shard_name(
    run_token: Column | str | None = None, prefix: str = DEFAULT_PREFIX
) -> Column:
    """Build the file name from the row's `session_token` and `driver_token`, plus `run_token` if it is not null."""
    return _format_shard_name(prefix, *map(F.col, SHARD_KEY), F.lit(run_token))


def parse_name_tokens(
    file_name: Column, prefix: str = DEFAULT_PREFIX
) -> dict[str, Column]:
    """Extract `session_token`, `driver_token` and `run_token` from a file name. Missing tokens are null."""
    pattern = rf"\A{re.escape(prefix)}\.session-{_TOKEN_PATTERN}\.driver-{_TOKEN_PATTERN}(?:\.run-{_TOKEN_PATTERN})?\.ndjson\z"
    return {
        token: F.nullif(F.regexp_extract(file_name, pattern, group), F.lit(""))
        for group, token in enumerate((*SHARD_KEY, "run_token"), start=1)
    }


def is_shard_file(
    file_name: Column, run_id: str | None = None, prefix: str = DEFAULT_PREFIX
) -> Column:
    """Whether a name or its alias matches `PREFIX.session-*.driver-*.ndjson` and, if a run is given, is that run's."""
    matches_pattern = file_name.startswith(f"{prefix}.session-") & file_name.like(
        "%.session-%.driver-%.ndjson"
    )
    if (token := sanitize_argument(run_id)) is None:
        return matches_pattern
    matches_original, matches_shortened = (
        file_name.endswith(F.concat(F.lit(".run-"), variant, F.lit(".ndjson")))
        for variant in _token_variants(token)
    )
    return matches_pattern & (matches_original | matches_shortened)


def is_session_file(
    file_name: Column, session_token: str, prefix: str = DEFAULT_PREFIX
) -> Column:
    """Check whether a name or its alias identifies one of the session's shards, for any driver and run."""
    session_prefixes = (
        F.concat(F.lit(f"{prefix}.session-"), variant, F.lit(".driver-"))
        for variant in _token_variants(session_token)
    )
    matches_original, matches_shortened = map(file_name.startswith, session_prefixes)
    return (matches_original | matches_shortened) & file_name.endswith(".ndjson")


def needs_alias(file_name: Column) -> Column:
    """Check whether a name is too long for filesystems, would be hidden, or has characters that need path escaping."""
    return ~file_name.rlike(rf"\A{_safe_name_pattern(_MAX_NAME_LENGTH)}\z")


def alias(file_name: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Build a filesystem-safe alias for any name. A shard's alias is a shard name for the same session and run."""
    session = F.substr(
        F.substring_index(file_name, ".driver-", 1),
        F.lit(len(f"{prefix}.session-") + 1),
    )
    run = F.nullif(
        F.regexp_extract(file_name, rf"\.run-{_TOKEN_PATTERN}\.ndjson\z", 1), F.lit("")
    )
    shard_alias = _format_shard_name(
        prefix, _shorten_token(session), _hash_token(file_name), _shorten_token(run)
    )
    return F.when(is_shard_file(file_name, prefix=prefix), shard_alias).otherwise(
        _hash_token(file_name)
    )


def _safe_name_pattern(max_length: int) -> str:
    return f"[A-Za-z0-9][.{TOKEN_CHARACTERS}]{{0,{max_length - 1}}}"


def _format_shard_name(
    prefix: str, session: Column, driver: Column, run: Column
) -> Column:
    run_suffix = F.coalesce(F.concat(F.lit(".run-"), run), F.lit(""))
    return F.concat(
        F.lit(f"{prefix}.session-"),
        session,
        F.lit(".driver-"),
        driver,
        run_suffix,
        F.lit(".ndjson"),
    )


def _token_variants(token: str) -> tuple[Column, Column]:
    return F.lit(token), _shorten_token(F.lit(token))


def _shorten_token(token: Column) -> Column:
    return F.when(
        token.rlike(rf"\A[{TOKEN_CHARACTERS}]{{1,{_HASH_LENGTH}}}\z"), token
    ).otherwise(_hash_token(token))


def _hash_token(text: Column) -> Column:
    """Return the SHA-1 of `text` prefixed with `+`. Tokens never contain `+`, so a hash cannot collide with one."""
    return F.concat(F.lit("+"), F.sha1(text))
