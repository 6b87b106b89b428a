"""Strict JSON parsing and lossless addition of fields to JSON strings."""

from collections.abc import Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.functions.binding import let

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_fault"
_JSON_WHITESPACE = " \t\r\n"
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_PLACEHOLDER = "s"


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one standard JSON value.

    Spark ignores anything after the first value, so two concatenated events would pass as one.
    To detect this, the text is wrapped in an array with its own hash appended as a sentinel. The
    sentinel is the second and last element only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STANDARD_JSON,
    )
    return F.slice(items, 2, 2).eqNullSafe(F.array(sentinel))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the text into a struct with the fields of `schema`, or null if it is not exactly one JSON object.

    Field names must match exactly. A type mismatch nulls only the affected field. String fields
    accept any value as text.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = F.from_json(
        text,
        parse_schema,
        {**_STANDARD_JSON, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    ends_at_first_brace = (
        F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1
    )

    def null_if_invalid(fields: Column) -> Column:
        # The fast path parses most rows only once. A corrupt record may be a type mismatch or a syntax error.
        is_simple_object = (
            text.startswith("{")
            & fields[_CORRUPT_RECORD_COLUMN].isNull()
            & ends_at_first_brace
        )
        return F.when(
            is_simple_object | (text.rlike(r"\A\s*\{") & is_json(text)), fields
        )

    return let(parsed, null_if_invalid)


def outline(text: Column) -> Column:
    """Return valid JSON with the same keys and types, emptying string values and truncating digit runs to one digit."""
    return F.regexp_replace(
        text,
        rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")|(\d)\d*+',
        "$1$2$3$4",
    )


def object_members(text: Column) -> Column:
    """Return a JSON object's top-level members, including duplicate keys, as (`name`, `json_type`) structs.

    The type is `string`, `integer`, `number`, `boolean`, `null`, `object` or `array`.
    """
    # "7" and 7 are indistinguishable once parsed as strings, so prefix every JSON string with a marker first.
    prefixed = F.regexp_replace(
        text, f'"({_STRING_CONTENT})"', f'"{_STRING_PLACEHOLDER}$1"'
    )

    def describe_member(member: Column) -> Column:
        value = member["value"]
        json_type = (
            F.when(value.startswith(_STRING_PLACEHOLDER), "string")
            .when(value.isNull(), "null")
            .when(value.rlike(r"\A-?\d+\z"), "integer")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("name"),
            json_type.alias("json_type"),
        )

    return F.transform(
        F.map_entries(F.from_json(prefixed, "map<string,string>", _STANDARD_JSON)),
        describe_member,
    )


def extend_object(text: Column, fields: Mapping[str, Column]) -> Column:
    """Add `fields` to a JSON object, replacing members with the same keys, and return it on a single line."""
    # Checking the common prefix first lets most rows skip the per-key searches.
    contains_key = F.greatest(
        F.lit(False), *(text.contains(f'"{name}"') for name in fields)
    )
    may_collide = text.contains(f'"{commonprefix(list(fields))}') & contains_key
    existing = F.when(may_collide, _object_body_without(text, list(fields))).when(
        text.contains('"'), _object_body(text)
    )
    added = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return F.concat(F.lit("{"), F.concat_ws(",", existing, F.ltrim(added, F.lit("{"))))


def repair_truncated_object(text: Column) -> Column:
    """Close a truncated flat JSON object after its last complete member, or return null if there is none.

    A number is complete only if a comma follows it. Members with invalid UTF-8 also produce null.
    """
    string_pattern = f'"{_STRING_CONTENT}"'
    member_pattern = rf"\s*{string_pattern}\s*:\s*(?:{string_pattern}|true|false|null|[-+.\deE]++(?=,))"
    complete_members = F.regexp_extract(
        text, rf"\A\s*\{{{member_pattern}(?:\s*,{member_pattern})*+", 0
    )
    return let(
        complete_members,
        lambda prefix: F.when(
            (prefix != "") & text.startswith(prefix), F.concat(prefix, F.lit("}"))
        ),
    )


def _object_body(text: Column) -> Column:
    """Return the text between an object's braces on one line. Raw line breaks in valid JSON are only whitespace."""
    # Slice as binary to avoid the cost of counting characters.
    object_bytes = F.btrim(text, F.lit(_JSON_WHITESPACE)).cast("binary")
    body = F.substr(object_bytes, F.lit(2), F.length(object_bytes) - 2).cast("string")
    return F.replace(F.replace(body, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def _object_body_without(text: Column, excluded_keys: list[str]) -> Column:
    """Like `_object_body`, but drop the members in `excluded_keys`. Return null if no members remain."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        output_token = F.when((token == ",") & (depth == 0), "\n").otherwise(token)
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], output_token).alias("text")
        )

    tokens = F.regexp_extract_all(
        _object_body(text), F.lit(rf'(?:"{_STRING_CONTENT}"|[^"{{}}\[\],]++)++|.'), 0
    )
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    members = F.split(F.aggregate(tokens, initial_state, append_token)["text"], "\n")
    remaining = F.filter(
        members,
        lambda member: ~F.regexp_extract(member, f'"({_STRING_CONTENT})"', 1).isin(
            excluded_keys
        ),
    )
    return let(F.array_join(remaining, ","), lambda body: F.when(body != "", body))
