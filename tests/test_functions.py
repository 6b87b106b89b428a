"""Tests for column expressions against known examples and Python's own arithmetic and parsers."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import hypothesis
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.durations import (
    duration_form,
    duration_ms,
    format_duration,
    modernize_duration,
)
from pitwall.functions.identity import lap_record_id
from pitwall.functions.json_text import (
    extend_object,
    is_json,
    object_members,
    outline,
    parse_object,
)
from pitwall.functions.numbers import decimal_text
from pitwall.functions.text import sanitize_argument, clean_code, sanitize_path_token
from pitwall.functions.timestamps import (
    current_timestamp_iso,
    parse_timestamp,
    utc_date,
)
from pitwall.schemas import BRONZE_SCHEMA, LAP_EVENT_SCHEMA
from tests.support.comparison import evaluate_expression
from tests.support.rows import make_dataframe, sha1_of
from tests.support.settings import settings

# Keep the example count low: each example is a list of inputs and triggers a Spark job.
spark_hypothesis_settings = hypothesis.settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)

_TEXTS = st.text('ab_ :,"\\{}[]1\né', max_size=5)
_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_TEXTS, children, max_size=2),
    max_leaves=3,
)
_JSON_OBJECTS = st.dictionaries(
    _TEXTS | st.sampled_from(["_a", "race_year", "Driver"]), _JSON_VALUES, max_size=4
)


def assert_expression_results(
    spark, expression, examples: dict, input_type: str = "string"
) -> None:
    assert (
        dict(
            zip(examples, evaluate_expression(spark, expression, examples, input_type))
        )
        == examples
    )


def test_durations_are_truncated_to_exact_milliseconds(spark):
    examples = {
        "00:01:27:7809": 87_780,
        "00:99:99:0000": 6_039_000,
        "0 days 00:00:01.001000": 1001,
        "00:01:27.5": 87_500,
        "2\tdays  01:02:3": 176_523_000,
        "00:00:01." + "9" * 60: 1999,
        "00:00:9223372036854775.807": 2**63 - 1,
        "00:00:9223372036854775.808": None,
        "9" * 50 + " days 00:00:00": None,
    }
    assert_expression_results(spark, duration_ms, examples)


def test_duration_must_fully_match_a_supported_format(spark):
    invalid = [
        "1 day 00:00:01",
        " 00:01:27:7800",
        "00:01:27:7800\n",
        "100:00:00:0000",
        "00:01:27.",
        "٠٠:٠١:٢٧",
        "",
    ]
    assert_expression_results(spark, duration_ms, dict.fromkeys([*invalid, None]))
    expected_formats = {
        "00:01:27:7800": "modern",
        "00:01:27": "legacy",
        **dict.fromkeys(invalid, "invalid"),
    }
    assert_expression_results(spark, duration_form, expected_formats)


def test_formatting_rounds_half_to_even_and_carries(spark):
    examples = {
        50: "00:00:00:0000",
        150: "00:00:00:0002",
        251: "00:00:00:0003",
        3_599_999_950: "01:00:00:0000",
        101 * 3_600_000_000: "101:00:00:0000",
        2**63 - 1: "2562047788:00:54:7758",
        -1: None,
        None: None,
    }
    assert_expression_results(spark, format_duration, examples, "bigint")


@spark_hypothesis_settings
@given(micros=st.lists(st.integers(0, 99 * 3_600_000_000), min_size=50))
def test_duration_format_and_parse_round_trip(spark, micros):
    parsed = evaluate_expression(
        spark, lambda value: duration_ms(format_duration(value)), micros, "bigint"
    )
    assert parsed == [round(Fraction(value, 100)) // 10 for value in micros]


def test_only_legacy_durations_are_modernized(spark):
    examples = {
        "00:00:01.00005": "00:00:01:0000",
        "00:00:01.00015": "00:00:01:0002",
        "00:00:01.0000500000001": "00:00:01:0001",
        "00:59:59.99995": "01:00:00:0000",
        "5 days 00:00:90": "120:01:30:0000",
        "00:99:99:0000": "00:99:99:0000",
        "NaT": "NaT",
        None: None,
    }
    assert_expression_results(spark, modernize_duration, examples)


def test_lap_numbers_are_formatted_without_scientific_notation(spark):
    examples = {
        2.0: "2.0",
        -2.5: "-2.5",
        3e9: "3000000000.0",
        12345678.5: "12345678.5",
        0.00025: "0.00025",
    }
    assert_expression_results(
        spark,
        decimal_text,
        {**examples, math.nan: "nan", -math.inf: "-inf", None: None},
        "double",
    )


def test_record_id_hashes_raw_key_fields_and_stringifies_nulls(spark):
    lap = {
        "race_year": 2026,
        "race_round": 1,
        "session": "R",
        "driver": " äb",
        "lapnumber": 2.0,
        "laptime": "x",
    }
    bronze_df = make_dataframe(
        spark, BRONZE_SCHEMA, [lap, {**lap, "compound": "WET", "sector1time": "y"}, {}]
    )
    record_ids = [
        row[0] for row in bronze_df.select(lap_record_id(F.col("laptime"))).collect()
    ]
    assert record_ids == [sha1_of(*lap.values())] * 2 + [sha1_of(*[None] * 6)]


def test_timestamps_are_parsed_as_utc_in_any_session_time_zone(spark):
    def to_epoch_micros(text: str) -> int:
        return round(datetime.fromisoformat(f"{text}+00:00").timestamp() * 10**6)

    examples = {
        "2026-03-09T07:19:49.090215+02:00": to_epoch_micros(
            "2026-03-09T05:19:49.090215"
        ),
        " 2026-03-09 07:19:49 ": to_epoch_micros("2026-03-09T07:19:49"),
        "2026-03-09T07:19Z": to_epoch_micros("2026-03-09T07:19:00"),
        "2026-03-09 07:19-0130": to_epoch_micros("2026-03-09T08:49:00"),
        "\t2026-03-08T02:30:00.5\n": to_epoch_micros("2026-03-08T02:30:00.500000"),
        "2026-03-09": to_epoch_micros("2026-03-09T00:00:00"),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "12:00", "2026", "now", "", None]),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_expression_results(
            spark, lambda text: F.unix_micros(parse_timestamp(text)), examples
        )
        assert_expression_results(
            spark,
            utc_date,
            {0: date(1970, 1, 1), -1: date(1969, 12, 31), None: None},
            "bigint",
        )


def test_current_timestamp_is_utc_in_any_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Australia/Lord_Howe"}):
        timestamp = datetime.fromisoformat(
            spark.range(1).select(current_timestamp_iso()).first()[0]
        )
    assert timestamp.utcoffset() == timedelta(0)
    assert abs(timestamp - datetime.now(timezone.utc)) < timedelta(minutes=5)


def test_clean_code_trims_spaces_but_not_tabs(spark):
    assert_expression_results(
        spark, clean_code, {" ver ": "VER", "\täb": "\tÄB", "  ": "", None: None}
    )


def test_sanitized_tokens_are_safe_in_file_names(spark):
    tokens = {"Ab_-9": "Ab_-9", " a/b c\t": "a_b_c", "../é": "_", "\u00a0R\n": "R"}
    blanks = ["", " \t", None]
    assert_expression_results(
        spark,
        lambda text: sanitize_path_token(text, "NONE"),
        {**tokens, **dict.fromkeys(blanks, "NONE")},
    )
    assert {text: sanitize_argument(text) for text in [*tokens, *blanks]} == {
        **tokens,
        **dict.fromkeys(blanks),
    }


def _parsed_json_type(text: str) -> type | None:
    try:
        return type(json.loads(text))
    except ValueError:
        return None


@st.composite
def _mutated_json(draw) -> str:
    """Generate JSON with a random substring replaced. The result may or may not be valid."""
    text = json.dumps(draw(_JSON_OBJECTS | _JSON_VALUES))
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.just("") | _TEXTS)
        + text[start + draw(st.integers(0, 2)) :]
    )


@spark_hypothesis_settings
@given(texts=st.lists(_mutated_json(), min_size=40))
def test_json_validation_matches_standard_parser(spark, texts):
    texts = [
        *texts,
        "{}{}",
        '{"a":1},{"a":2}',
        '{"a":1}}',
        "[{}]",
        ' {"a":"}"} ',
        "{'a':1}",
        '{"Driver":"\\x"}',
        "",
    ]
    actual = evaluate_expression(
        spark,
        lambda text: F.array(
            is_json(text), parse_object(text, LAP_EVENT_SCHEMA).isNotNull()
        ),
        texts,
    )
    expected = [
        [_parsed_json_type(text) is not None, _parsed_json_type(text) is dict]
        for text in texts
    ]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_type_mismatch_does_not_affect_other_fields(spark):
    text = '{"race_year": "2026", "race_round": 1.5, "LapNumber": "2", "Driver": 44, "session": "R", "compound": "X"}'
    [fields] = evaluate_expression(
        spark, lambda value: parse_object(value, LAP_EVENT_SCHEMA), [text]
    )
    assert {name: fields[name] for name in LAP_EVENT_SCHEMA.names if fields[name]} == {
        "Driver": "44",
        "session": "R",
    }


@spark_hypothesis_settings
@given(objects=st.lists(_JSON_OBJECTS, min_size=20), indent=st.sampled_from([None, 1]))
def test_extend_object_preserves_other_members_and_returns_single_line(
    spark, objects, indent
):
    objects = [*objects, {}, {"_a": 5}]
    texts = [
        f" {json.dumps(obj, indent=indent, ensure_ascii=False)}\r\n" for obj in objects
    ]
    lines = evaluate_expression(
        spark,
        lambda text: extend_object(text, {"_a": F.lit(1), "_b": F.lit("x")}),
        texts,
    )
    assert [json.loads(line) for line in lines] == [
        {**obj, "_a": 1, "_b": "x"} for obj in objects
    ]
    assert [len(json.loads(line, object_pairs_hook=list)) for line in lines] == [
        len({*obj, "_a", "_b"}) for obj in objects
    ]
    assert not any("\n" in line or "\r" in line for line in lines)


def test_extend_object_preserves_non_conflicting_members_verbatim(spark):
    other_members = '"big": 1e400, "inner": {"_a": [1, "},"]}, "text": "\\u00e9"'
    conflicting_json = '{"_a":{"x":0,"y":1},' + other_members + "}"
    extended = evaluate_expression(
        spark, lambda text: extend_object(text, {"_a": F.lit(1)}), [conflicting_json]
    )
    assert extended == [f'{{{other_members},"_a":1}}']


@spark_hypothesis_settings
@given(objects=st.lists(_JSON_OBJECTS, min_size=20))
def test_outline_preserves_member_names_and_types(spark, objects):
    json_types = {
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    actual = evaluate_expression(
        spark, lambda text: object_members(outline(text)), map(json.dumps, objects)
    )
    assert [dict(members) for members in actual] == [
        {name: json_types.get(type(value), "null") for name, value in obj.items()}
        for obj in objects
    ]
