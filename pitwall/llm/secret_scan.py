"""Secret detection by pattern matching and randomness testing, using only DataFrame functions.

Every long token of characters used in keys is tested for randomness in its inferred encoding. Words,
paths and identifiers fail the tests; tokens indistinguishable from random are reported. Rejection
thresholds are computed over the whole corpus, stratified by encoding and power-of-two length bucket.
Texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.binding import let
from pitwall.llm import randomness
from pitwall.llm.corpus import select_texts
from pitwall.scratch import stage

RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.01
MIN_RANDOM_LENGTH = 20

_MIN_ASSIGNED_LENGTH = 6
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
_SECRET_KINDS = [*_SECRET_PATTERNS, RANDOM]
_PATH_PREFIX_PATTERN = "^(?:[a-z0-9]{2,}+/)*+"


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_length: int = MIN_RANDOM_LENGTH,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, each with a `kind`, `start` and exclusive `end` in code points.

    Spans are sorted by start, then by kind: `assign` (a value of six or more characters assigned to a
    password, secret, token or key), `access` (an access key ID), `hex` (24 or more hex digits) and `random`.
    A `random` token has at least `min_length` characters, contains a letter, is not inside another span and
    passes the randomness tests. Of the tokens rejected as non-random, at most about `false_discovery_rate`
    are actually random. If a token matches no encoding, such as a path containing a key, the segments that
    do match one are tested instead.

    An `assign` span covers only the value, which suits redaction. With `whole_assignments` it starts at the name.

    Rows are not deduplicated, so duplicate rows and null IDs each get their own result. Null or empty
    text has no secrets.
    """
    pattern_spans = _match_secret_patterns(F.col("text"), whole_assignments)
    scored_tokens = _score_candidate_tokens(F.col("text"), min_length)
    scanned_df = stage(
        select_texts(documents).select(
            "doc_id", pattern_spans.alias("shaped"), scored_tokens.alias("tested")
        )
    )
    levels = randomness.compute_rejection_levels(
        scanned_df.select(F.inline("tested")), false_discovery_rate
    )
    thresholds = F.create_map(
        *(F.lit(item) for entry in levels.items() for item in entry)
    ).cast("map<string,int>")

    def is_new_secret(token: Column) -> Column:
        is_non_random = F.coalesce(
            token["level"] >= F.try_element_at(thresholds, token["stratum"]),
            F.lit(False),
        )
        is_covered = F.exists(
            "shaped",
            lambda span: (span["start"] <= token["start"])
            & (token["end"] <= span["end"]),
        )
        return ~is_non_random & ~is_covered

    spans = F.sort_array(
        F.concat(
            "shaped",
            _to_spans(
                _merge_overlapping_matches(F.filter("tested", is_new_secret)), RANDOM
            ),
        )
    )
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return scanned_df.select("doc_id", secrets.alias("secrets"))


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each range of `text` covered by `secrets` with `mask`."""

    def redact_span(acc: Column, span: Column) -> Column:
        segment = F.concat(
            F.substring(text, acc["end"] + 1, span["start"] - acc["end"]), F.lit(mask)
        )
        redacted = F.when(
            span["start"] >= acc["end"], F.concat(acc["text"], segment)
        ).otherwise(acc["text"])
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _match_secret_patterns(text: Column, whole_assignments: bool) -> Column:
    def value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))

    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in _SECRET_PATTERNS.items()
    }
    assignments = F.filter(
        matches_by_kind["assign"],
        lambda match: value_length(match) >= _MIN_ASSIGNED_LENGTH,
    )
    values = F.transform(
        assignments,
        lambda match: match.withField("start", match["end"] - value_length(match)),
    )
    matches_by_kind["assign"] = assignments if whole_assignments else values
    return F.concat(
        *(_to_spans(matches, kind) for kind, matches in matches_by_kind.items())
    )


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """Return the offsets, stratum and p-value level of each candidate token."""

    def score_token(match: Column, encoding: Column) -> Column:
        token = match["text"]
        result = F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.concat_ws(":", encoding["name"], F.floor(F.log2(F.length(token)))).alias(
                "stratum"
            ),
            randomness.level(
                randomness.randomness_p_value(token, encoding["alphabet"])
            ).alias("level"),
        )
        return F.when(encoding.isNotNull() & token.rlike("[A-Za-z]"), result)

    def infer_encoding_and_score(match: Column) -> Column:
        return let(
            randomness.infer_encoding(match["text"]),
            lambda encoding: score_token(match, encoding),
        )

    def extract_candidates(match: Column) -> Column:
        has_no_encoding = randomness.infer_encoding(match["text"]).isNull()
        return F.when(has_no_encoding, _split_candidate(match, min_length)).otherwise(
            F.array(match)
        )

    matches = _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    return F.array_compact(
        F.transform(
            F.flatten(F.transform(matches, extract_candidates)),
            infer_encoding_and_score,
        )
    )


def _split_candidate(candidate: Column, min_length: int) -> Column:
    """Extract long segments by splitting on `+/_-`, and on each pair alone, since a key may contain the other pair."""

    def strip_path_components(segment: Column) -> Column:
        text = segment["text"]
        prefix_len, suffix_len = (
            F.length(F.regexp_extract(s, _PATH_PREFIX_PATTERN, 0))
            for s in (text, F.reverse(text))
        )
        return F.struct(
            F.substring(
                text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
            ).alias("text"),
            (candidate["start"] + segment["start"] + prefix_len).alias("start"),
            (candidate["start"] + segment["end"] - suffix_len).alias("end"),
        )

    segments = F.concat(
        *(
            _find_matches(
                candidate["text"], f"[A-Za-z0-9{extra_chars}]{{{min_length},}}"
            )
            for extra_chars in ("", "+/", "_-")
        )
    )
    return F.array_distinct(
        F.filter(
            F.transform(segments, strip_path_components),
            lambda s: F.length(s["text"]) >= min_length,
        )
    )


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge overlapping matches into intervals with a `start` and `end`."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, index: start >= F.coalesce(F.get(ends, index - 1), start),
        )
        merged_ends = F.filter(
            ends, lambda end, index: end <= F.coalesce(F.get(starts, index + 1), end)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_and_merge(intervals: Column) -> Column:
        starts = F.sort_array(intervals["start"])
        ends = F.sort_array(intervals["end"])
        return let(
            starts, lambda starts: let(ends, lambda ends: merge_intervals(starts, ends))
        )

    return let(matches, sort_and_merge)


def _to_spans(matches: Column, kind: str) -> Column:
    """Convert matches to span structs. The field order defines the sort order."""
    rank = F.lit(_SECRET_KINDS.index(kind)).alias("rank")
    name = F.lit(kind).alias("kind")
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), rank, m["end"].alias("end"), name
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text`, `start` and `end`, computing offsets from cumulative match and gap lengths."""

    def build_match(match_text: Column, end: Column) -> Column:
        return F.struct(
            match_text.alias("text"),
            (end - F.length(match_text)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling strides, since appending to an array copies it."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(arr)))), arr, scan_step
        ),
    )
