import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from pitwall.llm.corpus import load_documents
from pitwall.llm.queries import secret_spans
from pitwall.llm.secret_scan import RANDOM, find_secrets, redact_secrets
from tests.llm.corpora import make_corpus, edge_case_rows, sorted_rows

# All credentials in this file are fake test data.
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "ABCDEFGH23456789",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "hunter22",
        "0123456789ab",
        "deadbeefcafe",
    ),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text, whole):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("whole", [False, True], ids=["values", "whole assignments"])
def test_pattern_based_secrets_match_reference_regexes(spark, whole):
    rng = random.Random(0)
    rows = [
        *edge_case_rows(),
        (11, "😀 token=abcdef " * 3000),
        (12, "token=token=abcdef token=abc secret:123456"),
    ]
    rows += [(100 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=60))) for n in range(300)]
    scanned_rows = find_secrets(
        make_corpus(spark, rows), whole_assignments=whole
    ).collect()
    pattern_matches = (
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != RANDOM])
        for row in scanned_rows
    )
    assert sorted_rows(pattern_matches) == sorted_rows(
        (doc_id, find_pattern_spans(text, whole)) for doc_id, text in rows
    )


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    rng = random.Random(1)
    base62 = string.ascii_letters + string.digits
    alphabets = [
        base62,
        base62 + "+/",
        base62 + "-_",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (24, 40, 88)
        for _ in range(60)
    ]
    non_random_tokens = [
        "internationalisations",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "usr/local/share/applications/settings",
        "test_that_the_parser_accepts_empty_input",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "12345678901234567890123",
        "------------------------------",
    ]
    rows = list(enumerate(f"é {token}." for token in non_random_tokens + keys))
    secrets_by_doc = {
        row.doc_id: row.secrets
        for row in find_secrets(make_corpus(spark, rows)).collect()
    }
    assert not any(secrets_by_doc[doc_id] for doc_id in range(len(non_random_tokens)))
    detected = [
        (RANDOM, 2, len(text) - 1) in map(tuple, secrets_by_doc[doc_id])
        for doc_id, text in rows[len(non_random_tokens) :]
    ]
    assert sum(detected) >= 0.98 * len(keys)


def test_detects_key_embedded_in_mixed_alphabet_token(spark):
    rng = random.Random(2)
    base62 = string.ascii_letters + string.digits
    contexts = [
        ("é example.com/api_v2/", "", ""),
        ("example.com/api_v2/", "", "/items/by-name"),
        ("example.com/hooks/", "-", "/send"),
        ("signing-key_", "+", "-old"),
    ]
    rows = [
        (
            0,
            "example.com/api_v2/internationalisations/test_that_the_parser_accepts_empty_input",
        )
    ]
    expected_spans = {}
    for prefix, separator, suffix in contexts * 25:
        key = separator.join(
            "".join(rng.choices(base62, k=length))
            for length in (rng.choice((16, 30)), 16)
        )
        expected_spans[len(rows)] = (len(prefix), len(prefix + key))
        rows.append((len(rows), prefix + key + suffix))
    secrets_by_doc = {
        row.doc_id: row.secrets
        for row in find_secrets(make_corpus(spark, rows)).collect()
    }
    assert secrets_by_doc[0] == []

    def is_detected(doc_id, start, end):
        # Words joined to a key by a hyphen may be part of it, but path segments are not.
        if "/" in rows[doc_id][1]:
            return secrets_by_doc[doc_id] == [(RANDOM, start, end)]
        return [
            span.start <= start and end <= span.end for span in secrets_by_doc[doc_id]
        ] == [True]

    assert sum(
        is_detected(doc_id, *span) for doc_id, span in expected_spans.items()
    ) >= 0.98 * len(expected_spans)


def test_summarizes_secrets_per_document_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_spans = {
        row.doc_id: find_pattern_spans(row.text, whole=True)
        for row in load_documents(spark, data_dir).collect()
    }
    assert any(expected_spans.values())
    for row in secret_spans(spark, data_dir).collect():
        spans = expected_spans.pop(row.doc_id)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith(RANDOM)
            )
            == serialized_spans
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind, *_ in RULES
        )
    assert not expected_spans


def test_redacts_overlapping_spans_once(spark):
    documents_df = make_corpus(spark, [(1, f"😀 token={'ab12' * 8} and {'c' * 24}!")])
    scanned_df = documents_df.join(find_secrets(documents_df), "doc_id")
    assert (
        scanned_df.select(redact_secrets(F.col("text"), F.col("secrets"))).first()[0]
        == "😀 token=[SECRET] and [SECRET]!"
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(make_corpus(spark, [])).count() == 0
