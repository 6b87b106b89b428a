from pitwall.llm.line_dedup import remove_repeated_units
from tests.llm.corpora import (
    deduplicate_by_id,
    make_corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
)


def get_deduplicated_rows(documents_df, **options):
    return sorted_rows(
        remove_repeated_units(documents_df, **options).select("doc_id", "text")
    )


def test_keeps_first_occurrence_and_reports_original_offsets(spark):
    rows = [
        (2, "Né\nONE two  three Fôur\r\nok\nfive six seven eight"),
        (1, "one two three fôur\nok\none two three fôur"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_units(make_corpus(spark, rows)).collect()
    }
    assert result[1].text == "one two three fôur\nok\n"
    assert result[2].text == "Né\nok\nfive six seven eight"
    assert [tuple(span) for span in result[2].removed] == [(4, 26)]


def test_deduplicates_short_lines_only_when_frequent(spark):
    bodies = [f"{random_text(n, 6)}\n\n \n" for n in range(5)]
    footers = ["Home\nyes\n", "HOME\nyes\n", "home\n", "no\n", ""]
    rows = [(n, f"{bodies[n]}{footers[n]}All rights reserved.") for n in range(5)]
    expected = [
        rows[0],
        (1, f"{bodies[1]}yes\n"),
        (2, bodies[2]),
        (3, f"{bodies[3]}no\n"),
        (4, bodies[4]),
    ]
    assert get_deduplicated_rows(make_corpus(spark, rows)) == expected


def test_paragraph_mode_compares_whole_paragraphs(spark):
    rows = [(1, "a b\nc d\n\ne f g h"), (2, "x y z w\n \n\nA b c\nd\n\ne f g h\ni")]
    assert get_deduplicated_rows(make_corpus(spark, rows), unit="paragraph") == [
        rows[0],
        (2, "x y z w\n \n\ne f g h\ni"),
    ]


def test_matches_brute_force_on_edge_case_rows(spark):
    seen, expected = set(), []
    for doc_id, text in deduplicate_by_id(edge_case_rows()):
        retained_lines = []
        for line in text.encode().splitlines(keepends=True):
            words = tuple(line.decode().lower().encode().split())
            if doc_id is None or len(words) < 4 or words not in seen:
                retained_lines.append(line)
            seen.add(words)
        expected.append((doc_id, b"".join(retained_lines).decode()))
    assert get_deduplicated_rows(make_corpus(spark, edge_case_rows())) == sorted_rows(
        expected
    )


def test_removes_duplicate_passage_at_any_offset_within_line(spark):
    passages = [random_text(seed, 40) for seed in range(20)]
    contexts = {
        n: (random_text(100 + n, 1 + n % 9), random_text(200 + n, 1 + n % 30))
        for n in range(60)
    }
    rows = [
        (n, f"{prefix} {passages[n % 20]} {suffix}")
        for n, (prefix, suffix) in contexts.items()
    ]
    assert get_deduplicated_rows(
        make_corpus(spark, rows), passage_words=None
    ) == sorted_rows(rows)
    # Documents 4 and 44 also share the word before their passage, so that duplicate span is 41 words long.
    unique_prefix, shared_word = contexts[44][0].rsplit(" ", 1)
    assert contexts[4][0].split()[-1] == shared_word
    contexts[44] = (unique_prefix, contexts[44][1])
    expected = [*rows[:20], *((n, " ".join(contexts[n])) for n in range(20, 60))]
    assert get_deduplicated_rows(make_corpus(spark, rows)) == sorted_rows(expected)


def test_removes_entire_duplicate_passage_as_single_span(spark):
    source_words = random_text(1, 400, "ba fi go hu ja we xo zy").split()
    contexts = {
        n: (random_text(100 + n, n % 25), random_text(200 + n, n % 7))
        for n in range(1, 60)
    }
    excerpts = {n: "\t".join(source_words[5 * n : 6 * n + 38]) for n in contexts}
    rows = [
        (0, " ".join(source_words)),
        *(
            (n, f"{prefix} {excerpts[n]} {suffix}")
            for n, (prefix, suffix) in contexts.items()
        ),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_units(make_corpus(spark, rows)).collect()
    }
    assert result[0].text == rows[0][1]
    for n, (prefix, suffix) in contexts.items():
        assert (result[n].text, len(result[n].removed)) == (f"{prefix} {suffix}", 1)


def test_handles_empty_input_and_null_text(spark):
    assert get_deduplicated_rows(make_corpus(spark, [])) == []
    assert get_deduplicated_rows(make_corpus(spark, [(1, None)])) == [(1, "")]
