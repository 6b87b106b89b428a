import textwrap

import pytest

from pitwall.llm.corpus import load_documents
from pitwall.llm.license_scan import find_licenses
from pitwall.llm.license_templates import TEMPLATES
from pitwall.llm.queries import license_notices
from tests.llm.corpora import make_corpus, edge_case_rows, random_text, sorted_rows

MIT = " ".join(TEMPLATES["MIT"][0].split())
LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def scan_license_notices(spark, texts):
    return [
        row.notices
        for row in find_licenses(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def names(notices):
    return [notice.license for notice in notices]


@pytest.mark.parametrize("around", [0, 200])
def test_each_template_matches_only_its_own_license(spark, around):
    license_texts = [
        (name, " ".join(text.split()))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    comments = ["\n * ".join(textwrap.wrap(text, 60)) for _, text in license_texts]
    actual = scan_license_notices(
        spark,
        [
            f"{random_text(1, around)}\n{comment}\n{random_text(2, around)}"
            for comment in comments
        ],
    )
    assert list(map(names, actual)) == [[name] for name, _ in license_texts]


def test_reports_notice_offsets_and_wording_differences(spark):
    modified_text = (
        MIT.replace("any person", "anyone")
        .replace("merge, ", "")
        .replace("publish,", "publish, translate,")
    )
    [[notice]] = scan_license_notices(spark, [f"😀 {modified_text} The end."])
    assert (notice.license, notice.start, notice.end) == (
        "MIT",
        2,
        1 + len(modified_text),
    )
    assert len(notice.missing) == 4 and {"any", "person", "merge"} < set(notice.missing)
    assert {"anyone", "translate"} <= set(notice.added)
    assert notice.saved_bytes > 150


def test_rejects_semantic_changes_and_incidental_mentions(spark):
    texts = [
        MIT.replace("is hereby granted", "is not hereby granted"),
        "This is not released under the MIT License.",
        "Released under the XYZ License.",
        "Licensed under the Apache License, Version 1.1.",
        "See the GNU General Public License, version 1.",
        "Drivers need a licence, and all their rights are listed there.",
    ]
    assert scan_license_notices(spark, texts) == [[]] * len(texts)


def test_finds_all_notices_in_long_text_in_order(spark):
    [notices] = scan_license_notices(
        spark, [f"{random_text(1, 50_000)} {' '.join(list(LICENSES_BY_NOTICE) * 30)}"]
    )
    assert names(notices) == list(LICENSES_BY_NOTICE.values()) * 30


def test_edge_case_rows_and_empty_input_have_no_notices(spark):
    assert sorted_rows(
        find_licenses(make_corpus(spark, edge_case_rows()))
    ) == sorted_rows((doc_id, []) for doc_id, _ in edge_case_rows())
    assert scan_license_notices(spark, []) == []


def test_rejects_template_without_cue(spark):
    with pytest.raises(ValueError, match="no cue"):
        find_licenses(make_corpus(spark, []), {"Own": ["do as you like"]})


def test_finds_all_notices_in_sample_data(spark, data_root):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    data_dir = str(data_root / "sf0.01")
    documents = {
        row.doc_id: normalize(row.text)
        for row in load_documents(spark, data_dir).collect()
    }
    expected = {
        doc_id: ",".join(
            sorted(
                name
                for notice, name in LICENSES_BY_NOTICE.items()
                if normalize(notice) in text
            )
        )
        for doc_id, text in documents.items()
    }
    assert {
        row.doc_id: row.licenses for row in license_notices(spark, data_dir).collect()
    } == expected
