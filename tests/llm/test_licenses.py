"""Tests for detecting license statements embedded in synthetic text."""

import pytest

from clicktide.llm import queries
from clicktide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from clicktide.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
    text_of,
)
from tests.support import collect_sorted_rows

SCANNER = LicenseScanner()
MIT_TEXT = TEMPLATES[0].text


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_its_own_text_exactly(template):
    statement = template.text.upper().replace("\n", "\n * ")
    for seed in range(5):
        prefix = f"é🙂 {text_of(generate_words(seed, 40))}\n"
        [finding] = SCANNER.scan(
            f"{prefix}{statement}\n{text_of(generate_words(seed + 9, 40))}"
        )
        assert (finding.license, finding.wording, finding.differences) == (
            template.license,
            "exact",
            [],
        )
        assert (finding.start, finding.end) == (
            len(prefix),
            len(prefix + statement.rstrip("./")),
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Offered under the MIT licence", [("MIT", "variant", ["-released"])]),
        ("It is not licensed under the MIT License", [("MIT", "altered", ["+not"])]),
        (
            "Licensed under the Apache License, Version 1.1",
            [("Apache-2.0", "altered", ["-2.0"])],
        ),
        (
            MIT_TEXT.replace("AUTHORS", "WRITERS"),
            [("MIT", "variant", ["-authors", "+writers"])],
        ),
        (
            MIT_TEXT.replace("is hereby", "is not hereby"),
            [("MIT", "altered", ["+not"])],
        ),
        ("A driving license gives you certain rights. Mit der Software geht es.", []),
    ],
)
def test_classifies_matches_by_wording_differences(text, expected):
    assert [
        (f.license, f.wording, f.differences) for f in SCANNER.scan(text)
    ] == expected


def test_handles_multiple_statements_long_texts_and_edge_cases(spark):
    multi_license_text = f"Copyright Someone. All rights reserved.\n{MIT_TEXT}\nLicensed under CC BY-NC 4.0."
    rows = [
        (None, multi_license_text),
        *[(1, f"{MIT_TEXT}\n" * 30)] * 2,
        (2, "word " * 200_000 + multi_license_text),
    ]
    result = scan_licenses(
        make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 3)])
    )
    expected_licenses = ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"]
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "licenses", "size(findings)")
    ) == [
        (None, expected_licenses, 3),
        *[(1, ["MIT"], 30)] * 2,
        (2, expected_licenses, 3),
        *((doc_id, [], 0) for doc_id, _ in enumerate(EDGE_CASE_TEXTS, 3)),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_finds_all_verbatim_statements(spark, shop_dir):
    texts = load_sample_texts(shop_dir)
    licenses_by_doc = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, shop_dir), "doc_id", "licenses"
        )
    )
    assert licenses_by_doc.keys() == texts.keys() and any(licenses_by_doc.values())
    for doc_id, text in texts.items():
        assert {
            template.license for template in TEMPLATES if template.text in (text or "")
        } <= set(licenses_by_doc[doc_id])
        assert not licenses_by_doc[doc_id] or any(
            keyword in text.lower() for keyword in ("licens", "rights")
        )
