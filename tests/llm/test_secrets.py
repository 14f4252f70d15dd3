"""Tests for secret detection, classification by ownership and redaction. All secrets are fake."""

import hashlib
import re

from clicktide.llm import queries
from clicktide.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
    write_documents,
)
from tests.support import collect_sorted_rows

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_DIGEST = "0123456789abcdef" * 2
RANDOM_TOKEN = "madeUpToken" + "Zq9" * 8

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASELINE_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def find_baseline_labels(text: str) -> list[str]:
    spans = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_PATTERNS.items()
        )
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_query_matches_regex_baseline(spark, shop_dir, tmp_path, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂é TOKEN\" : '{HEX_DIGEST}' and Api_Key={ACCESS_KEY}",
        "secret: token: swallowed password=12345 passwd=123456 paſſword=123456",
        f"{ACCESS_KEY[:-1]} {HEX_DIGEST[:23]} {HEX_DIGEST[:24]}{ACCESS_KEY}{ACCESS_KEY} {RANDOM_TOKEN}",
        f"{HEX_DIGEST} " * 20_000,
        *load_sample_texts(shop_dir).values(),
    ]
    summary = queries.secret_spans(spark, write_documents(tmp_path, enumerate(texts)))
    for row, text in zip(collect_sorted_rows(summary), texts, strict=True):
        spans = find_baseline_labels(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_PATTERNS
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in row[5].split(",")
            if span.startswith(tuple(BASELINE_PATTERNS))
        ] == spans
    summary.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    multi_owner_rows = [
        (n, f"{ACCESS_KEY} {RANDOM_TOKEN}", f"owner {n % 3}") for n in range(5)
    ]
    single_owner_rows = [(n, HEX_DIGEST, "owner 0") for n in range(10, 16)]
    edge_case_rows = [
        (None, f"{RANDOM_TOKEN}x", None),
        *[(20, "password=changeme", None)] * 2,
    ]
    findings = find_secrets(
        make_documents_df(spark, multi_owner_rows + single_owner_rows + edge_case_rows)
    )
    counts = findings.groupBy("kind", "verdict", "n_repositories", "n_owners").count()
    assert collect_sorted_rows(counts) == [
        ("access", "example", 5, 3, 5),
        ("assign", "placeholder", 1, 1, 1),
        ("hex", "live", 6, 1, 6),
        ("random", "live", 1, 1, 1),
    ]


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'é🙂 token = "{HEX_DIGEST}"\n{ACCESS_KEY}': 'é🙂 token = "[SECRET]"\n[SECRET]',
        "ftp://me:made-up-1@host password=xxxxxx.": "ftp://me:[SECRET]@host password=[EXAMPLE]",
        "Bearer made.up.for.the.test!": "Bearer [SECRET]!",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    ids = [None, 1, 1, *range(2, len(cases))]
    docs = make_documents_df(spark, [*zip(ids, cases)] * 2)
    expected = make_documents_df(spark, [*zip(ids, cases.values())] * 2)
    assert collect_sorted_rows(
        redact_secrets(docs, find_secrets(docs))
    ) == collect_sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert redact_secrets(docs, find_secrets(docs)).isEmpty()
