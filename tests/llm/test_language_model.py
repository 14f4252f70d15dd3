"""Tests for Stupid Backoff scoring against Python and SQL reference implementations."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from clicktide.llm import queries
from clicktide.llm.grams import WordHashes
from clicktide.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words, text_of
from tests.support import collect_sorted_rows, fetch_sql_rows


def words_of(text):
    return tuple((text or "").encode().lower().split())


def reference_score(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts.update(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        counts[()] += len(words)

    def score(ngram):
        if counts[ngram] or len(ngram) == 1:
            return max(counts[ngram], 1) / max(counts[ngram[:-1]], 1)
        return 0.4 * score(ngram[1:])

    words = words_of(text)
    return sum(
        math.log10(score(words[max(i + 1 - order, 0) : i + 1]))
        for i in range(len(words))
    )


def test_word_hashes_are_consistent_and_collision_free():
    similar_words = (
        "a a\0 A aa aaaaaaaa aaaaaaaaa aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa é É "
        + "z" * 70_000
    )
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), similar_words, similar_words]
    hashed = WordHashes.of(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert hashed.lengths.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.hashes)))
        == len(set(words))
        == len(set(hashed.hashes))
    )


def test_scores_use_leave_one_out_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_of(generate_words(seed, 60, 12)) for seed in range(8)),
    ]
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (None, "ONE one"),
        (99, text_of(generate_words(0, 30_000, 40))),
    ]
    scores = score_documents(make_documents_df(spark, rows), order=4)
    expected = [
        (
            doc_id,
            reference_score(text, [other for _, other in rows[:i] + rows[i + 1 :]], 4),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    actual = collect_sorted_rows(scores, "doc_id", "log10_score")
    assert len(actual) == len(rows) and dict(actual) == pytest.approx(dict(expected))
    assert collect_sorted_rows(scores.filter("perplexity is null"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_scores_against_separate_reference_corpus(spark):
    corpus = make_documents_df(spark, [(1, "a b c"), (2, "a b d b c")])
    scores = score_documents(make_documents_df(spark, [(1, "A b c d new")]), corpus)
    expected = math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.16 / 8) * (0.16 / 8))
    [(*counts, score, perplexity)] = collect_sorted_rows(scores)
    assert counts == [1, 5, 4, 1]
    assert (score, perplexity) == pytest.approx((expected, 10 ** (-expected / 5)))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents_df(spark, []), order=2).isEmpty()


def test_query_matches_reference_sql(spark, shop_dir):
    actual = collect_sorted_rows(queries.language_model_scores(spark, shop_dir))
    expected = sorted(fetch_sql_rows(shop_dir, queries.LANGUAGE_MODEL_SCORES_SQL))
    assert actual == [pytest.approx(row) for row in expected]
