"""Tests for the abuse grammar and toxicity model training. The abusive sentences are synthetic."""

import random

import pytest

from clicktide.llm import queries
from clicktide.llm.grammar import Factor, find_abusive_clauses
from clicktide.llm.lexicon import TOKEN_PATTERN, Lexicon
from clicktide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_words, text_of
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("What an idiot", [Factor.INSULT]),
        ("You stupid idiot!", [Factor.INSULT | Factor.FURTHER_INSULT | Factor.TARGET]),
        ("You aren’t an idiot.", [Factor.INSULT | Factor.TARGET | Factor.NEGATED]),
        ("No, idiot.", [Factor.INSULT]),
        ("Not a moron but a jerk", [Factor.INSULT | Factor.NEGATED, Factor.INSULT]),
        ("The paper called the plan stupid", [Factor.INSULT | Factor.REPORTED]),
        (
            '"Well. Scum" it read\n"open\nscum',
            [Factor.INSULT | Factor.REPORTED, Factor.INSULT],
        ),
        ("I will hurt you", [Factor.THREAT | Factor.TARGET]),
        ("I will never hurt you", [Factor.THREAT | Factor.TARGET | Factor.NEGATED]),
        ("Kill the process. You will. Shoot the film", []),
    ],
)
def test_grammar_assigns_expected_factors_to_clauses(text, patterns):
    symbols = list(map(Lexicon().classify, TOKEN_PATTERN.findall(text)))
    assert [factors for *_, factors in find_abusive_clauses(symbols)] == patterns


def test_default_model_scores_insult_by_clause_context(spark):
    texts = [
        "é. You are an idiot.",
        "You are not an idiot.",
        "She said you are an idiot.",
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "fine " * 100_000),
        *enumerate(EDGE_CASE_TEXTS, 9),
    ]
    docs = make_documents_df(spark, rows)
    model = train_toxicity(
        docs, spark.createDataFrame([(0, None), (None, 1)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
    scores = score_toxicity(docs, model)
    assert scores.filter("score between 0 and 1").count() == len(rows)
    flagged = scores.filter("score >= 0.7").selectExpr("doc_id", "inline(clauses)")
    assert collect_sorted_rows(flagged) == [(0, 3, 19, "insult+target", 2.0)] * 2
    assert score_toxicity(make_documents_df(spark, [])).isEmpty()


def test_training_learns_stems_but_ignores_words_from_duplicated_text(spark):
    def make_text(seed: int, is_toxic: bool, suffixes: str = "abcdef") -> str:
        words = generate_words(seed, 80, 300)
        rng = random.Random(seed)
        words[10:70:20] = [
            f"zorg{rng.choice(suffixes)}" if is_toxic else "fine" for _ in range(3)
        ]
        return text_of(words)

    rows = [(n, make_text(n, n < 20)) for n in range(150)]
    rows += [(n, f"{make_text(0, True)} bystander") for n in range(200, 240)]
    labels = spark.createDataFrame(
        [(n, int(not 20 <= n < 200)) for n, _ in rows], LABEL_SCHEMA
    )
    model = train_toxicity(make_documents_df(spark, rows), labels)
    assert model.lexicon == Lexicon(stems=frozenset({"zorg"}))
    unseen_docs = make_documents_df(
        spark,
        [(1, make_text(900, True, "xyz")), (2, make_text(901, False) + " bystander")],
    )
    assert collect_sorted_rows(
        score_toxicity(unseen_docs, model).filter("score >= 0.7"), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_f1_score_meets_threshold(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        scores.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "predicted",
        "toxic",
    )
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.9
