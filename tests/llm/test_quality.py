"""Tests for quality metrics, filter rules and cascade ordering."""

from pyspark.sql.functions import col, raise_error

from clicktide.llm import quality, queries
from clicktide.llm.quality import QualityRule, CascadeStep
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    text_of,
    write_documents,
)
from tests.support import assert_matches_sql, collect_sorted_rows

CLEAN_TEXT = text_of(generate_words(0, 80))
REPEATED_WORDS = generate_words(1, 9)
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": text_of(generate_words(2, 19)),
    "repetitive": text_of(REPEATED_WORDS, generate_words(3, 41), REPEATED_WORDS),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "few_letters": " ".join(map(str, range(100))),
    "shouting": CLEAN_TEXT.upper(),
    "duplicate_lines": CLEAN_TEXT + "\nmenu" * 6,
}


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a " * 9,
        "a " * 8,
        "é🙂 <b>\n\n \nx\n\nx\nx\r\n \nx",
        text_of(REPEATED_WORDS, ["gap"], REPEATED_WORDS),
        None,
    ]
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        make_documents_df(spark, enumerate(texts)), report=metrics
    )
    assert collect_sorted_rows(evaluated, "doc_id", *metrics) == [
        (0, 9, 9, 0, 0, 9),
        (1, 8, 8, 0, 0, 0),
        (2, 6, 9, 2, 2, 0),
        (3, 19, 2 * len("".join(REPEATED_WORDS)) + 3, 0, 0, 18),
        (4, 0, 0, 0, 0, 0),
    ]


def test_each_rule_rejects_its_defect_and_valid_rows_are_unchanged(spark):
    boundary_texts = [
        text_of(generate_words(2, 20)),
        text_of(REPEATED_WORDS, generate_words(3, 42), REPEATED_WORDS),
    ]
    valid_rows = [
        (None, CLEAN_TEXT),
        (50, CLEAN_TEXT),
        (50, CLEAN_TEXT),
        *enumerate(boundary_texts, 60),
    ]
    docs = make_documents_df(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *valid_rows]
    )
    rejected = quality.evaluate_quality(docs).filter("not kept")
    assert collect_sorted_rows(rejected, "doc_id", "rejected_by") == list(
        enumerate(LOW_QUALITY_TEXTS)
    )
    assert collect_sorted_rows(quality.filter_by_quality(docs)) == collect_sorted_rows(
        make_documents_df(spark, valid_rows)
    )


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    rules = [
        QualityRule("idle", ("n_repeat_words",), lambda n: n < 0),
        QualityRule(
            "costly",
            ("n_repeat_words", "n_symbols"),
            lambda n, symbols: n + symbols > 0,
        ),
        QualityRule("cheap", ("n_symbols",), lambda symbols: symbols > 0),
    ]
    rows = [(n, text_of(generate_words(n, 5000)) + "#" * (n % 2)) for n in range(40)]
    first_step, *later_steps = quality.plan_cascade(
        make_documents_df(spark, rows), rules
    )
    assert (first_step.rule.name, first_step.reached, first_step.rejected) == (
        "cheap",
        40,
        20,
    )
    assert [(step.reached, step.rejected) for step in later_steps] == [(20, 0), (20, 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", ("n_words",), lambda n: raise_error(n.cast("string")).isNull()
    )
    steps = [CascadeStep(rule, 0, 0, 0) for rule in (quality.RULES[0], raising_rule)]
    reasons = make_documents_df(spark, [(1, "short")]).select(
        quality.first_rejection_reason(steps, col("text"))
    )
    assert collect_sorted_rows(reasons) == [("too_short",)]


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(
    spark, shop_dir, tmp_path, capsys
):
    long_text = text_of(generate_words(4, 60_000, 5))
    edge_case_dir = write_documents(
        tmp_path, enumerate([*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), long_text])
    )
    for data_dir in (shop_dir, edge_case_dir):
        result = queries.quality_verdicts(spark, data_dir)
        assert assert_matches_sql(result, data_dir, queries.QUALITY_VERDICTS_SQL)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
