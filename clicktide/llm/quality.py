"""Quality rules, run as a short-circuit cascade in built-in functions.

A sample tells what each rule costs and how many documents it rejects. The rules then become the
branches of one ``CASE``, best rejection per cost first, so a rejected document never pays for the
rules behind. The order decides only the running time and which rule is named for a rejection; the
same documents are kept in any order. Nothing is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    isnull,
    least,
    lit,
    reflect,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clicktide.llm.documents import (
    WORD,
    let,
    normalize_whitespace,
    select_valid_text,
    sanitize_text,
    words,
)

WINDOW_WORDS = 8
SAMPLE_ROWS = 1000


def _make_pattern_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(all_words: Column) -> Column:
    def window(at: Column) -> Column:
        text = array_join(F.slice(all_words, at, WINDOW_WORDS), " ")
        return struct(text.alias("text"), at.alias("at"))

    last = size(all_words) - WINDOW_WORDS + 1
    starts = let(
        sort_array(transform(sequence(lit(1), last), window)),
        _find_repeated_window_starts,
    )
    return when(
        (last > 1) & _may_have_repeated_windows(all_words),
        let(starts, _window_union_length),
    ).otherwise(0)


def _may_have_repeated_windows(all_words: Column) -> Column:
    """Compare hashes of four words of each window, which spares most texts sorting the windows."""

    def with_later(distance: int) -> Callable[[Column], Column]:
        def combine(hashes: Column) -> Column:
            length = size(hashes) - distance
            both = F.slice(hashes, 1, length), F.slice(hashes, 1 + distance, length)
            return zip_with(
                *both, lambda own, far: shiftleft(own, distance).bitwiseXOR(far)
            )

        return combine

    hashes = transform(all_words, lambda word: xxhash64(word))
    return (
        let(
            let(let(hashes, with_later(2)), with_later(WINDOW_WORDS - 3)),
            _count_duplicates,
        )
        > 0
    )


def _find_repeated_window_starts(by_text: Column) -> Column:
    def has_twin(window: Column, i: Column) -> Column:
        return window["text"].isin(
            get(by_text, i - 1)["text"], get(by_text, i + 1)["text"]
        )

    return sort_array(F.filter(by_text, has_twin)["at"])


def _window_union_length(starts: Column) -> Column:
    added = transform(
        starts, lambda at, i: least(at - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(added, lit(0), lambda total, more: total + more)


METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(words(text)),
    "word_chars": lambda text: F.length(replace(normalize_whitespace(text), lit(" "))),
    "n_symbols": _make_pattern_counter(r"[#*$%&|<>]"),
    "n_non_letters": _make_pattern_counter(r"[^\p{L}\p{M}\s]"),
    "n_capitals": _make_pattern_counter(r"\p{Lu}"),
    # Only lines with a word count; a duplicate is one that equals an earlier line.
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: let(_non_blank_lines(text), _count_duplicates),
    # Words inside any window of eight that occurs twice or more, its first occurrence included.
    "n_repeat_words": lambda text: let(words(text), _count_words_in_repeated_windows),
}


@dataclass(frozen=True)
class QualityRule:
    """A reason to reject a document. ``rejects`` takes the named ``MEASURES``, in that order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def on(self, text: Column, known: Sequence[str] = ()) -> Column:
        """Apply the rule to a text, reading the ``known`` measures from columns of their names."""
        values = [
            col(name) if name in known else compute_metric(name, text)
            for name in self.measures
        ]
        return self.rejects(*values)


BASE_RULES = (
    QualityRule("too_short", ("n_words",), lambda n: n < 20),
    QualityRule(
        "repetitive", ("n_repeat_words", "n_words"), lambda part, n: 100 * part > 30 * n
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "symbols", ("n_symbols", "word_chars"), lambda part, n: 100 * part > 5 * n
    ),
    QualityRule(
        "few_letters",
        ("n_non_letters", "word_chars"),
        lambda part, n: 100 * part > 50 * n,
    ),
    QualityRule(
        "shouting", ("n_capitals", "word_chars"), lambda part, n: 100 * part > 50 * n
    ),
    QualityRule(
        "duplicate_lines",
        ("n_dup_lines", "n_lines"),
        lambda part, n: (part > 0) & (100 * part > 60 * n),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule's place in a cascade, with its figures on the sampled documents that get that far."""

    rule: QualityRule
    reached: int
    rejected: int
    nanoseconds: int

    @property
    def merit(self) -> float:
        # Half a rejection for everyone puts the cheaper first among rules that rejected nothing.
        return (self.rejected + 0.5) / max(self.nanoseconds, 1)


def compute_metric(name: str, text: Column) -> Column:
    return METRICS[name](text).cast("long")


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by rejection per cost on a sample of about ``sample_rows`` documents.

    Each place goes to the rule that does best on what the earlier ones let through, so a rule gains
    nothing from rejecting the same documents again.
    """
    sample = select_valid_text(
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    )
    trials = array(*[_time_rule(rule, col("text")) for rule in rules])
    survivors = [row[0] for row in sample.select(trials).collect()]

    def step(index: int) -> CascadeStep:
        rejected = sum(bool(trial[index].rejected) for trial in survivors)
        spent = sum(trial[index].end - trial[index].start for trial in survivors)
        return CascadeStep(rules[index], len(survivors), rejected, spent)

    steps, unplaced = [], list(range(len(rules)))
    while unplaced:
        best = max(unplaced, key=lambda index: step(index).merit)
        steps.append(step(best))
        unplaced.remove(best)
        survivors = [trial for trial in survivors if not trial[best].rejected]
    return steps


def first_rejection_reason(
    steps: Sequence[CascadeStep], text: Column, known: Sequence[str] = ()
) -> Column:
    """Name the first rule of a cascade that rejects the text, or give null if none does."""
    cascade = when(lit(False), "")
    for step in steps:
        cascade = cascade.when(step.rule.on(text, known), step.rule.name)
    return cascade


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Give every row its ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept``.

    Reported measures are computed for all rows and shared with the rules; the others only when the
    cascade reaches them. Null and empty texts measure zero, and so are too short. Each row is
    judged by itself, also if it is repeated or has no ``doc_id``.
    """
    text = col("text")
    measured = select_valid_text(docs).select(
        "*", *[compute_metric(name, text).alias(name) for name in report]
    )
    reason = first_rejection_reason(plan_cascade(docs, rules), text, report)
    judged = measured.select("doc_id", *report, reason.alias("rejected_by"))
    return judged.withColumn("kept", isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return, unchanged, the rows that no rule rejects."""
    reason = first_rejection_reason(plan_cascade(docs, rules), sanitize_text())
    return docs.filter(reason.isNull())


def _time_rule(rule: QualityRule, text: Column) -> Column:
    """Read the executor's clock around a rule. Inside a lambda, fields are evaluated in order."""

    def clock(name: str) -> Column:
        return (
            reflect(lit("java.lang.System"), lit("nanoTime")).cast("long").alias(name)
        )

    return let(
        text,
        lambda own: struct(
            clock("start"), rule.on(own).alias("rejected"), clock("end")
        ),
    )
