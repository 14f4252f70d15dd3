"""Define the abuse grammar's token classes and learn additional insults from labelled texts."""

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    ln,
    when,
    zeroifnull,
)

from clicktide.llm.grammar import Symbol
from clicktide.llm.tasks import Batches, map_batches
from clicktide.storage import ScratchSpace

WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
TOKEN_PATTERN = re.compile(rf'{WORD.pattern}|[.!?;\n,:"“”„«»]')

# English words and punctuation for each token class.
TOKEN_CLASSES = {
    Symbol.HARM: "kill murder hurt beat stab shoot strangle burn destroy punch hang die suffer",
    Symbol.INTENT: "will shall i'll we'll you'll gonna going should must deserve deserves hope go",
    Symbol.TARGET: "you you're you'll your yours yourself u he he's him she she's her they them",
    Symbol.NEGATION: "not no never nobody hardly isn't aren't wasn't weren't don't doesn't won't",
    Symbol.REPORT: "said says wrote writes called calls told shouted claimed quoted according",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", :",
    Symbol.END: ". ! ? ; but",
}
# Common English insults, included unless a corpus's labels show them to be benign.
SEED_INSULTS = frozenset(
    "asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum "
    "scumbag stupid".split()
)

STEM_LENGTHS = range(4, 9)
MAX_WORD_LENGTH = 40
MAX_TERMS = 20_000
MIN_LIFT = 10

_TOKEN_TO_SYMBOL = {
    token: symbol
    for symbol, tokens in TOKEN_CLASSES.items()
    for token in tokens.split()
}
_TOKEN_TO_SYMBOL["\n"] = Symbol.LINE_END
_WHOLE_WORD_MARKER = "$"


@dataclass(frozen=True)
class Lexicon:
    """Insult terms: ``words`` are matched exactly and ``stems`` are matched as word prefixes."""

    words: frozenset[str] = SEED_INSULTS
    stems: frozenset[str] = frozenset()

    def classify(self, token: str) -> Symbol:
        token = normalize_text(token)
        if token in _TOKEN_TO_SYMBOL:
            return _TOKEN_TO_SYMBOL[token]
        if token in self.words or not self.stems.isdisjoint(
            token[:n] for n in STEM_LENGTHS
        ):
            return Symbol.INSULT
        return Symbol.WORD

    @property
    def triggers(self) -> frozenset[str]:
        """Substrings of which at least one appears in any text with an abusive clause."""
        return self.words | self.stems | frozenset(TOKEN_CLASSES[Symbol.HARM].split())


def normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the words and stems associated with the ``toxic`` label, in any language.

    A term must be at least ``MIN_LIFT`` times as frequent in toxic texts as in clean ones, occur in
    at least two toxic documents, and be significant after correcting for multiple comparisons.
    Occurrences with the same left and right neighbours count once, so duplicates of a toxic
    document do not inflate its words' counts.
    """
    schema = "word string, context long, doc_id long, clean long"
    with ScratchSpace() as scratch:
        word_counts = map_batches(examples, _count_word_occurrences, schema).groupBy(
            "word"
        )
        word_counts = word_counts.agg(
            count_distinct("context").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
        )
        word_counts = scratch.store(word_counts, "words")
        total_toxic, total_clean = word_counts.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not total_toxic or not total_clean:
            return Lexicon()

        toxic, clean = col("toxic"), col("clean")
        lift = (toxic / total_toxic) / ((clean + 0.5) / total_clean)
        base_rate = total_toxic / (total_toxic + total_clean)
        toxic_rate = toxic / (toxic + clean)
        log_likelihood_ratio = toxic * ln(toxic_rate / base_rate) + zeroifnull(
            clean * ln((1 - toxic_rate) / (1 - base_rate))
        )
        is_significant = (
            (lift >= MIN_LIFT)
            & (log_likelihood_ratio >= math.log(total_toxic))
            & col("widespread")
        )
        candidates = (
            _aggregate_term_counts(word_counts)
            .filter(is_significant)
            .select("term", F.round(log_likelihood_ratio, 6).alias("evidence"))
        )
        terms = _prune_redundant_terms(
            candidates.orderBy(desc("evidence"), "term").limit(MAX_TERMS).collect()
        )
        benign_seeds = word_counts.filter(
            col("word").isin(*SEED_INSULTS) & (clean >= 5) & (lift < 2)
        )
        seeds = SEED_INSULTS - {row.word for row in benign_seeds.collect()}

    whole_words = {
        term.removesuffix(_WHOLE_WORD_MARKER)
        for term in terms
        if term.endswith(_WHOLE_WORD_MARKER)
    }
    return Lexicon(
        seeds | whole_words,
        frozenset(term for term in terms if not term.endswith(_WHOLE_WORD_MARKER)),
    )


def _count_word_occurrences(batches: Batches) -> Batches:
    """Yield a row per distinct word and context in each toxic text, and word counts for clean texts."""
    for batch in batches:
        rows, clean_counts = [], Counter()
        for example in batch.to_pylist():
            words = WORD.findall(normalize_text(example["text"]))
            contexts = set(zip(words, ["", *words], [*words[1:], ""]))
            if example["toxic"]:
                doc_id = example["doc_id"]
                rows += [
                    (context[0], zlib.crc32(" ".join(context).encode()), doc_id, 0)
                    for context in contexts
                ]
            else:
                clean_counts.update([context[0] for context in contexts])
        rows += [(word, None, None, count) for word, count in clean_counts.items()]
        rows = [row for row in rows if len(row[0]) <= MAX_WORD_LENGTH]
        if rows:
            words, *numeric_columns = zip(*rows)
            columns = [
                pa.array(words),
                *(pa.array(column, pa.int64()) for column in numeric_columns),
            ]
            yield pa.record_batch(columns, names=["word", "context", "doc_id", "clean"])


def _aggregate_term_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by term, where a word's terms are the whole word and each of its stems."""
    stems = [when(length("word") >= n, left("word", lit(n))) for n in STEM_LENGTHS]
    terms = array_compact(array(concat("word", lit(_WHOLE_WORD_MARKER)), *stems))
    return (
        word_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            (F.min("first") < F.max("last")).alias("widespread"),
        )
    )


def _prune_redundant_terms(scored_terms: list[Row]) -> set[str]:
    """Drop stems scoring no higher than a longer term, then terms covered by a remaining stem."""
    scores = dict(scored_terms)

    def get_stems(term: str) -> list[str]:
        return [term[:n] for n in STEM_LENGTHS if n < len(term) and term[:n] in scores]

    dominated_stems = {
        stem
        for term in scores
        for stem in get_stems(term)
        if scores[stem] <= scores[term]
    }
    remaining_terms = scores.keys() - dominated_stems
    return {
        term for term in remaining_terms if remaining_terms.isdisjoint(get_stems(term))
    }
