"""Document toxicity scoring based on the clauses matched by the abuse grammar.

A document's *evidence* is the sum of its clause weights. A logistic model converts that to a
probability, adjusting for length because long texts are more likely to contain spurious matches.
Training on labels extends the insult lexicon and fits the grammar's factor weights and the logistic
coefficients. Scoring is a single pass with no shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    map_entries,
    shiftrightunsigned,
    xxhash64,
)

from clicktide.llm.documents import select_valid_text
from clicktide.llm.grammar import Factor, find_abusive_clauses
from clicktide.llm.lexicon import TOKEN_PATTERN, Lexicon, learn_lexicon, normalize_text
from clicktide.llm.tasks import Batches, BoundedCache, arrow_schema, map_batches
from clicktide.storage import ScratchSpace

MAX_EXAMPLES = 50_000

# Priors for the factor weights and logistic coefficients, also used as the untrained defaults.
PRIOR_FACTORS = {
    Factor.INSULT: 1.0,
    Factor.FURTHER_INSULT: 2.0,
    Factor.THREAT: 1.5,
    Factor.TARGET: 2.0,
    Factor.NEGATED: 0.15,
    Factor.REPORTED: 0.25,
}
PRIOR_CURVE = (-4.0, 4.5, -0.5)

_PRIOR_MEAN = np.array(
    [*PRIOR_CURVE, *(math.log(PRIOR_FACTORS[factor]) for factor in Factor)]
)
_PRIOR_PRECISION = np.array([0.1, 0.1, 0.5, *[1.0] * len(Factor)])
# Row p indicates which factors are set in the grammar path with bitmask p.
_PATH_FACTOR_MATRIX = np.array(
    [[bool(path & factor) for factor in Factor] for path in range(2 ** len(Factor))]
)
_SCORES_SCHEMA = (
    "doc_id long, score double, "
    "clauses array<struct<start: long, end: long, pattern: string, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and ``parameters``: three logistic coefficients, then each factor's log weight."""

    lexicon: Lexicon = Lexicon()
    parameters: tuple[float, ...] = tuple(_PRIOR_MEAN.tolist())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash. This bounds both the
    broadcast ids and the clause counts collected to the driver. Null labels are ignored, and
    conflicting labels resolve to 1. Returns the default model if there are no labels.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    # Downsample before the limit so that each task does not emit up to ``max_examples`` rows.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * max_examples
    )
    sampled_labels = downsampled.orderBy(sample_key, "doc_id").limit(max_examples)
    with ScratchSpace() as scratch:
        examples = scratch.store(
            select_valid_text(docs).join(broadcast(sampled_labels), "doc_id"),
            "examples",
        )
        lexicon = learn_lexicon(examples)
        schema = "toxic boolean, n_tokens long, paths map<int, long>"
        count_fn = partial(_count_paths, lexicon, arrow_schema(schema))
        features = map_batches(examples, count_fn, schema).withColumn(
            "paths", map_entries("paths")
        )
        rows = sorted(features.groupBy(*features.columns).count().collect())

    path_counts = np.zeros((len(rows), len(_PATH_FACTOR_MATRIX)))
    for i, row in enumerate(rows):
        for path, count in row.paths:
            path_counts[i, path] = count
    columns = ([row[name] for row in rows] for name in ("n_tokens", "toxic", "count"))
    parameters = _fit_parameters(
        path_counts, *(np.array(column, np.float64) for column in columns)
    )
    return ToxicityModel(lexicon, tuple(parameters.tolist()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the matched ``clauses``.

    Each clause has ``start`` and ``end`` offsets in code points, a ``pattern`` such as
    ``insult+target``, and a ``weight``. The score depends only on the text. Texts with no matching
    clause, including null and empty ones, get the model's base rate. Duplicate rows and rows with
    null ids are scored normally.
    """
    return map_batches(
        select_valid_text(docs),
        partial(_score_batches, model, arrow_schema(_SCORES_SCHEMA)),
        _SCORES_SCHEMA,
    )


class _ClauseExtractor:
    """Extracts abusive clauses, using a trigger-word prefilter to skip parsing most texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._symbols = BoundedCache(lexicon.classify, 200_000)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trigger in lexicon.triggers:
            self._triggers.add_word(trigger)
        self._triggers.make_automaton()

    def read(self, text: str) -> tuple[int, list[tuple[int, int, int]]]:
        """Return the token count (0 if nothing matches) and each clause's span and factor mask."""
        if next(self._triggers.iter(normalize_text(text)), None) is None:
            return 0, []
        tokens = list(TOKEN_PATTERN.finditer(text))
        matches = find_abusive_clauses([self._symbols[token[0]] for token in tokens])
        clauses = [
            (tokens[start].start(), tokens[stop - 1].end(), path)
            for start, stop, path in matches
        ]
        return len(tokens) if clauses else 0, clauses


def _count_paths(lexicon: Lexicon, schema: pa.Schema, batches: Batches) -> Batches:
    extractor = _ClauseExtractor(lexicon)
    for batch in batches:
        n_tokens, clauses = zip(*map(extractor.read, batch["text"].to_pylist()))
        path_counts = [
            sorted(Counter(path for _, _, path in doc_clauses).items())
            for doc_clauses in clauses
        ]
        yield pa.record_batch(
            [batch["toxic"], list(n_tokens), path_counts], schema=schema
        )


def _score_batches(
    model: ToxicityModel, schema: pa.Schema, batches: Batches
) -> Batches:
    extractor = _ClauseExtractor(model.lexicon)
    parameters = np.array(model.parameters)
    weights = _path_weights(parameters).tolist()
    patterns = [
        "+".join(f.name.lower() for f in Factor(path))
        for path in range(len(_PATH_FACTOR_MATRIX))
    ]
    for batch in batches:
        n_tokens, clauses = zip(*map(extractor.read, batch["text"].to_pylist()))
        spans = [
            [(*span, patterns[path], weights[path]) for *span, path in doc_clauses]
            for doc_clauses in clauses
        ]
        evidence = np.array(
            [sum(span[-1] for span in doc_spans) for doc_spans in spans], np.float64
        )
        scores = _sigmoid(
            _build_design_matrix(evidence, np.array(n_tokens)) @ parameters[:3]
        )
        yield pa.record_batch([batch["doc_id"], scores, spans], schema=schema)


def _path_weights(parameters: np.ndarray) -> np.ndarray:
    return np.exp(_PATH_FACTOR_MATRIX @ parameters[3:])


def _log_relative_length(n_tokens: np.ndarray) -> np.ndarray:
    return np.log((n_tokens + 20) / 100)


def _build_design_matrix(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the intercept, log evidence and length columns. The last is 0 without evidence."""
    length_term = _log_relative_length(n_tokens) * evidence / (1 + evidence)
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence), length_term])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_parameters(
    path_counts: np.ndarray,
    n_tokens: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the MAP parameter estimate using Gauss-Newton with a line search."""

    def loss(parameters: np.ndarray) -> float:
        logits = (
            _build_design_matrix(path_counts @ _path_weights(parameters), n_tokens)
            @ parameters[:3]
        )
        log_loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + _PRIOR_PRECISION @ (parameters - _PRIOR_MEAN) ** 2 / 2

    parameters = _PRIOR_MEAN
    for _ in range(50):
        weighted_counts = path_counts * _path_weights(parameters)
        evidence = weighted_counts.sum(axis=1)
        design_matrix = _build_design_matrix(evidence, n_tokens)
        slope = parameters[1] + parameters[2] * _log_relative_length(n_tokens) / (
            1 + evidence
        )
        jacobian = np.hstack(
            [
                design_matrix,
                (slope / (1 + evidence))[:, None]
                * (weighted_counts @ _PATH_FACTOR_MATRIX),
            ]
        )
        scores = _sigmoid(design_matrix @ parameters[:3])
        gradient = (
            sample_weights * (scores - labels)
        ) @ jacobian + _PRIOR_PRECISION * (parameters - _PRIOR_MEAN)
        hessian = jacobian.T * (sample_weights * scores * (1 - scores)) @ jacobian
        step = np.linalg.solve(hessian + np.diag(_PRIOR_PRECISION), gradient)
        step /= max(np.abs(step).max() / 4, 1)
        parameters = min((parameters - step / 2**n for n in range(8)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return parameters
