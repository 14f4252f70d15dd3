"""Score documents with a stupid-backoff n-gram language model.

A word's score is ``count(context, word) / count(context)`` for the longest context observed with
it, multiplied by ``backoff`` for each context word dropped (Brants et al., "Large Language Models
in Machine Translation", 2007). The model consists only of hash-partitioned count tables. They are
joined to the documents' exploded n-grams, so no executor ever holds more than one shard of them.
"""

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, log10, try_divide

from clicktide.llm import gram_tables
from clicktide.llm.documents import select_valid_text
from clicktide.llm.gram_tables import DocumentBlocks
from clicktide.llm.grams import WordHashes
from clicktide.storage import ScratchSpace, materialize

_DOCUMENT_SUMS_SCHEMA = "doc_id long, n_words long, n_backoffs long, n_unigrams long, n_unknown long, ratios double"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute each row's ``log10_score``, summed over its words, and its ``perplexity``.

    Counts come from all of ``corpus``. If it is omitted, scoring is leave-one-out over ``docs``, so
    a document's own words cannot inflate its score. ASCII letters are lowercased, contexts do not
    cross document boundaries, and out-of-vocabulary words get a count of one.

    The other output columns are ``doc_id``, ``n_words``, ``n_backoffs`` and ``n_unknown``. A text
    without words scores 0 and has a null perplexity. Duplicate rows each get a result and contribute
    to each other's counts. A null ``doc_id`` is passed through.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    leave_out = corpus is None
    with ScratchSpace() as scratch:
        doc_blocks = DocumentBlocks.store(select_valid_text(docs), scratch)
        corpus_blocks = (
            doc_blocks
            if leave_out
            else DocumentBlocks.store(select_valid_text(corpus), scratch)
        )
        shards = max(doc_blocks.shards, corpus_blocks.shards)
        doc_blocks, corpus_blocks = replace(doc_blocks, shards=shards), replace(
            corpus_blocks, shards=shards
        )

        def join_ngram_counts(n: int) -> DataFrame:
            extract_ngrams = partial(WordHashes.ngrams, n=n)
            if leave_out:
                ngram_counts = gram_tables.join_repeated_counts(
                    doc_blocks.explode(extract_ngrams)
                )
            else:
                count_table = gram_tables.build_count_table(
                    corpus_blocks.explode(extract_ngrams)
                )
                ngram_counts = gram_tables.join_counts(
                    doc_blocks.explode(extract_ngrams), count_table
                )
            return scratch.store(ngram_counts.withColumn("n", lit(n)), "counts")

        # Process one order at a time, highest first, so their shuffle files never coexist on disk.
        counts = reduce(
            DataFrame.union, [join_ngram_counts(n) for n in range(order, 0, -1)]
        )
        aggregate_block = partial(_sum_per_document, order=order, leave_out=leave_out)
        doc_sums = materialize(
            doc_blocks.with_counts(counts, aggregate_block, _DOCUMENT_SUMS_SCHEMA),
            "scores",
        )
        if leave_out:
            corpus_size = (doc_sums.agg(F.sum("n_words")).first()[0] or 0) - col(
                "n_words"
            )
        else:
            unigrams = corpus_blocks.explode(partial(WordHashes.ngrams, n=1)).select(
                explode("counts")
            )
            corpus_size = lit(unigrams.agg(F.sum("col")).first()[0] or 0)

    score = (
        col("ratios")
        + col("n_backoffs") * log10(lit(backoff))
        - col("n_unigrams") * log10(greatest(corpus_size, lit(1)))
    )
    return doc_sums.select(
        "doc_id",
        "n_words",
        "n_backoffs",
        "n_unknown",
        score.alias("log10_score"),
        F.pow(10, try_divide(-score, "n_words")).alias("perplexity"),
    )


def _sum_per_document(
    documents: pa.RecordBatch, joined: pa.Table, order: int, leave_out: bool
) -> pa.Table:
    """Sum log count ratios per document. Unigram scores are not yet normalized by corpus size."""
    lookup_counts = (
        gram_tables.counts_elsewhere if leave_out else gram_tables.corpus_counts
    )
    words = WordHashes.of(documents["text"])

    def get_counts_by_end_position(n: int) -> np.ndarray:
        counts = np.zeros(len(words.hashes), np.int64)
        order_counts = joined.filter(pc.equal(joined["n"], n))
        counts[words.positions >= n - 1] = lookup_counts(words.ngrams(n), order_counts)
        return counts

    lower_order_counts = get_counts_by_end_position(1)
    is_unknown = lower_order_counts == 0
    ratios = np.maximum(lower_order_counts, 1.0)
    matched_order = np.ones(len(lower_order_counts), np.int32)
    for n in range(2, order + 1):
        counts = get_counts_by_end_position(n)
        seen_idx = np.flatnonzero(counts)
        # The maximum only has an effect on a hash collision.
        ratios[seen_idx] = counts[seen_idx] / np.maximum(
            lower_order_counts[seen_idx - 1], counts[seen_idx]
        )
        matched_order[seen_idx], lower_order_counts = n, counts

    def sum_by_row(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        return np.bincount(words.rows, values, len(documents)).astype(dtype)

    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": words.lengths,
            "n_backoffs": sum_by_row(
                np.minimum(words.positions + 1, order) - matched_order
            ),
            "n_unigrams": sum_by_row(matched_order == 1),
            "n_unknown": sum_by_row(is_unknown),
            "ratios": sum_by_row(np.log10(ratios), np.float64),
        }
    )
