"""Find and remove exact and near-duplicate passages across documents.

1. *Seeds* are minimizers: word k-mers with the smallest hash in a sliding window, so two copies of
   a passage select the same ones. Short seeds tolerate edits. Long seeds fit in any exact duplicate
   and identify its source even when each of its phrases also occurs elsewhere.
2. Each shared seed is joined to its first occurrence, so a passage in a million documents produces
   a million pairs rather than a quadratic number.
3. The matches of each pair are chained in order, with gap penalties.
4. Excerpts of the two texts are fetched and aligned only for chains with enough matched words.
5. These steps find most duplicates cheaply but may miss some. Every uncovered run of
   ``rule.seed_words`` words is checked against all earlier documents that contain it, and a single
   such seed is sufficient: see :mod:`clicktide.llm.holders`. Only text too novel to be part of any
   duplicate passage skips this check.
"""

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    isnotnull,
    lit,
    struct,
    substring,
)

from clicktide.llm.chaining import Match, PassageRule, align_chains, extract_chains
from clicktide.llm.documents import ROW_KEY, replace_spans, text_hash, select_valid_text
from clicktide.llm.familiar import find_candidate_segments
from clicktide.llm.gram_tables import (
    DocumentBlocks,
    counts_elsewhere,
    join_repeated_counts,
)
from clicktide.llm.grams import Ngrams, WordHashes, mark_run_starts
from clicktide.llm.holders import (
    PASSAGE_COLUMNS,
    PASSAGE_SCHEMA,
    find_additional_passages,
)
from clicktide.llm.tasks import (
    Batches,
    arrow_schema,
    to_binary_array,
    flatten_list_array,
    map_batches,
)
from clicktide.operators.skew import HotKeys, salted_join
from clicktide.storage import ScratchSpace, materialize

SHORT_SEED_WORDS = 6
SEED_WINDOW = 8

_HASH_BYTES = 8
_CHAINED_PAIRS_SCHEMA = (
    "doc_id long, source_doc_id long, reach array<int>, source_reach array<int>, "
    "chains array<array<array<int>>>"
)


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the passages that duplicate part of a document with a smaller ``doc_id``.

    Each row has ``doc_id``, ``text_hash``, ``start`` and ``end``; ``source_doc_id``,
    ``source_start`` and ``source_end``; and the number of word ``edits`` between the two spans.
    Positions are zero-based word offsets with exclusive ends, and matching ignores ASCII case.
    Nested passages are dropped, and among identical spans the one with the smallest source is kept.

    No passage is missed: the output covers every unedited run of ``rule.seed_words`` words in every
    core (see :class:`PassageRule`). Spans are not extended as far as the edit budget allows, since
    that would include original text up to any word that matches by chance.

    Documents are not compared with themselves, so duplicate rows have no effect. Rows with a null
    ``doc_id`` are ignored, and texts shorter than ``min_words`` produce no passages.
    """
    if rule.min_words < SHORT_SEED_WORDS + SEED_WINDOW:
        raise ValueError(
            f"a passage needs at least {SHORT_SEED_WORDS + SEED_WINDOW} words"
        )
    lengths = SHORT_SEED_WORDS, rule.min_words - SEED_WINDOW + 1
    valid_docs = select_valid_text(docs).filter(isnotnull("doc_id"))
    with ScratchSpace() as scratch:
        blocks = DocumentBlocks.store(valid_docs.select("*", text_hash()), scratch)
        doc_to_block = scratch.store(
            blocks.map(_map_docs_to_block, "block long, doc_id long"), "homes"
        )
        exploded = blocks.explode(
            lambda words: Ngrams.concatenate(_extract_seeds(words, lengths))
        )
        shared_seeds = blocks.with_counts(
            join_repeated_counts(exploded),
            partial(_find_shared_seeds, lengths=lengths),
            "seed long, doc_id long, at int, length int",
        )
        seeds = scratch.store(shared_seeds, "seeds")

        chain_fn = partial(
            _chain_pairs, rule=rule, schema=arrow_schema(_CHAINED_PAIRS_SCHEMA)
        )
        pairs = scratch.store(
            map_batches(_collect_matches(seeds, rule), chain_fn, _CHAINED_PAIRS_SCHEMA),
            "chains",
        )
        scratch.release(seeds)

        excerpts = _with_excerpts(pairs, blocks, doc_to_block)
        aligned = map_batches(
            excerpts, partial(_align_pairs, rule=rule), PASSAGE_SCHEMA
        )
        initial_passages = scratch.store(aligned, "known")
        scratch.release(pairs)

        covered_spans = initial_passages.join(doc_to_block, "doc_id").select(
            "block", *ROW_KEY, "start", "end"
        )
        segments = find_candidate_segments(blocks, covered_spans, rule, scratch)
        scratch.release(blocks.table, doc_to_block)

        passages = initial_passages.unionByName(
            find_additional_passages(segments, rule, scratch)
        )
        return materialize(_drop_nested_passages(passages), "passages")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans from :func:`find_repeated_passages`, along with their trailing whitespace.

    First occurrences are kept. Documents that become empty are dropped, and those without a
    repeated passage are unchanged.
    """
    deletions = passages.withColumn("fill", lit(""))
    return replace_spans(docs, deletions, unit=r"\s*+\S++\s*+", drop_emptied=True)


def _extract_seeds(word_hashes: WordHashes, lengths: tuple[int, ...]) -> list[Ngrams]:
    return [_select_minimizers(word_hashes.ngrams(length)) for length in lengths]


def _select_minimizers(ngrams: Ngrams) -> Ngrams:
    """Keep k-mers with the smallest hash in some window of ``SEED_WINDOW`` k-mers within a text.

    The first and last k-mer of each text are also kept, so that a full copy matches end to end.
    """
    n_windows = max(len(ngrams.hashes) - SEED_WINDOW + 1, 0)
    slices = [slice(shift, shift + n_windows) for shift in range(SEED_WINDOW)]
    window_min = reduce(np.minimum, (ngrams.hashes[shifted] for shifted in slices))
    in_same_text = ngrams.rows[slices[0]] == ngrams.rows[slices[-1]]
    is_selected = (
        mark_run_starts(ngrams.rows) | mark_run_starts(ngrams.rows[::-1])[::-1]
    )
    for shifted in slices:
        is_selected[shifted] |= in_same_text & (ngrams.hashes[shifted] == window_min)
    return ngrams.take(np.flatnonzero(is_selected))


def _find_shared_seeds(
    documents: pa.RecordBatch, joined: pa.Table, lengths: tuple[int, ...]
) -> pa.Table:
    seeds_by_length = _extract_seeds(WordHashes.of(documents["text"]), lengths)
    seeds = Ngrams.concatenate(seeds_by_length)
    is_shared = counts_elsewhere(seeds, joined) > 0
    return pa.table(
        {
            "seed": seeds.hashes[is_shared],
            "doc_id": documents["doc_id"].take(seeds.rows[is_shared]),
            "at": seeds.positions[is_shared],
            "length": np.repeat(
                np.int32(lengths), [len(group.rows) for group in seeds_by_length]
            )[is_shared],
        }
    )


def _has_enough_matched_words(matched_words, rule: PassageRule):
    return 3 * matched_words >= rule.min_words


def _collect_matches(seeds: DataFrame, rule: PassageRule) -> DataFrame:
    """Collect matches per (document, source) pair, at most one for each seed in the document."""
    first_occurrences = seeds.groupBy("seed").agg(
        F.min(struct("doc_id", "at")).alias("first")
    )
    match = struct("at", F.col("first.at").alias("source_at"), "length")
    return (
        salted_join(seeds, first_occurrences, ["seed"])
        .filter("doc_id != first.doc_id")
        .groupBy("doc_id", F.col("first.doc_id").alias("source_doc_id"))
        .agg(collect_list(match).alias("matches"), F.sum("length").alias("matched"))
        .filter(_has_enough_matched_words(F.col("matched"), rule))
    )


def _merge_overlapping_matches(
    pos: np.ndarray, source_pos: np.ndarray, length: np.ndarray
) -> list[Match]:
    """Merge matches that overlap or are adjacent in both texts, to reduce the cost of chaining."""
    starts = ((source_pos.astype(np.int64) - pos) << 32) + pos
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + length)[order])
    run_starts = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    lengths = ends[np.append(run_starts[1:] - 1, -1)] - starts[run_starts]
    first_idx = order[run_starts]
    return list(
        map(
            Match,
            pos[first_idx].tolist(),
            source_pos[first_idx].tolist(),
            lengths.tolist(),
        )
    )


def _chain_pairs(batches: Batches, rule: PassageRule, schema: pa.Schema) -> Batches:
    """Chain each pair's matches and compute the word range to align in each text."""
    margin = 2 * rule.min_words

    def padded_range(starts, ends) -> list[int]:
        return [max(min(starts) - margin, 0), max(ends) + margin]

    for batch in batches:
        offsets, matches = flatten_list_array(batch["matches"])
        fields = [field.to_numpy() for field in matches.flatten()]
        pairs = batch.select(["doc_id", "source_doc_id"]).to_pylist()
        chained_pairs = []
        for pair, (start, end) in zip(pairs, pairwise(offsets)):
            chains = extract_chains(
                _merge_overlapping_matches(*(field[start:end] for field in fields))
            )
            candidates = [
                chain
                for chain in chains
                if _has_enough_matched_words(sum(m.length for m in chain), rule)
            ]
            if candidates:
                heads, tails = [chain[0] for chain in candidates], [
                    chain[-1] for chain in candidates
                ]
                pair["reach"] = padded_range(
                    (m.at for m in heads), (m.end for m in tails)
                )
                pair["source_reach"] = padded_range(
                    (m.source_at for m in heads), (m.source_end for m in tails)
                )
                chained_pairs.append({**pair, "chains": candidates})
        yield pa.RecordBatch.from_pylist(chained_pairs, schema)


def _map_docs_to_block(block: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids = documents["doc_id"].unique()
    return pa.record_batch({"block": np.full(len(doc_ids), block), "doc_id": doc_ids})


def _extract_requested_words(documents: pa.RecordBatch, named: pa.Table) -> pa.Table:
    requested_docs = documents.filter(
        pc.is_in(documents["doc_id"], named["doc_id"].combine_chunks())
    )
    word_hashes = WordHashes.of(requested_docs["text"])
    words = to_binary_array(_HASH_BYTES * word_hashes.bounds, word_hashes.hashes)
    return pa.table(requested_docs.select(ROW_KEY)).append_column("words", words)


def _with_excerpts(
    pairs: DataFrame, blocks: DocumentBlocks, doc_to_block: DataFrame
) -> DataFrame:
    """Add both excerpts to each pair as word hashes, shuffling only the referenced documents."""

    def fetch_words(id_col: str) -> DataFrame:
        requested = doc_to_block.join(
            pairs.select(F.col(id_col).alias("doc_id")), "doc_id", "left_semi"
        )
        return blocks.with_counts(
            requested,
            _extract_requested_words,
            "doc_id long, text_hash long, words binary",
        )

    def slice_words(range_col: str) -> Column:
        start = F.col(range_col)[0]
        end = F.col(range_col)[1]
        return substring("words", _HASH_BYTES * start + 1, _HASH_BYTES * (end - start))

    sources = fetch_words("source_doc_id").select(
        F.col("doc_id").alias("source_doc_id"), "words"
    )
    hot_keys = HotKeys.find(pairs, ["source_doc_id"])
    with_source = salted_join(pairs, sources, ["source_doc_id"], hot=hot_keys)
    with_source = with_source.withColumn(
        "source_excerpt", slice_words("source_reach")
    ).drop("words")
    joined = with_source.join(fetch_words("doc_id"), "doc_id")
    return joined.withColumn("excerpt", slice_words("reach")).drop("words")


def _align_pairs(batches: Batches, rule: PassageRule) -> Batches:
    excerpt_cols = ["excerpt", "source_excerpt"]
    for batch in batches:
        passage_rows = []
        for row_idx, pair in enumerate(batch.drop_columns(excerpt_cols).to_pylist()):
            text, source = (
                np.frombuffer(batch[col][row_idx].as_py(), np.uint64).tolist()
                for col in excerpt_cols
            )
            offset, source_offset = pair["reach"][0], pair["source_reach"][0]
            offsets = (offset, offset, source_offset, source_offset, 0)
            key_values = [pair[col] for col in (*ROW_KEY, "source_doc_id")]
            relative_chains = [
                [
                    Match(pos - offset, source_pos - source_offset, n)
                    for pos, source_pos, n in chain
                ]
                for chain in pair["chains"]
            ]
            for passage in align_chains(relative_chains, text, source, rule):
                passage_rows.append([*key_values, *map(sum, zip(passage, offsets))])
        table = np.array(passage_rows, np.int64).reshape(-1, len(PASSAGE_COLUMNS))
        yield pa.record_batch(list(table.T), names=PASSAGE_COLUMNS)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    window = Window.partitionBy(*ROW_KEY).orderBy(
        "start", desc("end"), "source_doc_id", "source_start"
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_prev_end = passages.withColumn("reached", coalesce(prev_max_end, lit(0)))
    return with_prev_end.filter(F.col("end") > F.col("reached")).drop("reached")
