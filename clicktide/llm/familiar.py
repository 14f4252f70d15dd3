"""Filter a corpus down to the *candidate segments* that could be a passage or a passage's source.

An edit changes only the few word n-grams that overlap it; the rest of a passage's n-grams also
occur in its source. Text with too many n-grams unique to its document can therefore be neither,
even if it contains boilerplate. This prunes most of a corpus without any pairwise comparison.

The n-grams are shorter than seeds and are compared by truncated hashes. A collision can only cause
a false positive, so it never filters out a real passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clicktide.llm.chaining import PassageRule
from clicktide.llm.documents import ROW_KEY
from clicktide.llm.gram_tables import DocumentBlocks, hash_to_shard
from clicktide.llm.grams import WordHashes, mark_run_starts
from clicktide.llm.tasks import BATCH_BYTES, to_binary_array, to_list_array
from clicktide.storage import ScratchSpace

# Role of the seed starting at a word; each implies the previous ones. SHARED: may occur in another
# document. HELD: may be in a source. OPEN: may be in a passage and is not covered by a known one.
SHARED, HELD, OPEN = 1, 2, 3
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(BATCH_BYTES),
}

# Match status of an n-gram: it occurs in another document, or specifically in an earlier one.
_ELSEWHERE, _EARLIER = 1, 2


def find_candidate_segments(
    blocks: DocumentBlocks,
    covered_df: DataFrame,
    rule: PassageRule,
    scratch: ScratchSpace,
) -> DocumentBlocks:
    """Filter document blocks down to candidate segments and any other potentially shared seeds.

    ``covered_df`` has the ``block``, ``ROW_KEY``, ``start`` and ``end`` of the known passages. Each
    row of the output blocks has the ``ROW_KEY``, its word offset as ``shift``, its ``words`` as
    32-bit hashes, the ``roles`` of their seeds, and an ``uncovered`` mask over those seeds.
    """
    ngrams_df = blocks.map(
        partial(_list_ngrams_by_shard, rule=rule, shards=blocks.shards),
        "block long, shard long, grams binary, base long, width long, first binary",
    )
    matches_df = ngrams_df.groupBy("shard").applyInArrow(
        _find_shared_ngrams, "block long, shard long, news binary"
    )
    status_df = scratch.store(matches_df, "news", COMPACT_PARQUET_OPTIONS)
    facts_df = status_df.unionByName(covered_df, allowMissingColumns=True)
    segments = blocks.revise(
        facts_df, partial(_extract_segments, rule=rule, shards=blocks.shards), scratch
    )
    scratch.release(status_df)
    return segments


class _NgramIndex:
    """Index of a block's distinct n-grams.

    N-gram ``i`` has ``counts[i]`` occurrences, listed in ``order`` starting at ``starts[i]``.
    """

    def __init__(
        self, documents: pa.RecordBatch, rule: PassageRule, shards: int
    ) -> None:
        self.words = WordHashes.of(documents["text"])
        self.grams = grams = self.words.ngrams(_choose_ngram_size(rule))
        keys = hash_to_shard(grams.hashes, shards) << 32 | grams.hashes & (2**32 - 1)
        self.order = np.argsort(keys)
        keys = keys[self.order]
        self.starts = np.flatnonzero(mark_run_starts(keys))
        self.keys, self.counts = keys[self.starts], np.diff(
            self.starts, append=len(keys)
        )
        self.ids = documents["doc_id"].to_numpy()[grams.rows[self.order]]
        self.first = np.minimum.reduceat(self.ids, self.starts)

    def by_occurrence(self, cross_block_status: np.ndarray) -> np.ndarray:
        """Return each occurrence's match status, merging cross-block and within-block matches."""
        in_multiple_docs = np.maximum.reduceat(self.ids, self.starts) > self.first
        sorted_status = np.repeat(
            np.maximum(cross_block_status, in_multiple_docs), self.counts
        )
        sorted_status[self.ids > np.repeat(self.first, self.counts)] = _EARLIER
        status = np.empty_like(sorted_status)
        status[self.order] = sorted_status
        return status


def _choose_ngram_size(rule: PassageRule) -> int:
    """Return the n-gram size used for filtering.

    Shorter n-grams would match by chance, and edits could change nearly all longer ones.
    """
    return rule.seed_words - rule.seed_words // 3


def _list_ngrams_by_shard(
    block: int, documents: pa.RecordBatch, rule: PassageRule, shards: int
) -> pa.RecordBatch:
    """Group a block's distinct n-grams by shard, each with the first document that contains it.

    Document IDs are encoded as offsets from the block's minimum ID, in the narrowest integer type.
    """
    index = _NgramIndex(documents, rule, shards)
    base_id = documents["doc_id"].to_numpy().min()
    id_offsets = (index.first - base_id).view(np.uint64)
    id_offsets = id_offsets.astype(np.min_scalar_type(id_offsets.max(initial=0)))
    starts = np.flatnonzero(mark_run_starts(index.keys >> 32))
    bounds = np.append(starts, len(id_offsets))
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "shard": index.keys[starts] >> 32,
            "grams": to_binary_array(4 * bounds, index.keys.astype(np.uint32)),
            "base": np.full(len(starts), base_id),
            "width": np.full(len(starts), id_offsets.itemsize),
            "first": to_binary_array(id_offsets.itemsize * bounds, id_offsets),
        }
    )


def _find_shared_ngrams(shard: pa.Table) -> pa.Table:
    """Flag each block's n-grams that occur in other blocks, and those that occur there earlier."""
    shard = shard.sort_by("width")
    widths = shard["width"].to_numpy()
    sizes = pc.binary_length(shard["grams"]).to_numpy() // 4
    id_offsets = [
        _decode_uints(shard["first"].filter(widths == width), width)
        for width in np.unique(widths)
    ]
    first_ids = np.concatenate([part.astype(np.int64) for part in id_offsets])
    first_ids += np.repeat(shard["base"].to_numpy(), sizes)

    keys = np.sort(
        _decode_uints(shard["grams"], 4).astype(np.int64) << 32
        | np.arange(len(first_ids))
    )
    is_run_start = mark_run_starts(keys >> 32)
    duplicates = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    entries = keys[duplicates] & (2**32 - 1)
    starts = np.flatnonzero(is_run_start[duplicates])
    min_ids = np.minimum.reduceat(first_ids[entries], starts)
    has_earlier = first_ids[entries] > np.repeat(
        min_ids, np.diff(starts, append=len(entries))
    )
    status = np.zeros(len(first_ids), np.uint8)
    status[entries] = np.where(has_earlier, _EARLIER, _ELSEWHERE)
    bounds = np.append(0, np.cumsum(sizes))
    return shard.select(["block", "shard"]).append_column(
        "news", to_binary_array(bounds, status)
    )


def _extract_segments(
    documents: pa.RecordBatch, facts: pa.Table, rule: PassageRule, shards: int
) -> pa.RecordBatch:
    index = _NgramIndex(documents, rule, shards)
    words, grams = index.words, index.grams
    shard_status = facts.select(["shard", "news"]).drop_null().sort_by("shard")
    status = index.by_occurrence(_decode_uints(shard_status["news"], 1))
    word_indices = words.bounds[grams.rows] + grams.positions
    seed_length = rule.seed_words

    def to_word_mask(ngram_mask: np.ndarray) -> np.ndarray:
        word_mask = np.zeros(len(words.hashes), bool)
        word_mask[word_indices[ngram_mask]] = True
        return word_mask

    def mark_seeds_and_segments(
        is_matched: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        seeds = _erode_mask(
            to_word_mask(is_matched), seed_length - _choose_ngram_size(rule) + 1
        )
        starts = to_word_mask(_mark_dense_windows(is_matched, grams.rows, rule))
        return seeds, _dilate_mask(starts, _min_source_length(rule))

    shared_seeds, in_segment = mark_seeds_and_segments(status >= _ELSEWHERE)
    repeated_seeds, in_repeated_segment = mark_seeds_and_segments(status == _EARLIER)
    uncovered = ~_erode_mask(_mark_covered_words(documents, facts, words), seed_length)
    roles = SHARED * shared_seeds.astype(np.int8)
    roles[shared_seeds & _erode_mask(in_segment, seed_length)] = HELD
    roles[
        repeated_seeds & _erode_mask(in_repeated_segment, seed_length) & uncovered
    ] = OPEN

    selected = np.flatnonzero(in_segment | _dilate_mask(shared_seeds, seed_length))
    starts = np.flatnonzero(
        mark_run_starts(words.rows[selected], selected - np.arange(len(selected)))
    )
    bounds = np.append(starts, len(selected))
    return pa.record_batch(
        {
            **{
                name: documents[name].take(words.rows[selected[starts]])
                for name in ROW_KEY
            },
            "shift": words.positions[selected[starts]],
            "words": to_list_array(bounds, words.hashes[selected].astype(np.int32)),
            "roles": to_list_array(bounds, roles[selected]),
            "uncovered": to_list_array(bounds, uncovered[selected]),
        }
    )


def _min_source_length(rule: PassageRule) -> int:
    return rule.min_words - rule.max_edits(rule.min_words)


def _mark_dense_windows(
    is_matched: np.ndarray, rows: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Mark n-grams that start a minimum-source-length window inside a span within the edit budget.

    An edit changes at most ``n`` n-grams, so each word of a passage adds a proportional share to
    the budget of unmatched n-grams. The bound also holds for the source: a word missing from it
    lowers its budget by less than one n-gram, and changes one n-gram fewer.
    """
    n = _choose_ngram_size(rule)
    word_budget = n * rule.max_edit_percent
    span = _min_source_length(rule) - n
    scores = np.where(is_matched, word_budget, word_budget - 100)
    # Offset each text far enough below the previous one that no segment can span both.
    prefix_sums = np.cumsum(scores) - rows.astype(np.int64) * (200 * (len(scores) + n))
    prefix_min = np.minimum.accumulate(prefix_sums - scores)
    suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1][span:]
    mask = np.zeros(len(scores), bool)
    mask[: len(suffix_max)] = (
        suffix_max - prefix_min[: len(suffix_max)] + word_budget * (n - 1) >= 0
    )
    return mask


def _mark_covered_words(
    documents: pa.RecordBatch, facts: pa.Table, words: WordHashes
) -> np.ndarray:
    row_offsets = pa.table(documents.select(ROW_KEY)).append_column(
        "shift", pa.array(words.bounds[:-1])
    )
    spans = facts.select([*ROW_KEY, "start", "end"]).drop_null()
    spans = spans.join(row_offsets, list(ROW_KEY), join_type="inner", use_threads=False)
    covered = np.zeros(len(words.hashes), bool)
    for offset, start, end in zip(
        *(spans[name].to_numpy() for name in ("shift", "start", "end"))
    ):
        covered[offset + start : offset + end] = True
    return covered


def _erode_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Mark the positions that start a run of at least ``length`` true values."""
    gaps = np.append(~mask, True)
    return ~_dilate_mask(gaps[::-1], length)[:0:-1]


def _dilate_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each true value forward into a run of ``length`` true values."""
    mask, run_length = mask.copy(), 1
    while run_length < length:
        step = min(run_length, length - run_length)
        mask[step:] |= mask[:-step].copy()
        run_length += step
    return mask


def _decode_uints(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), f"u{width}")
