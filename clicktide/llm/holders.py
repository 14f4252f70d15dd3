"""Match seeds not yet covered by a passage against every earlier document that contains them.

Only previously seen text is searched: see :mod:`clicktide.llm.familiar`. An uncovered seed in that
text is *open*. The words around each of its occurrences form an excerpt, and excerpts are grouped
by *family*, the ID of the first document containing the seed. This colocates the seeds of one line
and avoids shuffling candidate pairs. A large family is split into pieces, and two pieces form a
*tile* if either has open seeds.

Excerpts overlap and are replicated across tiles, so their total size can far exceed the corpus.
They are therefore stored only as offsets, and extracted for one *wave* (batch of tiles) at a time.

Within a tile, an open seed is checked against each candidate source until it is covered or none
remain. A pair is pruned only if a lower bound on its edit distance rules out a passage.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from clicktide.llm.chaining import Match, Passage, PassageRule
from clicktide.llm.documents import ROW_KEY
from clicktide.llm.extension import extend, prefilter_seed_pairs, prefilter_source_rows
from clicktide.llm.familiar import COMPACT_PARQUET_OPTIONS, HELD, OPEN, SHARED
from clicktide.llm.gram_tables import DocumentBlocks, hash_to_shard
from clicktide.llm.grams import Ngrams, WordHashes, concat_ranges, mark_run_starts
from clicktide.llm.tasks import Batches, flatten_list_array, to_list_array, map_batches
from clicktide.operators.skew import lookup_join
from clicktide.session import get_shuffle_partitions
from clicktide.storage import ScratchSpace

PASSAGE_COLUMNS = (*ROW_KEY, "source_doc_id", *Passage._fields)
PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in PASSAGE_COLUMNS)
PIECE_WORDS = 2**20
# Approximate words shuffled per shard in each wave, so a wave is roughly the size of the corpus.
WAVE_WORDS = 2**19

_PLACED_EXCERPTS = (
    "doc_id long, text_hash long, shift int, words array<int>, excerpts array<struct<"
    "family: long, start: int, length: int, seeds: array<int>, open: array<boolean>>>"
)
_TASK_WORDS = 2**23
_NO_DOCUMENT = np.iinfo(np.int64).min
# Up to _FEW_PAIRS pairs are aligned directly; more are prefiltered in batches of increasing size.
_FEW_PAIRS, _LARGEST_LOT = 2, 1024


def find_additional_passages(
    stretches: DocumentBlocks, rule: PassageRule, scratch: ScratchSpace
) -> DataFrame:
    """Find passages around the open seeds in ``stretches``, the spans of previously seen text."""
    seeds_by_shard = stretches.map(
        partial(_list_seeds_by_shard, rule=rule, shards=stretches.shards),
        "block long, shard long, seeds array<long>, first array<long>, "
        "last_uncovered array<long>, last_open array<long>",
    )
    needed_seeds = seeds_by_shard.groupBy("shard").applyInArrow(
        _find_needed_seeds,
        "block long, seeds array<long>, families array<long>, asked array<boolean>",
    )
    needed_seeds = needed_seeds.filter(size("seeds") > 0)
    excerpt_offsets = stretches.with_counts(
        needed_seeds, partial(_locate_excerpts, rule=rule), _PLACED_EXCERPTS
    )
    tiles = _assign_tiles(
        _explode_excerpts(
            scratch.store(excerpt_offsets, "excerpts", COMPACT_PARQUET_OPTIONS)
        ),
        scratch,
    )
    search = partial(_search_tiles, rule=rule)
    wave_results = [
        scratch.store(map_batches(wave, search, PASSAGE_SCHEMA), "found")
        for wave in _split_into_waves(tiles, WAVE_WORDS * stretches.shards)
    ]
    return reduce(DataFrame.union, wave_results)


def _extract_seeds(
    stretches: pa.RecordBatch, rule: PassageRule, min_role: int
) -> tuple[WordHashes, Ngrams, np.ndarray, np.ndarray]:
    """Return a block's word hashes, its seeds with role >= ``min_role``, and uncovered/open masks."""
    bounds, words = flatten_list_array(stretches["words"])
    word_hashes = WordHashes(words.to_numpy().astype(np.uint64), bounds)
    seeds = word_hashes.ngrams(rule.seed_words)
    roles = _flatten_to_numpy(stretches["roles"])
    seeds = seeds.take(roles[bounds[seeds.rows] + seeds.positions] >= min_role)
    offsets = bounds[seeds.rows] + seeds.positions
    return (
        word_hashes,
        seeds,
        _flatten_to_numpy(stretches["uncovered"])[offsets],
        roles[offsets] == OPEN,
    )


def _list_seeds_by_shard(
    block: int, stretches: pa.RecordBatch, rule: PassageRule, shards: int
) -> pa.RecordBatch:
    """Group a block's distinct seeds by shard, with their first, last uncovered and last open doc IDs.

    These IDs are usually equal, so the last two are delta-encoded for better compression as 1-based
    offsets from the first. Zero means there is no such document.
    """
    _, seeds, uncovered, is_open = _extract_seeds(stretches, rule, SHARED)
    order = np.argsort(seeds.hashes)
    hashes = seeds.hashes[order]
    doc_ids = stretches["doc_id"].to_numpy()[seeds.rows[order]]
    seed_starts = np.flatnonzero(mark_run_starts(hashes))
    first_ids = np.minimum.reduceat(doc_ids, seed_starts)

    def encode_last_ids(mask: np.ndarray) -> np.ndarray:
        last_ids = np.maximum.reduceat(
            np.where(mask[order], doc_ids, _NO_DOCUMENT), seed_starts
        )
        return np.where(last_ids == _NO_DOCUMENT, 0, last_ids - first_ids + 1)

    shard = hash_to_shard(hashes[seed_starts], shards)
    shard_starts = np.flatnonzero(mark_run_starts(shard))
    bounds = np.append(shard_starts, len(seed_starts))
    return pa.record_batch(
        {
            "block": np.full(len(shard_starts), block),
            "shard": shard[shard_starts],
            "seeds": to_list_array(bounds, hashes[seed_starts]),
            "first": to_list_array(bounds, first_ids),
            "last_uncovered": to_list_array(bounds, encode_last_ids(uncovered)),
            "last_open": to_list_array(bounds, encode_last_ids(is_open)),
        }
    )


def _find_needed_seeds(shard: pa.Table) -> pa.Table:
    """Return each block's seeds that are uncovered in any document after the first containing them.

    The ``asked`` column flags seeds that are also open in such a document.
    """
    bounds, seeds = flatten_list_array(shard["seeds"])
    seeds = seeds.to_numpy()
    first_ids = _flatten_to_numpy(shard["first"])
    order = np.argsort(seeds)
    starts = np.flatnonzero(mark_run_starts(seeds[order]))
    families = np.minimum.reduceat(first_ids[order], starts)

    def occurs_after_first_doc(column: str) -> np.ndarray:
        deltas = _flatten_to_numpy(shard[column])
        last_ids = np.where(deltas == 0, _NO_DOCUMENT, first_ids + deltas - 1)
        return np.maximum.reduceat(last_ids[order], starts) > families

    is_needed = occurs_after_first_doc("last_uncovered")
    is_requested = occurs_after_first_doc("last_open")
    group_idx = np.empty(len(seeds), np.int64)
    group_idx[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(seeds))
    )
    needed_idx = np.flatnonzero(is_needed[group_idx])
    bounds = np.searchsorted(needed_idx, bounds)
    return pa.table(
        {
            "block": shard["block"],
            "seeds": to_list_array(bounds, seeds[needed_idx]),
            "families": to_list_array(bounds, families[group_idx[needed_idx]]),
            "asked": to_list_array(bounds, is_requested[group_idx[needed_idx]]),
        }
    )


def _locate_excerpts(
    stretches: pa.RecordBatch, wanted: pa.Table, rule: PassageRule
) -> pa.Table:
    """Locate each span's excerpts around ``wanted`` seeds, merging nearby seeds of the same family.

    An excerpt is dropped if none of its seeds has the ``asked`` flag.
    """
    word_hashes, seeds, _, is_open = _extract_seeds(stretches, rule, HELD)
    lookup_idx = (
        pc.index_in(seeds.hashes, flatten_list_array(wanted["seeds"])[1])
        .fill_null(-1)
        .to_numpy()
    )
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    families = _flatten_to_numpy(wanted["families"])
    matched_idx = matched_idx[
        np.lexsort((families[lookup_idx[matched_idx]], seeds.rows[matched_idx]))
    ]
    families = families[lookup_idx[matched_idx]]
    is_requested = _flatten_to_numpy(wanted["asked"])[lookup_idx[matched_idx]]
    seeds = seeds.take(matched_idx)
    is_open = is_open[matched_idx] & is_requested

    margin = rule.core_words + rule.max_edits(rule.core_words)
    exceeds_margin = np.diff(seeds.positions, prepend=0) > margin
    bounds = np.flatnonzero(
        np.append(mark_run_starts(families, seeds.rows) | exceeds_margin, True)
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    rows = seeds.rows[first_idx]
    starts = np.maximum(seeds.positions[first_idx] + rule.seed_words - margin, 0)
    lengths = (
        np.minimum(seeds.positions[last_idx] + margin, word_hashes.lengths[rows])
        - starts
    )
    excerpts = pa.record_batch(
        {
            "family": families[first_idx],
            "start": starts,
            "length": lengths.astype(np.int32),
            "seeds": to_list_array(
                bounds, seeds.positions - np.repeat(starts, np.diff(bounds))
            ),
            "open": to_list_array(bounds, is_open),
        }
    )
    has_requested_seed = np.logical_or.reduceat(is_requested, first_idx)
    excerpts = excerpts.filter(has_requested_seed)
    rows = rows[has_requested_seed]
    row_starts = np.flatnonzero(mark_run_starts(rows))
    matched_spans = pa.table(
        stretches.select([*ROW_KEY, "shift", "words"]).take(rows[row_starts])
    )
    excerpts_by_span = to_list_array(
        np.append(row_starts, len(rows)), excerpts.to_struct_array()
    )
    return matched_spans.append_column("excerpts", excerpts_by_span)


def _explode_excerpts(excerpt_offsets: DataFrame) -> DataFrame:
    return excerpt_offsets.select(
        *ROW_KEY, "shift", "words", inline("excerpts")
    ).withColumns(
        {
            "shift": col("shift") + col("start"),
            "words": F.slice("words", col("start") + 1, col("length")),
        }
    )


def _assign_tiles(excerpts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign tiles so that an excerpt with open seeds shares one with every excerpt in its family.

    Excerpts with open seeds go in a family's first pieces. The rest need no pairwise comparison.
    """
    has_open_seed = array_contains("open", True)
    n_open_pieces = col("asking")
    n_pieces = col("pieces")

    def count_pieces(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("length")).otherwise(0)) / PIECE_WORDS)

    family_sizes = excerpts.groupBy("family").agg(
        count_pieces(has_open_seed).alias("asking"),
        (count_pieces(has_open_seed) + count_pieces(~has_open_seed)).alias("pieces"),
    )
    large_families = scratch.store(family_sizes.filter("pieces > 2"), "families")
    salt = xxhash64("doc_id", "shift")
    piece = when(has_open_seed, pmod(salt, n_open_pieces)).otherwise(
        n_open_pieces + pmod(salt, n_pieces - n_open_pieces)
    )
    other_pieces = array_remove(
        sequence(lit(0), when(has_open_seed, n_pieces).otherwise(n_open_pieces) - 1),
        piece,
    )
    tile_ids = transform(
        other_pieces,
        lambda other: least(piece, other) * n_pieces + greatest(piece, other),
    )
    tile = explode(when(n_pieces.isNull(), array(lit(0))).otherwise(tile_ids)).alias(
        "tile"
    )
    return lookup_join(excerpts, large_families, ["family"], "left").select(
        *excerpts.columns, tile
    )


def _split_into_waves(tiles: DataFrame, max_words: int) -> Iterator[DataFrame]:
    """Split the tiles into sorted waves. Each should be searched before the next is shuffled."""
    total_words = tiles.agg(F.sum("length")).first()[0] or 1
    n_waves = -(-total_words // max_words)
    n_partitions = max(
        get_shuffle_partitions(tiles.sparkSession),
        total_words // n_waves // _TASK_WORDS,
    )
    for wave in range(n_waves):
        wave_tiles = tiles.filter(pmod(xxhash64("family", "tile"), n_waves) == wave)
        partitioned = wave_tiles.drop("start", "length").repartition(
            n_partitions, "family", "tile"
        )
        yield partitioned.sortWithinPartitions("family", "tile", *ROW_KEY, "shift")


def _search_tiles(batches: Batches, rule: PassageRule) -> Batches:
    for excerpts in _iter_complete_tiles(batches):
        passages = list(_TileSearcher(excerpts, rule).passages())
        table = np.array(passages, np.int64).reshape(-1, len(PASSAGE_COLUMNS))
        yield pa.record_batch(list(table.T), names=PASSAGE_COLUMNS)


def _iter_complete_tiles(batches: Batches) -> Iterator[pa.Table]:
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_mark_tile_starts(table))[-1]
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _mark_tile_starts(excerpts: pa.Table) -> np.ndarray:
    return mark_run_starts(excerpts["family"].to_numpy(), excerpts["tile"].to_numpy())


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(column)[1].to_numpy(zero_copy_only=False)


class _EarlierOccurrences:
    """Index of each n-gram's occurrences in earlier documents of its tile: ``order[starts[i]:ends[i]]``."""

    def __init__(
        self, hashes: np.ndarray, tile_ids: np.ndarray, ids: np.ndarray
    ) -> None:
        # Replace each hash's low bits with the n-gram index so a plain sort preserves input order.
        # Any resulting hash collisions only add candidate pairs.
        index_bits = len(hashes).bit_length()
        keys = np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
        self.order = keys & (2**index_bits - 1)
        is_new_ngram = mark_run_starts(keys >> index_bits, tile_ids[self.order])
        is_new_doc = is_new_ngram | mark_run_starts(ids[self.order])
        self.starts, self.ends = np.empty((2, len(hashes)), np.int32)
        self.starts[self.order] = np.maximum.accumulate(
            is_new_ngram * np.arange(len(hashes))
        )
        self.ends[self.order] = np.maximum.accumulate(
            is_new_doc * np.arange(len(hashes))
        )


class _TileSearcher:
    """Passage search over a batch of tiles. ``places`` are word offsets into the concatenated excerpts."""

    def __init__(self, excerpts: pa.Table, rule: PassageRule) -> None:
        self.rule = rule
        self.ids, self.text_hashes, self.shifts = (
            excerpts[name].to_numpy() for name in (*ROW_KEY, "shift")
        )
        bounds, words = flatten_list_array(excerpts["words"])
        self.words = words.to_numpy().astype(np.uint64)
        self.found = word_hashes = WordHashes(self.words, bounds)
        tile_ids = np.cumsum(_mark_tile_starts(excerpts), dtype=np.int32)

        def hash_ngrams(n: int) -> np.ndarray:
            ngrams = word_hashes.ngrams(n)
            hashes_by_offset = np.zeros(len(words), np.int64)
            hashes_by_offset[bounds[ngrams.rows] + ngrams.positions] = ngrams.hashes
            return hashes_by_offset

        seed_bounds, positions = flatten_list_array(excerpts["seeds"])
        self.places = (
            np.repeat(bounds[:-1], np.diff(seed_bounds)) + positions.to_numpy()
        )
        rows = word_hashes.rows[self.places]
        self.seeds = _EarlierOccurrences(
            hash_ngrams(rule.seed_words)[self.places], tile_ids[rows], self.ids[rows]
        )
        self.holder_places = self.places[self.seeds.order]
        self.holder_rows = rows[self.seeds.order]
        self.words_before = self.words[self.holder_places - 1]
        self.holder_follows = np.append(False, np.diff(self.places) == 1)[
            self.seeds.order
        ]
        self.bigrams = _EarlierOccurrences(
            hash_ngrams(2), tile_ids[word_hashes.rows], self.ids[word_hashes.rows]
        )
        self.bigram_rows = word_hashes.rows[self.bigrams.order]
        self.is_open = _flatten_to_numpy(excerpts["open"]) & (
            self.seeds.ends > self.seeds.starts
        )

    def passages(self) -> Iterator[list[int]]:
        """Yield one row per passage, in ``PASSAGE_COLUMNS`` order."""
        candidate_seeds = np.flatnonzero(self.is_open & self._in_familiar_text())
        rows = self.found.rows[self.places[candidate_seeds]]
        for run_start, run_end in pairwise(
            [*np.flatnonzero(mark_run_starts(rows)), len(rows)]
        ):
            row = rows[run_start]
            seeds = candidate_seeds[run_start:run_end]
            while len(seeds) and (hit := self._first_passage(row, seeds)):
                source_row, passage = hit
                shift = self.shifts[row]
                source_shift = self.shifts[source_row]
                offsets = (shift, shift, source_shift, source_shift, 0)
                keys = self.ids[row], self.text_hashes[row], self.ids[source_row]
                yield [*keys, *map(sum, zip(passage, offsets))]
                passage_end = self.found.bounds[row] + passage.end
                seeds = seeds[self.places[seeds] + self.rule.seed_words > passage_end]

    def _in_familiar_text(self) -> np.ndarray:
        """Flag seeds in a sufficiently long span whose unseen bigrams fit within the edit budget.

        Each edit introduces at most two bigrams that appear in no earlier excerpt.
        """
        rule = self.rule
        scores = 2 * rule.max_edit_percent - 100 * (
            self.bigrams.ends == self.bigrams.starts
        )
        scores[self.found.bounds[1:] - 1] = -400 * len(scores)
        prefix_sums = np.cumsum(scores) - scores
        window = rule.min_words - 1
        prefix_min = np.minimum.accumulate(prefix_sums)
        suffix_max = np.maximum.accumulate(prefix_sums[::-1])[::-1]
        starts = np.flatnonzero(
            suffix_max[window:] - prefix_min[:-window] + 2 * rule.max_edit_percent >= 0
        )
        earliest_starts = self.places + rule.seed_words - rule.min_words
        return np.searchsorted(starts, self.places, "right") > np.searchsorted(
            starts, earliest_starts
        )

    def _first_passage(self, row: int, seeds: np.ndarray) -> tuple[int, Passage] | None:
        word_hashes = self.found
        seed_length = self.rule.seed_words
        text = word_hashes.of_row(row).tolist()
        for pair in self._possible_pairs(row, seeds):
            match = Match(*word_hashes.positions[pair].tolist(), seed_length)
            source_row = word_hashes.rows[pair[1]]
            source = word_hashes.of_row(source_row).tolist()
            if text[match.at : match.end] != source[match.source_at : match.source_end]:
                continue
            if passage := extend(match, text, source, self.rule):
                return source_row, passage
        return None

    def _possible_pairs(self, row: int, seeds: np.ndarray) -> Iterator[np.ndarray]:
        """Filter an excerpt's candidate pairs by edit distance lower bounds, cheapest check first."""
        word_hashes, rule = self.found, self.rule
        start = max(
            self.places[seeds[0]] + rule.seed_words - rule.core_words,
            word_hashes.bounds[row],
        )
        end = min(self.places[seeds[-1]] + rule.core_words, word_hashes.bounds[row + 1])
        max_edits = self._most_edits(row, slice(start, end - 1))
        is_candidate = max_edits >= 0
        is_checked = np.zeros(row, bool)
        for pairs in _iter_growing_batches(self._pairs(seeds, is_candidate)):
            source_rows = word_hashes.rows[pairs[:, 1]]
            if len(new_rows := np.unique(source_rows[~is_checked[source_rows]])):
                is_candidate[new_rows], is_checked[new_rows] = (
                    prefilter_source_rows(
                        self.words[start:end], word_hashes, new_rows, rule
                    ),
                    True,
                )
            pairs = pairs[is_candidate[source_rows]]
            if len(pairs) > _FEW_PAIRS:
                pairs = pairs[
                    prefilter_seed_pairs(
                        word_hashes, *pairs.T, int(max_edits[source_rows].max()), rule
                    )
                ]
            yield from pairs

    def _pairs(
        self, seeds: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair each seed's offset with its earlier occurrences, once per run of matching words."""
        prev_offset = None
        for seed, offset in zip(seeds.tolist(), self.places[seeds].tolist()):
            occurrences = slice(self.seeds.starts[seed], self.seeds.ends[seed])
            should_check = is_candidate[self.holder_rows[occurrences]]
            if prev_offset == offset - 1:
                prev_word_matches = (
                    self.words_before[occurrences] == self.words[prev_offset]
                )
                should_check &= ~(prev_word_matches & self.holder_follows[occurrences])
            prev_offset = offset
            if len(source_offsets := self.holder_places[occurrences][should_check]):
                yield np.column_stack(
                    [np.full(len(source_offsets), offset), source_offsets]
                )

    def _most_edits(self, row: int, window: slice) -> np.ndarray:
        """Bound a core's edits against each earlier excerpt using the bigrams shared in ``window``."""
        starts = self.bigrams.starts[window]
        ends = self.bigrams.ends[window]
        seen_earlier = ends > starts
        shared_counts = np.zeros(row, np.int64)
        for (start, end), count in Counter(
            zip(starts[seen_earlier].tolist(), ends[seen_earlier].tolist())
        ).items():
            shared_counts += np.minimum(
                np.bincount(self.bigram_rows[start:end], minlength=row), count
            )
        return np.take(self.rule.edits_by_bigrams, shared_counts, mode="clip")


def _iter_growing_batches(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield rows in batches of increasing size, so an early match skips the remaining work."""
    batch_size = _FEW_PAIRS
    pending = np.empty((0, 2), np.int64)
    for chunk in chunks:
        pending = np.concatenate([pending, chunk])
        while len(pending) >= batch_size:
            yield pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(16 * batch_size, _LARGEST_LOT)
    yield pending
