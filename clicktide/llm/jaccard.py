"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Shingles are ordered by document frequency. Two similar sets must overlap in their *prefixes*, the
rarest shingles in that order. Rare shingles are indexed individually. Frequent ones would pair
unrelated texts, so they are indexed in pairs or triples, and the prefix is extended to compensate
(Wang et al., "Local Similarity Search for Unstructured Text", 2016).

Texts sharing a signature are never expanded into one row per pair. Each is first verified against
its *anchor*, the most typical text it shares a signature with. Texts with the same anchor and match
result form a *family*, and a family that matched its anchor is connected without further work. All
other candidates are verified in *tiles*: pairs of size-bounded cells from families that share a
signature. A large near-duplicate cluster thus costs one comparison per text, with no missed links.
"""

import hashlib
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clicktide.llm.documents import text_hash, select_valid_text
from clicktide.llm.gram_tables import (
    DocumentBlocks,
    corpus_counts,
    join_repeated_counts,
)
from clicktide.llm.grams import Ngrams, WordHashes, mark_run_starts
from clicktide.llm.tasks import Batches, flatten_list_array, to_list_array, map_batches
from clicktide.operators.graph import connected_components
from clicktide.operators.skew import HotKeys, salted_join
from clicktide.storage import ScratchSpace, materialize

# Document frequency thresholds: above the first, index shingles in pairs; above the second, triples.
FREQUENCY_CLASSES = (32, 4096)
MAX_TEXTS_PER_CELL = 256
MAX_SHINGLES_PER_CELL = 200_000

_MATRIX_COLUMNS = 4096
_PROFILE_SCHEMA = (
    "doc_id long, copies long, digest binary, n_shingles long, typicality double, "
    "shingles array<long>, signatures array<long>"
)


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, in ``percent``, to link sets of ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Check the threshold using integer arithmetic. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_shared(self, size):
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-self.percent * size // 100)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    count_links: bool = False,
    frequency_classes: tuple[int, ...] = FREQUENCY_CLASSES,
    cell_texts: int = MAX_TEXTS_PER_CELL,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in its group.

    Links are followed transitively. ASCII letters are lowercased. A text shorter than one shingle is
    treated as a single shingle; a text without words has no links. Shingles are compared by 64-bit
    hashes.

    ``count_links`` adds ``n_links``, the number of other directly linked rows. Its cost is quadratic
    in a group's distinct texts, distributed across tiles. The last two arguments only affect
    performance. Rows with a null ``doc_id`` have no links and get a null component. Rows sharing a
    ``doc_id`` are treated as one node, and all of them are returned.
    """
    valid_docs = select_valid_text(docs)
    distinct_texts = valid_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.count("doc_id").alias("copies")
    )
    with ScratchSpace() as scratch:
        blocks = DocumentBlocks.store(distinct_texts, scratch)
        counts = join_repeated_counts(
            blocks.explode(partial(_build_shingle_sets, n=similarity.shingle_words))
        )
        profile_block = partial(
            _build_profiles, similarity=similarity, classes=frequency_classes
        )
        profiles = scratch.store(
            blocks.with_counts(counts, profile_block, _PROFILE_SCHEMA), "profiles"
        )
        scratch.release(blocks.table)

        indexed = profiles.filter(isnotnull("typicality") & isnotnull("doc_id")).drop(
            "digest"
        )
        members = scratch.store(
            _assign_families(indexed, similarity, scratch), "families"
        )
        verify = partial(_verify_tiles, similarity=similarity)
        tiles = _build_candidate_tiles(members, count_links, cell_texts, scratch)
        matches = scratch.store(
            map_batches(tiles, verify, "doc_id long, root long, links long")
        )

        anchor_edges = members.filter("family.linked").select("doc_id", "family.anchor")
        edges = (
            matches.select("doc_id", "root")
            .union(anchor_edges)
            .filter("doc_id != root")
        )
        memberships = edges.select(explode(array("doc_id", "root")), "root").toDF(
            "member", "group"
        )
        components = connected_components(memberships.distinct()).withColumnRenamed(
            "member", "doc_id"
        )
        text_results = profiles.select("doc_id", "copies", "digest", "n_shingles")
        text_results = text_results.join(components, "doc_id", "left")
        if count_links:
            link_counts = matches.groupBy("doc_id").agg(F.sum("links").alias("links"))
            text_results = text_results.join(link_counts, "doc_id", "left")
        return _propagate_to_duplicates(
            valid_docs, text_results.withColumnRenamed("doc_id", "original"), scratch
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each near-duplicate group, unmodified.

    Texts without words and rows with a null ``doc_id`` are all retained. Rows sharing a ``doc_id``
    are deduplicated, using the text hash as the tiebreaker.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.groupBy("doc_id").agg(
        min_by("row", text_hash("row.text")).alias("row")
    )
    canonical_docs = unique_rows.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return canonical_docs.union(docs.filter(isnull("doc_id")))


def prefix_signatures(
    shingles: list[int],
    counts: list[int],
    similarity: JaccardThreshold,
    classes: tuple[int, ...],
) -> set[int]:
    """Return the signatures of a shingle set sorted rarest first. Linked sets share at least one.

    A shingle in the k-th frequency class is combined with k - 1 earlier shingles from its bin. A set
    with none of these combinations contains at most k - 1 shingles per bin, so each additional one
    is a guaranteed mismatch. The prefix ends once these mismatches exceed what the threshold allows.

    The bin count grows with set size to limit the number of combinations. Both sets must use the
    same count, so a set is indexed for each power-of-two size range the smaller set could fall in.
    """
    size = len(shingles)
    min_match_size = similarity.least_shared(size)
    slack_per_bin = sum(range(len(classes) + 1))
    signatures = set()
    for level in range(min_match_size.bit_length(), size.bit_length() + 1):
        n_bins = (similarity.least_shared(2 ** (level - 1)) - 1) // (slack_per_bin + 1)
        bins, mismatches = defaultdict(list), 0
        for shingle, count in zip(shingles, counts):
            frequency_class = bisect_left(classes, count) if n_bins else 0
            bin_shingles = (
                bins[frequency_class, shingle % n_bins] if frequency_class else []
            )
            if count > 1:
                sums = (
                    shingle + sum(others)
                    for others in combinations(bin_shingles, frequency_class)
                )
                signatures.update((total + level) % 2**63 for total in sums)
            mismatches += len(bin_shingles) >= frequency_class
            if mismatches > size - min_match_size:
                break
            bin_shingles.append(shingle)
    return signatures


def _build_shingle_sets(words: WordHashes, n: int) -> Ngrams:
    """Return each text's distinct shingles, ordered by row."""
    parts = [words.ngrams(n)]
    for length in range(1, n):
        rows = np.flatnonzero(words.lengths == length).astype(np.int32)
        hashes = words.hashes[(words.bounds[rows, None] + np.arange(length)).ravel()]
        short_text_shingles = WordHashes(
            hashes, length * np.arange(len(rows) + 1)
        ).ngrams(length)
        parts.append(short_text_shingles._replace(rows=rows))
    shingles = Ngrams.concatenate(parts)
    order = np.argsort(shingles.hashes)
    # Downcast the row indices so the second, stable sort can use radix sort.
    rows = shingles.rows[order].astype(np.min_scalar_type(len(words.lengths)))
    shingles = shingles.take(order[np.argsort(rows, kind="stable")])
    return shingles.take(mark_run_starts(shingles.rows, shingles.hashes))


def _build_profiles(
    documents: pa.RecordBatch,
    joined: pa.Table,
    similarity: JaccardThreshold,
    classes: tuple[int, ...],
) -> pa.Table:
    """Profile a block's texts. Those with too many unique shingles cannot link and are not indexed."""
    shingles = _build_shingle_sets(
        WordHashes.of(documents["text"]), similarity.shingle_words
    )
    counts = np.maximum(corpus_counts(shingles, joined), 1)
    n_texts = len(documents)
    bounds = np.searchsorted(shingles.rows, np.arange(n_texts + 1))
    sizes = np.diff(bounds)
    n_shared = np.bincount(shingles.rows[counts > 1], minlength=n_texts)
    is_indexed = (sizes > 0) & (n_shared >= similarity.least_shared(sizes))

    signatures = [[]] * n_texts
    typicality = [None] * n_texts
    for row in np.flatnonzero(is_indexed):
        row_slice = slice(bounds[row], bounds[row + 1])
        rarest_first = bounds[row] + np.argsort(counts[row_slice], kind="stable")
        ordered = shingles.hashes[rarest_first].tolist(), counts[rarest_first].tolist()
        signatures[row] = list(prefix_signatures(*ordered, similarity, classes))
        typicality[row] = np.log(counts[row_slice]).mean()

    shared_hashes = shingles.hashes[is_indexed[shingles.rows] & (counts > 1)]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "copies": documents["copies"],
            "digest": [
                hashlib.sha256(text.as_buffer()).digest() for text in documents["text"]
            ],
            "n_shingles": sizes,
            "typicality": pa.array(typicality, pa.float64()),
            "shingles": to_list_array(
                np.append(0, np.cumsum(n_shared * is_indexed)), shared_hashes
            ),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )


def _assign_families(
    indexed: DataFrame, similarity: JaccardThreshold, scratch: ScratchSpace
) -> DataFrame:
    """Assign each text a ``family``: its ``anchor`` and whether it is ``linked`` to that anchor."""
    sort_key = struct(
        (-col("typicality")).alias("oddness"), col("doc_id").alias("anchor")
    )
    postings = indexed.select(
        explode("signatures").alias("signature"), "doc_id", "typicality"
    )
    best_per_signature = postings.groupBy("signature").agg(
        F.min(sort_key).alias("best")
    )
    anchor_candidates = salted_join(
        postings.drop("typicality"), best_per_signature, ["signature"]
    )
    anchors = anchor_candidates.groupBy("doc_id").agg(
        F.min("best")["anchor"].alias("anchor")
    )
    anchors = scratch.store(anchors, "anchors")

    anchor_sets = indexed.select("doc_id", "n_shingles", "shingles").toDF(
        "anchor", "size", "set"
    )
    hot_keys = HotKeys.find(anchors, ["anchor"])
    pairs = salted_join(
        indexed.join(anchors, "doc_id"), anchor_sets, ["anchor"], hot=hot_keys
    )
    overlap = F.size(array_intersect("shingles", "set")).cast("long")
    is_anchor = col("doc_id") == col("anchor")
    is_linked = is_anchor | similarity.links(overlap, col("n_shingles"), col("size"))
    family = struct("anchor", is_linked.alias("linked")).alias("family")
    return pairs.select(
        family, "doc_id", "copies", "n_shingles", "shingles", "signatures"
    )


def _build_candidate_tiles(
    members: DataFrame, count_links: bool, cell_texts: int, scratch: ScratchSpace
) -> DataFrame:
    """Pair the cells of families that share a signature, as array columns ``one`` and ``other``."""
    required_cells = greatest(
        F.count("*") / cell_texts, F.sum("n_shingles") / MAX_SHINGLES_PER_CELL
    )
    family_sizes = members.groupBy("family").agg(ceil(required_cells).alias("cells"))
    # Put the cell count first in the struct so smaller families sort before larger ones.
    members = salted_join(members, family_sizes, ["family"]).withColumn(
        "family", struct("cells", "family.anchor", "family.linked")
    )
    cell = pmod(xxhash64("doc_id"), "family.cells").alias("cell")
    text_struct = struct("doc_id", "copies", "n_shingles", "shingles")
    cells = members.groupBy("family", cell).agg(
        collect_list(text_struct).alias("texts"),
        array_distinct(flatten(collect_list("signatures"))).alias("signatures"),
    )
    cells = scratch.store(cells, "cells")

    index = cells.select(explode("signatures").alias("signature"), "family").distinct()
    small, large = col("small"), col("large")
    needs_verification = (small < large) | (
        (small == large) & (lit(count_links) | ~small["linked"])
    )
    family_pairs = index.toDF("signature", "small").join(
        index.toDF("signature", "large"), "signature"
    )
    tiles = family_pairs.filter(needs_verification).select(small, large).distinct()
    for side in ("small", "large"):
        cell_ids = sequence(lit(0), col(f"{side}.cells") - 1)
        tiles = tiles.withColumn(f"{side}_cell", explode(cell_ids))
    tiles = scratch.store(
        tiles.filter("small != large or small_cell <= large_cell"), "tiles"
    )

    # Join the larger family's cells last to avoid shuffling their replicated contents.
    tiles_with_texts = tiles
    for side, column_name in (("small", "one"), ("large", "other")):
        join_keys = [side, f"{side}_cell"]
        cell_contents = cells.select("family", "cell", "texts").toDF(
            *join_keys, column_name
        )
        tiles_with_texts = salted_join(
            tiles_with_texts,
            cell_contents,
            join_keys,
            hot=HotKeys.find(tiles, join_keys),
        )
    is_same_cell = expr("small = large and small_cell = large_cell")
    return tiles_with_texts.select("one", "other", is_same_cell.alias("same"))


class _Cell(NamedTuple):
    doc_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: pa.ListScalar) -> "_Cell":
        *numeric_columns, shingle_sets = texts.values.flatten()
        bounds, shingles = flatten_list_array(shingle_sets)
        row_indices = np.repeat(np.arange(len(shingle_sets)), np.diff(bounds))
        return cls(
            *(column.to_numpy() for column in numeric_columns),
            shingles.to_numpy(),
            row_indices,
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build a binary text-by-shingle incidence matrix for the sorted shingles in ``columns``."""
        in_range_idx = np.flatnonzero(
            (self.shingles >= columns[0]) & (self.shingles <= columns[-1])
        )
        column_idx = np.searchsorted(columns, self.shingles[in_range_idx])
        is_match = columns[column_idx] == self.shingles[in_range_idx]
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[self.holders[in_range_idx[is_match]], column_idx[is_match]] = 1
        return matrix


def _verify_tiles(batches: Batches, similarity: JaccardThreshold) -> Batches:
    """Yield each linked text's link count and minimum reachable ID within each tile."""
    for batch in batches:
        results = []
        for left_cell, right_cell, is_same_cell in zip(*batch.columns):
            left_cell = _Cell.of(left_cell)
            right_cell = _Cell.of(right_cell)
            is_linked = similarity.links(
                _compute_intersection_sizes(left_cell, right_cell),
                left_cell.sizes[:, None],
                right_cell.sizes,
            )
            left, right = np.nonzero(
                is_linked & (left_cell.doc_ids[:, None] != right_cell.doc_ids)
            )
            endpoints = np.concatenate(
                [left_cell.doc_ids[left], right_cell.doc_ids[right]]
            )
            doc_ids, nodes = np.unique(endpoints, return_inverse=True)
            neighbor_copies = np.concatenate(
                [right_cell.copies[right], left_cell.copies[left]]
            )
            link_counts = np.bincount(nodes, neighbor_copies).astype(np.int64) // (
                2 if is_same_cell.as_py() else 1
            )
            results.append(
                (
                    doc_ids,
                    doc_ids[_label_components(len(doc_ids), *np.split(nodes, 2))],
                    link_counts,
                )
            )
        columns = [np.concatenate(parts) for parts in zip(*results)]
        yield pa.record_batch(columns, names=["doc_id", "root", "links"])


def _compute_intersection_sizes(left: _Cell, right: _Cell) -> np.ndarray:
    distinct = [
        (ordered := np.sort(cell.shingles))[mark_run_starts(ordered)]
        for cell in (left, right)
    ]
    common = np.intersect1d(*distinct, assume_unique=True)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        columns = common[start : start + _MATRIX_COLUMNS]
        overlaps += (left.incidence(columns) @ right.incidence(columns).T).astype(
            np.int64
        )
    return overlaps


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    return roots


def _propagate_to_duplicates(
    docs: DataFrame, text_results: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join the results for each distinct text back to all of its exact duplicates."""
    digests = docs.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    joined = salted_join(scratch.store(digests, "digests"), text_results, ["digest"])
    is_isolated = (col("n_shingles") == 0) | isnull("doc_id")
    component = when(is_isolated, col("doc_id")).otherwise(
        coalesce("component", "original")
    )
    columns = ["doc_id", "n_shingles", component.alias("component_id")]
    if "links" in text_results.columns:
        n_links = zeroifnull("links") + col("copies") - 1
        columns.append(when(is_isolated, 0).otherwise(n_links).alias("n_links"))
    return materialize(joined.select(*columns), "groups")
