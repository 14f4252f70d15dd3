"""Cover tree index over a block of vectors, and dual-tree maximum inner product search.

Pruning uses the bound from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014): for
vectors within radii ``r`` and ``s`` of centres ``p`` and ``q``, the inner product is at most
``p.q + r|q| + s|p| + rs``.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from clicktide.llm.grams import concat_ranges

SCALE_BASE = 1.3
LEAF_SIZE = 128

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Tree of nested balls whose radii shrink by a factor of at least ``SCALE_BASE`` per level.

    Node 0 is the root. Each node covers the row range ``spans[node]`` of ``vectors``. Those vectors
    all lie within ``radii[node]`` of ``centres[node]``, which is one of them. ``children[node]`` is
    the range of its child nodes, whose centres are farther apart than their level's covering radius.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> CoverTree:
        points = vectors.astype(np.float64)
        order = np.argsort(ids, kind="stable")
        spans, radii, children = [(0, len(ids))], [], []
        for start, stop in spans:
            node_points = points[order[start:stop]]
            radius = np.linalg.norm(node_points - node_points[0], axis=1).max()
            first_child = len(spans)
            if stop - start > leaf_size:
                permutation, sizes = _build_greedy_cover(
                    node_points, radius / SCALE_BASE, leaf_size
                )
                order[start:stop] = order[start:stop][permutation]
                ends = start + np.cumsum(sizes)
                spans += zip(ends - sizes, ends)
            radii.append(radius)
            children.append((first_child, len(spans)))
        spans = np.array(spans)
        centres = points[order[spans[:, 0]]]
        return cls(
            ids[order],
            vectors[order],
            centres,
            np.array(radii),
            spans,
            np.array(children),
        )

    def to_bytes(self) -> bytes:
        max_magnitude = max(
            -int(self.vectors.min(initial=0)), int(self.vectors.max(initial=0)) + 1
        )
        downcast_vectors = self.vectors.astype(np.min_scalar_type(-max_magnitude))
        buffer = io.BytesIO()
        np.savez(
            buffer, self.ids, downcast_vectors, self.radii, self.spans, self.children
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> CoverTree:
        ids, vectors, radii, spans, children = np.load(io.BytesIO(payload)).values()
        return cls(
            ids,
            vectors,
            vectors[spans[:, 0]].astype(np.float64),
            radii,
            spans,
            children,
        )


class DualTreeSearch:
    """Find the top ``k`` vectors in ``data`` by inner product for each vector in ``queries``.

    Ties are broken by the smaller id. If ``skip_own`` is set, data vectors with the same id as the
    query are excluded. ``scored`` counts the inner products evaluated after pruning.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own: bool
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.skip_own = skip_own
        self.scored = 0
        self._norms = np.linalg.norm(data.centres, axis=1)
        self._is_inner = data.children[:, 0] < data.children[:, 1]
        shape = len(queries.ids), k
        self._scores = np.full(shape, _LOWEST)
        self._ids = np.full(shape, _HIGHEST)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of all results."""
        stack = [(0, np.array([0]), -np.inf)]
        while stack:
            query_node, nodes, threshold = stack.pop()
            children = range(*self.queries.children[query_node])
            max_radius = self.queries.radii[query_node] if children else -1
            nodes, upper_bounds, threshold = self._refine(
                query_node, nodes, threshold, max_radius
            )
            stack += [(child, nodes, threshold) for child in children]
            if not children:
                self._scan(query_node, nodes, upper_bounds)
        rows, cols = np.nonzero(self._scores > _LOWEST)
        return self.queries.ids[rows], self._ids[rows, cols], self._scores[rows, cols]

    def _refine(
        self, query_node: int, nodes: np.ndarray, threshold: float, max_radius: float
    ):
        """Expand data nodes larger than ``max_radius`` and prune those that cannot reach ``threshold``.

        The threshold is a lower bound on the ``k``-th best score of every query in ``query_node``.
        Node centres are themselves data vectors, so they tighten it before any leaf is scanned.
        """
        centre = self.queries.centres[query_node]
        radius = self.queries.radii[query_node]
        max_query_norm = np.linalg.norm(centre) + radius
        while True:
            norms = self._norms[nodes]
            radii = self.data.radii[nodes]
            centre_scores = _inner_products(centre[None], self.data.centres[nodes])[0]
            margin = radius * norms + _ROUNDING_TOLERANCE * max_query_norm * (
                norms + radii
            )
            _, unique_indices = np.unique(
                self.data.ids[self.data.spans[nodes, 0]], return_index=True
            )
            if len(unique_indices) > self.k:
                lower_bound = np.sort((centre_scores - margin)[unique_indices])[
                    -self.k - 1
                ]
                threshold = max(threshold, min(lower_bound, _HIGHEST))
            upper_bounds = np.maximum(
                centre_scores + margin + radii * max_query_norm, _LOWEST
            )
            nodes = nodes[upper_bounds >= threshold]
            upper_bounds = upper_bounds[upper_bounds >= threshold]
            to_expand = self._is_inner[nodes] & (self.data.radii[nodes] > max_radius)
            if not to_expand.any():
                return nodes, upper_bounds, threshold
            nodes = np.concatenate(
                [
                    nodes[~to_expand],
                    _spans_to_indices(self.data.children[nodes[to_expand]]),
                ]
            )

    def _scan(
        self, query_node: int, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves in best-first order until none can beat the query node's worst result.

        A leaf that passes this node-level check is still pruned if its per-query bounds show that
        it cannot improve the results of any individual query.
        """
        rows = slice(*self.queries.spans[query_node])
        query_vectors = self.queries.vectors[rows].astype(np.float64)
        radii = (
            self.data.radii[leaves] * (1 + _ROUNDING_TOLERANCE)
            + _ROUNDING_TOLERANCE * self._norms[leaves]
        )
        query_bounds = _inner_products(query_vectors, self.data.centres[leaves])
        query_bounds += np.outer(np.linalg.norm(query_vectors, axis=1), radii)
        gap_to_best = (query_bounds.max(axis=1, keepdims=True) - query_bounds).min(
            axis=0
        )
        pending, batch_size = np.argsort(gap_to_best), 4
        while len(pending):
            self._offer(
                rows, _spans_to_indices(self.data.spans[leaves[pending[:batch_size]]])
            )
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            kth_scores = self._scores[rows, -1:]
            pending = pending[upper_bounds[pending] >= kth_scores.min()]
            pending = pending[
                (np.maximum(query_bounds[:, pending], _LOWEST) >= kth_scores).any(
                    axis=0
                )
            ]

    def _offer(self, rows: slice, candidates: np.ndarray) -> None:
        scores = _exact_inner_products(
            self.queries.vectors[rows], self.data.vectors[candidates]
        )
        ids = np.broadcast_to(self.data.ids[candidates], scores.shape)
        self.scored += scores.size
        if self.skip_own:
            scores[ids == self.queries.ids[rows, None]] = _LOWEST
        scores = np.hstack([self._scores[rows], scores])
        ids = np.hstack([self._ids[rows], ids])
        top_mask = scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row_indices = np.nonzero(top_mask)[0]
        scores = scores[top_mask]
        ids = ids[top_mask]
        top_k = np.lexsort((ids, ~scores, row_indices))[
            concat_ranges(top_mask.sum(axis=1)) < self.k
        ]
        self._scores[rows] = scores[top_k].reshape(-1, self.k)
        self._ids[rows] = ids[top_k].reshape(-1, self.k)


def _build_greedy_cover(
    points: np.ndarray, radius: float, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cover the points with balls using farthest-first traversal, starting from the first point.

    Returns a permutation that groups the points by ball, centre first, and the size of each ball.
    If all points are identical, they are split into chunks of ``leaf_size``.
    """
    if radius == 0:
        return np.arange(len(points)), np.bincount(np.arange(len(points)) // leaf_size)
    offsets = points - points[0]
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    min_sq_dists = sq_norms.copy()
    labels = np.zeros(len(points), np.int64)
    num_balls = 1
    while min_sq_dists[farthest := min_sq_dists.argmax()] > radius**2:
        sq_dists = sq_norms - 2 * (offsets @ offsets[farthest]) + sq_norms[farthest]
        sq_dists[farthest] = -1
        labels[sq_dists < min_sq_dists] = num_balls
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        num_balls = num_balls + 1
    return np.lexsort((min_sq_dists, labels)), np.bincount(labels)


def _spans_to_indices(spans: np.ndarray) -> np.ndarray:
    lengths = spans[:, 1] - spans[:, 0]
    return np.repeat(spans[:, 0], lengths) + concat_ranges(lengths)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 when that is exact, else with arbitrary-precision integers."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return _inner_products(left_float, right_float).astype(np.int64)
    products = _inner_products(left.astype(object), right.astype(object))
    return products.clip(_LOWEST + 1, _HIGHEST).astype(np.int64)
