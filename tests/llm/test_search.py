"""Tests for dual-tree inner product search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clicktide.llm import queries
from clicktide.llm.cover_tree import SCALE_BASE, CoverTree, DualTreeSearch
from clicktide.llm.search import quantize, top_inner_products
from tests.support import assert_matches_sql, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in candidates.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def make_clustered_vectors(seed: int, count: int, width: int, noise: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-500, 500, (25, width))
    return centres[rng.integers(0, 25, count)] + rng.integers(
        -noise, noise + 1, (count, width)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(800), make_clustered_vectors(0, 800, 4, 60), leaf_size=4
    )
    for centre, radius, span, (child_start, child_end) in zip(
        tree.centres, tree.radii, tree.spans, tree.children
    ):
        assert (
            np.linalg.norm(tree.vectors[slice(*span)] - centre, axis=1).max() == radius
        )
        if child_start < child_end:
            assert (tree.centres[child_start] == centre).all()
            assert tree.radii[child_start:child_end].max() <= radius / SCALE_BASE
            distances = [
                math.dist(*pair)
                for pair in combinations(tree.centres[child_start:child_end], 2)
            ]
            assert min(distances) > radius / SCALE_BASE


@pytest.mark.parametrize(("width", "noise"), [(1, 1), (3, 0), (6, 10), (40, 900)])
def test_pruned_search_matches_brute_force(width, noise):
    vectors = make_clustered_vectors(width, 900, width, noise)
    ids = np.arange(900)[::-1]
    trees = (
        CoverTree.build(ids[subset], vectors[subset], 8)
        for subset in (slice(90), slice(None))
    )
    search = DualTreeSearch(
        *(CoverTree.from_bytes(t.to_bytes()) for t in trees), 4, skip_own=True
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force_top_k(
        {i: vectors_by_id[i] for i in ids[:90].tolist()}, vectors_by_id, 4
    )
    assert sorted(zip(*search.run())) == sorted(
        (q, i, score) for q, _, i, score in expected
    )
    assert noise > 10 or search.scored < 0.2 * 90 * 900


def test_handles_multiple_blocks_ties_and_edge_cases(spark):
    vectors_by_id = dict(enumerate(make_clustered_vectors(1, 200, 3, 2).tolist()))
    vectors_by_id |= {n: [7, 7, 7] for n in range(200, 300)} | {
        300: [],
        310: [0, 0, 0],
        320: [2**45 + 1],
    }
    edge_case_rows = [
        (5, vectors_by_id[5]),
        (None, [1, 1, 1]),
        (400, None),
        (410, [1, None, 1]),
    ]
    vectors = spark.createDataFrame(
        [*vectors_by_id.items(), *edge_case_rows], VECTOR_SCHEMA
    ).withColumn("block", lit("x"))
    result = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, 3, block_rows=40
    )
    assert collect_sorted_rows(result) == brute_force_top_k(
        {i: v for i, v in vectors_by_id.items() if i % 5 == 0}, vectors_by_id, 3
    )


def test_handles_few_candidates_score_overflow_and_empty_input(spark):
    vectors = spark.createDataFrame([(1, [2**62]), (2, [4])], VECTOR_SCHEMA)
    assert (
        collect_sorted_rows(top_inner_products(vectors, vectors, 5), "score")
        == [(2**63 - 1,)] * 2
    )
    assert top_inner_products(vectors, vectors.limit(0), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [[0.999, -0.001], [1.0, math.nan], [-math.inf], [None], None]
    vectors = spark.createDataFrame(list(zip(rows)), "v array<float>")
    assert collect_sorted_rows(vectors.select(quantize(col("v"), 256))) == [
        *[(None,)] * 4,
        ([255, -1],),
    ]


def test_query_matches_reference_sql(spark, shop_dir):
    result = queries.nearest_embeddings(spark, shop_dir)
    assert assert_matches_sql(result, shop_dir, queries.NEAREST_EMBEDDINGS_SQL)
