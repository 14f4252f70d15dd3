"""Exact top-k search by inner product, with cover trees over both queries and data.

Both sides are partitioned into blocks of bounded size, and each block is indexed once. Each tile
(a pair of a query block and a data block) is searched with a dual-tree traversal that emits only
``k`` rows per query. Blocks are hash-partitioned by id, so even a vector that makes up a third of
the table causes no skew.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from clicktide.llm.cover_tree import CoverTree, DualTreeSearch
from clicktide.llm.tasks import Batches, flatten_list_array, map_batches, prepare
from clicktide.operators.ranking import top_n
from clicktide.session import get_shuffle_partitions

BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 2**21


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or not finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(values, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ranks start at 1 and ties go to the
    smaller ``vec_id``. ``skip_own`` excludes data rows that have the same id as the query.

    Rows with a null id, vector or component are ignored, and duplicate rows count once. Shorter
    vectors are zero-padded. Scores that overflow are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_trees, n_query_blocks = _build_index(queries, block_rows)
    data_trees, n_data_blocks = _build_index(data, block_rows)

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    tile_keys = ["query_block", "data_block"]
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced by size.
    n_partitions = min(
        4 * n_query_blocks * n_data_blocks,
        4 * get_shuffle_partitions(data.sparkSession),
    )
    query_side = query_trees.select(
        "block", explode_block_ids(n_data_blocks), "tree"
    ).toDF(*tile_keys, "queries")
    data_side = data_trees.select(
        explode_block_ids(n_query_blocks), "block", "tree"
    ).toDF(*tile_keys, "data")
    query_side, data_side = (
        side.repartition(n_partitions, *tile_keys) for side in (query_side, data_side)
    )
    tiles = query_side.join(data_side.hint("merge"), tile_keys)
    search_fn = partial(_search_tiles, k=k, skip_own=skip_own)
    candidates = map_batches(tiles, search_fn, "query_id long, vec_id long, score long")
    return top_n(candidates, ["query_id"], "score", "vec_id", k)


def _build_index(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return a ``block``/``tree`` DataFrame and the number of blocks, including empty ones."""
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    df = df.filter(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    n_rows, max_dim = df.agg(count("*"), F.max(size("vector"))).first()
    n_blocks = math.ceil(
        max(n_rows / block_rows, n_rows * (max_dim or 0) / BLOCK_COMPONENTS, 1)
    )
    bucketed = df.distinct().withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks))
    )
    prepare(vectors.sparkSession)
    return (
        bucketed.groupBy("block").applyInArrow(_build_tree, "block long, tree binary"),
        n_blocks,
    )


def _build_tree(block: pa.Table) -> pa.Table:
    offsets, components = flatten_list_array(block["vector"])
    dims = np.diff(offsets)
    vectors = np.zeros((len(block), dims.max()), np.int64)
    vectors[np.arange(dims.max()) < dims[:, None]] = components.to_numpy()
    tree = CoverTree.build(block["vec_id"].to_numpy(), vectors)
    return pa.table({"block": block["block"][:1], "tree": [tree.to_bytes()]})


def _search_tiles(batches: Batches, k: int, skip_own: bool) -> Batches:
    for batch in batches:
        for trees in zip(batch["queries"], batch["data"]):
            query_tree, data_tree = (
                CoverTree.from_bytes(tree.as_py()) for tree in trees
            )
            results = DualTreeSearch(query_tree, data_tree, k, skip_own).run()
            yield pa.record_batch(list(results), names=["query_id", "vec_id", "score"])
