"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to a scratch table, so lineage stays short and a lost executor
costs at most one iteration. Joins on hot keys, such as an office gateway or the home page, are
salted.

Connected components and shortest paths take *memberships*: distinct ``member`` and ``group`` rows,
where members of the same group are adjacent. Pairwise edges within a group are never generated.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from clicktide.operators.skew import HotKeys, salted_join
from clicktide.storage import ScratchSpace, materialize, create_scratch_folder


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component`` (the smallest member) and component ``size``.

    Each iteration merges every node into the node with the lowest random priority within two hops.
    The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic
    number of iterations (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
    Contractions", 2018).
    """
    memberships = materialize(memberships, "memberships")
    edges = materialize(_build_star_edges(memberships), "edges")
    leader_mappings = []
    while not edges.isEmpty():
        hot_nodes = HotKeys.find(edges, ["node"])
        leaders = materialize(
            _select_leaders(edges, hot_nodes, seed=len(leader_mappings)), "leaders"
        )
        edges = materialize(_contract_edges(edges, leaders, hot_nodes), "edges")
        leader_mappings.append(leaders)

    members = memberships.select(col("member").alias("node")).distinct()
    all_mappings = [
        materialize(members.withColumn("leader", col("node")), "members"),
        *leader_mappings,
    ]
    roots = materialize(reduce(_update_roots, reversed(all_mappings)), "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    labeled_nodes = salted_join(roots, components, ["leader"])
    return labeled_nodes.select(col("node").alias("member"), "component", "size")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its nearest ``source`` and the distance in ``hops``.

    ``sources`` must contain distinct members, and ties go to the smallest source. The breadth-first
    search runs until the frontier is empty. An edge is dropped once its member or group has been
    visited, so each hop joins only the unexplored graph. Each level is appended to the same table.
    """
    spark = sources.sparkSession
    min_source = F.min("source").alias("source")
    levels_path = create_scratch_folder(spark, "levels")
    frontier = sources.select("member", col("member").alias("source"))
    schema = frontier.schema
    with ScratchSpace() as scratch:
        edges = stored_edges = scratch.store(memberships, "links")
        hot_members = HotKeys.find(edges, ["member"])
        hot_groups = HotKeys.find(edges, ["group"])
        for hops in count():
            frontier.write.parquet(f"{levels_path}/hops={hops}")
            frontier = spark.read.schema(schema).parquet(f"{levels_path}/hops={hops}")
            if frontier.isEmpty():
                break
            joined = salted_join(edges, frontier, ["member"], "left", hot_members)
            reached_groups = (
                joined.groupBy("group").agg(min_source).filter(isnotnull("source"))
            )
            unvisited = joined.filter(isnull("source")).drop("source")
            labeled_edges = scratch.store(
                salted_join(unvisited, reached_groups, ["group"], "left", hot_groups)
            )
            scratch.release(stored_edges)
            frontier = (
                labeled_edges.filter(isnotnull("source"))
                .groupBy("member")
                .agg(min_source)
            )
            edges, stored_edges = (
                labeled_edges.filter(isnull("source")).drop("source"),
                labeled_edges,
            )
    levels = spark.read.schema(f"{schema.toDDL()}, hops int").parquet(levels_path)
    return levels.select("member", "hops", "source")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. The scores sum to 1.

    ``edges`` has one row per ``node`` and ``target``, with a ``weight``. Dangling nodes (those
    without outgoing edges) distribute their score evenly across all nodes. That contribution is the
    same for every node, so it is tracked as a scalar instead of being shuffled.
    """
    nodes = materialize(nodes, "nodes")
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    edges = materialize(edges, "edges")
    hot_nodes = HotKeys.find(edges, ["node"])
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    normalized_weight = (col("weight") / col("outgoing")).alias("share")
    transitions = salted_join(edges, out_weights, ["node"], hot=hot_nodes).select(
        "node", "target", normalized_weight
    )
    transitions = materialize(transitions, "shares")

    inflows = nodes.withColumn("inflow", lit(0.0)).filter(lit(False))
    damped_inflow = damping * zeroifnull("inflow")
    base_score = 1 / node_count
    for _ in range(iterations):
        contributions = salted_join(transitions, inflows, ["node"], "left", hot_nodes)
        next_inflows = contributions.groupBy(col("target").alias("node")).agg(
            F.sum(col("share") * (base_score + damped_inflow)).alias("inflow")
        )
        inflows = materialize(next_inflows, "inflows")
        total_inflow = inflows.agg(F.sum("inflow")).first()[0] or 0.0
        base_score = (1 - damping * total_inflow) / node_count
    return nodes.join(inflows, "node", "left").select(
        "node", (base_score + damped_inflow).alias("score")
    )


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build edges in both directions between each member and the smallest member of its group."""
    centres = memberships.groupBy("group").agg(F.min("member").alias("centre"))
    member, centre = col("member"), col("centre")
    to_centre = struct(member.alias("node"), centre.alias("other"))
    from_centre = struct(centre.alias("node"), member.alias("other"))
    pairs = salted_join(memberships, centres, ["group"]).filter(member != centre)
    return pairs.select(inline(array(to_centre, from_centre))).distinct()


def _select_leaders(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    def priority_key(column: str) -> Column:
        priority = xxhash64(lit(seed), column)
        return struct(priority.alias("priority"), col(column).alias("id"))

    one_hop_min = edges.groupBy("node").agg(
        F.min(least(priority_key("node"), priority_key("other"))).alias("best")
    )
    return (
        salted_join(edges, one_hop_min, ["node"], hot=hot_nodes)
        .groupBy(col("other").alias("node"))
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, reversing the edge on each pass."""
    for _ in range(2):
        edges = salted_join(edges, leaders, ["node"], hot=hot_nodes).select(
            col("other").alias("node"),
            col("leader").alias("other"),
            col("node").alias("was"),
        )
    return edges.select("node", "other").filter(col("node") != col("other")).distinct()


def _update_roots(roots: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map each node to its leader's root. A leader with no entry in ``roots`` is itself a root."""
    leader_roots = roots.select(
        col("node").alias("leader"), col("leader").alias("root")
    )
    joined = salted_join(leaders, leader_roots, ["leader"], "left")
    return joined.select("node", coalesce("root", "leader").alias("leader"))
