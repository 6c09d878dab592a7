"""Iterative graph algorithms implemented with joins and aggregations.

Graphs are given as ``memberships``: string columns ``node`` and ``link``. Nodes sharing a link are
neighbours. A link takes one row per member and is never expanded into all node pairs. Every
iteration is materialised in the shared folder to truncate lineage and survive executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.operators.joins import Lookup, join_lookup
from swipelake.session import checkpoint, checkpoint_and_measure, stage

_ORDERED_ITERATIONS = 3
_LAYERS_PER_PLAN = 16
_LINKS_PER_SHARD = 100_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node."""
    joined = _find_shared_links(memberships).join(memberships, "inner")
    return components_of_edges(joined, "node", "anchor")


def components_of_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Compute ``connected_components`` for edges between two columns of any orderable type.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    lowest-hashed node in its neighbourhood. The graph shrinks by a constant factor each time, so
    even a long chain takes a logarithmic number of iterations. The first iterations merge into the
    smallest node instead, which contracts a star centred on its smallest node in one step.
    """
    edges, edge_count = _distinct_edges(rows, one, other)
    labels = None
    for iteration in count():
        if edge_count == 0:
            break
        min_rank = F.least(
            _node_rank_key("low", iteration), _node_rank_key("high", iteration)
        ).alias("lowest")
        endpoints = edges.select(
            F.explode(F.array("low", "high")).alias("node"), min_rank
        )
        merges = Lookup(
            endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component")),
            ["node"],
        )
        contracted = merges.join(edges, node="low", component="new_low")
        contracted = merges.join(contracted, node="high", component="new_high")
        edges, edge_count = _distinct_edges(contracted, "new_low", "new_high")
        labels = merges.rows if labels is None else _relabel(labels, merges)
    return edges.toDF("node", "component") if labels is None else labels


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the source that sorts first. Breadth-first search runs until the frontier is empty.
    A layer's neighbours can only be in that layer or an adjacent one, so no visited set is needed.
    """
    memberships = checkpoint(
        _find_shared_links(memberships).join(memberships, "left_semi")
    )
    source_nodes = sources.toDF("node").distinct().withColumn("source", F.col("node"))
    previous = None
    frontier = Lookup(source_nodes, ["node"])
    layers = []
    for hops in count():
        layers.append(frontier.rows.select("node", F.lit(hops).alias("hops"), "source"))
        if frontier.row_count == 0:
            break
        if len(layers) == _LAYERS_PER_PLAN:
            layers = [stage(reduce(DataFrame.union, layers).hint("rebalance"))]
        links = _min_source_by_key(frontier.join(memberships, "inner"), "link")
        reached = _min_source_by_key(
            join_lookup(memberships, links, ["link"], "inner"), "node"
        )
        for visited in filter(None, (frontier, previous)):
            reached = visited.join(reached, "left_anti", source="known_source")
        previous = frontier
        frontier = Lookup(reached, ["node"])
    return reduce(DataFrame.union, layers)


def compute_link_pagerank(
    memberships: DataFrame, seeds: DataFrame, iterations: int, restart: float
) -> DataFrame:
    """Return each ``link`` with its ``size`` and personalised PageRank ``score``.

    Seed nodes in the graph share a total base score of 1. Each iteration weights a vertex's base
    score by ``restart`` and its neighbours' contributions by ``1 - restart``; each neighbour splits
    its score evenly. Scores alternate between the two sides of the bipartite node-link graph, so
    only the half of the updates that affects the final link scores is computed.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    edges = checkpoint(memberships.distinct())
    seed_nodes = seeds.toDF("node").distinct().withColumn("is_seed", F.lit(1.0))
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = degrees.join(seed_nodes, "node", "left")
    nodes, metrics = checkpoint_and_measure(nodes, seeds=F.count("is_seed"))
    base_score = F.coalesce("is_seed", F.lit(0.0)) / max(metrics["seeds"], 1)

    # Shuffle the edges once and reuse the partitioning; shard high-degree nodes to limit skew.
    num_shards = F.ceil(F.col("degree") / _LINKS_PER_SHARD)
    hot_nodes = nodes.filter(num_shards > 1).select("node", num_shards.alias("shards"))
    shard = F.zeroifnull(F.pmod(F.xxhash64("link"), "shards")).alias("shard")
    sharded = join_lookup(edges, hot_nodes, ["node"], load="shards").select(
        "node", shard, "link"
    )
    sharded = (
        sharded.repartition("node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )

    def propagate_to_links(scored_nodes: DataFrame, score: Column) -> Lookup:
        contributions = scored_nodes.select(
            "node",
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
            (score / F.col("degree")).alias("sent"),
        )
        by_link = sharded.join(contributions, ["node", "shard"]).groupBy("link")
        links = by_link.agg(
            F.count("*").alias("size"), ((1 - restart) * F.sum("sent")).alias("score")
        )
        return Lookup(links, ["link"], load="size")

    try:
        links = propagate_to_links(
            nodes, base_score if iterations % 2 else restart * base_score
        )
        for _ in range((iterations - 1) // 2):
            by_node = links.join(sharded, "inner").groupBy("node")
            inflow = by_node.agg(F.sum(F.col("score") / F.col("size")).alias("inflow"))
            score = restart * base_score + (1 - restart) * F.col("inflow")
            links = propagate_to_links(nodes.join(inflow, "node"), score)
    finally:
        sharded.unpersist()
    return links.rows


def _find_shared_links(memberships: DataFrame) -> Lookup:
    """Return links with more than one distinct node, each with its smallest node as ``anchor``."""
    links = memberships.groupBy("link").agg(
        F.min("node").alias("anchor"),
        F.max("node").alias("last"),
        F.count("*").alias("size"),
    )
    return Lookup(
        links.filter(F.col("anchor") != F.col("last")).drop("last"),
        ["link"],
        load="size",
    )


def _distinct_edges(rows: DataFrame, one: str, other: str) -> tuple[DataFrame, int]:
    edges = rows.filter(F.col(one) != F.col(other)).select(
        F.least(one, other).alias("low"), F.greatest(one, other).alias("high")
    )
    edges, metrics = checkpoint_and_measure(edges.distinct(), stage, edges=F.count("*"))
    return edges, metrics["edges"]


def _node_rank_key(node: str, iteration: int) -> Column:
    rank = (
        F.lit(0)
        if iteration < _ORDERED_ITERATIONS
        else F.xxhash64(F.lit(iteration), node)
    )
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))


def _relabel(labels: DataFrame, merges: Lookup) -> DataFrame:
    updated = merges.join(labels, node="component", component="new_component")
    updated = updated.select(
        "node", F.coalesce("new_component", "component").alias("component")
    )
    # Broadcast joins pipeline into one pass over the nodes, so only checkpoint after a shuffle.
    return updated if merges.fits_broadcast else checkpoint(updated)


def _min_source_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("source").alias("source"))
