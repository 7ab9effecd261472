"""Iterative graph algorithms implemented as joins and aggregations over an edge list.

Every iteration is checkpointed to shared storage, which truncates the lineage and limits
recomputation after an executor loss to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from casemart.functions.kpis import sum_or_zero
from casemart.operators.joins import lookup, materialize_and_measure
from casemart.sources.storage import materialize, stage


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("source") != col("target"))
    return non_loop_edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    ).distinct()


def _relabel(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader; nodes without a leader are unchanged."""
    joined = lookup(df, leaders.toDF(node_col, "_leader"), node_col)
    return joined.withColumn(node_col, coalesce("_leader", node_col)).select(df.columns)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Set the `component` of each `node` to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), c).alias("hash"), col(c).alias("node"))
        for c in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _find_min_targets(edges: DataFrame) -> DataFrame:
    """Set the `component` of each `node` to its smallest target, or to itself if it has no outgoing edges."""
    endpoints = stack(lit(2), "source", "target", "target", lit(None)).alias(
        "node", "offer"
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(coalesce(F.min("offer"), "node").alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another node with its `component`, identified by one of its members.

    `edges` has `source` and `target`. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): every node merges into the neighbour with
    the lowest hash, so the graph shrinks by a constant factor per iteration, even along a chain.
    An initial pass merges sources into their targets, which resolves inward-pointing star graphs in one step.
    """
    edges = stage(
        edges.select("source", "target").filter(col("source") != col("target"))
    )
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        leaders = stage(
            _elect_leaders(edges, seed=len(contractions))
            if contractions
            else _find_min_targets(edges)
        )
        contractions.append(leaders)
        edges = stage(
            _simplify_edges(
                _relabel(_relabel(edges, "source", leaders), "target", leaders)
            )
        )
    components = contractions.pop()
    while contractions:
        components = _relabel(contractions.pop(), "component", components)
    return components


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    """Compute the weighted in-degree (`weight_in`) and out-degree (`weight_out`) of each `node`."""
    endpoints = stack(lit(2), "source", lit(False), "target", lit(True)).alias(
        "node", "is_target"
    )
    is_target = col("is_target")
    weight = col("weight")
    return (
        edges.select(endpoints, weight)
        .groupBy("node")
        .agg(
            sum_or_zero(when(is_target, weight)).alias("weight_in"),
            sum_or_zero(when(~is_target, weight)).alias("weight_out"),
        )
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank on `edges` (`source`, `target`, `weight`) for a fixed number of iterations.

    Returns `node`, `weight_in`, `weight_out` and `rank`. The rank of dangling nodes (no outgoing edges)
    is redistributed evenly over all nodes, so the ranks always sum to 1. If the nodes are small enough
    to broadcast, the edges are never shuffled.
    """
    edges = materialize(edges)
    nodes, can_broadcast = materialize_and_measure(_compute_node_weights(edges))
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.withColumn("rank", lit(0.0))

    def join_on_source(df: DataFrame, node_values: DataFrame) -> DataFrame:
        source_values = node_values.withColumnRenamed("node", "source")
        return lookup(
            df,
            broadcast(source_values) if can_broadcast else source_values,
            "source",
            "inner",
        )

    transition_prob = col("weight") / col("weight_out")
    transitions = join_on_source(edges, nodes).select(
        "source", "target", transition_prob.alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges from being dropped in each iteration.
    self_loops = nodes.filter(col("weight_in") == 0).select("node", "node", lit(0.0))
    transitions = materialize(transitions.union(self_loops))
    ranks = nodes.select("node", lit(1 / num_nodes).alias("rank"))
    for _ in range(iterations):
        observation = Observation()
        contributions = join_on_source(transitions, ranks).groupBy(
            col("target").alias("node")
        )
        contributions = contributions.agg(
            (F.sum(col("rank") * col("share")) * damping).alias("rank")
        )
        contributions = materialize(
            contributions.observe(observation, sum_or_zero("rank").alias("total"))
        )
        ranks = contributions.withColumn(
            "rank", col("rank") + (1 - observation.get["total"]) / num_nodes
        )
    return nodes.join(ranks, "node")
