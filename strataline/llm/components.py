"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataline.operators.joins import join_summary
from strataline.sources.storage import materialize

ORDERED_STEPS = 4


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one per node while preserving connectivity, so that tasks do not emit dense clusters."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return nodes[roots][is_non_root], nodes[is_non_root]


def _deduplicate_edges(edges_df: DataFrame, left: str, right: str) -> DataFrame:
    canonical_df = edges_df.select(
        F.least(left, right).alias("left"), F.greatest(left, right).alias("right")
    )
    return materialize(canonical_df.filter(F.col("left") != F.col("right")).distinct())


def _choose_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest rank among itself and its neighbours.

    Hash-based ranks are reused for two iterations, which is enough to contract any star. The first `ORDERED_STEPS`
    iterations rank by node id instead, so the stars produced by `compute_spanning_edges` contract immediately.
    """
    endpoints = F.array("left", "right")
    candidates_df = edges_df.withColumn("node", F.explode(endpoints)).withColumn(
        "choice", F.explode(endpoints)
    )
    leader = F.min_by(
        "choice",
        (
            F.xxhash64(F.lit(iteration // 2), "choice")
            if iteration >= ORDERED_STEPS
            else "choice"
        ),
    )
    return materialize(candidates_df.groupBy("node").agg(leader.alias("leader")))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`left`, `right`) to another node with its `component`, a representative node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into their neighbours.
    With fresh random ranks this is expected to shrink any graph by a constant factor, so even long chains converge in a
    logarithmic number of iterations. Each iteration is checkpointed, and there is no iteration limit.
    """
    edges_df = _deduplicate_edges(edges_df, "left", "right")
    leader_dfs = []
    while not leader_dfs or not edges_df.isEmpty():
        leader_dfs.append(leaders_df := _choose_leaders(edges_df, len(leader_dfs)))
        for endpoint in ("left", "right"):
            edges_df = join_summary(
                edges_df, leaders_df.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
            )
        edges_df = _deduplicate_edges(edges_df, "left_leader", "right_leader")
    components_df = leader_dfs.pop().toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        joined_df = join_summary(
            leaders_df, components_df.toDF("leader", "component"), ["leader"], "left"
        )
        components_df = materialize(
            joined_df.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components_df
