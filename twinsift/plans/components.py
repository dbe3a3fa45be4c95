"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from twinsift.functions.measures import explode_records
from twinsift.plans.kernels import label_components
from twinsift.plans.lineage import materialize, release_spooled, spool
from twinsift.plans.skew import skew_join, add_side_suffix

# Once the contracted graph has at most this many edges (16 MB), it is finished in a single task.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``component_size`` for each node of the bigint edges ``node_1``-``node_2``.

    A component's ID is its smallest node. Nodes that have only self-loops are excluded.

    Each iteration assigns every node a leader, the lowest-ranked of itself and its neighbours, and
    rewrites the edges to connect those leaders. Because ranks are re-randomized in each iteration, the
    graph shrinks by a constant factor regardless of its shape (Bögeholz, Brand and Todor, 2020), so a
    chain of a million records needs only a few iterations. Each iteration is an aggregation with
    map-side combining plus two skew joins, so a single giant component also scales well.
    """
    edges = materialize(
        edges.where(col("node_1") != col("node_2")).select("node_1", "node_2")
    )
    leader_maps = []
    for iteration in count():
        leader_maps.append(materialize(_select_leaders(edges, iteration)))
        previous_edges = edges
        edges = spool(_contract_edges(edges, leader_maps[-1]))
        release_spooled(previous_edges)
        if (edge_count := edges.count()) <= TASK_EDGES:
            break
    if edge_count:
        single_group = edges.groupBy(lit(True).alias("_all"))
        leader_maps.append(
            single_group.applyInPandas(label_components, "node bigint, leader bigint")
        )

    labels = leader_maps.pop()
    while leader_maps:
        final_leaders = labels.select(
            col("node").alias("leader"), col("leader").alias("_final")
        )
        joined = skew_join(leader_maps.pop(), final_leaders, ["leader"], "left")
        labels = materialize(
            joined.select("node", coalesce("_final", "leader").alias("leader"))
        )
    release_spooled(edges)
    summary = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, summary, ["leader"]).select(
        "node", "component", "component_size"
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader.

    The first iteration ranks by node ID, which collapses the star graphs that callers build around a minimum node.
    """
    src, dst = col("node_1"), col("node_2")
    rank = (
        (lambda node: xxhash64(node, lit(iteration)))
        if iteration
        else (lambda node: node)
    )
    candidate = when(rank(src) < rank(dst), src).otherwise(dst)
    candidates = edges.select(
        explode_records(
            {"node": endpoint, "offer": candidate} for endpoint in (src, dst)
        )
    )
    return candidates.groupBy("node").agg(
        min_by("offer", rank(col("offer"))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in (1, 2):
        edges = skew_join(edges, add_side_suffix(leaders, side), [f"node_{side}"])
    endpoints = ("leader_1", "leader_2")
    cross_edges = edges.where(col("leader_1") != col("leader_2"))
    return cross_edges.select(
        least(*endpoints).alias("node_1"), greatest(*endpoints).alias("node_2")
    ).distinct()
