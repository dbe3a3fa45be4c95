"""Shortest paths in a graph defined by group memberships rather than an explicit edge list."""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from twinsift.functions.measures import total
from twinsift.plans.kernels import walk_groups
from twinsift.plans.lineage import materialize, spool
from twinsift.plans.skew import group_into_buckets, skew_join, union_all

# A component with up to this many unvisited memberships and adjacencies is traversed within a single task.
TASK_ROWS = 500_000


def compute_hops_from_roots(members: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Return each node's ``root``, shortest distance from it (``hops``) and smallest predecessor (``via``).

    ``members`` has ``node``, ``group`` and the ``root`` of the node's connected component; ``group_edges``
    has pairs ``group_1``, ``group_2``. Two nodes are neighbours if they are in the same or in adjacent
    groups. Node-level edges are never materialized, so a group of a million nodes costs a million rows.

    Small components, which may be long chains, are distributed across tasks and traversed locally. Large
    ones use a join-based breadth-first search that writes only each new level, until the unvisited part
    fits in a task. The remaining size is checked each time the depth doubles.
    """
    graph = _Graph.of(members, group_edges)
    frontier = (
        members.select("root")
        .distinct()
        .selectExpr("root AS node", "root", "0L AS hops")
    )
    levels, local_paths = [frontier], []
    for depth in count():
        if depth.bit_count() <= 1:
            remaining = graph.from_frontier_on(frontier, levels[:-1])
            sizes = (
                remaining.members.select("root")
                .union(remaining.steps.select("root"))
                .groupBy("root")
                .count()
            )
            is_large = col("count") > TASK_ROWS
            small_rows, large_count = sizes.agg(
                total(when(~is_large, col("count"))), count_if(is_large)
            ).first()
            if not large_count:
                return union_all(
                    [
                        *levels,
                        *local_paths,
                        remaining.walked_in_tasks(small_rows, depth),
                    ]
                )
            large_roots = spool(sizes.where(is_large).select("root"))
            if small_rows:
                local_paths.append(
                    remaining.with_roots(large_roots, "left_anti").walked_in_tasks(
                        small_rows, depth
                    )
                )
            frontier = skew_join(frontier, large_roots, ["root"], "left_semi")
        # The graph is undirected, so a neighbour is unvisited unless it is in the current or previous level.
        next_level = skew_join(
            graph.neighbours(frontier), union_all(levels[-2:]), ["node"], "left_anti"
        )
        frontier = spool(
            next_level.selectExpr("node", "root", f"{depth + 1}L AS hops", "via")
        )
        levels.append(frontier)


class _Graph(NamedTuple):
    """Node-to-group memberships, and the edges (``steps``) from each group to itself or an adjacent ``other``."""

    members: DataFrame
    steps: DataFrame

    @classmethod
    def of(cls, members: DataFrame, group_edges: DataFrame) -> _Graph:
        groups = members.selectExpr("group AS group_1", "root").distinct()
        self_loops = groups.selectExpr("root", "group_1 AS group", "group_1 AS other")
        symmetric_edges = skew_join(group_edges, groups, ["group_1"]).selectExpr(
            "root", "stack(2, group_1, group_2, group_2, group_1) AS (group, other)"
        )
        return cls(members, materialize(self_loops.unionByName(symmetric_edges)))

    def with_roots(self, roots: DataFrame, how: str) -> _Graph:
        return _Graph(*(skew_join(df, roots, ["root"], how) for df in self))

    def from_frontier_on(
        self, frontier: DataFrame, visited_levels: list[DataFrame]
    ) -> _Graph:
        """Return the remaining subgraph of the components with a frontier, adding ``is_frontier`` to each member."""
        if not visited_levels:
            return _Graph(
                self.members.selectExpr("*", "node = root AS is_frontier"), self.steps
            )
        members = skew_join(
            self.members, frontier.select("root").distinct(), ["root"], "left_semi"
        )
        members = skew_join(members, union_all(visited_levels), ["node"], "left_anti")
        with_hops = skew_join(
            members, frontier.select("node", "hops"), ["node"], "left"
        )
        edges = skew_join(
            self.steps, members.select("group").distinct(), ["group"], "left_semi"
        )
        return _Graph(
            with_hops.selectExpr(
                "node", "group", "root", "hops IS NOT NULL AS is_frontier"
            ),
            edges,
        )

    def walked_in_tasks(self, rows: int, depth: int) -> DataFrame:
        """Compute paths within tasks for all nodes beyond the frontier, which is ``depth`` hops from the roots."""
        members, edges = (
            group_into_buckets(df, "root", rows // TASK_ROWS + 1) for df in self
        )
        paths = members.cogroup(edges).applyInPandas(
            walk_groups, "node bigint, root bigint, hops bigint, via bigint"
        )
        return paths.withColumn("hops", col("hops") + depth)

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return the neighbours of ``nodes``, each with its smallest source node as ``via``."""
        min_via = F.min("via").alias("via")
        sources = (
            skew_join(self.members, nodes, ["node"], "left_semi")
            .groupBy("group")
            .agg(F.min("node").alias("via"))
        )
        targets = (
            skew_join(self.steps, sources, ["group"])
            .groupBy(col("other").alias("group"))
            .agg(min_via)
        )
        return (
            skew_join(self.members, targets, ["group"])
            .groupBy("node", "root")
            .agg(min_via)
        )
