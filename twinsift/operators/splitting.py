"""Split clusters in which transitive matches have merged different people.

Two ids conflict if they have different known birth dates, or if a reviewer has marked them as
different people. An id whose own rows disagree on the birth date is treated as having none.
Separating all conflicting ids by cutting the fewest edges is the multicut problem, which is NP-hard. The
resulting subclusters are always connected and conflict-free; the cut is small but not guaranteed minimal.

Every cluster is split by the same multilevel method. Equivalent ids are contracted into one node, and the
edge weight between two nodes is the number of links between their ids. Joins coarsen the graph along its
heaviest edges until at most ``CORE_NODES`` nodes remain. That core is then partitioned in a single task.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_xor,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    log2,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
    xxhash64,
)

from twinsift.functions.fields import null_if_unknown
from twinsift.operators.clusters import MatchGraph
from twinsift.operators.verdicts import PAIR, pairs_judged
from twinsift.plans import kernels
from twinsift.plans.lineage import materialize, release_spooled, spool
from twinsift.plans.skew import (
    group_into_buckets,
    skew_join,
    add_side_suffix,
    union_all,
)

CORE_NODES = 500
# Controls task size only; it does not affect results.
NODES_PER_TASK = 5_000

_NO_DAY = 2**31 - 1


def split_clusters(
    passengers: DataFrame, documents: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return every ``id`` with its passport cluster (``cluster_before``) and its subcluster after splitting.

    ``cluster_id`` is the smallest id in the subcluster. Clusters without conflicts are unchanged.
    """
    graph = MatchGraph.by_passport(passengers, documents).materialized()
    epoch_day = unix_date(null_if_unknown("birth_date"))
    birth_dates = passengers.groupBy("id").agg(
        when(F.min(epoch_day) == F.max(epoch_day), F.min(epoch_day)).alias("day")
    )
    ids = materialize(
        graph.clusters().select("id", "cluster_id").join(birth_dates, "id")
    )
    denied_pairs = materialize(
        _filter_pairs_with_same_value(
            pairs_judged(reviews, same_person=False), ids, "cluster_id"
        )
    )
    has_conflict = expr("min(day) < max(day) OR count(id_1) > 0 AS is_torn")
    conflicted_clusters = (
        union_all([ids, denied_pairs])
        .groupBy("cluster_id")
        .agg(has_conflict)
        .where("is_torn")
    )
    members = skew_join(
        graph.members.select("id", "group"),
        skew_join(ids, conflicted_clusters, ["cluster_id"], "left_semi"),
        ["id"],
    )

    subclusters = _assign_subclusters(
        materialize(members.fillna({"day": _NO_DAY})), denied_pairs, graph.adjacent
    )
    assignments = (
        passengers.select("id")
        .distinct()
        .join(ids, "id", "left")
        .join(subclusters, "id", "left")
    )
    return assignments.selectExpr(
        "id",
        "coalesce(cluster_id, id) AS cluster_before",
        "coalesce(part, cluster_id, id) AS cluster_id",
        "part IS NOT NULL AS was_split",
    )


def _assign_subclusters(
    members: DataFrame, denied_pairs: DataFrame, adjacent_groups: DataFrame
) -> DataFrame:
    """Return the subcluster (``part``) of each ``id``, given rows of ``id``, ``group``, ``day`` and ``cluster_id``."""
    groups = members.select("group").distinct()
    group_edges = adjacent_groups.selectExpr(
        "stack(2, group_1, group_2, group_2, group_1) AS (group, other)"
    )
    steps = materialize(
        groups.selectExpr("group", "group AS other").unionByName(
            skew_join(group_edges, groups, ["group"])
        )
    )
    nodes = spool(_collapse_equivalent_ids(members, denied_pairs, steps))
    for iteration in count():
        level = _GraphLevel.of(members, denied_pairs, nodes)
        oversized = level.within(col("nodes") > CORE_NODES)
        if (
            oversized.members.isEmpty()
            or (merges := spool(oversized.moves(steps, iteration))).isEmpty()
        ):
            break
        previous_nodes = nodes
        nodes = spool(_remap_nodes(nodes, merges))
        release_spooled(previous_nodes, merges)

    nodes = materialize(
        _remap_nodes(nodes, level.within(col("nodes") <= CORE_NODES).cut(steps))
    )
    return skew_join(
        nodes, nodes.groupBy("node").agg(F.min("id").alias("part")), ["node"]
    ).select("id", "part")


def _collapse_equivalent_ids(
    members: DataFrame, denied_pairs: DataFrame, steps: DataFrame
) -> DataFrame:
    """Assign one ``node`` to ids that have the same birth date and groups and are not in a denied pair.

    Groups that link no ids are ignored. Each set of groups is identified by a 128-bit fingerprint.
    """
    group_counts = (
        union_all([members, steps.where("group <> other")]).groupBy("group").count()
    )
    linked_members = skew_join(
        members, group_counts.where("count > 1"), ["group"], "left_semi"
    )
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "group")) for seed in (0, 1))
    ).alias("groups")
    denied_ids = (
        denied_pairs.selectExpr("stack(2, id_1, id_2) AS id")
        .distinct()
        .withColumn("own", col("id"))
    )
    id_attributes = (
        linked_members.groupBy("id", "day")
        .agg(fingerprint)
        .join(denied_ids, "id", "left")
    )
    signatures = id_attributes.select(
        "id", struct("day", "groups", "own").alias("kind")
    )
    return skew_join(
        signatures, signatures.groupBy("kind").agg(F.min("id").alias("node")), ["kind"]
    ).select("id", "node")


class _GraphLevel(NamedTuple):
    """One coarsening level: ``members`` has the count of ``ids`` per node and group, ``denied`` the denied node pairs.

    Both include the ``cluster_id`` and its number of ``nodes``; members also include the node's ``day``
    and its ``size`` in ids.
    """

    members: DataFrame
    denied: DataFrame

    @classmethod
    def of(
        cls, members: DataFrame, denied_pairs: DataFrame, nodes: DataFrame
    ) -> _GraphLevel:
        node_members = skew_join(members, nodes, ["id"])
        aggregates = F.min("day").alias("day"), count_distinct("id").alias("size")
        node_stats = node_members.groupBy("node", "cluster_id").agg(*aggregates)
        cluster_sizes = node_stats.groupBy("cluster_id").agg(
            F.count("*").alias("nodes")
        )
        node_stats = materialize(skew_join(node_stats, cluster_sizes, ["cluster_id"]))
        for side in (1, 2):
            denied_pairs = skew_join(
                denied_pairs, add_side_suffix(nodes, side), [f"id_{side}"]
            )
        denied_edges = denied_pairs.selectExpr(
            "stack(2, node_1, node_2, node_2, node_1) AS (node, target)"
        ).distinct()
        id_counts = node_members.groupBy("node", "group").agg(F.count("*").alias("ids"))
        return cls(
            materialize(skew_join(id_counts, node_stats, ["node"])),
            skew_join(denied_edges, node_stats, ["node"]),
        )

    def within(self, cluster_filter: Column) -> _GraphLevel:
        return _GraphLevel(
            self.members.where(cluster_filter), self.denied.where(cluster_filter)
        )

    def moves(self, steps: DataFrame, number: int) -> DataFrame:
        """Return one iteration of conflict-free merges as ``node`` and ``target``. Targets are never moved.

        Only a cluster's heavier merge proposals are considered, so weak edges survive until the final cut. A node
        is not moved if its strongest incoming proposal outweighs its own.
        """
        proposals = materialize(
            self._wishes(steps, number).withColumn(
                "magnitude", floor(log2("strength.weight"))
            )
        )
        thresholds = proposals.groupBy("cluster_id").agg(
            floor(avg("magnitude")).alias("usual")
        )
        heavy_proposals = skew_join(proposals, thresholds, ["cluster_id"]).where(
            "magnitude >= usual"
        )
        endpoints = heavy_proposals.selectExpr(
            "strength", "stack(2, node, false, target, true) AS (node, stays)"
        )
        fixed_nodes = (
            endpoints.groupBy("node")
            .agg(max_by("stays", "strength").alias("stays"))
            .where("stays")
            .select("node")
        )
        candidates = skew_join(heavy_proposals, fixed_nodes, ["node"], "left_anti")
        merges = materialize(
            skew_join(candidates, fixed_nodes.toDF("target"), ["target"]).selectExpr(
                "node AS id", "target"
            )
        )
        denied_pairs = self.denied.selectExpr("node AS id_1", "target AS id_2").where(
            "id_1 < id_2"
        )
        conflicts = _filter_pairs_with_same_value(denied_pairs, merges, "target")
        return skew_join(
            merges, conflicts.selectExpr("id_2 AS id"), ["id"], "left_anti"
        ).toDF("node", "target")

    def cut(self, steps: DataFrame) -> DataFrame:
        """Split each cluster in one task, mapping every ``node`` to its subcluster's smallest node (``target``)."""
        neighbors = self.members.selectExpr(
            "group AS other", "node AS target", "ids AS their_ids", "size AS their_size"
        )
        # Two ids connected through several groups still count as one link.
        weight = expr("least(sum(ids * their_ids), max(size * their_size))")
        edges = skew_join(
            skew_join(self.members, steps, ["group"]), neighbors, ["other"]
        )
        facts_by_type = {
            kernels.LINKED_TO: edges.groupBy("cluster_id", "node", "target").agg(
                weight
            ),
            kernels.BORN_ON: self.members.where(col("day") != _NO_DAY).select(
                "cluster_id", "node", "day", lit(1)
            ),
            kernels.APART_FROM: self.denied.select(
                "cluster_id", "node", "target", lit(1)
            ),
        }
        facts = union_all(
            df.toDF("cluster_id", "subject", "object", "weight").withColumn(
                "fact", lit(fact_type)
            )
            for fact_type, df in facts_by_type.items()
        )
        buckets = group_into_buckets(
            facts.distinct(), "cluster_id", self.members.count() // NODES_PER_TASK + 1
        )
        return buckets.applyInPandas(
            kernels.cut_clusters, "node bigint, leader bigint"
        ).toDF("node", "target")

    def _wishes(self, steps: DataFrame, number: int) -> DataFrame:
        """Propose merging each node into the group it has most links to, among ids with a compatible birth date.

        Node pairs are never enumerated: each group supplies two ``target`` candidates, resampled every iteration.
        """
        random_key = xxhash64("node", lit(number))
        compatible_days = explode(array_distinct(array("day", lit(_NO_DAY))))
        candidates = (
            self.members.withColumn("day", compatible_days)
            .groupBy(col("group").alias("other"), "day")
            .agg(
                F.sum("ids").alias("their_ids"),
                array(max_by("node", random_key), min_by("node", random_key)).alias(
                    "targets"
                ),
            )
        )
        candidates = candidates.withColumn("target", explode(array_distinct("targets")))
        edges = skew_join(
            skew_join(self.members, steps, ["group"]), candidates, ["other", "day"]
        ).where("node <> target")
        weight = expr("sum(ids * (their_ids - if(group = other, ids, 0))) AS weight")
        weighted_edges = edges.groupBy("cluster_id", "node", "target").agg(weight)
        allowed_edges = skew_join(
            weighted_edges, self.denied, ["node", "target"], "left_anti"
        )
        best_target = max_by(
            "target", struct("weight", xxhash64("target", lit(number)))
        ).alias("target")
        return allowed_edges.groupBy("cluster_id", "node").agg(
            best_target, F.max(struct("weight", random_key)).alias("strength")
        )


def _remap_nodes(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    return skew_join(nodes, merges, ["node"], "left").selectExpr(
        "id", "nvl(target, node) AS node"
    )


def _filter_pairs_with_same_value(
    pairs: DataFrame, ids: DataFrame, column: str
) -> DataFrame:
    """Return the pairs whose two ids have the same value in ``column``, along with that value."""
    left, right = (
        ids.select("id", column).toDF(id_column, column) for id_column in PAIR
    )
    return skew_join(
        skew_join(pairs.select(PAIR), left, ["id_1"]), right, ["id_2", column]
    )
