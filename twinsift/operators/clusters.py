"""Entity resolution: turn matched pairs into clusters of passenger ids and of name variants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from twinsift.functions.fields import (
    NAME_FIELDS,
    NAME_ORDER,
    extract_digits,
    has_nonzero_digit,
)
from twinsift.functions.measures import most_frequent
from twinsift.operators.pairs import each_field_pairs, find_one_field_pairs
from twinsift.operators.variants import (
    get_document_identifiers,
    holders,
    name_counts,
    filter_shared_numbers,
    filter_usable_passports,
)
from twinsift.plans.components import connected_components
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join
from twinsift.plans.traversal import compute_hops_from_roots


@dataclass(frozen=True)
class MatchGraph:
    """A compact graph of matching ids that avoids enumerating every pair.

    A group is one spelling of a name within one block, such as a passport number. Two ids are linked if
    they are ``members`` of the same group or of ``adjacent`` groups, whose names are within one edit in
    each field. Each group has a unique id, ``group``, and a minimum member id, ``first_id``.
    """

    groups: DataFrame
    members: DataFrame
    adjacent: DataFrame

    @classmethod
    def of(cls, records: DataFrame, block: Sequence[str]) -> MatchGraph:
        """Build the graph from distinct rows of ``id``, the blocking columns and a full name."""
        key = [*block, *NAME_FIELDS]
        records = materialize(records.select("id", *key))
        groups = records.groupBy(key).agg(F.min("id").alias("first_id"))
        groups = materialize(groups.withColumn("group", monotonically_increasing_id()))
        adjacent = each_field_pairs(groups, block)
        members = skew_join(records, groups, key).select("id", "group", "first_id")
        return cls(
            groups,
            members,
            adjacent.select("group_1", "group_2", "first_id_1", "first_id_2"),
        )

    @classmethod
    def by_passport(cls, passengers: DataFrame, documents: DataFrame) -> MatchGraph:
        """Link ids that share a usable passport number and have similar names."""
        return cls.of(
            holders(passengers, filter_usable_passports(documents)), ["doc_number"]
        )

    def materialized(self) -> MatchGraph:
        """Return a copy of the graph with its DataFrames materialized for reuse."""
        return MatchGraph(
            self.groups, materialize(self.members), materialize(self.adjacent)
        )

    def links(self) -> DataFrame:
        """Return an edge list that preserves connectivity, with one id pair per membership and per adjacency."""
        return self.members.select("id", "first_id").union(
            self.adjacent.select("first_id_1", "first_id_2")
        )

    def clusters(self) -> DataFrame:
        """Return ``id``, ``cluster_id`` (the smallest id) and ``cluster_size`` for every linked id."""
        return build_clusters(self.links())


def build_clusters(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge list as ``id``, ``cluster_id`` and ``cluster_size``."""
    return connected_components(edges.toDF("node_1", "node_2")).toDF(
        "id", "cluster_id", "cluster_size"
    )


def add_singleton_clusters(clusters: DataFrame, passengers: DataFrame) -> DataFrame:
    """Add a singleton cluster for every unclustered passenger id."""
    assignments = passengers.select("id").distinct().join(clusters, "id", "left")
    return assignments.selectExpr(
        "id",
        "nvl(cluster_id, id) AS cluster_id",
        "nvl(cluster_size, 1) AS cluster_size",
    )


def links_to_first_holder(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Link each ``id`` to the smallest id with the same key (``first_id``), so edges grow linearly with rows."""
    records = materialize(records)
    id_ranges = records.groupBy(*key).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return (
        skew_join(records, id_ranges.filter("first_id < last_id"), key)
        .filter("first_id < id")
        .select("first_id", "id")
    )


def passport_clusters(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign every passenger id to a cluster by transitively matching similar names on a shared passport."""
    passport_holders = holders(
        passengers, filter_shared_numbers(filter_usable_passports(documents))
    )
    return add_singleton_clusters(
        MatchGraph.of(passport_holders, ["doc_number"]).clusters(), passengers
    )


def compute_chain_depths(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each clustered id's hop count from the cluster root (its smallest id) and its predecessor on that path.

    The higher ``hops`` is, the more a record may differ from the one it would be merged into.
    """
    graph = MatchGraph.by_passport(passengers, documents).materialized()
    members = skew_join(graph.members, graph.clusters(), ["id"]).select(
        "id", "group", "cluster_id"
    )
    paths = compute_hops_from_roots(
        materialize(members.toDF("node", "group", "root")), graph.adjacent
    )
    return paths.selectExpr("node AS id", "root AS cluster_id", "hops", "via AS via_id")


def cluster_by_identifiers(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign every passenger id to a group by transitively matching documents and phone numbers, ignoring names."""
    phones = passengers.filter(has_nonzero_digit("phone_number")).select(
        "id", lit("phone").alias("kind"), extract_digits("phone_number").alias("value")
    )
    edges = links_to_first_holder(
        get_document_identifiers(passengers, documents).unionByName(phones),
        ["kind", "value"],
    )
    return add_singleton_clusters(build_clusters(edges), passengers).toDF(
        "id", "group_id", "group_size"
    )


def cluster_name_variants(passengers: DataFrame) -> DataFrame:
    """Cluster full names transitively by single typos and return each with its cluster's most frequent spelling."""
    names = materialize(
        name_counts(passengers).withColumn("node", monotonically_increasing_id())
    )
    members = materialize(
        names.join(connected_components(find_one_field_pairs(names)), "node")
    )
    cluster_stats = members.groupBy("component").agg(
        most_frequent(NAME_ORDER, by="records_count").alias("main"),
        F.sum("records_count").alias("family_records"),
    )
    return skew_join(members, cluster_stats, ["component"]).selectExpr(
        *NAME_FIELDS,
        "records_count",
        *(f"main.{field} AS main_{field}" for field in NAME_FIELDS),
        "component_size AS family_names",
        "family_records",
    )
