"""Compare how merging by each duplicate check would affect the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, monotonically_increasing_id

from twinsift.functions.fields import NAME_FIELDS, null_if_unknown, all_not_null
from twinsift.operators.clusters import MatchGraph, links_to_first_holder
from twinsift.operators.pairs import each_field_pairs
from twinsift.operators.variants import holders, passports, filter_shared_numbers
from twinsift.operators.verdicts import PAIR
from twinsift.plans.components import connected_components
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join, add_side_suffix, union_all

# Each node encodes an (id, case) pair as the id's surrogate key * _CASE_SLOTS + the case number.
_CASE_SLOTS = 16


def compare_merge_strategies(
    passengers: DataFrame, documents: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Report per check the person count after merging, the largest cluster size and how many have mixed birth dates.

    ``confirmed_joined`` and ``denied_joined`` count reviewer verdicts on pairs merged into one person. The graphs
    of all checks form a disjoint union, so connected components runs only once. Metrics are computed as deltas
    from the unmerged baseline, so only the ids that a check links need further processing.
    """
    links_by_case = _build_links_by_case(passengers, documents)
    birth_date = null_if_unknown("birth_date")
    ids = passengers.groupBy("id").agg(
        F.min(birth_date).alias("earliest"), F.max(birth_date).alias("latest")
    )
    ids = materialize(
        ids.withColumn("slots", monotonically_increasing_id() * _CASE_SLOTS)
    )
    edges = union_all(
        pairs.toDF(*PAIR).withColumn("case_no", lit(case_no))
        for case_no, pairs in links_by_case.items()
    )
    for side in (1, 2):
        edges = skew_join(
            edges.filter("id_1 <> id_2"),
            add_side_suffix(ids.select("id", "slots"), side),
            [f"id_{side}"],
        )
    components = connected_components(
        edges.selectExpr("slots_1 + case_no AS node_1", "slots_2 + case_no AS node_2")
    )

    case_sql = f"node % {_CASE_SLOTS}"
    decoded_nodes = components.selectExpr(
        f"{case_sql} AS case_no", f"node - {case_sql} AS slots", "component AS person"
    )
    assignments = materialize(decoded_nodes.join(ids, "slots").drop("slots"))
    merge_deltas = assignments.groupBy("case_no", "person").agg(
        expr("count(*) AS ids"),
        expr("1 - count(*) AS persons"),
        expr(
            "if(min(earliest) < max(latest), 1, 0) - count_if(earliest < latest) AS mixed"
        ),
    )
    left, right = (
        assignments.select("case_no", "person", col("id").alias(side)) for side in PAIR
    )
    merged_reviews = skew_join(
        skew_join(reviews.filter("id_1 <> id_2"), left, ["id_1"]),
        right,
        ["id_2", "case_no", "person"],
    )
    unmerged_stats = ids.selectExpr(
        "least(count(*), 1) AS ids",
        "count(*) AS persons",
        "count_if(earliest < latest) AS mixed",
    )
    same_id_reviews = skew_join(
        reviews.filter("id_1 = id_2"), ids.selectExpr("id AS id_1"), ["id_1"]
    ).select("same_person")
    baseline = union_all([unmerged_stats, same_id_reviews]).withColumn(
        "case_no", explode(lit(list(links_by_case)).cast("array<bigint>"))
    )
    return (
        union_all(
            [baseline, merge_deltas, merged_reviews.select("case_no", "same_person")]
        )
        .groupBy("case_no")
        .agg(
            expr("sum(persons) AS persons_count"),
            expr("max(ids) AS largest_person"),
            expr("sum(mixed) AS mixed_birth_persons"),
            expr("count_if(same_person) AS confirmed_joined"),
            expr("count_if(NOT same_person) AS denied_joined"),
        )
    )


def _build_links_by_case(
    passengers: DataFrame, documents: DataFrame
) -> dict[int, DataFrame]:
    """Return, for each check, enough id pairs to connect all its matches."""
    named_passengers = passengers.filter(all_not_null(NAME_FIELDS))
    names = materialize(
        named_passengers.groupBy(*NAME_FIELDS).agg(
            F.min("id").alias("first_id"), F.max("id").alias("last_id")
        )
    )
    same_name_links = skew_join(
        named_passengers, names.filter("first_id < last_id"), NAME_FIELDS
    )
    same_name_links = materialize(
        same_name_links.filter("id <> first_id").select("id", "first_id")
    )
    id_columns = ["first_id_1", "first_id_2"]
    similar_pairs = materialize(
        each_field_pairs(names.drop("last_id")).select(
            *id_columns, "firstname_distance", "total_distance"
        )
    )
    passport_holders = materialize(
        holders(
            passengers,
            filter_shared_numbers(passports(documents)),
            required=["firstname"],
        )
    )
    passport_graph = MatchGraph.of(
        passport_holders.filter(all_not_null(NAME_FIELDS)), ["doc_number"]
    ).materialized()
    return {
        1: same_name_links,
        2: passport_graph.members.select("id", "first_id"),
        3: same_name_links.union(
            similar_pairs.filter("firstname_distance = total_distance").select(
                id_columns
            )
        ),
        7: same_name_links.union(similar_pairs.select(id_columns)),
        8: links_to_first_holder(passport_holders, ["firstname", "doc_number"]),
        11: passport_graph.links(),
    }
