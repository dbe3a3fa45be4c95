"""Iterative match-and-merge entity resolution, run until convergence (Benjelloun et al., 2009).

Each id starts as a separate person. Two persons match if they have names within one edit per field
and share evidence: a valid document or a known birth date. After a merge, the name and the evidence
may come from different records, which finds links that pairwise record matching would miss. Merging
can only add matches, so the result is independent of merge order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from twinsift.functions.fields import NAME_FIELDS, is_known, all_not_null
from twinsift.operators.clusters import build_clusters
from twinsift.operators.pairs import each_field_pairs
from twinsift.operators.variants import get_document_identifiers
from twinsift.plans.blocks import SkewedBlocks, tiled_join
from twinsift.plans.lineage import materialize, release_spooled, spool
from twinsift.plans.skew import (
    find_common_members,
    filter_to_paired_owners,
    skew_join,
    add_side_suffix,
)

# A person's evidence is cross-joined with their names up to this many names. Above it, names are matched first.
MAX_NAMES_PER_CLUE = 500

_CLUE = ["kind", "value"]


def merge_until_stable(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``person_id`` (the smallest id of the merged person) and ``person_size``.

    ``merge_passes`` is the last pass that merged the person: 0 for a singleton, above 1 if earlier merges enabled new matches.
    """
    persons = (
        passengers.select("id")
        .distinct()
        .selectExpr("id", "id AS person_id", "0L AS merge_passes")
    )
    for pass_number, id_mapping in enumerate(
        _iter_merge_passes(passengers, documents), start=1
    ):
        persons = _remap_merged_ids(persons, id_mapping, "person_id").selectExpr(
            "id",
            "person_id",
            f"if(has_grown, {pass_number}, merge_passes) AS merge_passes",
        )
    persons = materialize(persons)
    person_sizes = persons.groupBy("person_id").agg(count("*").alias("person_size"))
    return skew_join(persons, person_sizes, ["person_id"]).select(
        "id", "person_id", "person_size", "merge_passes"
    )


def _iter_merge_passes(
    passengers: DataFrame, documents: DataFrame
) -> Iterator[DataFrame]:
    """Yield an ``id`` to ``cluster_id`` mapping of the persons merged in each pass, until no merges remain.

    Each pass merges entire connected components. Names are compared once, before the first pass. The
    passes then use name ids and reprocess only the evidence held by newly merged persons.
    """
    birth_dates = passengers.filter(is_known("birth_date")).selectExpr(
        "id", "'born' AS kind", "string(birth_date) AS value"
    )
    evidence = materialize(
        get_document_identifiers(passengers, documents).unionByName(birth_dates)
    )
    evidence = evidence.withColumn("has_grown", lit(True))
    names, similar_pairs = _index_names(passengers)
    to_release = ()
    while True:
        evidence = spool(_filter_shared_evidence(evidence))
        names = spool(
            skew_join(
                names, evidence.select("id").distinct(), ["id"], "left_semi"
            ).distinct()
        )
        release_spooled(*to_release)
        to_release = (evidence, names)
        active_evidence = evidence.filter("is_open").drop("is_open")
        skewed_persons = SkewedBlocks(names, names, ["id"], MAX_NAMES_PER_CLUE)
        links = _link_by_evidence_first(
            skewed_persons.outside(names), active_evidence, similar_pairs
        )
        if skewed_persons:
            links = links.union(
                _link_by_name_first(
                    skewed_persons.inside(names), names, active_evidence, similar_pairs
                )
            )
        id_mapping = spool(build_clusters(links).select("id", "cluster_id"))
        if id_mapping.isEmpty():
            release_spooled(*to_release, id_mapping)
            return
        yield id_mapping
        evidence = _remap_merged_ids(evidence.drop("is_open"), id_mapping, "id")
        names = _remap_merged_ids(names, id_mapping, "id").drop("has_grown")


def _index_names(passengers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the name ids (``name``) for each ``id``, and similar name pairs with the less frequent name as ``name_1``.

    Names that occur in only one record and have no similar name cannot produce a link, so they are dropped.
    """
    named_records = passengers.filter(all_not_null(NAME_FIELDS)).select(
        "id", *NAME_FIELDS
    )
    variants = named_records.groupBy(*NAME_FIELDS).agg(
        count("*").alias("count"), F.min("id").alias("id")
    )
    variants = materialize(variants.withColumn("name", monotonically_increasing_id()))
    ordered_pair_exprs = (
        f"if(count_1 <= count_2, name_{side}, name_{3 - side})" for side in (1, 2)
    )
    similar_pairs = materialize(
        each_field_pairs(variants.drop("id"))
        .selectExpr(*ordered_pair_exprs)
        .toDF("name_1", "name_2")
    )
    duplicate_names = skew_join(
        named_records, variants.filter("count > 1").drop("id"), NAME_FIELDS
    )
    paired_singletons = filter_to_paired_owners(
        variants.filter("count = 1").select("id", "name"), similar_pairs, "name"
    )
    return (
        duplicate_names.select("id", "name").unionByName(paired_singletons),
        similar_pairs,
    )


def _link_by_evidence_first(
    names: DataFrame, evidence: DataFrame, similar_pairs: DataFrame
) -> DataFrame:
    """Link persons to the smallest id in each (evidence, name) group, then link groups with equal evidence and similar names."""
    name_evidence = materialize(tiled_join(names, evidence, ["id"]))
    id_ranges = materialize(
        name_evidence.groupBy(*_CLUE, "name").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
    )
    fuzzy_links = skew_join(
        add_side_suffix(id_ranges, 1, _CLUE), similar_pairs, ["name_1"]
    )
    fuzzy_links = skew_join(
        fuzzy_links, add_side_suffix(id_ranges, 2, _CLUE), [*_CLUE, "name_2"]
    ).select("first_1", "first_2")
    duplicate_groups = id_ranges.filter(col("first") < col("last"))
    return (
        skew_join(name_evidence, duplicate_groups, [*_CLUE, "name"])
        .select("id", "first")
        .union(fuzzy_links)
    )


def _link_by_name_first(
    skewed_names: DataFrame,
    names: DataFrame,
    evidence: DataFrame,
    similar_pairs: DataFrame,
) -> DataFrame:
    """Link the persons in ``skewed_names`` by finding equal or similar names, then checking for shared evidence."""
    symmetric_pairs = similar_pairs.selectExpr(
        "stack(2, name_1, name_2, name_2, name_1) AS (name, other)"
    )
    candidate_names = (
        skew_join(skewed_names, symmetric_pairs, ["name"])
        .select("id", "other")
        .union(skewed_names.select("id", "name"))
    )
    pairs = tiled_join(
        materialize(candidate_names.distinct().toDF("id_1", "name")),
        add_side_suffix(names, 2, ["name"]),
        ["name"],
    )
    candidates = materialize(
        pairs.filter("id_1 <> id_2").select("id_1", "id_2").distinct()
    )
    return find_common_members(candidates, evidence, "id").select("id_1", "id_2")


def _filter_shared_evidence(evidence: DataFrame) -> DataFrame:
    """Keep evidence shared by multiple persons, since the rest can never produce a new link.

    ``is_open`` is true if any person with that evidence was just merged (``has_grown``).
    """
    evidence_status = evidence.groupBy(_CLUE).agg(
        (F.min("id") < F.max("id")).alias("is_shared"),
        F.max("has_grown").alias("is_open"),
    )
    return (
        skew_join(evidence, evidence_status.filter("is_shared"), _CLUE)
        .select("id", *_CLUE, "is_open")
        .distinct()
    )


def _remap_merged_ids(
    rows: DataFrame, id_mapping: DataFrame, id_column: str
) -> DataFrame:
    """Replace merged person ids in ``id_column`` with their cluster id and flag those rows with ``has_grown``."""
    joined = skew_join(
        rows, id_mapping.withColumnRenamed("id", id_column), [id_column], "left"
    )
    updated_columns = {
        id_column: coalesce("cluster_id", id_column),
        "has_grown": isnotnull("cluster_id"),
    }
    return joined.withColumns(updated_columns).drop("cluster_id")
