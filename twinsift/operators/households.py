"""Group persons into households to distinguish relatives from duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, struct, year

from twinsift.functions.fields import extract_digits, has_nonzero_digit, null_if_unknown
from twinsift.operators.clusters import (
    build_clusters,
    links_to_first_holder,
    passport_clusters,
)
from twinsift.operators.variants import holders, filter_usable_passports
from twinsift.plans.blocks import tiled_join
from twinsift.plans.edit_join import fuzzy_join
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join

# A child listed on a parent's passport has a similar last name and was born at least a generation later.
MAX_SURNAME_DISTANCE = 2
MIN_GENERATION_GAP_YEARS = 16


def assign_households(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``person_id``, its ``household_id`` and the household's ``persons_count``.

    A person is a passport cluster. A household is a connected component of persons linked by shared phone numbers
    or parent-child passport sharing. The ``household_id`` is the smallest id in the household.
    """
    persons = materialize(
        passport_clusters(passengers, documents).selectExpr(
            "id", "cluster_id AS person_id"
        )
    )
    phones = passengers.filter(has_nonzero_digit("phone_number")).select(
        "id", extract_digits("phone_number").alias("phone")
    )
    links = persons.union(links_to_first_holder(phones, ["phone"])).union(
        _build_family_links(passengers, documents)
    )
    assignments = persons.join(build_clusters(links), "id", "left").withColumn(
        "household_id", coalesce("cluster_id", "id")
    )
    assignments = materialize(assignments.select("id", "person_id", "household_id"))
    household_sizes = assignments.groupBy("household_id").agg(
        count_if(col("id") == col("person_id")).alias("persons_count")
    )
    return skew_join(assignments, household_sizes, ["household_id"]).select(
        *assignments.columns, "persons_count"
    )


def _build_family_links(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Build id pairs that connect parents and children sharing a passport, without enumerating all pairs.

    Anyone a generation older than a holder with a given last name is also a generation older than the youngest one,
    and likewise for younger and oldest. Linking each id to just the youngest and oldest holder of each similar
    last name on its passport therefore preserves the connected components.
    """
    with_birth_year = passengers.withColumn("year", year(null_if_unknown("birth_date")))
    passport_holders = materialize(
        holders(
            with_birth_year, filter_usable_passports(documents), ["lastname", "year"]
        )
    )
    holder = struct("year", "id")
    lastname_key = ["doc_number", "lastname"]
    lastnames = materialize(
        passport_holders.groupBy(lastname_key).agg(
            array(F.min(holder), F.max(holder)).alias("extremes")
        )
    )
    similar_pairs = fuzzy_join(
        lastnames, lastnames, ["doc_number"], ["lastname"], MAX_SURNAME_DISTANCE
    )
    relatives = similar_pairs.selectExpr(
        "doc_number", "lastname_1 AS lastname", "explode(extremes_2) AS relative"
    ).distinct()
    parent_child_pairs = tiled_join(passport_holders, relatives, lastname_key).filter(
        f"abs(year - relative.year) >= {MIN_GENERATION_GAP_YEARS}"
    )
    return parent_child_pairs.select("id", col("relative.id").alias("relative"))
