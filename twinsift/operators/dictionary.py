"""Validate passenger names against the dictionary of known names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, struct

from twinsift.functions.fields import NAME_FIELDS
from twinsift.functions.measures import total
from twinsift.operators.variants import name_counts
from twinsift.plans.edit_join import fuzzy_join
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join, union_all

DICTIONARY_KEY = ["name_kind", "spelling"]


def count_field_values(passengers: DataFrame) -> DataFrame:
    """Return the ``records_count`` of each non-null ``spelling`` per name field (``name_kind``)."""
    values = passengers.unpivot([], list(NAME_FIELDS), *DICTIONARY_KEY).filter(
        "spelling IS NOT NULL"
    )
    return values.groupBy(DICTIONARY_KEY).agg(count("*").alias("records_count"))


def suggest_corrections(
    passengers: DataFrame, dictionary: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest dictionary spelling for each non-empty value missing from the dictionary.

    The suggestion is null if no spelling is within ``max_distance`` edits. Ties are broken by highest
    record count, then lexicographically.
    """
    values = materialize(
        union_all(
            [
                count_field_values(passengers),
                dictionary.selectExpr(*DICTIONARY_KEY, "true AS is_listed"),
            ]
        )
        .groupBy(DICTIONARY_KEY)
        .agg(
            total("records_count").alias("records_count"),
            (count("is_listed") > 0).alias("is_listed"),
        )
    )
    unknown_values = values.filter("NOT is_listed AND spelling <> ''")
    known_values = values.filter("is_listed").drop("is_listed")
    best_matches = (
        fuzzy_join(
            unknown_values.select(DICTIONARY_KEY),
            known_values,
            ["name_kind"],
            ["spelling"],
            max_distance,
        )
        .groupBy("name_kind", col("spelling_1").alias("spelling"))
        .agg(
            F.min(
                struct("spelling_distance", -col("records_count_2"), "spelling_2")
            ).alias("best")
        )
    )
    return unknown_values.join(best_matches, DICTIONARY_KEY, "left").selectExpr(
        "name_kind",
        "spelling AS observed",
        "records_count",
        "best.spelling_2 AS suggestion",
        "best.spelling_distance AS name_distance",
    )


def find_mixed_gender_names(passengers: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find full names where the dictionary lists one field as male and another as female.

    A dropped or added suffix causes this, and makes the record's last name identical to a relative's.
    """
    names = name_counts(passengers)
    for field in NAME_FIELDS:
        entries = dictionary.filter(col("name_kind") == field).select(
            "spelling", "gender"
        )
        names = skew_join(
            names, entries.toDF(field, f"{field}_gender"), [field], "left"
        )
    gender_columns = [f"{field}_gender" for field in NAME_FIELDS]
    is_mixed = array_contains(array(*gender_columns), "male") & array_contains(
        array(*gender_columns), "female"
    )
    return names.filter(is_mixed).select(*NAME_FIELDS, *gender_columns, "records_count")
