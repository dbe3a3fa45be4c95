"""Reports that help distinguish true duplicates from false positives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    length,
    when,
)

from twinsift.functions.edits import distance_up_to, first_difference, letter_at
from twinsift.functions.fields import (
    NAME_FIELDS,
    NAME_ORDER,
    null_if_unknown,
    all_not_null,
    sum_of,
)
from twinsift.functions.measures import most_frequent, explode_records
from twinsift.operators.pairs import total_edit_pairs
from twinsift.operators.variants import (
    aggregate_document_holders,
    holders,
    filter_usable_passports,
)
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join


def summarize_namesakes(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the distinct birth dates and passports for each full name shared by multiple passengers.

    A single birth date and passport suggest one person; many suggest different people with the same name.
    """
    name_key = list(NAME_FIELDS)
    records = passengers.filter(all_not_null(name_key)).select(
        *name_key, "id", null_if_unknown("birth_date").alias("birth_date")
    )
    shared_names = (
        records.groupBy(name_key)
        .agg(count_distinct("id").alias("passengers_count"))
        .filter("passengers_count > 1")
    )
    records = materialize(skew_join(records, shared_names, name_key).distinct())

    birth_date_stats = (
        records.groupBy(*name_key, "passengers_count", "birth_date")
        .agg(count("birth_date").alias("ids"))
        .groupBy(*name_key, "passengers_count")
        .agg(
            count("birth_date").alias("birth_dates_count"),
            F.max("ids").alias("largest_birth_date_group"),
        )
    )
    passport_holders = holders(records, filter_usable_passports(documents))
    passport_counts = passport_holders.groupBy(name_key).agg(
        count_distinct("doc_number").alias("passports_count")
    )
    return birth_date_stats.join(passport_counts, name_key, "left").fillna(
        0, ["passports_count"]
    )


def find_passport_conflicts(
    passengers: DataFrame, documents: DataFrame, typo_distance: int = 3
) -> DataFrame:
    """Find passport numbers shared by passengers whose names differ too much to be typos.

    Each name is compared with the passport's most frequent name, by passenger count.
    """
    passport_holders = materialize(
        holders(passengers, filter_usable_passports(documents))
    )
    shared_passports = (
        passport_holders.groupBy("doc_number")
        .agg(count_distinct("id").alias("holders"))
        .filter("holders > 1")
    )
    names = materialize(
        aggregate_document_holders(
            skew_join(passport_holders, shared_passports, ["doc_number"])
        )
    )
    most_frequent_names = names.groupBy("doc_number").agg(
        most_frequent(NAME_ORDER, by="passengers_count").alias("leader")
    )

    distances = [
        distance_up_to(col(field), col("leader")[field], typo_distance)
        for field in NAME_FIELDS
    ]
    is_conflict = (least(*distances) < 0) | (sum_of(distances) > typo_distance)
    return (
        skew_join(names, most_frequent_names, ["doc_number"])
        .groupBy(
            col("doc_number").alias("passport_number"),
            *(col("leader")[field].alias(field) for field in NAME_FIELDS),
            col("holders").alias("passengers_count"),
        )
        .agg(
            count("*").alias("names_count"),
            count_if(is_conflict).alias("conflicting_names_count"),
        )
        .filter("conflicting_names_count > 0")
    )


def count_typos(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Count character substitutions and insertions/deletions among names one edit apart on the same usable passport."""
    names = materialize(
        holders(passengers, filter_usable_passports(documents))
        .select("doc_number", *NAME_FIELDS)
        .distinct()
    )
    field_records = (
        {
            "differing_field": field,
            "first": col(f"{field}_1"),
            "second": col(f"{field}_2"),
        }
        for field in NAME_FIELDS
    )
    value_pairs = (
        total_edit_pairs(names, ["doc_number"])
        .drop("doc_number")
        .distinct()
        .select(explode_records(field_records))
    )

    first, second = col("first"), col("second")
    char_in_first = letter_at(first, col("position"))
    char_in_second = letter_at(second, col("position"))
    is_substitution = length(first) == length(second)
    # The first value sorts before the second, so in a substitution it has the smaller character.
    return (
        value_pairs.filter(first != second)
        .withColumn("position", first_difference(first, second))
        .groupBy(
            "differing_field",
            when(is_substitution, "substitution")
            .otherwise("insert_or_delete")
            .alias("edit_kind"),
            when(is_substitution, char_in_first).otherwise("").alias("character_1"),
            when(length(first) > length(second), char_in_first)
            .otherwise(char_in_second)
            .alias("character_2"),
        )
        .agg(count("*").alias("pairs_count"))
    )
