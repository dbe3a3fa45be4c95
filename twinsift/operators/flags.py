"""Per-passenger duplicate check flags and overlap statistics between checks."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, lit, try_divide, when

from twinsift.functions.fields import NAME_FIELDS
from twinsift.functions.measures import explode_records
from twinsift.operators.pairs import (
    FAMILY_BLOCKING_KEY,
    explode_pair,
    each_field_pairs,
    firstname_pairs,
)
from twinsift.operators.variants import (
    aggregate_document_holders,
    holders,
    name_counts,
    prune_singleton_passports,
)
from twinsift.plans.edit_join import find_pairs_differing_in_one_field
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import prefilter_by_keys, skew_join, union_all

FLAGS = (
    "exact_name",
    "exact_name_passport",
    "near_firstname",
    "near_name",
    "near_name_passport",
)


def compute_check_flags(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per passenger id with five flags, each true if any record for that id meets the condition.

    * ``exact_name``: another record has the same full name.
    * ``exact_name_passport``: another id has the same full name and shares a passport number.
    * ``near_firstname``: another name differs only in the first name, by up to three edits.
    * ``near_name``: another name is exactly one edit away.
    * ``near_name_passport``: another name with the same passport number is within one edit per field.
    """
    default_flags = passengers.select("id", lit(0).alias("flags"))
    all_flags = union_all(
        [
            default_flags,
            _compute_name_flags(passengers),
            _compute_passport_flags(passengers, documents),
        ]
    )
    flag_columns = (
        col("flags").bitwiseAND(_flag_bitmask(flag)).cast("boolean").alias(flag)
        for flag in FLAGS
    )
    return _merge_flags(all_flags).select("id", *flag_columns)


def compute_flag_overlap(flags: DataFrame) -> DataFrame:
    """For each pair of checks from :func:`compute_check_flags`, count the passengers flagged by both or only one."""
    flag_pairs = list(combinations(sorted(FLAGS), 2))
    counts = flags.agg(
        *(count_if(flag).alias(flag) for flag in FLAGS),
        *(
            count_if(col(first) & col(second)).alias(f"{first}_and_{second}")
            for first, second in flag_pairs
        ),
    )

    def build_overlap_record(first: str, second: str) -> dict[str, object]:
        both_count = col(f"{first}_and_{second}")
        return {
            "check_1": first,
            "check_2": second,
            "both_count": both_count,
            "only_1_count": col(first) - both_count,
            "only_2_count": col(second) - both_count,
            "overlap_share": try_divide(
                both_count, col(first) + col(second) - both_count
            ),
        }

    return counts.select(
        explode_records(build_overlap_record(*pair) for pair in flag_pairs)
    )


def _compute_name_flags(passengers: DataFrame) -> DataFrame:
    names = materialize(name_counts(passengers))
    variants = names.select(*NAME_FIELDS)
    # First-name pairs already cover edit distance 1, so near_name only needs extra searches on the other fields.
    firstname_mask = _flag_bitmask("near_firstname") + when(
        col("total_distance") == 1, _flag_bitmask("near_name")
    ).otherwise(0)
    flag_dfs = [
        names.filter(col("records_count") > 1).select(
            *NAME_FIELDS, _flag_bitmask("exact_name")
        ),
        firstname_pairs(variants, 3).select(
            *FAMILY_BLOCKING_KEY,
            explode_pair(["firstname"]),
            firstname_mask.alias("flags"),
        ),
    ]
    # Search each field separately to avoid shuffling extra columns that identify the differing field.
    for field in FAMILY_BLOCKING_KEY:
        blocking_key = [other for other in NAME_FIELDS if other != field]
        pairs = find_pairs_differing_in_one_field(variants, blocking_key, [field])
        flag_dfs.append(
            pairs.select(
                *blocking_key, explode_pair([field]), _flag_bitmask("near_name")
            )
        )
    return _join_flags_to_ids(passengers, flag_dfs)


def _compute_passport_flags(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    variant_key = ["doc_number", *NAME_FIELDS]
    passport_holders = materialize(
        holders(*prune_singleton_passports(passengers, documents))
    )
    holder_groups = materialize(
        aggregate_document_holders(passport_holders).select(
            *variant_key, "passengers_count"
        )
    )
    similar_pairs = each_field_pairs(holder_groups.select(variant_key), ["doc_number"])
    flag_dfs = [
        holder_groups.filter(col("passengers_count") > 1).select(
            *variant_key, _flag_bitmask("exact_name_passport")
        ),
        similar_pairs.select(
            "doc_number", explode_pair(), _flag_bitmask("near_name_passport")
        ),
    ]
    return _join_flags_to_ids(passport_holders, flag_dfs)


def _join_flags_to_ids(rows: DataFrame, flag_dfs: list[DataFrame]) -> DataFrame:
    """Join name variant flags to passenger ids, filtering out most unflagged rows before the join."""
    variant_flags = materialize(_merge_flags(union_all(flag_dfs)))
    join_key = variant_flags.drop("flags").columns
    return skew_join(
        prefilter_by_keys(rows, variant_flags, join_key), variant_flags, join_key
    ).select("id", "flags")


def _flag_bitmask(flag: str) -> Column:
    return lit(1 << FLAGS.index(flag)).alias("flags")


def _merge_flags(df: DataFrame) -> DataFrame:
    return df.groupBy(df.drop("flags").columns).agg(bit_or("flags").alias("flags"))
