"""Fuzzy duplicate checks based on edit distance.

Each check deduplicates records into distinct name variants, pairs them with an exact edit-distance
join and reports each pair once, sorted by descending record count. The ``*_report`` functions
perform only the last step, so multiple checks can reuse one join. Callers with materialized
inputs can pass them a simpler ``sort`` function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from twinsift.arguments import validate_integer
from twinsift.functions.fields import NAME_FIELDS, NAME_ORDER, PASSPORT, is_known
from twinsift.operators.pairs import (
    FAMILY_BLOCKING_KEY,
    each_field_pairs,
    firstname_pairs,
    build_pair_rows,
    build_duplicate_rows,
    total_edit_pairs,
    variant_column_names,
)
from twinsift.operators.variants import (
    aggregate_document_holders,
    holders,
    name_counts,
    passports,
    filter_usable_passports,
)
from twinsift.plans.edit_join import fuzzy_self_join
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import in_order

FIELD_DISTANCES = tuple(f"{field}_distance" for field in NAME_FIELDS)
PASSPORT_BLOCKING_KEY = ("doc_number",)
_FIRSTNAME_FIELDS = ("firstname",)
_TOTAL_COLUMN = "total_possible_duplicates"
# Allowed edit distance between two full names: one edit in total, or up to one per field.
_MATCH_RULES = {"total": total_edit_pairs, "each": each_field_pairs}


def fuzzy_firstnames(passengers: DataFrame, max_distance: int) -> DataFrame:
    """Find duplicate full names, and first names within ``max_distance`` edits that share a last name and patronymic."""
    validate_integer(max_distance, "max_distance", least=0)
    names = materialize(name_counts(passengers))
    return firstname_report(names, firstname_pairs(names, max_distance))


def firstname_matches(passengers: DataFrame, max_distance: int) -> DataFrame:
    """Return the :func:`fuzzy_firstnames` report with total counts only, breaking ties by ascending edit distance."""
    return find_firstname_matches_by_limit(passengers, [max_distance]).drop(
        "max_distance"
    )


def find_firstname_matches_by_limit(
    passengers: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute :func:`firstname_matches` for multiple ``max_distance`` values, using one join at the largest limit."""
    limits = sorted(
        {validate_integer(limit, "max_distance", least=0) for limit in limits}
    )
    names = materialize(name_counts(passengers))
    rows = _build_firstname_rows(names, firstname_pairs(names, max(limits))).drop(
        "variant_1_count", "variant_2_count"
    )
    rows_by_limit = rows.select(
        explode(lit(limits).cast("array<bigint>")).alias("max_distance"), "*"
    )
    rows_by_limit = rows_by_limit.filter("name_distance <= max_distance")
    return in_order(
        rows_by_limit,
        "max_distance",
        desc(_TOTAL_COLUMN),
        "name_distance",
        *FAMILY_BLOCKING_KEY,
        *variant_column_names(_FIRSTNAME_FIELDS),
    )


def fuzzy_names(passengers: DataFrame, rule: str) -> DataFrame:
    """Find full names across the table that differ by one edit (``total``) or up to one edit per field (``each``)."""
    find_pairs = _get_match_rule(rule)
    pairs = find_pairs(materialize(name_counts(passengers)))
    rows = build_pair_rows(pairs, (), NAME_FIELDS, [*FIELD_DISTANCES, "total_distance"])
    return in_order(
        rows, desc(_TOTAL_COLUMN), "total_distance", *variant_column_names(NAME_ORDER)
    )


def fuzzy_names_on_passport(
    passengers: DataFrame, documents: DataFrame, rule: str
) -> DataFrame:
    """Run the :func:`fuzzy_names` check with the passport number as the blocking key."""
    find_pairs = _get_match_rule(rule)
    names = count_passport_spellings(holders(passengers, passports(documents)))
    return build_passport_name_report(find_pairs(names, PASSPORT_BLOCKING_KEY))


def repeated_and_fuzzy_names_on_passport(
    passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """For each passport number, find duplicate full names and names within one edit per field."""
    names = count_passport_spellings(holders(passengers, passports(documents)))
    return build_passport_repeat_report(
        names, each_field_pairs(names, PASSPORT_BLOCKING_KEY)
    )


def fuzzy_firstnames_on_passport(
    passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find first names exactly one edit apart that share a passport number, ignoring the other fields."""
    return build_passport_firstname_report(
        count_passport_spellings(
            holders(passengers, passports(documents), _FIRSTNAME_FIELDS)
        )
    )


def find_fuzzy_names_on_birth_date(passengers: DataFrame) -> DataFrame:
    """Find full names with a total edit distance of one or two that share a non-default birth date."""
    blocking_key = ["birth_date"]
    names = materialize(
        name_counts(passengers.filter(is_known("birth_date")), also=blocking_key)
    )
    return build_pair_rows(
        total_edit_pairs(names, blocking_key, max_total=2),
        blocking_key,
        NAME_FIELDS,
        ["total_distance"],
    )


def find_fuzzy_passport_numbers(
    passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find passport numbers one edit apart that share a full name, with the passenger count for each number."""
    holder_groups = aggregate_document_holders(
        holders(passengers, filter_usable_passports(documents))
    )
    passport_numbers = materialize(
        holder_groups.select(
            *NAME_FIELDS, col("doc_number").alias("passport_number"), "passengers_count"
        )
    )
    return fuzzy_self_join(passport_numbers, NAME_FIELDS, ["passport_number"]).select(
        *NAME_FIELDS,
        "passport_number_1",
        "passport_number_2",
        col("passengers_count_1").alias("passengers_1_count"),
        col("passengers_count_2").alias("passengers_2_count"),
    )


def count_passport_spellings(passport_holders: DataFrame) -> DataFrame:
    """Compute ``records_count`` for each passport number and name variant, and materialize the result."""
    return materialize(
        aggregate_document_holders(passport_holders).drop(
            "passengers_count", "first_id"
        )
    )


def firstname_report(
    names: DataFrame, pairs: DataFrame, sort: Callable[..., DataFrame] = in_order
) -> DataFrame:
    """Build the :func:`fuzzy_firstnames` report from name counts and first-name pairs."""
    return sort(
        _build_firstname_rows(names, pairs),
        desc(_TOTAL_COLUMN),
        *FAMILY_BLOCKING_KEY,
        *variant_column_names(_FIRSTNAME_FIELDS),
    )


def build_passport_firstname_report(names: DataFrame) -> DataFrame:
    """Build the :func:`fuzzy_firstnames_on_passport` report from first names counted by :func:`count_passport_spellings`."""
    pairs = fuzzy_self_join(names, PASSPORT_BLOCKING_KEY, _FIRSTNAME_FIELDS)
    rows = _with_passport_doc_type(
        build_pair_rows(
            pairs, PASSPORT_BLOCKING_KEY, _FIRSTNAME_FIELDS, ["firstname_distance"]
        )
    )
    return in_order(
        rows,
        desc(_TOTAL_COLUMN),
        "doc_number",
        *variant_column_names(_FIRSTNAME_FIELDS),
    )


def build_passport_name_report(
    pairs: DataFrame, sort: Callable[..., DataFrame] = in_order
) -> DataFrame:
    """Build the :func:`fuzzy_names_on_passport` report from pairs of :func:`count_passport_spellings` rows."""
    rows = _with_passport_doc_type(
        build_pair_rows(
            pairs,
            PASSPORT_BLOCKING_KEY,
            NAME_FIELDS,
            [*FIELD_DISTANCES, "total_distance"],
        )
    )
    return sort(
        rows,
        desc(_TOTAL_COLUMN),
        "total_distance",
        "doc_number",
        *variant_column_names(NAME_ORDER),
    )


def build_passport_repeat_report(
    names: DataFrame, pairs: DataFrame, sort: Callable[..., DataFrame] = in_order
) -> DataFrame:
    """Build the :func:`repeated_and_fuzzy_names_on_passport` report from name variants and their pairs."""
    column_groups = (PASSPORT_BLOCKING_KEY, NAME_FIELDS, FIELD_DISTANCES)
    rows = _with_passport_doc_type(
        build_duplicate_rows(names, *column_groups).union(
            build_pair_rows(pairs, *column_groups)
        )
    )
    return sort(
        rows, desc(_TOTAL_COLUMN), "doc_number", *variant_column_names(NAME_ORDER)
    )


def _build_firstname_rows(names: DataFrame, pairs: DataFrame) -> DataFrame:
    column_groups = (FAMILY_BLOCKING_KEY, _FIRSTNAME_FIELDS, ["firstname_distance"])
    rows = build_duplicate_rows(names, *column_groups).union(
        build_pair_rows(pairs, *column_groups)
    )
    return rows.withColumnRenamed("firstname_distance", "name_distance")


def _with_passport_doc_type(df: DataFrame) -> DataFrame:
    return df.select(lit(PASSPORT).alias("doc_type"), "*")


def _get_match_rule(rule: str) -> Callable[..., DataFrame]:
    if rule not in _MATCH_RULES:
        raise ValueError(f"rule must be one of {sorted(_MATCH_RULES)}, not {rule!r}")
    return _MATCH_RULES[rule]
