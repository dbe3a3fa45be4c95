"""Find pairs of similar name variants and build their report columns.

The ``names`` argument must contain distinct name variants and already be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from twinsift.functions.fields import NAME_FIELDS, NAME_ORDER
from twinsift.functions.measures import explode_records
from twinsift.plans.edit_join import (
    fuzzy_self_join,
    find_pairs_differing_in_one_field,
    find_pairs_within_total_distance,
)

# First names are compared among people with the same last name and patronymic.
FAMILY_BLOCKING_KEY = ("lastname", "patronymic")


def firstname_pairs(names: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of names that differ only in the first name, by at most ``max_distance`` edits."""
    return fuzzy_self_join(names, FAMILY_BLOCKING_KEY, ["firstname"], max_distance)


def each_field_pairs(names: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """Find pairs of distinct names in the same block that are within one edit per field."""
    return fuzzy_self_join(names, block, NAME_ORDER)


def total_edit_pairs(
    names: DataFrame, block: Sequence[str] = (), max_total: int = 1
) -> DataFrame:
    """Find pairs of distinct names in the same block with a total edit distance of at most ``max_total``."""
    if max_total == 1 and not block:
        return find_one_field_pairs(names)
    return find_pairs_within_total_distance(names, block, NAME_ORDER, max_total)


def find_one_field_pairs(names: DataFrame, max_distance: int = 1) -> DataFrame:
    """Find pairs of names that are equal in two fields and within ``max_distance`` edits in the ``differing_field``."""
    return find_pairs_differing_in_one_field(names, (), NAME_ORDER, max_distance)


def explode_pair(columns: Sequence[str] = NAME_FIELDS) -> Column:
    """Explode a pair into two rows, one with each side's ``columns``."""
    return explode_records(
        {column: col(f"{column}_{side}") for column in columns} for side in (1, 2)
    )


def name_sort_key(side: int) -> Column:
    """Return one side's full name as a struct that sorts by the fields in ``NAME_ORDER``."""
    return struct(*(col(f"{field}_{side}").alias(field) for field in NAME_ORDER))


def variant_column_names(fields: Sequence[str] = NAME_FIELDS) -> list[str]:
    """Return the report column names for both variants in a pair."""
    return [f"{field}_variant_{side}" for side in (1, 2) for field in fields]


def variant_columns(fields: Sequence[str] = NAME_FIELDS) -> list[Column]:
    """Return the columns for both variants in a pair, aliased to their report names."""
    return [
        expr(f"{field}_{side} AS {field}_variant_{side}")
        for side in (1, 2)
        for field in fields
    ]


def count_columns() -> list[Column]:
    """Return the record count columns for each variant in a pair, plus their total."""
    return [
        expr("records_count_1 AS variant_1_count"),
        expr("records_count_2 AS variant_2_count"),
        expr("records_count_1 + records_count_2 AS total_possible_duplicates"),
    ]


def build_pair_rows(
    pairs: DataFrame,
    block: Sequence[str],
    fields: Sequence[str],
    detail_columns: Sequence[str],
) -> DataFrame:
    """Build a report row for each pair with the blocking key, both variants, ``detail_columns`` and record counts."""
    return pairs.select(
        *block, *variant_columns(fields), *detail_columns, *count_columns()
    )


def build_duplicate_rows(
    names: DataFrame,
    block: Sequence[str],
    fields: Sequence[str],
    distance_columns: Sequence[str],
) -> DataFrame:
    """Build report rows for exact duplicates using the :func:`build_pair_rows` schema, counting each record once."""
    return names.filter("records_count > 1").selectExpr(
        *block,
        *(f"{field} AS {field}_variant_{side}" for side in (1, 2) for field in fields),
        *(f"0L AS {column}" for column in distance_columns),
        *(
            f"records_count AS {column}"
            for column in (
                "variant_1_count",
                "variant_2_count",
                "total_possible_duplicates",
            )
        ),
    )
