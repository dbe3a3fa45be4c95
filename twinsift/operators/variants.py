"""Aggregate records into the distinct name variants that the checks compare.

Strings are compared without normalization: case, whitespace and Unicode form matter, and an empty
string is a valid value. Each check excludes rows that have a null in any column it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from twinsift.functions.fields import (
    NAME_FIELDS,
    PASSPORT,
    has_nonzero_digit,
    is_usable_passport,
    all_not_null,
)
from twinsift.functions.measures import explode_records
from twinsift.plans.blocks import TILE_SIDE, SkewedBlocks, tiled_join
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import with_bloom_filter_flag, prefilter_by_keys, skew_join


def name_counts(passengers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Count records (``records_count``) by full name and any extra columns in ``also``."""
    keys = [*also, *NAME_FIELDS]
    return (
        passengers.filter(all_not_null(keys))
        .groupBy(keys)
        .count()
        .withColumnRenamed("count", "records_count")
    )


def passports(documents: DataFrame) -> DataFrame:
    """Return ``passenger_id`` and ``doc_number`` for every passport row, including placeholder numbers."""
    return documents.filter(col("doc_type") == PASSPORT).select(
        "passenger_id", "doc_number"
    )


def filter_usable_passports(documents: DataFrame) -> DataFrame:
    """Return ``passenger_id`` and ``doc_number`` for passport rows whose number is usable as an identifier."""
    return documents.filter(is_usable_passport()).select("passenger_id", "doc_number")


def filter_shared_numbers(documents: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_number`` has more than one ``passenger_id``. Only these can link two ids."""
    documents = materialize(documents)
    shared_flags = documents.groupBy("doc_number").agg(
        (F.min("passenger_id") < F.max("passenger_id")).alias("is_shared")
    )
    return materialize(
        skew_join(
            documents, shared_flags.filter("is_shared"), ["doc_number"], "left_semi"
        )
    )


def prune_singleton_passports(
    passengers: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return passenger ids and names and the :func:`passports`, pruning most rows no same-passport check reports.

    A number that occurs once, for an id with a single record, cannot match. All other numbers keep all their holders.
    The documents are scanned once, and both results are materialized, since :func:`holders` reads each twice.
    """
    passport_rows = materialize(passports(documents))
    for df, key in (
        (passport_rows, "doc_number"),
        (passengers.selectExpr("id AS passenger_id"), "passenger_id"),
    ):
        passport_rows = with_bloom_filter_flag(
            passport_rows,
            df.groupBy(key).count().filter("count > 1"),
            [key],
            f"{key}_repeats",
        )
    has_duplicate_key = col("doc_number_repeats") | col("passenger_id_repeats")
    passport_rows = materialize(
        passport_rows.filter(has_duplicate_key).select("passenger_id", "doc_number")
    )
    passenger_rows = prefilter_by_keys(
        passengers.select("id", *NAME_FIELDS),
        passport_rows.selectExpr("passenger_id AS id"),
        ["id"],
    )
    return materialize(passenger_rows), passport_rows


def holders(
    passengers: DataFrame,
    documents: DataFrame,
    fields: Sequence[str] = NAME_FIELDS,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Join passengers to their documents, returning one row per ``id``, variant of ``fields`` and document.

    ``matches_count`` is the number of matching passenger-document row pairs. Duplicates are counted on
    each side before the join and the counts multiplied afterwards, which avoids join fan-out. The
    ``required`` fields, by default all, must not be null. Unless an id is skewed, the aggregation and the
    join share one shuffle.
    """
    document_columns = [
        column for column in documents.columns if column != "passenger_id"
    ]
    passenger_rows = passengers.filter(
        all_not_null(fields if required is None else required)
    ).select("id", *fields)
    document_rows = documents.filter(all_not_null(documents.columns)).selectExpr(
        "passenger_id AS id", *document_columns
    )

    def count_duplicates(
        select_rows: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        for df, count_column in (
            (passenger_rows, "_records"),
            (document_rows, "_papers"),
        ):
            yield select_rows(df).groupBy(df.columns).agg(
                count("*").alias(count_column)
            )

    skewed = SkewedBlocks(
        passenger_rows, document_rows, ["id"], TILE_SIDE, most_rows=TILE_SIDE**2
    )
    passenger_counts, document_counts = count_duplicates(
        lambda df: skewed.outside(df).repartition("id")
    )
    joined = passenger_counts.join(document_counts, "id")
    if skewed:
        joined = joined.unionByName(
            tiled_join(*map(materialize, count_duplicates(skewed.inside)), ["id"])
        )
    return joined.selectExpr(
        "id", *fields, *document_columns, "_records * _papers AS matches_count"
    )


def aggregate_document_holders(document_holders: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`holders` to one row per name variant and document.

    ``passengers_count`` counts distinct ids, ``records_count`` sums matches and ``first_id`` is the smallest id.
    """
    return document_holders.groupBy(
        [
            column
            for column in document_holders.columns
            if column not in ("id", "matches_count")
        ]
    ).agg(
        count("*").alias("passengers_count"),
        F.sum("matches_count").alias("records_count"),
        F.min("id").alias("first_id"),
    )


def passport_groups(
    passport_holders: DataFrame, cases: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Apply :func:`aggregate_document_holders` to the fields of each ``case_no``, leaving other name fields blank.

    All cases share one shuffle on their common columns, except for skewed keys, which are aggregated separately.
    """
    common_keys = [
        "doc_number",
        *(
            field
            for field in NAME_FIELDS
            if all(field in fields for fields in cases.values())
        ),
    ]
    other_fields = [field for field in NAME_FIELDS if field not in common_keys]
    case_keys = [
        {
            "case_no": case_no,
            **{
                field: col(field) if field in fields else lit("")
                for field in other_fields
            },
        }
        for case_no, fields in cases.items()
    ]

    def aggregate_by_case(df: DataFrame) -> DataFrame:
        df = df.select(
            "id", *common_keys, "matches_count", explode_records(case_keys)
        ).filter(all_not_null(NAME_FIELDS))
        grouped = df.groupBy("id", "case_no", *NAME_FIELDS, "doc_number")
        return aggregate_document_holders(
            grouped.agg(F.sum("matches_count").alias("matches_count"))
        )

    skewed = SkewedBlocks(passport_holders, passport_holders, common_keys, TILE_SIDE**2)
    groups = aggregate_by_case(
        skewed.outside(passport_holders).repartition(*common_keys)
    )
    return (
        groups.union(aggregate_by_case(skewed.inside(passport_holders)))
        if skewed
        else groups
    )


def get_document_identifiers(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return valid documents of existing passengers in the common identifier schema: ``id``, ``kind``, ``value``."""
    valid_documents = documents.filter(
        all_not_null(["passenger_id", "doc_type"]) & has_nonzero_digit("doc_number")
    )
    identifiers = valid_documents.selectExpr(
        "passenger_id AS id", "'document ' || doc_type AS kind", "doc_number AS value"
    )
    return skew_join(
        identifiers, passengers.select("id").distinct(), ["id"], "left_semi"
    )
