"""Exact-match duplicate checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from twinsift.functions.fields import NAME_FIELDS, PASSPORT, all_not_null
from twinsift.operators.variants import aggregate_document_holders, holders, passports
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import in_order, skew_join


def exact_duplicates(
    passengers: DataFrame, fields: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Return the values of ``fields`` that occur in multiple records, sorted by descending count."""
    return build_exact_duplicate_report(
        passengers.filter(all_not_null(fields)).groupBy(*fields).count(), fields
    )


def build_exact_duplicate_report(
    counts: DataFrame, fields: Sequence[str], sort: Callable[..., DataFrame] = in_order
) -> DataFrame:
    """Build the :func:`exact_duplicates` report from record counts grouped by ``fields``."""
    duplicate_groups = counts.toDF(*fields, "duplicates_count").filter(
        "duplicates_count > 1"
    )
    return sort(duplicate_groups, desc("duplicates_count"), *fields)


def find_shared_documents(
    document_holders: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Find name and document combinations shared by multiple passengers, sorted by descending passenger count.

    ``document_holders`` comes from :func:`twinsift.operators.variants.holders`. If it has no ``doc_type`` column,
    all documents are treated as passports. A document repeated for a single passenger is not a duplicate.
    """
    return build_shared_document_report(
        aggregate_document_holders(document_holders), fields
    )


def build_shared_document_report(
    holder_groups: DataFrame,
    fields: Sequence[str],
    sort: Callable[..., DataFrame] = in_order,
) -> DataFrame:
    """Build the :func:`find_shared_documents` report from aggregated document holders."""
    report = holder_groups.filter(col("passengers_count") > 1).select(
        *fields,
        (
            "doc_type"
            if "doc_type" in holder_groups.columns
            else lit(PASSPORT).alias("doc_type")
        ),
        "doc_number",
        col("passengers_count").alias("duplicate_passengers_count"),
        col("records_count").alias("matched_rows_count"),
    )
    return sort(
        report, desc("duplicate_passengers_count"), *fields, "doc_type", "doc_number"
    )


def with_passport_number(report: DataFrame) -> DataFrame:
    """Drop ``doc_type`` from a passport report and rename ``doc_number`` to ``passport_number``."""
    return report.drop("doc_type").withColumnRenamed("doc_number", "passport_number")


def passport_duplicates(
    passengers: DataFrame, documents: DataFrame, fields: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Find combinations of ``fields`` and passport number shared by multiple distinct passengers."""
    return find_shared_documents(
        holders(passengers, passports(documents), fields), fields
    )


def document_duplicates(
    passengers: DataFrame, documents: DataFrame, fields: Sequence[str] = NAME_FIELDS
) -> DataFrame:
    """Run the :func:`passport_duplicates` check for all document types."""
    all_documents = documents.select("passenger_id", "doc_type", "doc_number")
    return find_shared_documents(holders(passengers, all_documents, fields), fields)


def find_passport_duplicate_members(
    passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """List the ids in each group of passengers sharing a full name and passport number, one id per row."""
    passport_holders = materialize(holders(passengers, passports(documents)))
    duplicate_groups = aggregate_document_holders(passport_holders).filter(
        col("passengers_count") > 1
    )
    return skew_join(
        passport_holders, duplicate_groups, [*NAME_FIELDS, "doc_number"]
    ).select(
        *NAME_FIELDS,
        col("doc_number").alias("passport_number"),
        "id",
        "first_id",
        col("passengers_count").alias("duplicate_passengers_count"),
    )
