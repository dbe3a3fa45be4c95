"""Deduplicate rows and merge clusters into golden records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from twinsift.functions.fields import (
    NAME_FIELDS,
    RECORD_FIELDS,
    is_known,
    null_if_unknown,
    all_not_null,
)
from twinsift.functions.measures import most_frequent
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join


class FilterResult(NamedTuple):
    """The rows kept by a step, and the excluded rows retained for auditing."""

    kept: DataFrame
    set_aside: DataFrame


def drop_exact_duplicates(passengers: DataFrame) -> FilterResult:
    """Deduplicate by full name and birth date, keeping the row with the smallest id, then the smallest phone number.

    Rows with an incomplete name or unknown birth date are deduplicated only against identical rows. Kept
    rows get a ``removed_count``, and each removed row gets the ``kept_id`` of the surviving row.
    """
    is_incomplete = ~(all_not_null(NAME_FIELDS) & is_known("birth_date"))
    fallback_keys = {
        f"own_{column}": when(is_incomplete, col(column))
        for column in ("id", "phone_number")
    }
    dedup_key = [*NAME_FIELDS, "birth_date", *fallback_keys]
    # A unique row id breaks ties between identical rows, so exactly one is kept.
    with_row_id = passengers.select(
        "id", *RECORD_FIELDS, monotonically_increasing_id().alias("number")
    )
    rows = materialize(with_row_id).withColumns(fallback_keys)

    sort_key = struct(
        "id", isnull("phone_number").alias("has_no_phone"), "phone_number", "number"
    )
    groups = rows.groupBy(dedup_key).agg(
        F.min(sort_key).alias("kept"), (count("*") - 1).alias("removed_count")
    )
    groups = materialize(groups)
    duplicate_rows = skew_join(
        rows, groups.filter("removed_count > 0"), dedup_key, null_safe=True
    )
    return FilterResult(
        kept=groups.select(
            "kept.id", *NAME_FIELDS, "birth_date", "kept.phone_number", "removed_count"
        ),
        set_aside=duplicate_rows.filter("number <> kept.number").selectExpr(
            "id", *RECORD_FIELDS, "kept.id AS kept_id"
        ),
    )


def build_golden_records(passengers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build one record per cluster, choosing for each field the known value shared by the most ids.

    Ties are broken by the smallest value. ``clusters`` maps every passenger ``id`` to its ``cluster_id``
    and ``cluster_size``. Single-record clusters skip the aggregation.
    """
    cluster_columns = ["cluster_id", "cluster_size"]
    duplicate_ids = passengers.groupBy("id").count().filter("count > 1")
    assignments = clusters.select("id", *cluster_columns).join(
        duplicate_ids, "id", "left"
    )
    assignments = assignments.selectExpr(
        "id", *cluster_columns, "cluster_size = 1 AND count IS NULL AS is_alone"
    )
    cleaned_columns = (null_if_unknown(field).alias(field) for field in RECORD_FIELDS)
    records = materialize(
        skew_join(passengers, assignments, ["id"]).select(
            *assignments.columns, *cleaned_columns
        )
    )
    singletons = records.filter("is_alone").select(*cluster_columns, *RECORD_FIELDS)
    records = records.filter("NOT is_alone")
    # Each grouping set counts the values of one field and leaves the other fields null.
    grouped_by_value = records.groupingSets(
        [[*cluster_columns, field] for field in RECORD_FIELDS],
        *cluster_columns,
        *RECORD_FIELDS,
    )
    mode_aggs = (
        most_frequent([field], by="votes", among=col(field).isNotNull())[field].alias(
            field
        )
        for field in RECORD_FIELDS
    )
    return (
        grouped_by_value.agg(count_distinct("id").alias("votes"))
        .groupBy(cluster_columns)
        .agg(*mode_aggs)
        .unionByName(singletons)
        .selectExpr("cluster_id", *RECORD_FIELDS, "cluster_size AS passengers_count")
    )


def documents_by_cluster(documents: DataFrame, clusters: DataFrame) -> FilterResult:
    """Deduplicate documents within each cluster. Rows with a null field or no matching cluster go to ``set_aside``."""
    assignments = clusters.selectExpr("id AS passenger_id", "cluster_id")
    clustered_documents = materialize(
        skew_join(documents, assignments, ["passenger_id"], "left")
    )
    dedup_key = ["cluster_id", "doc_type", "doc_number"]
    count_aggs = [
        count_distinct("passenger_id").alias("holders_count"),
        count("*").alias("rows_count"),
    ]
    return FilterResult(
        kept=clustered_documents.filter(all_not_null(dedup_key))
        .groupBy(dedup_key)
        .agg(*count_aggs),
        set_aside=clustered_documents.filter(~all_not_null(dedup_key)).select(
            documents.columns
        ),
    )
