"""Data profiling and quality checks for the tables used in matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from twinsift.functions.fields import RECORD_FIELDS, is_usable_passport
from twinsift.functions.measures import bigint, most_frequent, explode_records, total
from twinsift.plans.skew import union_all
from twinsift.sources.literal import add_placeholder_rows

# Maps each issue to its SQL condition and count expression, both evaluated per passenger id.
KEY_INTEGRITY_RULES = {
    "orphan_documents": ("records = 0", "papers"),
    "repeated_passenger": ("records > distinct_records", "records - distinct_records"),
    "conflicting_passenger": ("distinct_records > 1", "distinct_records"),
    "repeated_document": (
        "records > 0 AND papers > distinct_papers",
        "papers - distinct_papers",
    ),
    "no_passport": ("records > 0 AND passports = 0", "papers"),
    "several_passports": ("records > 0 AND passports > 1", "passports"),
}


def get_counts_and_samples(
    tables: Mapping[str, DataFrame], sample_rows: int = 5
) -> DataFrame:
    """Return each table's row count and sample rows as JSON, for manually verifying a load."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    summary_dfs = []
    for table_name, df in tables.items():
        table_name_column = lit(table_name).alias("table_name")
        summary_dfs.append(
            df.limit(sample_rows).select(table_name_column, row_json.alias("row_json"))
        )
        summary_dfs.append(
            df.select(table_name_column, F.count("*").alias("row_count"))
        )
    return (
        union_all(summary_dfs)
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            sort_array(collect_list("row_json")).alias("sample"),
        )
        .selectExpr(
            "table_name", "row_count", "posexplode(sample) AS (position, row_json)"
        )
        .selectExpr("table_name", "position + 1L AS sample_no", "row_count", "row_json")
    )


def profile_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's null, empty and distinct counts, maximum length and most frequent value in a single scan."""
    unpivoted = df.select(
        explode_records(
            {"column_name": column, "value": col(column).cast("string")}
            for column in columns
        )
    )
    frequencies = add_placeholder_rows(
        unpivoted.groupBy("column_name", "value").count(), "column_name", columns
    )
    value, count = col("value"), col("count")
    return frequencies.groupBy(lit(table_name).alias("table_name"), "column_name").agg(
        total(count).alias("rows_count"),
        total(when(value.isNull(), count)).alias("null_count"),
        total(when(value == "", count)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        bigint(F.max(length(value))).alias("max_length"),
        most_frequent(["value"], by="count", among=value.isNotNull())["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
    )


def profile_registry(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Run :func:`profile_columns` on every column compared by the duplicate checks."""
    document_profile = profile_columns(
        documents, "passenger_documents", ["doc_type", "doc_number"]
    )
    return profile_columns(passengers, "passengers", RECORD_FIELDS).union(
        document_profile
    )


def find_key_violations(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per passenger id and violation that excludes it from the passport checks or inflates their counts."""
    record_counts = passengers.groupBy("id", *RECORD_FIELDS).agg(
        F.count("*").alias("record_copies")
    )
    document_counts = documents.groupBy("passenger_id", "doc_type", "doc_number").agg(
        F.count("*").alias("paper_copies")
    )
    violations = (
        {"issue": issue, "issue_count": when(expr(condition), expr(count_expr))}
        for issue, (condition, count_expr) in KEY_INTEGRITY_RULES.items()
    )
    return (
        union_all(
            [record_counts.withColumnRenamed("id", "passenger_id"), document_counts]
        )
        .groupBy("passenger_id")
        .agg(
            total("record_copies").alias("records"),
            F.count("record_copies").alias("distinct_records"),
            total("paper_copies").alias("papers"),
            F.count("paper_copies").alias("distinct_papers"),
            count_if(is_usable_passport()).alias("passports"),
        )
        .select("passenger_id", explode_records(violations))
        .filter("issue_count IS NOT NULL")
    )
