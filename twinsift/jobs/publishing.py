"""Publish stored tables to the catalog as plain Parquet for downstream consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from twinsift.sources.stored_table import StoredTable


def export(table: StoredTable, path: str) -> None:
    """Write the table's current snapshot as plain Parquet to a new directory."""
    table.read().write.parquet(str(path))


def publish(table: StoredTable, table_name: str) -> str:
    """Export the table to a new release directory, register it in the catalog and return its location.

    The catalog is updated only after the export completes, and earlier releases stay on disk for active
    readers. Raises ``ValueError`` if the name belongs to a view or managed table, since dropping it would lose data.
    """
    spark = table.spark
    release_dir = f"{table.path}_releases/{table.version():06d}-{uuid.uuid4().hex}"
    table_exists = spark.catalog.tableExists(table_name)
    if table_exists and spark.catalog.getTable(table_name).tableType != "EXTERNAL":
        raise ValueError(f"{table_name} exists and is not an external table")
    export(table, release_dir)
    if table_exists:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    spark.catalog.createTable(table_name, release_dir, "parquet", table.schema)
    return release_dir


def published_folder(spark: SparkSession, table_name: str) -> str:
    """Return a table's storage location from the catalog."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    )
    return details.filter("col_name = 'Location'").tail(1)[0].data_type
