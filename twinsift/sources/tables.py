"""Readers for the registry tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from twinsift.sources.files import HadoopPath
from twinsift.sources.schemas import TABLE_SCHEMAS
from twinsift.sources.stored_table import StoredTable

CATALOG_PREFIX = "catalog:"


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table and enforce ``schema``; see :func:`read_available_columns` for ``path`` and ``columns``.

    Raises ``ValueError`` if a column is missing, since reading it as null would hide every duplicate.
    """
    df = read_available_columns(spark, path, schema, columns)
    if missing_columns := [
        column for column in schema.names if column not in df.columns
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    return df


def read_available_columns(
    spark: SparkSession,
    source: str,
    schema: StructType,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` that exist in the source, renaming and casting them to match.

    ``source`` is a path to a stored table or Parquet files, or ``catalog:<table name>``. ``columns``
    maps schema column names to source column names where they differ.
    """
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    elif table := StoredTable.at(spark, source):
        df = table.read()
    elif StoredTable(spark, source, schema).version():
        raise ValueError(f"{source} was dropped and has no columns")
    else:
        df = spark.read.parquet(source)
    source_names = {
        field: (columns or {}).get(field.name, field.name) for field in schema
    }
    available = {
        field: name.replace("`", "``")
        for field, name in source_names.items()
        if name in df.columns
    }
    return df.select(
        *(
            col(f"`{name}`").cast(field.dataType).alias(field.name)
            for field, name in available.items()
        )
    )


def read_registry_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a registry table from ``<name>.parquet`` or ``<name>`` under ``data_dir``."""
    parquet_path = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    if parquet_path.exists():
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(parquet_path))
    return read_with_schema(spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name])


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers table from ``data_dir``."""
    return read_registry_table(spark, data_dir, "passengers")


def read_registry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the passengers and identity documents tables."""
    return read_passengers(spark, data_dir), read_registry_table(
        spark, data_dir, "passenger_documents"
    )
