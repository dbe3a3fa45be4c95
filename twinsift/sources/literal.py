"""Helpers for building small DataFrames from summary rows computed on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid deserializing them in Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_placeholder_rows(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Add a null-padded row for each value, so that grouping by ``column`` also reports empty groups."""
    placeholder_df = create_dataframe(
        df.sparkSession, [(value,) for value in values], df.select(column).schema
    )
    return df.unionByName(placeholder_df, allowMissingColumns=True)
