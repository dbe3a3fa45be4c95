"""Strict parsing of JSON Lines into typed rows, and writing of results as JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    is_variant_null,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from twinsift.functions.fields import DEFAULT_BIRTH_DATE, DEFAULT_PHONE
from twinsift.sources.json_syntax import select_top_level_keys
from twinsift.sources.schemas import BIGINT, DATE, STRING, build_schema

MALFORMED = "malformed"
REJECTED_LINES_SCHEMA = build_schema(line_id=BIGINT, json_line=STRING, reason=STRING)

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class JsonField:
    """A mapping from a JSON key to a typed column. If a default is set, the key may be missing or null."""

    key: str
    column: str
    kind: DataType
    default: object = None


# JSON keys used by upstream producers, in validation order.
PASSENGER_LINE_FIELDS = (
    JsonField("id", "id", BIGINT),
    JsonField("firstname", "firstname", STRING),
    JsonField("lastname", "lastname", STRING),
    JsonField("patronymic", "patronymic", STRING),
    JsonField("birthDate", "birth_date", DATE, DEFAULT_BIRTH_DATE),
    JsonField("phoneNumber", "phone_number", STRING, DEFAULT_PHONE),
)
DOCUMENT_LINE_FIELDS = (
    JsonField("passengerId", "passenger_id", BIGINT),
    JsonField("docType", "doc_type", STRING),
    JsonField("docNumber", "doc_number", STRING),
)


def build_parsed_schema(fields: Sequence[JsonField]) -> StructType:
    """Build the schema of accepted lines: ``line_id`` plus one column per field."""
    return build_schema(
        line_id=BIGINT, **{field.column: field.kind for field in fields}
    )


def read_lines(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read text files into a ``json_line`` column, giving each line a unique ``line_id`` of at least ``first_id``."""
    line_id = (monotonically_increasing_id() + first_id).alias("line_id")
    return spark.read.text(str(path)).select(line_id, col("value").alias("json_line"))


def parse_lines(lines: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Add one typed column per field and a rejection ``reason``, which is null for valid lines.

    The reason is ``malformed`` unless ``json_line`` is exactly one JSON object without duplicate keys;
    otherwise it is the first key that fails validation. Keys are case-sensitive, unknown keys are ignored
    regardless of their values, and values of the wrong JSON type are never coerced. Only rejected lines
    retain their raw text. Supports both batch and streaming DataFrames.
    """
    line = col("json_line")
    keys = {field.key for field in fields}

    def prune_json(raw_lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and select_top_level_keys(text, keys) or None
                for text in raw_lines.to_pylist()
            ],
            pa.string(),
        )

    # The parser stops after one value. To detect trailing content, wrap the line in an array with its own
    # hash as a sentinel: the hash is the second element only if nothing follows the first value.
    def parse_variant(text: Column) -> Column:
        return try_parse_json(
            concat(lit("["), text, lit(","), xxhash64(line), lit("]"))
        )

    # Spark also rejects very long or deeply nested JSON and duplicate nested keys. Retry those few lines in Python.
    unparsed_line = when(col("_json").isNull(), make_valid_utf8(line))
    fallback_json = parse_variant(arrow_udf(prune_json, STRING)(unparsed_line))
    parsed_df = lines.withColumn("_json", parse_variant(line)).withColumn(
        "_json", coalesce("_json", fallback_json)
    )
    is_object = (
        try_variant_get("_json", "$[1]", "bigint") == xxhash64(line)
    ) & line.rlike(r"^\s*\{")
    variant_columns = {
        f"_{field.key}": try_variant_get("_json", f"$[0].{field.key}", "variant")
        for field in fields
    }
    typed_columns = {
        field.column: _cast_field(field, col(f"_{field.key}")) for field in fields
    }
    typed_df = parsed_df.withColumns(variant_columns).withColumns(typed_columns)

    failures = (when(col(field.column).isNull(), field.key) for field in fields)
    reason = when(is_object, coalesce(*failures)).otherwise(MALFORMED)
    validated_df = typed_df.withColumn("reason", reason).drop("_json", *variant_columns)
    return validated_df.withColumn("json_line", when(col("reason").isNotNull(), line))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines. Materialize ``parsed`` first, or Spark reparses each line to evaluate the filter."""
    return parsed.filter(col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that have a rejection ``reason``."""
    return parsed.filter(col("reason").isNotNull())


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON object per row to a new directory, then read the output back and return it.

    If the input is sorted, reading the part files in name order preserves the sort order.
    """
    df.write.json(
        str(path),
        encoding="UTF-8",
        ignoreNullFields=False,
        timestampFormat=_TIMESTAMP_MICROS_FORMAT,
    )
    return df.sparkSession.read.schema(df.schema).json(str(path))


def _cast_field(field: JsonField, value: Column) -> Column:
    """Cast a variant to the field's type, returning null if it fails validation."""
    json_type = schema_of_variant(value)
    text = try_variant_get(value, "$", "string")
    if field.kind == BIGINT:
        typed_value = when(json_type == "BIGINT", try_variant_get(value, "$", "bigint"))
    elif field.kind == DATE:
        typed_value = when(
            text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
        )
    else:
        typed_value = when(json_type == "STRING", text)
    if field.default is None:
        return typed_value
    return typed_value.when(value.isNull() | is_variant_null(value), lit(field.default))
