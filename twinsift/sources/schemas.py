"""Explicit schemas for the registry's tables and feeds. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [
        (field.name, field.dataType) for schema in base_schemas for field in schema
    ]
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in [*base_fields, *columns.items()]
        ]
    )


FULL_NAME_SCHEMA = build_schema(firstname=STRING, lastname=STRING, patronymic=STRING)
RECORD_SCHEMA = build_schema(FULL_NAME_SCHEMA, birth_date=DATE, phone_number=STRING)
DOCUMENT_SCHEMA = build_schema(doc_type=STRING, doc_number=STRING)

PASSENGERS_SCHEMA = build_schema(build_schema(id=BIGINT), RECORD_SCHEMA)
PASSENGER_DOCUMENTS_SCHEMA = build_schema(
    build_schema(passenger_id=BIGINT), DOCUMENT_SCHEMA
)
JSON_LINES_SCHEMA = build_schema(
    line_id=BIGINT, received_at=TIMESTAMP, json_line=STRING
)
REGISTRATIONS_SCHEMA = build_schema(
    build_schema(
        registration_id=BIGINT,
        registered_at=TIMESTAMP,
        received_at=TIMESTAMP,
        agency=STRING,
    ),
    RECORD_SCHEMA,
    DOCUMENT_SCHEMA,
)
PASSENGER_CHANGES_SCHEMA = build_schema(
    build_schema(
        change_id=BIGINT, passenger_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN
    ),
    RECORD_SCHEMA,
)
DOCUMENT_CHANGES_SCHEMA = build_schema(
    change_id=BIGINT,
    passenger_id=BIGINT,
    changed_at=TIMESTAMP,
    doc_type=STRING,
    old_number=STRING,
    new_number=STRING,
)

TABLE_SCHEMAS = {
    "passengers": PASSENGERS_SCHEMA,
    "passenger_documents": PASSENGER_DOCUMENTS_SCHEMA,
    "passenger_lines": JSON_LINES_SCHEMA,
    "document_lines": JSON_LINES_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
    "passenger_changes": PASSENGER_CHANGES_SCHEMA,
    "document_changes": DOCUMENT_CHANGES_SCHEMA,
    "reviewed_pairs": build_schema(
        review_id=BIGINT, id_1=BIGINT, id_2=BIGINT, same_person=BOOLEAN
    ),
    "name_dictionary": build_schema(spelling=STRING, name_kind=STRING, gender=STRING),
    "letter_map": build_schema(letter=STRING, latin=STRING),
}
