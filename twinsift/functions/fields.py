"""Passenger record fields and expressions for detecting missing or placeholder values."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_replace, rlike, when

NAME_FIELDS = ("firstname", "lastname", "patronymic")
# Full names are ordered by surname first, in code point order.
NAME_ORDER = ("lastname", "firstname", "patronymic")
RECORD_FIELDS = (*NAME_FIELDS, "birth_date", "phone_number")

# Identity document types supported by the registry.
PASSPORT = "passport"
DOCUMENT_TYPES = (
    "passport",
    "foreign_passport",
    "birth_certificate",
    "id_card",
    "residence_permit",
)

# Defaults applied at load time when the source has no birth date or phone number.
DEFAULT_BIRTH_DATE = datetime.date(1990, 1, 1)
DEFAULT_PHONE = "00000000000"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, evaluated in the given order."""
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where all columns are non-null. This predicate can be pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true")


def has_nonzero_digit(number: Column | str) -> Column:
    """Check for a digit 1-9 in a document or phone number. Blanks, words and all zeros are invalid identifiers."""
    return rlike(number, lit("[1-9]"))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except 0-9."""
    return regexp_replace(text, "[^0-9]", "")


def is_usable_passport() -> Column:
    """Check that ``doc_type`` is a passport and ``doc_number`` contains a nonzero digit."""
    return (col("doc_type") == PASSPORT) & has_nonzero_digit("doc_number")


def is_known(field: str) -> Column:
    """Check that a field is not null, empty or equal to its load-time default."""
    placeholders = {
        "birth_date": [DEFAULT_BIRTH_DATE],
        "phone_number": ["", DEFAULT_PHONE],
    }.get(field, [""])
    return col(field).isNotNull() & ~col(field).isin(placeholders)


def null_if_unknown(field: str) -> Column:
    """Return the field's value if :func:`is_known` is true, otherwise null."""
    return when(is_known(field), col(field))
