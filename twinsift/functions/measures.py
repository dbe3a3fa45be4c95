"""Arithmetic, aggregation and reshaping helpers shared by reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def bigint(value: int | Column | None) -> Column:
    """Cast a literal or column to bigint, the type used for all counts and distances in reports."""
    return lit(value).cast("bigint")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def count_unordered_pairs(group_size: Column) -> Column:
    """Return the number of unordered pairs in a group, as a decimal to avoid overflow on large groups."""
    decimal_size = group_size.cast("decimal(18,0)")
    return (decimal_size * (decimal_size - 1) / 2).cast("decimal(38,0)")


def total(column: Column | str) -> Column:
    """Sum a column as a bigint, returning 0 for empty or all-null input."""
    return bigint(coalesce(F.sum(column), lit(0)))


def most_frequent(
    columns: Sequence[str], by: str, among: Column | None = None
) -> Column:
    """Aggregate to a struct of ``columns`` from the row with the highest ``by`` count, breaking ties by lowest value.

    Unlike a ranking window, this partially aggregates before the shuffle, so no single task receives a whole skewed group.
    """
    sort_key = struct((-col(by)).alias("_rarity"), *columns)
    return F.min(sort_key if among is None else when(among, sort_key))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Each record maps column names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))
