"""Join keys that two strings are guaranteed to share if they are within a given edit distance.

Each transformation explodes the rows and adds a 64-bit ``_signature``. Rows that share a signature
are only candidate pairs; the caller must verify their edit distance.
"""

from __future__ import annotations

from itertools import count
from math import comb

from pyspark.sql import DataFrame

# Deletion signatures are used only if a string's deletion variants total at most this many code points.
DELETION_BUDGET = 60_000


def max_length_for_deletions(max_distance: int) -> int:
    """Return the maximum string length whose deletion variants fit within ``DELETION_BUDGET``."""

    def estimate_cost(length: int) -> int:
        return length * sum(
            comb(length, num_deletions)
            for num_deletions in range(min(max_distance, length) + 1)
        )

    return next(
        length for length in count() if estimate_cost(length + 1) > DELETION_BUDGET
    )


def deletions(rows: DataFrame, field: str, max_distance: int) -> DataFrame:
    """Add a signature for every variant of ``field`` obtained by deleting up to ``max_distance`` code points.

    Strings within that distance share a deletion variant (Bocek, Hunt and Stiller, 2007), and strings
    that share one are within twice that distance, so there are few false positives.
    Strings one edit apart share exactly one variant with at most one deletion.
    ``_is_whole`` flags the signature of the unmodified string.
    """
    input_columns = rows.columns
    variants = rows.selectExpr("*", f"{field} AS _rest", "1 AS _start")
    for _ in range(min(max_distance, max_length_for_deletions(max_distance))):
        # Delete from left to right, and only the first character of a repeated run. Deleting past the end is a no-op.
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(_start, length(_rest) + 1)) AS _at"
            )
            .filter(
                "_at = _start OR substr(_rest, _at, 1) <> substr(_rest, _at - 1, 1)"
            )
            .selectExpr(
                *input_columns,
                "overlay(_rest PLACING '' FROM _at FOR 1) AS _rest",
                "_at AS _start",
            )
        )
    return variants.selectExpr(
        *input_columns, "xxhash64(_rest) AS _signature", f"_rest = {field} AS _is_whole"
    )


def with_segment_signatures(
    rows: DataFrame, field: str, max_distance: int
) -> DataFrame:
    """Split ``field`` into ``max_distance + 1`` segments and add a signature for each.

    The edits must leave at least one segment unchanged, so these signatures can be joined to those from
    :func:`with_probe_signatures` (Li, Deng, Wang and Feng, 2011). The number of signatures does not
    grow with string length.
    """
    return (
        rows.selectExpr(
            "*",
            f"length({field}) AS _length",
            f"explode(sequence(0, {max_distance})) AS _segment",
        )
        .selectExpr("*", "0 AS _shift")
        .selectExpr(*rows.columns, _segment_signature_sql(field, max_distance))
    )


def with_probe_signatures(rows: DataFrame, field: str, max_distance: int) -> DataFrame:
    """Add a signature for each substring of ``field`` that could be an unchanged segment of a matching string.

    At least one unchanged segment is preceded by as many edits as segments, which bounds its shift.
    """
    candidate_lengths = f"sequence(greatest(length({field}) - {max_distance}, 0), length({field}) + {max_distance})"
    return (
        rows.selectExpr("*", f"explode({candidate_lengths}) AS _length")
        .selectExpr("*", f"explode(sequence(0, {max_distance})) AS _segment")
        .selectExpr("*", "explode(sequence(-_segment, _segment)) AS _shift")
        .filter(f"abs(length({field}) - _length - _shift) <= {max_distance} - _segment")
        .selectExpr(*rows.columns, _segment_signature_sql(field, max_distance))
    )


def _segment_signature_sql(field: str, max_distance: int) -> str:
    start, end = (
        f"(bigint({boundary}) * _length DIV {max_distance + 1})"
        for boundary in ("_segment", "_segment + 1")
    )
    segment_expr = f"substr({field}, int({start} + _shift + 1), int({end} - {start}))"
    return f"xxhash64(_length, _segment, {segment_expr}) AS _signature"
