"""Find prefixes and suffixes shared by many strings, such as pasted placeholders.

Stripping a common prefix or suffix from two strings does not change their edit distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import length, max_by

from twinsift.plans.skew import hash_sql, skew_join

# Affix length bounds, in code points. The rest of a longer affix is found when the stripped strings are compared.
SHORTEST, LONGEST = 8, 128
_AFFIX_SIDES = ("left", "right")


def find_common_affixes(
    df: DataFrame, blocking_key: Sequence[str], field: str, threshold: int
) -> DataFrame:
    """Find the ``_affix`` to strip for each ``_stub`` that starts or ends more than ``threshold`` strings in a block.

    This is the longest affix shared by all but at most ``threshold // 2`` of those strings.
    """
    lengths_sql = (
        f"explode(sequence({SHORTEST}, least(length({field}), {LONGEST}))) AS _length"
    )
    stack_args = ", ".join(
        f"{_stub(blocking_key, field, side)}, {side}({field}, _length)"
        for side in _AFFIX_SIDES
    )
    candidates = df.filter(f"length({field}) >= {SHORTEST}").selectExpr(
        *blocking_key, field, lengths_sql
    )
    affix_counts = (
        candidates.selectExpr(f"stack(2, {stack_args}) AS (_stub, _affix)")
        .groupBy("_stub", "_affix")
        .count()
    )
    frequent_affixes = affix_counts.filter(f"count > {threshold}").withColumn(
        "_most", F.max("count").over(Window.partitionBy("_stub"))
    )
    longest_affix = max_by("_affix", length("_affix")).alias("_affix")
    return (
        frequent_affixes.filter(f"_most - count <= {threshold // 2}")
        .groupBy("_stub")
        .agg(longest_affix)
    )


def with_affixes(
    df: DataFrame, blocking_key: Sequence[str], field: str, affixes: DataFrame
) -> DataFrame:
    """Add the matching prefix (``_head``) or else suffix (``_tail``) from :func:`find_common_affixes`; empty if none."""
    for column, side, precondition in zip(
        ("_head", "_tail"), _AFFIX_SIDES, ("true", "_head = ''"), strict=True
    ):
        joined = skew_join(
            df.selectExpr("*", f"{_stub(blocking_key, field, side)} AS _stub"),
            affixes,
            ["_stub"],
            "left",
        )
        has_affix = f"{precondition} AND {side}({field}, length(_affix)) = _affix"
        df = joined.selectExpr(*df.columns, f"if({has_affix}, _affix, '') AS {column}")
    return df


def _stub(blocking_key: Sequence[str], field: str, side: str) -> str:
    return hash_sql([f"'{side}'", *blocking_key, f"{side}({field}, {SHORTEST})"])
