"""A Parquet layout that supports point lookups by key without a full scan.

Each file is sorted by a hash of the key and uses small pages, so a filter on the hash can skip pages
based on their min/max statistics. This requires no shuffle and creates no extra files.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

KEY_HASH = "_key_hash"
# With more keys than this, most pages would be read anyway.
MAX_LOOKUP_KEYS = 1_000
_PAGE_ROW_LIMIT = 1_000
# Spark pushes IN lists of up to ten values down to Parquet as equality filters; longer ones act mostly as range filters.
_MAX_IN_FILTER_VALUES = 10


def write_with_key_hash(df: DataFrame, key_columns: Sequence[str], path: str) -> None:
    """Write ``df`` to a new directory, with each file sorted by an added key hash column."""
    sorted_df = df.withColumn(KEY_HASH, F.hash(*key_columns)).sortWithinPartitions(
        KEY_HASH
    )
    sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROW_LIMIT).parquet(
        path
    )


def build_lookup_filter(keys_df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Build a predicate that matches at least the rows with a key in ``keys_df`` and any written without a hash."""
    hashes = sorted(
        row[0]
        for row in keys_df.select(F.hash(*key_columns))
        .distinct()
        .take(MAX_LOOKUP_KEYS + 1)
    )
    if len(hashes) > MAX_LOOKUP_KEYS:
        return lit(True)
    in_clauses = (
        f"{KEY_HASH} IN ({', '.join(map(str, batch))})"
        for batch in batched(hashes, _MAX_IN_FILTER_VALUES)
    )
    return expr(" OR ".join([f"{KEY_HASH} IS NULL", *in_clauses]))
