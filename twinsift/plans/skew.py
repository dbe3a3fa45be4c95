"""Join and partitioning helpers that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from twinsift.functions.fields import all_of
from twinsift.plans.lineage import materialize
from twinsift.session import get_parallelism

# Target number of rows on each side of a tile in a tiled self-join.
TILE_ROWS = 500
# Maximum number of tiles a row is replicated to; larger groups get larger tiles instead.
MAX_STRIPS = 32
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def hash_sql(expressions: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of any number of columns or SQL expressions."""
    return f"xxhash64({', '.join(expressions) or 0})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_side_suffix(
    rows: DataFrame, side: int, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rename every column not in ``exclude`` to ``<column>_<side>``, for use as one side of a pair."""
    return rows.toDF(
        *(
            column if column in exclude else f"{column}_{side}"
            for column in rows.columns
        )
    )


def spread(rows: DataFrame, *keys: str, at_most: int = 2**31 - 1) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to use every core, capped at ``at_most``.

    Adaptive query execution (AQE) sizes partitions by bytes. Before a step that expands each row
    into many, that would leave a few tasks with all of the work.
    """
    num_partitions = min(get_parallelism(rows.sparkSession), at_most)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


def group_into_buckets(rows: DataFrame, key: str, at_least: int) -> GroupedData:
    """Group rows into hash buckets by ``key``, so that one pandas function call handles all rows of many keys."""
    bucket = pmod(xxhash64(key), lit(max(at_least, get_parallelism(rows.sparkSession))))
    # Re-alias the columns to avoid ambiguous references when both inputs of a cogroup share lineage.
    return spread(
        rows.toDF(*rows.columns).withColumn("_hand", bucket), "_hand"
    ).groupBy("_hand")


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a report globally.

    A global sort reads its input twice, first to sample the range bounds. Shuffling beforehand
    ensures that the upstream joins run only once.
    """
    return rows.repartition(expr(hash_sql(rows.columns))).orderBy(*order)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` in a way that lets AQE split a hot key across many tasks.

    Spark splits a skewed join only if both sides come straight from a shuffle and the next step
    does not rely on the join's partitioning. Neither holds in a typical join of rows to their group
    aggregates. Adding a hash of the keys as an extra join key forces a dedicated shuffle on each side.
    """
    rows, lookup = (
        df.selectExpr("*", f"hash({', '.join(keys)}) AS _route")
        for df in (rows, lookup)
    )
    if not null_safe:
        return rows.join(lookup, ["_route", *keys], how).drop("_route")
    key_aliases = {key: f"_their_{key}" for key in ["_route", *keys]}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_route", *key_aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter ``rows`` by the ``keys`` in ``lookup``, without shuffling ``rows``.

    The result may contain false positives, so follow it with an exact join.
    """
    return (
        with_bloom_filter_flag(rows, lookup, keys, "_is_wanted")
        .where("_is_wanted")
        .drop("_is_wanted")
    )


def with_bloom_filter_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col`` using a broadcast Bloom filter; it is false only if the row's ``keys`` are not in ``lookup``."""
    key_hash = hash_sql(keys)
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 48)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_col, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_word", "_bits")


def tiled_self_join(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Self-join on ``keys`` to pair the distinct members of each group, for reports that output such pairs.

    A large group is split into tiles of about ``TILE_ROWS`` by ``TILE_ROWS`` rows, each with its own join
    key. Very large groups use larger tiles to keep the shuffle size linear in the row count. Non-key columns
    are suffixed with ``_1`` and ``_2``, with ``<id_col>_1 < <id_col>_2``.
    """
    sizes = rows.groupBy(*keys).count().where("count > 1")
    tile_keys = [*keys, "_across", "_down"]
    left = (
        skew_join(
            rows,
            sizes.selectExpr(
                *keys, f"least(ceil(count / {TILE_ROWS}), {MAX_STRIPS}) AS _strips"
            ),
            keys,
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64({id_col}), _strips) AS _across",
            "explode(sequence(0, _strips - 1)) AS _down",
        )
        .drop("_strips")
    )
    right = left.withColumns({"_across": col("_down"), "_down": col("_across")})
    pairs = add_side_suffix(spread(left, *tile_keys), 1, tile_keys).join(
        add_side_suffix(spread(right, *tile_keys), 2, tile_keys).hint("merge"),
        tile_keys,
    )
    return pairs.where(f"{id_col}_1 < {id_col}_2").drop("_across", "_down")


def filter_to_paired_owners(
    rows: DataFrame, pairs: DataFrame, owner_col: str
) -> DataFrame:
    """Keep the rows whose ``owner_col`` appears in ``pairs`` as ``<owner_col>_1`` or ``<owner_col>_2``."""
    owners = pairs.selectExpr(
        f"stack(2, {owner_col}_1, {owner_col}_2) AS {owner_col}"
    ).distinct()
    return skew_join(
        prefilter_by_keys(rows, owners, [owner_col]), owners, [owner_col], "left_semi"
    )


def find_common_members(
    pairs: DataFrame, members: DataFrame, owner_col: str
) -> DataFrame:
    """Compute the intersection of each pair of sets without building their Cartesian product.

    ``members`` has ``owner_col`` and the member columns; ``pairs`` has distinct rows of
    ``<owner_col>_1`` and ``<owner_col>_2``. Each pair probes its larger set with the members of its
    smaller set, so a very large set adds no extra cost however many pairs it appears in.
    """
    member_cols = [column for column in members.columns if column != owner_col]
    left_key = f"{owner_col}_1"
    right_key = f"{owner_col}_2"
    members = materialize(filter_to_paired_owners(members, pairs, owner_col).distinct())
    sizes = members.groupBy(owner_col).agg(count("*").alias("_size"))
    pair_sizes = skew_join(
        skew_join(pairs, add_side_suffix(sizes, 1), [left_key]),
        add_side_suffix(sizes, 2),
        [right_key],
    )
    left_is_smaller = col("_size_1") <= col("_size_2")
    smaller = when(left_is_smaller, col(left_key)).otherwise(col(right_key))
    larger = when(left_is_smaller, col(right_key)).otherwise(col(left_key))
    probes = skew_join(
        pair_sizes.withColumn(owner_col, smaller), members, [owner_col]
    ).withColumn(owner_col, larger)
    return skew_join(probes, members, [owner_col, *member_cols]).select(
        *pairs.columns, *member_cols
    )
