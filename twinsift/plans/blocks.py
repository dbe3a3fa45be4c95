"""Separate blocks that are cheap to join directly from skewed blocks that need an index or tiling."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, desc, expr

from twinsift.plans.lineage import materialize, spool
from twinsift.plans.skew import hash_sql, skew_join, spread

# Maximum number of skewed blocks inlined in a filter as 8-byte hashes. Above this, a lookup table is joined.
MAX_LISTED_BLOCKS = 2_000
# The lookup table is broadcast if it has at most this many hashes (4 MB).
MAX_BROADCAST_BLOCKS = 500_000
# Rows per side in each tile of a many-to-many join key.
TILE_SIDE = 100


class SkewedBlocks:
    """The blocks in which joining ``left`` with ``right`` would take more than ``size * size`` comparisons.

    Rows are counted by a hash of the blocking key, which keeps shuffle rows small. A collision can only
    cause a block to be treated as skewed, and both join strategies find the same pairs. The same pass
    computes ``rows``, the total row count of skewed blocks, and ``peak``, the maximum number of rows in one
    of them that satisfy the SQL ``peak_condition``. A block with more than ``most_rows`` rows is skewed even if
    one side is empty. A large number of skewed blocks requires a second pass, unless ``expects_many`` is set.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        block: Sequence[str],
        size: int,
        peak_condition: str = "false",
        most_rows: int = 2**63 - 1,
        expects_many: bool = False,
    ):
        self._hash = hash_sql(block)
        columns = [f"{self._hash} AS _block", f"{peak_condition} AS counts"]
        rows = left.selectExpr(*columns, "true AS is_left")
        comparisons_sql = "power(count(*), 2)"
        if right is not left:
            rows = rows.union(right.selectExpr(*columns, "false"))
            comparisons_sql = "double(count_if(is_left)) * count_if(NOT is_left)"
        aggregates = map(
            expr,
            [
                f"{comparisons_sql} AS work",
                "count_if(counts) AS peak",
                "count(*) AS rows",
            ],
        )
        skewed = (
            rows.groupBy("_block")
            .agg(*aggregates)
            .filter(f"work > {size * size} OR rows > {most_rows}")
        )
        self._find(materialize(skewed) if expects_many else skewed)

    def __bool__(self) -> bool:
        return bool(self._listed)

    @property
    def are_many(self) -> bool:
        """Whether filtering by skewed block requires a join instead of an inline list."""
        return self._table is not None

    def larger_than(self, rows: int) -> SkewedBlocks:
        """Return the skewed blocks whose row count exceeds ``rows``, reusing the existing counts."""
        subset = copy(self)
        if self.are_many:
            subset._find(self._table.filter(f"rows > {rows}"))
        else:
            subset._list([block for block in self._listed if block["rows"] > rows])
        return subset

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows in skewed blocks."""
        return self._select(rows, "left_semi", "IN") if self else rows.limit(0)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows in non-skewed blocks."""
        return self._select(rows, "left_anti", "NOT IN") if self else rows

    def _find(self, skewed: DataFrame) -> None:
        self._list(skewed.orderBy(desc("peak")).take(MAX_LISTED_BLOCKS + 1))
        if len(self._listed) > MAX_LISTED_BLOCKS:
            self._table = spool(skewed.select("_block", "rows", "peak"))
            self._blocks, self.rows = self._table.agg(count("*"), F.sum("rows")).first()

    def _list(self, blocks: list[Row]) -> None:
        self._listed, self._blocks, self._table = blocks, len(blocks), None
        self.peak, self.rows = blocks[0]["peak"] if blocks else None, sum(
            block["rows"] for block in blocks
        )

    def _select(self, rows: DataFrame, join_type: str, operator: str) -> DataFrame:
        if not self.are_many:
            hash_literals = ", ".join(f"{block['_block']}L" for block in self._listed)
            return rows.filter(f"{self._hash} {operator} ({hash_literals})")
        rows = rows.selectExpr("*", f"{self._hash} AS _block")
        hashes = self._table.select("_block")
        if self._blocks <= MAX_BROADCAST_BLOCKS:
            return rows.join(broadcast(hashes), "_block", join_type).drop("_block")
        return skew_join(rows, hashes, ["_block"], join_type).drop("_block")


def replicate_to_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows into tiles based on key counts, so each matching left-right pair shares exactly one ``_tile``."""

    def count_buckets(rows: DataFrame, count_column: str) -> DataFrame:
        return rows.groupBy(*keys).agg(ceil(count("*") / TILE_SIDE).alias(count_column))

    grid = spool(
        count_buckets(left, "_across").join(count_buckets(right, "_down"), list(keys))
    )

    def assign_tiles(
        rows: DataFrame, own_buckets: str, other_buckets: str, tile_sql: str
    ) -> DataFrame:
        bucket_exprs = (
            f"pmod({hash_sql(rows.columns)}, {own_buckets}) AS _own",
            f"explode(sequence(0, {other_buckets} - 1)) AS _other",
        )
        return (
            skew_join(rows, grid, keys)
            .selectExpr("*", *bucket_exprs)
            .selectExpr(*rows.columns, f"{tile_sql} AS _tile")
        )

    left_tile_sql = "_own * _down + _other"
    right_tile_sql = "_other * _down + _own"
    return assign_tiles(left, "_across", "_down", left_tile_sql), assign_tiles(
        right, "_down", "_across", right_tile_sql
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner join that stays parallel when a key has many rows on both sides.

    Adaptive query execution detects skew from a join's input bytes, not its output rows, so keys with many
    rows on the left are split into tiles. Pass ``counted`` to detect them from a DataFrame that is cheaper
    to read than ``left``; it must have at least as many rows per key.
    """
    counted = left if counted is None else counted
    skewed = SkewedBlocks(counted, counted, keys, TILE_SIDE)
    joined = skew_join(skewed.outside(left), skewed.outside(right), keys)
    if not skewed:
        return joined
    tile_keys = [*keys, "_tile"]
    skewed_sides = (materialize(skewed.inside(rows)) for rows in (left, right))
    left_tiles, right_tiles = (
        spread(rows, *tile_keys) for rows in replicate_to_tiles(*skewed_sides, keys)
    )
    return joined.unionByName(
        left_tiles.join(right_tiles.hint("merge"), tile_keys).drop("_tile")
    )
