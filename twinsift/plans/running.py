"""Globally ordered row numbers and running aggregates, without moving all rows to a single partition."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from twinsift.plans.lineage import materialize, spool

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


class SortedRows:
    """Rows sorted once and persisted, supporting 1-based row numbering and pagination.

    Rows are range-partitioned and numbered within each partition. Only the row counts, one per shuffle
    partition, are collected to the driver. Ties in ``order_by`` are ordered arbitrarily. The source
    partition ID is part of the range key, so heavily duplicated values do not cause skew.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[Column | str]):
        self._placed = spool(
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*order_by, "_origin")
            .sortWithinPartitions(*order_by)
            .select(*rows.columns, monotonically_increasing_id().alias("_place"))
        )
        partition_sizes = dict(
            self._placed.groupBy(shiftright("_place", _ROW_BITS)).count().collect()
        )
        self._offsets = list(
            accumulate(
                (
                    partition_sizes.get(index, 0)
                    for index in range(max(partition_sizes, default=0) + 1)
                ),
                initial=0,
            )
        )

    def __len__(self) -> int:
        return self._offsets[-1]

    def numbered(self, output_col: str) -> DataFrame:
        """Return all rows with their global row number in ``output_col``."""
        offsets = expr(f"array({', '.join(f'{offset}L' for offset in self._offsets)})")
        row_number = (
            offsets[shiftright("_place", _ROW_BITS)]
            + col("_place").bitwiseAND(2**_ROW_BITS - 1)
            + 1
        )
        return self._placed.withColumn(output_col, row_number).drop("_place")

    def stretch(self, offset: int, length: int) -> DataFrame:
        """Return ``length`` rows after the first ``offset``. Parquet statistics let the scan skip the other rows."""
        start_id = self._place_after(offset)
        end_id = self._place_after(offset + length)
        return self._placed.filter(col("_place").between(start_id, end_id - 1)).drop(
            "_place"
        )

    def _place_after(self, rows: int) -> int:
        partition_id = bisect_right(self._offsets, rows) - 1
        return (
            (partition_id << _ROW_BITS)
            + min(rows, len(self))
            - self._offsets[partition_id]
        )


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace columns with their running aggregate over all rows up to and including the current one.

    Each aggregate must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can,
    because every range partition is prefixed with a row holding the aggregate of the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partial_aggs = partitioned.groupBy("_range").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    # This single-partition window is safe because it covers only one row per shuffle partition.
    preceding_window = (
        Window.partitionBy(col("_range") >= 0)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in aggregates.items()
        }
    )
    combined = partitioned.withColumn("_own", lit(True)).unionByName(
        prefix_aggs.withColumn("_own", lit(False)), True
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_aggs = combined.withColumns(
        {
            name: agg_func(name).over(running_window)
            for name, agg_func in aggregates.items()
        }
    )
    return running_aggs.filter("_own").select(rows.columns)
