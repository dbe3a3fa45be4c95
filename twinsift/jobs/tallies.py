"""Maintain stored per-key counts incrementally by applying deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from twinsift.functions.fields import all_of
from twinsift.plans.lineage import spool
from twinsift.sources.stored_table import TransactionId, StoredTable


def increment_counts(
    counts_table: StoredTable, deltas: DataFrame, txn_id: TransactionId
) -> None:
    """Add ``deltas`` to the counts (all non-key columns), deleting keys whose counts all reach zero."""
    if counts_table.has_taken(txn_id):
        return
    count_columns = [
        column for column in counts_table.schema.names if column not in counts_table.key
    ]
    sum_exprs = [F.sum(column).alias(column) for column in count_columns]
    all_zero = all_of(col(column) == 0 for column in count_columns)
    updates = deltas.groupBy(counts_table.key).agg(*sum_exprs).filter(~all_zero)
    if counts_table.exists():
        updates = spool(updates)
        updates = (
            counts_table.read(only=updates.select(counts_table.key))
            .unionByName(updates)
            .groupBy(counts_table.key)
            .agg(*sum_exprs)
        )
    counts_table.merge(updates, txn_id, remove=all_zero)


def publish(counts_table: StoredTable, report: StoredTable, condition: Column) -> None:
    """Sync ``report`` with the rows of ``counts_table`` that match ``condition``, writing only changed keys."""
    changes = counts_table.changes_unseen_by(report)
    upserts = changes.after.filter(condition)
    deletes = changes.before.filter(condition).join(
        upserts, counts_table.key, "left_anti"
    )
    updates = upserts.withColumn("withdrawn", lit(False)).unionByName(
        deletes.withColumn("withdrawn", lit(True))
    )
    report.merge(updates, changes.step, remove=col("withdrawn"))
