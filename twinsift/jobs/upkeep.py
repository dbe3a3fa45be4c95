"""Incremental maintenance of the stored passengers and their derived tables.

Only the ids, names and clusters affected by a change are recomputed and written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from twinsift.functions.fields import (
    NAME_FIELDS,
    RECORD_FIELDS,
    is_usable_passport,
    all_not_null,
)
from twinsift.jobs.tallies import increment_counts
from twinsift.operators.clusters import passport_clusters
from twinsift.operators.pairs import (
    find_one_field_pairs,
    variant_columns,
    variant_column_names,
)
from twinsift.operators.variants import filter_usable_passports
from twinsift.plans.edit_join import (
    find_incremental_pairs,
    reassemble_pairs,
    explode_fields,
)
from twinsift.plans.lineage import materialize, spool
from twinsift.plans.skew import prefilter_by_keys, skew_join
from twinsift.sources.schemas import (
    BIGINT,
    BOOLEAN,
    FULL_NAME_SCHEMA,
    PASSENGER_DOCUMENTS_SCHEMA,
    PASSENGERS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from twinsift.sources.stored_table import TableChanges, TransactionId, StoredTable

_LAST_CHANGE = build_schema(change_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN)
_TRACKED_PASSENGERS = build_schema(PASSENGERS_SCHEMA, _LAST_CHANGE)
NAME_COUNTS = build_schema(FULL_NAME_SCHEMA, duplicates_count=BIGINT)


class DocumentStore:
    """A stored documents table that applies inserts, updates and deletes idempotently and in any order."""

    def __init__(self, spark: SparkSession, base_path: str):
        tracked_schema = build_schema(PASSENGER_DOCUMENTS_SCHEMA, _LAST_CHANGE)
        self.documents = StoredTable(
            spark,
            f"{base_path}/tracked_documents",
            tracked_schema,
            key=PASSENGER_DOCUMENTS_SCHEMA.names,
        )

    def start_from(self, documents: DataFrame) -> None:
        """Load the initial snapshot, unless an earlier run already loaded it."""
        _init_change_tracking(self.documents, documents)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted documents as of ``version``, which defaults to the latest."""
        return (
            self.documents.read(version=version)
            .filter(~col("is_deleted"))
            .select(PASSENGER_DOCUMENTS_SCHEMA.names)
        )

    def apply(
        self, changes: DataFrame, transaction_id: TransactionId | None = None
    ) -> None:
        """Soft-delete each change's old number and upsert its new one. The latest change per document wins."""
        unpivot_expr = "stack(2, nullif(old_number, new_number), true, new_number, false) AS (doc_number, is_deleted)"
        _upsert_latest_changes(
            self.documents,
            changes.selectExpr("*", unpivot_expr).filter(
                all_not_null(self.documents.key)
            ),
            transaction_id,
        )


class PassengerStore:
    """An incrementally updated passengers table, with its counts per full name and its clusters.

    Each changed id records its latest change, with deletes kept as tombstones. Changes can therefore
    arrive out of order, in any batches and more than once.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.passengers = StoredTable(
            spark, f"{base_path}/tracked_passengers", _TRACKED_PASSENGERS, key=["id"]
        )
        self.name_counts = StoredTable(
            spark, f"{base_path}/name_counts", NAME_COUNTS, key=NAME_FIELDS
        )
        self.clusters = StoredTable(
            spark,
            f"{base_path}/clusters",
            build_schema(id=BIGINT, cluster_id=BIGINT),
            key=["id"],
        )

    def start_from(self, passengers: DataFrame) -> None:
        """Load the initial snapshot, unless an earlier run already loaded it."""
        _init_change_tracking(self.passengers, passengers)

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the non-deleted passengers with their latest ``change_id``, which is null for unchanged rows."""
        return (
            self.passengers.read(only=ids)
            .filter(~col("is_deleted"))
            .select("id", *RECORD_FIELDS, "change_id")
        )

    def apply(
        self, changes: DataFrame, transaction_id: TransactionId | None = None
    ) -> None:
        """Merge inserts, updates and deletes. The latest change per id wins, by ``changed_at``, then ``change_id``."""
        _upsert_latest_changes(
            self.passengers,
            changes.withColumnRenamed("passenger_id", "id"),
            transaction_id,
        )

    def refresh_name_counts(self) -> None:
        """Incrementally update the counts per full name, deleting names whose count drops to zero."""
        changes = self.passengers.changes_unseen_by(self.name_counts)
        decrements = changes.before.withColumn("duplicates_count", lit(-1))
        increments = changes.after.withColumn("duplicates_count", lit(1))
        increment_counts(
            self.name_counts,
            decrements.union(increments).filter(
                all_not_null(NAME_FIELDS) & ~col("is_deleted")
            ),
            changes.step,
        )

    def groups_changed_since(self, version: int) -> DataFrame:
        """Return duplicate groups that are ``new``, ``resolved``, ``grown`` or ``shrunk`` since a version of the counts."""
        changes = self.name_counts.changes_since(version)
        count_diff = _diff_by_key(
            changes.before, changes.after, NAME_FIELDS, "count"
        ).fillna(0)
        before = col("count_before")
        after = col("count_after")
        outcome = (
            when(before < 2, "new")
            .when(after < 2, "resolved")
            .when(after > before, "grown")
        )
        return count_diff.filter(greatest(before, after) > 1).withColumn(
            "outcome", outcome.otherwise("shrunk")
        )

    def refresh_clusters(self, documents: DataFrame) -> None:
        """Update the clusters for passenger changes. ``documents`` must be the snapshot the clusters were built from."""
        changes = self.passengers.changes_unseen_by(self.clusters)
        if not changes.since:
            self.clusters.overwrite(
                passport_clusters(self.read(), documents), changes.step
            )
        else:
            self._recluster(changes, "id", documents)

    def follow_documents(self, document_store: DocumentStore) -> None:
        """Update the clusters for changes to both the stored documents and the passengers."""
        changes = document_store.documents.changes_unseen_by(self.clusters, "documents")
        if changes.since:
            self.refresh_clusters(document_store.read(version=changes.since))
            self._recluster(changes, "passenger_id", document_store.read())
        else:
            self.clusters.truncate()
            self.refresh_clusters(document_store.read())
            self.clusters.merge(self.clusters.read().limit(0), changes.step)

    def ids_moved_since(self, version: int) -> DataFrame:
        """Return the ids that were added, removed or reassigned since a version of the clusters table."""
        changes = self.clusters.changes_since(version)
        return _diff_by_key(changes.before, changes.after, ["id"], "cluster")

    def _recluster(
        self, changes: TableChanges, id_column: str, documents: DataFrame
    ) -> None:
        """Recluster all ids that the changed rows can affect, and merge the assignments that changed."""
        if self.clusters.has_taken(changes.step):
            return
        changed_ids = (
            changes.before.union(changes.after)
            .select(col(id_column).alias("id"))
            .dropna()
            .distinct()
        )
        documents = materialize(documents.filter(is_usable_passport()))
        affected_ids = self._reach_of(spool(changed_ids), documents)
        affected_documents = skew_join(
            documents, affected_ids.toDF("passenger_id"), ["passenger_id"], "left_semi"
        )
        new_clusters = passport_clusters(
            materialize(self.read(affected_ids)), affected_documents
        ).select("id", "cluster_id")
        updates = _diff_by_key(
            self.clusters.read(only=affected_ids), new_clusters, ["id"], "cluster"
        )
        updates = updates.select("id", col("cluster_after").alias("cluster_id"))
        self.clusters.merge(updates, changes.step, remove=col("cluster_id").isNull())

    def _reach_of(self, changed_ids: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the changed ids, plus all ids clustered with them or with an id that shares one of their passports."""
        passports = filter_usable_passports(documents).toDF("id", "doc_number")
        doc_numbers = (
            skew_join(passports, changed_ids, ["id"], "left_semi")
            .select("doc_number")
            .distinct()
        )
        linked_ids = (
            skew_join(passports, doc_numbers, ["doc_number"], "left_semi")
            .select("id")
            .union(changed_ids)
            .distinct()
        )
        affected_clusters = (
            self.clusters.read(only=linked_ids).select("cluster_id").distinct()
        )
        members = skew_join(
            self.clusters.read(), affected_clusters, ["cluster_id"], "left_semi"
        )
        return spool(members.select("id").union(changed_ids).distinct())


class NamePairStore:
    """Stored tables of the full names seen so far and all pairs of them that are one edit apart."""

    def __init__(self, spark: SparkSession, base_path: str):
        pair_schema = build_schema(
            **dict.fromkeys(variant_column_names(), STRING),
            variant_1_is_new=BOOLEAN,
            variant_2_is_new=BOOLEAN,
        )
        self.names = StoredTable(spark, f"{base_path}/names", FULL_NAME_SCHEMA)
        self.pairs = StoredTable(spark, f"{base_path}/name_pairs", pair_schema)

    def add(self, records: DataFrame) -> DataFrame:
        """Append the new names and the pairs they form, and return those pairs."""
        names = records.filter(all_not_null(NAME_FIELDS)).select(*NAME_FIELDS)
        existing_names = prefilter_by_keys(self.names.read(), names, NAME_FIELDS)
        self.names.append(
            names.distinct().join(existing_names, list(NAME_FIELDS), "left_anti")
        )

        changes = self.names.changes_unseen_by(self.pairs)
        version = self.pairs.version()
        if changes.since:
            new_names = changes.after.join(
                changes.before, list(NAME_FIELDS), "left_anti"
            )
            join_sides = (
                explode_fields(df, NAME_FIELDS)
                for df in (new_names, self.names.read(version=changes.since))
            )
            pairs = reassemble_pairs(
                find_incremental_pairs(
                    *join_sides, ["differing_field", *NAME_FIELDS], "value"
                ),
                NAME_FIELDS,
            )
        else:
            pairs = find_one_field_pairs(changes.after.withColumn("is_new", lit(True)))
        is_new_columns = (
            col(f"is_new_{side}").alias(f"variant_{side}_is_new") for side in (1, 2)
        )
        self.pairs.append(
            pairs.select(*variant_columns(), *is_new_columns), changes.step
        )
        return self.pairs.changes_since(version).after


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, by ``changed_at``, then ``change_id``."""
    change_struct = struct(
        "changed_at",
        "change_id",
        *changes.drop("changed_at", "change_id", *key_columns).columns,
    )
    return (
        changes.groupBy(*key_columns)
        .agg(F.max(change_struct).alias("it"))
        .select(*key_columns, "it.*")
    )


def _init_change_tracking(table: StoredTable, snapshot: DataFrame) -> None:
    tracking_defaults = {
        "change_id": lit(None),
        "changed_at": lit(None),
        "is_deleted": lit(False),
    }
    table.overwrite(
        snapshot.withColumns(tracking_defaults), TransactionId("first load", 1)
    )


def _upsert_latest_changes(
    table: StoredTable, changes: DataFrame, transaction_id: TransactionId | None
) -> None:
    """Upsert the latest change for each key, unless that change or a later one has already been applied."""
    existing = table.read(only=changes.select(table.key).distinct())
    change_order = struct("changed_at", "change_id")
    applied = existing.filter(col("change_id").isNotNull()).select(
        *table.key, change_order.alias("applied")
    )
    latest = get_latest_changes(changes.select(table.schema.names), table.key).join(
        applied, table.key, "left"
    )
    table.merge(
        latest.filter(col("applied").isNull() | (col("applied") < change_order)),
        transaction_id,
    )


def _diff_by_key(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str], prefix: str
) -> DataFrame:
    """Return the keys whose single value column changed, with ``<prefix>_before`` and ``<prefix>_after``."""
    joined = before.toDF(*key_columns, f"{prefix}_before").join(
        after.toDF(*key_columns, f"{prefix}_after"), list(key_columns), "full"
    )
    return joined.filter(~col(f"{prefix}_before").eqNullSafe(col(f"{prefix}_after")))
