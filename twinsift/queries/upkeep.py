"""Incremental updates to stored tables and results after a batch of changes or registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.upkeep import DocumentStore, NamePairStore, PassengerStore
from twinsift.plans.lineage import new_workspace_path
from twinsift.sources.tables import read_passengers, read_registry_table


def apply_passenger_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest change for each id into the passenger store and return the updated table."""
    passenger_store = _init_passenger_store(spark, data_dir, output)
    passenger_store.apply(read_registry_table(spark, data_dir, "passenger_changes"))
    return passenger_store.read()


def refresh_duplicate_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply passenger changes and return the full-name duplicate groups that are new, resolved, grown or shrunk."""
    passenger_store = _init_passenger_store(spark, data_dir, output)
    passenger_store.refresh_name_counts()
    version = passenger_store.name_counts.version()
    passenger_store.apply(read_registry_table(spark, data_dir, "passenger_changes"))
    passenger_store.refresh_name_counts()
    return passenger_store.groups_changed_since(version)


def update_person_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply passenger changes and return the ids whose cluster assignment changed."""
    documents = read_registry_table(spark, data_dir, "passenger_documents")
    passenger_store = _init_passenger_store(spark, data_dir, output)
    passenger_store.refresh_clusters(documents)
    version = passenger_store.clusters.version()
    passenger_store.apply(read_registry_table(spark, data_dir, "passenger_changes"))
    passenger_store.refresh_clusters(documents)
    return passenger_store.ids_moved_since(version)


def update_clusters_after_document_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply passport inserts, updates and deletes, and return the ids whose cluster assignment changed."""
    output = output or new_workspace_path(spark, "document-store")
    passenger_store = _init_passenger_store(spark, data_dir, output)
    document_store = DocumentStore(spark, output)
    document_store.start_from(
        read_registry_table(spark, data_dir, "passenger_documents")
    )
    passenger_store.follow_documents(document_store)
    version = passenger_store.clusters.version()
    document_store.apply(read_registry_table(spark, data_dir, "document_changes"))
    passenger_store.follow_documents(document_store)
    return passenger_store.ids_moved_since(version)


def new_fuzzy_pairs_after_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load registrations on top of the stored passengers and return the new name pairs at edit distance 1."""
    pair_store = NamePairStore(spark, output or new_workspace_path(spark, "name-pairs"))
    pair_store.add(read_passengers(spark, data_dir))
    return pair_store.add(read_registry_table(spark, data_dir, "registrations"))


def _init_passenger_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> PassengerStore:
    passenger_store = PassengerStore(
        spark, output or new_workspace_path(spark, "passenger-store")
    )
    passenger_store.start_from(read_passengers(spark, data_dir))
    return passenger_store
