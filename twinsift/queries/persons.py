"""Entity resolution queries: clusters, golden records and deduplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.person_registry import RegistryInputs, build_registry
from twinsift.operators import (
    clusters,
    households,
    merging,
    pooling,
    splitting,
    strategies,
)
from twinsift.plans.lineage import new_workspace_path
from twinsift.sources.stored_table import store
from twinsift.sources.tables import read_passengers, read_registry, read_registry_table


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger id to a cluster using fuzzy name matches on a shared passport."""
    return clusters.passport_clusters(*read_registry(spark, data_dir))


def cluster_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops in the match graph from each passenger to the lowest id in its cluster."""
    return clusters.compute_chain_depths(*read_registry(spark, data_dir))


def shared_identifier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers connected by shared documents or phone numbers, regardless of name."""
    return clusters.cluster_by_identifiers(*read_registry(spark, data_dir))


def name_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster full names transitively linked by single edits and pick each cluster's canonical spelling."""
    return clusters.cluster_name_variants(read_passengers(spark, data_dir))


def split_overmerged_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clusters where birth dates or manual review labels indicate different people."""
    return splitting.split_clusters(
        *read_registry(spark, data_dir),
        read_registry_table(spark, data_dir, "reviewed_pairs"),
    )


def match_and_merge_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each id to a person by matching and merging iteratively until convergence."""
    return pooling.merge_until_stable(*read_registry(spark, data_dir))


def golden_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one golden record per cluster, along with the id-to-cluster mapping."""
    output = output or new_workspace_path(spark, "golden-records")
    cluster_map = store(person_clusters(spark, data_dir), f"{output}/cluster_map")
    return store(
        merging.build_golden_records(read_passengers(spark, data_dir), cluster_map),
        f"{output}/golden_records",
    )


def merged_person_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each cluster's deduplicated documents, and write unassigned document rows separately."""
    output = output or new_workspace_path(spark, "merged-documents")
    documents = read_registry_table(spark, data_dir, "passenger_documents")
    merged, unassigned = merging.documents_by_cluster(
        documents, person_clusters(spark, data_dir)
    )
    store(unassigned, f"{output}/documents_set_aside")
    return store(merged, f"{output}/merged_documents")


def remove_exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write passengers deduplicated by full name and birth date, plus the removed records for auditing."""
    output = output or new_workspace_path(spark, "deduplicated")
    deduplicated, duplicates = merging.drop_exact_duplicates(
        read_passengers(spark, data_dir)
    )
    store(duplicates, f"{output}/removed_passengers")
    return store(deduplicated, f"{output}/kept_passengers")


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct persons sharing a phone or a parent's passport into households, to avoid merging relatives."""
    return households.assign_households(*read_registry(spark, data_dir))


def merge_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clusters each check type would produce and their agreement with manual review labels."""
    reviews = read_registry_table(spark, data_dir, "reviewed_pairs")
    return strategies.compare_merge_strategies(*read_registry(spark, data_dir), reviews)


def build_person_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest new JSON lines and apply all changes, then write the person registry and return its summary."""
    inputs = RegistryInputs(
        *(read_registry_table(spark, data_dir, name) for name in RegistryInputs._fields)
    )
    return build_registry(
        inputs, output or new_workspace_path(spark, "person-registry")
    ).overview(inputs.passengers)
