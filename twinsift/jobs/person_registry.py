"""Build golden person records and merged documents from stored tables, new JSON lines and both CDC feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from twinsift.jobs.loading import ingest
from twinsift.jobs.upkeep import DocumentStore, PassengerStore
from twinsift.operators.clusters import passport_clusters
from twinsift.operators.merging import documents_by_cluster, build_golden_records
from twinsift.plans.lineage import materialize
from twinsift.sources.json_lines import DOCUMENT_LINE_FIELDS, PASSENGER_LINE_FIELDS
from twinsift.sources.stored_table import StoredTable, store


class RegistryInputs(NamedTuple):
    """Read-only input tables for building the person registry."""

    passengers: DataFrame
    passenger_documents: DataFrame
    passenger_lines: DataFrame
    document_lines: DataFrame
    passenger_changes: DataFrame
    document_changes: DataFrame


class PersonRegistry(NamedTuple):
    """Output tables of a registry build, each stored under its field name in the output directory."""

    cluster_map: DataFrame
    golden_records: DataFrame
    merged_documents: DataFrame
    documents_set_aside: DataFrame

    def overview(self, existing_passengers: DataFrame) -> DataFrame:
        """Return each golden record with its counts of new passenger ids and of documents."""
        new_passengers = self.cluster_map.join(
            existing_passengers.select("id").distinct(), "id", "left_anti"
        )
        count_sources = {
            "new_passengers_count": new_passengers,
            "documents_count": self.merged_documents,
        }
        persons = self.golden_records
        for name, df in count_sources.items():
            persons = persons.join(
                df.groupBy("cluster_id").agg(count("*").alias(name)),
                "cluster_id",
                "left",
            )
        return persons.fillna(0, list(count_sources))


def build_registry(inputs: RegistryInputs, output: str) -> PersonRegistry:
    """Ingest the valid lines, apply the CDC feeds, then cluster and merge the resulting records.

    Each step commits its own table. Rerunning with the same ``output`` reuses committed tables and
    runs the remaining steps, so use a new ``output`` whenever the inputs change.
    """
    spark = inputs.passengers.sparkSession

    def read_or_build(name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable.at(spark, f"{output}/{name}")
        return table.read() if table else store(build_df(), f"{output}/{name}")

    passenger_store = PassengerStore(spark, output)
    document_store = DocumentStore(spark, output)
    new_passengers = ingest(
        inputs.passenger_lines, PASSENGER_LINE_FIELDS, f"{output}/new_passengers"
    ).table.read()
    passenger_store.start_from(
        inputs.passengers.unionByName(new_passengers, allowMissingColumns=True)
    )
    passenger_store.apply(inputs.passenger_changes)
    new_documents = ingest(
        inputs.document_lines, DOCUMENT_LINE_FIELDS, f"{output}/new_documents"
    ).table.read()
    document_store.start_from(
        inputs.passenger_documents.unionByName(new_documents, allowMissingColumns=True)
    )
    document_store.apply(inputs.document_changes)

    # The stores are merge-on-read, so materialize each once to avoid repeating the join in every step.
    get_passengers = cache(lambda: materialize(passenger_store.read()))
    get_documents = cache(lambda: materialize(document_store.read()))
    clusters = read_or_build(
        "cluster_map", lambda: passport_clusters(get_passengers(), get_documents())
    )
    get_cluster_documents = cache(
        lambda: documents_by_cluster(get_documents(), clusters)
    )
    return PersonRegistry(
        clusters,
        read_or_build(
            "golden_records", lambda: build_golden_records(get_passengers(), clusters)
        ),
        read_or_build("merged_documents", lambda: get_cluster_documents().kept),
        read_or_build("documents_set_aside", lambda: get_cluster_documents().set_aside),
    )
