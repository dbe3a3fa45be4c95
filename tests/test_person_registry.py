"""Test crash recovery of the person registry build and incremental updates after document changes."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, bag
from twinsift.jobs import person_registry
from twinsift.jobs.upkeep import DocumentStore, PassengerStore
from twinsift.operators.clusters import passport_clusters
from twinsift.queries import persons, persons_sql, upkeep


def test_resumed_build_matches_sql_without_reclustering(
    spark, messy_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(person_registry, "documents_by_cluster", lambda *_: 1 / 0)
        persons.build_person_registry(spark, messy_dir, str(tmp_path))
    monkeypatch.setattr(
        person_registry, "passport_clusters", lambda *_: pytest.fail("clustered twice")
    )
    result = persons.build_person_registry(spark, messy_dir, str(tmp_path))
    assert_matches_sql(result, messy_dir, persons_sql.BUILD_PERSON_REGISTRY, at_least=1)


def test_cluster_update_matches_full_recompute_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    assert (
        upkeep.update_clusters_after_document_changes(
            spark, messy_dir, str(tmp_path)
        ).count()
        > 0
    )
    passenger_store = PassengerStore(spark, str(tmp_path))
    document_store = DocumentStore(spark, str(tmp_path))
    expected_documents = bag(document_store.read())
    expected_clusters = bag(
        passport_clusters(passenger_store.read(), document_store.read()).drop(
            "cluster_size"
        )
    )
    assert (
        upkeep.update_clusters_after_document_changes(
            spark, messy_dir, str(tmp_path)
        ).count()
        == 0
    )
    assert (bag(document_store.read()), bag(passenger_store.clusters.read())) == (
        expected_documents,
        expected_clusters,
    )
