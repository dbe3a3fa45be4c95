"""Test the persisted output and rerun behavior of batch jobs."""

from __future__ import annotations

import json
from collections import Counter
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_matches_sql, bag, run_sql
from twinsift.jobs.check_suite import (
    CHECKS,
    result_folder,
    run_checks,
    parse_case_selection,
)
from twinsift.jobs.upkeep import NamePairStore, PassengerStore
from twinsift.operators import merging
from twinsift.operators.clusters import passport_clusters
from twinsift.operators.pairs import variant_column_names
from twinsift.operators.variants import name_counts
from twinsift.queries import checks_sql, upkeep_sql
from twinsift.sources.tables import read_passengers, read_registry, read_registry_table


def read_output_rows(output_dir: str) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(Path(output_dir).glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    ("selection", "cases"),
    [("13, 2,6,10,99,2", [2, 10, 13]), ("7,x,", []), (None, sorted(CHECKS))],
)
def test_case_selection(selection, cases):
    assert parse_case_selection(selection) == cases


def test_resumed_suite_skips_completed_cases_and_overwrites_partial_output(
    spark, messy_dir, tmp_path
):
    registry = read_registry(spark, messy_dir)
    list(islice(run_checks(*registry, tmp_path), 1))
    first_run_files = sorted(Path(result_folder(tmp_path, 1)).iterdir())
    Path(result_folder(tmp_path, 2)).mkdir()
    # Simulate a partial file left by a run that was killed mid-write.
    Path(result_folder(tmp_path, 2), "part-00000.json").write_text(
        '{"firstname": "cut o'
    )

    outcomes = list(run_checks(*registry, tmp_path))
    assert [(outcome.case_no, outcome.completed_in_run) for outcome in outcomes] == [
        (case, 1 if case == 1 else 2) for case in sorted(CHECKS)
    ]
    assert sorted(Path(result_folder(tmp_path, 1)).iterdir()) == first_run_files
    for case, check in CHECKS.items():
        rows = read_output_rows(result_folder(tmp_path, case))
        expected = run_sql(messy_dir, getattr(checks_sql, check.name.upper()))
        assert Counter(tuple(row.items()) for row in rows) == Counter(
            tuple(row.items()) for row in expected.to_pylist()
        )
        assert [row[check.counted] for row in rows] == sorted(
            (row[check.counted] for row in rows), reverse=True
        )


def test_deduplicated_and_removed_rows_reconcile_with_input(spark, messy_dir):
    passengers = read_passengers(spark, messy_dir)
    deduplicated, removed = merging.drop_exact_duplicates(passengers)
    assert bag(deduplicated.drop("removed_count")) + bag(
        removed.drop("kept_id")
    ) == bag(passengers)
    assert bag(removed.groupBy("kept_id").count()) == bag(
        deduplicated.filter("removed_count > 0").groupBy("id").sum("removed_count")
    )
    assert merging.drop_exact_duplicates(deduplicated).set_aside.isEmpty()


def test_merged_and_excluded_document_counts_reconcile_with_input(spark, messy_dir):
    passengers, documents = read_registry(spark, messy_dir)
    clusters = passengers.select("id", (col("id") % 7).alias("cluster_id")).distinct()
    merged, excluded = merging.documents_by_cluster(documents, clusters)
    assert (
        0
        < excluded.count()
        == documents.count() - merged.agg(F.sum("rows_count")).first()[0]
    )


def test_derived_tables_stay_consistent_after_batched_and_replayed_changes(
    spark, messy_dir, tmp_path
):
    passengers, documents = read_registry(spark, messy_dir)
    changes = read_registry_table(spark, messy_dir, "passenger_changes")
    store = PassengerStore(spark, tmp_path)
    store.start_from(passengers)
    store.refresh_name_counts()
    store.refresh_clusters(documents)
    store.apply(changes.filter("change_id % 2 = 1"))
    store.refresh_name_counts()
    store.apply(changes.filter("change_id % 2 = 0"))

    restarted = PassengerStore(spark, tmp_path)
    restarted.start_from(passengers)
    restarted.refresh_name_counts()
    version = restarted.name_counts.version()
    restarted.apply(changes)
    restarted.refresh_name_counts()
    assert restarted.groups_changed_since(version).isEmpty()
    restarted.refresh_clusters(documents)
    assert_matches_sql(restarted.read(), messy_dir, upkeep_sql.APPLY_PASSENGER_CHANGES)
    assert bag(restarted.name_counts.read()) == bag(name_counts(restarted.read()))
    assert bag(restarted.clusters.read()) == bag(
        passport_clusters(restarted.read(), documents).drop("cluster_size")
    )


def test_name_pair_store_is_complete_and_batch_replay_is_idempotent(
    spark, messy_dir, tmp_path
):
    store = NamePairStore(spark, tmp_path)
    registrations = read_registry_table(spark, messy_dir, "registrations")
    store.add(read_passengers(spark, messy_dir))
    store.names.compact()
    store.add(registrations)
    assert store.add(registrations).isEmpty()
    existing_pairs, new_pairs = (
        run_sql(messy_dir, sql).select(variant_column_names())
        for sql in (
            checks_sql.FIO_ONE_EDIT_TOTAL,
            upkeep_sql.NEW_FUZZY_PAIRS_AFTER_LOAD,
        )
    )
    assert bag(store.pairs.read().select(variant_column_names())) == bag(
        existing_pairs
    ) + bag(new_pairs)
