"""Test StoredTable write modes, merges, idempotent transactions and failed writes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, raise_error

from tests.support import collect_tuples
from twinsift.sources import stored_table
from twinsift.sources.literal import create_dataframe
from twinsift.sources.schemas import BIGINT, STRING, build_schema
from twinsift.sources.stored_table import TransactionId, StoredTable
from twinsift.sources.tables import read_with_schema

SCHEMA = build_schema(key=BIGINT, value=STRING)


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", SCHEMA, key=["key"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, records, SCHEMA)


def test_append_is_idempotent_per_transaction_id(stored, rows):
    for batch_id in (0, 0, 1, 0):
        stored.append(rows((batch_id, "a")), TransactionId("feed", batch_id))
    assert sorted(collect_tuples(stored.read())) == [(0, "a"), (1, "a")]


def test_failed_write_leaves_table_unchanged(stored, rows):
    stored.append(rows((1, "a")))
    with pytest.raises(Exception, match="lost on purpose"):
        stored.append(
            rows((2, "b"))
            .repartition(2)
            .withColumn("value", raise_error("lost on purpose")),
            TransactionId("feed", 1),
        )
    assert collect_tuples(stored.read()) == [(1, "a")] and not stored.has_taken(
        TransactionId("feed", 1)
    )


def test_truncate_preserves_schema_and_drop_removes_it(spark, stored, rows, tmp_path):
    stored.append(rows((1, "a")))
    files = set(tmp_path.rglob("*.parquet"))
    key_only_table = StoredTable(spark, stored.path, build_schema(key=BIGINT))
    stored.truncate()
    assert stored.exists() and stored.read().isEmpty()
    with pytest.raises(ValueError, match="drop it first"):
        key_only_table.append(rows((2, "b")))
    stored.drop()
    assert not stored.exists()
    key_only_table.append(rows((2, "b")))
    assert collect_tuples(key_only_table.read()) == [(2,)] and files <= set(
        tmp_path.rglob("*.parquet")
    )


def test_merge_replaces_all_matched_rows_and_keeps_unmatched_duplicates(
    spark, stored, rows
):
    stored.append(rows((1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")))
    stored.merge(
        rows((1, None), (3, "gone"), (4, "e"), (5, "gone")),
        remove=col("value") == "gone",
    )
    assert sorted(collect_tuples(stored.read())) == [
        (1, None),
        (2, "c"),
        (2, "c"),
        (4, "e"),
    ]
    assert sorted(
        collect_tuples(read_with_schema(spark, stored.path, SCHEMA))
    ) == sorted(collect_tuples(stored.read()))


def test_read_with_schema_raises_on_missing_column(spark, stored, rows):
    stored.append(rows((1, "a")))
    for path in (stored.path, *stored.folders()):
        with pytest.raises(ValueError, match="no column name"):
            read_with_schema(spark, path, build_schema(key=BIGINT, name=STRING))


def test_change_feed_keeps_replica_in_sync_across_compactions(
    stored, rows, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PATCHES", 2)
    rng, expected, replica, last_version = random.Random(3), {}, set(), 0
    for batch_id in range(8):
        batch = {
            key: rng.choice(["gone", str(batch_id)]) for key in rng.sample(range(8), 4)
        }
        stored.merge(rows(*batch.items()), remove=col("value") == "gone")
        expected = {
            key: value for key, value in (expected | batch).items() if value != "gone"
        }
        if batch_id == 5:
            stored.compact()
        if batch_id != 2:
            changes = stored.changes_since(last_version)
            replica = replica - set(collect_tuples(changes.before)) | set(
                collect_tuples(changes.after)
            )
            last_version = changes.step.number
            assert replica == set(expected.items())
    assert (
        sorted(collect_tuples(stored.read())) == sorted(expected.items())
        and len(stored.folders()) <= 3
    )


def test_append_compaction_limits_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDED_APPENDS", 3)
    table = StoredTable(spark, tmp_path, build_schema(id=BIGINT), folds_appends=True)
    dir_counts = []
    for id_ in range(28):
        table.append(spark.range(id_, id_ + 1))
        dir_counts.append(len(table.folders()))
    assert (max(dir_counts), dir_counts[-2:]) == (6, [1, 2])
    assert sorted(collect_tuples(table.read())) == [(id_,) for id_ in range(28)]


def test_key_lookup_avoids_full_table_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "LOOKUP_WORTH_BYTES", 0)
    table = StoredTable(spark, tmp_path, build_schema(id=BIGINT), lookup=["id"])
    table.append(spark.range(0, 1_000_000, numPartitions=2))
    lookup_keys = spark.range(0, 1_000_000, 40_000).selectExpr("int(id) AS id")
    assert sorted(collect_tuples(table.read(only=lookup_keys))) == collect_tuples(
        lookup_keys
    )

    monkeypatch.setattr(stored_table, "skew_join", lambda df, *_: df)
    scanned = table.read(only=lookup_keys)
    scanned.collect()
    scan = scanned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 80_000
