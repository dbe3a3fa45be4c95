"""Test the query plans that spread skewed keys across multiple tasks."""

from __future__ import annotations

import random
from itertools import accumulate, combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import data_dir, collect_tuples
from twinsift.plans import skew
from twinsift.plans.lineage import (
    materialize,
    get_checkpoint_dir,
    spool,
    temporary_spools,
)
from twinsift.plans.running import SortedRows, with_running_aggregates
from twinsift.queries import checks
from twinsift.sources.literal import create_dataframe


@pytest.fixture
def large(spark):
    """Return a session that treats a few KB as large: no broadcasts or coalescing, and skewed partitions are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1kb")
    return session


def test_skew_join_splits_hot_key_when_joining_own_aggregate(large):
    df = large.range(60_000, numPartitions=12).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    joined = skew.skew_join(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = (
        joined.toArrow()
        .group_by("task")
        .aggregate([("id", "count")])["id_count"]
        .to_pylist()
    )
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 5_000


def test_null_keys_match_only_in_null_safe_join(spark):
    df, lookup = (
        create_dataframe(spark, [(None, value), (1, value)], f"key int, {value} string")
        for value in "ab"
    )
    assert collect_tuples(skew.skew_join(df, lookup, ["key"])) == [(1, "a", "b")]
    assert set(collect_tuples(skew.skew_join(df, lookup, ["key"], null_safe=True))) == {
        (1, "a", "b"),
        (None, "a", "b"),
    }


def test_tiled_self_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 4)
    sizes = {"hot": 23, "two": 2, "one": 1}
    df = create_dataframe(
        spark,
        [(group, member) for group, size in sizes.items() for member in range(size)],
        "group string, member int",
    )
    expected = sorted(
        (group, *pair)
        for group, size in sizes.items()
        for pair in combinations(range(size), 2)
    )
    assert (
        sorted(collect_tuples(skew.tiled_self_join(df, ["group"], "member")))
        == expected
    )


def test_find_common_members_returns_pairwise_intersections(spark):
    sets = {1: set(range(100)), 2: {3, 200}, 3: {3, 4, 200}, 4: {300}, 5: set()}
    pairs = [(1, 2), (3, 1), (2, 3), (2, 2), (1, 4), (1, 5)]
    members = create_dataframe(
        spark,
        [(owner, item) for owner, items in sets.items() for item in items],
        "owner int, item int",
    )
    result = skew.find_common_members(
        create_dataframe(spark, pairs, "owner_1 int, owner_2 int"), members, "owner"
    )
    assert sorted(collect_tuples(result)) == sorted(
        (a, b, item) for a, b in pairs for item in sets[a] & sets[b]
    )


def test_sorted_rows_are_numbered_and_sliced_across_range_partitions(large):
    values = [*random.Random(1).choices(range(500), k=600), *[77] * 300]
    sorted_rows = SortedRows(
        create_dataframe(large, [(value,) for value in values], "value int"), ["value"]
    )
    assert len(sorted_rows) == 900
    assert sorted(collect_tuples(sorted_rows.numbered("number"))) == [
        (value, row_number) for row_number, value in enumerate(sorted(values), 1)
    ]
    for offset, limit in [(0, 1), (0, 900), (123, 456), (880, 100), (900, 5)]:
        assert (
            sorted(value for (value,) in sorted_rows.stretch(offset, limit).collect())
            == sorted(values)[offset : offset + limit]
        )


def test_running_aggregates_accumulate_across_range_partitions(large):
    amounts = random.Random(2).choices(range(-50, 50), k=700)
    df = create_dataframe(
        large,
        [(index, amount, amount) for index, amount in enumerate(amounts)],
        "place int, total bigint, peak bigint",
    )
    result = with_running_aggregates(
        df.repartition(5), ["place"], {"total": F.sum, "peak": F.max}
    )
    assert sorted(collect_tuples(result)) == list(
        zip(range(700), accumulate(amounts), accumulate(amounts, max), strict=True)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    result = checks.exact_firstname_passport_duplicates(spark, data_dir("sf0.001"))
    plan = result._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert (
        "EqualTo(doc_type,passport)" in plan
        and "ReadSchema: struct<id:bigint,firstname:string>" in plan
    )


def test_spools_use_checkpoint_dir_and_only_temporary_spools_are_deleted(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    persistent_files = get_input_paths(spool(spark.range(3)))
    with temporary_spools(spark):
        temp_files = get_input_paths(spool(spark.range(3)))
    assert all(
        file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        for file in persistent_files + temp_files
    )
    assert all(file.exists() for file in persistent_files) and not any(
        file.exists() for file in temp_files
    )


def test_materialize_checkpoints_without_caching_on_executors(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - existing_paths and df.count() == 3
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
