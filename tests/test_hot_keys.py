"""Test data skew: tens of thousands of synthetic rows share one key, so pairing them takes billions of comparisons."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.support import collect_tuples
from twinsift.operators import exact, fuzzy
from twinsift.operators.clusters import compute_chain_depths
from twinsift.operators.linkage import find_best_matches
from twinsift.operators.repeats import flag_repeats_in_affected_periods
from twinsift.operators.variants import holders
from twinsift.sources.literal import create_dataframe

ROWS = 60_000
HOT_NAME_EXPRS = ["'Ян' AS firstname", "'Ли' AS lastname", "'' AS patronymic"]
HOT_PASSPORT_EXPRS = ["'passport' AS doc_type", "'42' AS doc_number"]


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(ROWS)


@pytest.fixture(scope="module")
def documents(ids):
    return ids.selectExpr("id AS passenger_id", *HOT_PASSPORT_EXPRS)


def test_fuzzy_match_handles_hot_passport_and_lastname(ids, documents):
    # First names for IDs 2n and 2n + 1 are one edit apart; all other pairs have a large edit distance.
    firstname_expr = (
        "left(md5(string(id DIV 2)), 12) || repeat('я', int(id % 2)) AS firstname"
    )
    passengers = ids.selectExpr("id", firstname_expr, *HOT_NAME_EXPRS[1:])
    assert (
        fuzzy.fuzzy_names_on_passport(passengers, documents, "each").count()
        == ROWS // 2
    )


def test_many_to_many_duplicates_are_counted_without_materializing_pairs(
    ids, documents
):
    passengers = ids.selectExpr("id % 2 AS id", *HOT_NAME_EXPRS)
    duplicate_documents = documents.withColumn("passenger_id", col("passenger_id") % 2)
    (group,) = exact.passport_duplicates(passengers, duplicate_documents).collect()
    assert (group.duplicate_passengers_count, group.matched_rows_count) == (
        2,
        2 * (ROWS // 2) ** 2,
    )


def test_chain_depths_when_all_ids_belong_to_one_person(ids, documents):
    depths = compute_chain_depths(ids.selectExpr("id", *HOT_NAME_EXPRS), documents)
    assert set(
        collect_tuples(depths.groupBy("cluster_id", "hops", "via_id").count())
    ) == {(0, 0, None, 1), (0, 1, 0, ROWS - 1)}


def test_every_registration_matches_every_passenger(ids, documents):
    birth_date_expr = "date_add(DATE '1900-01-01', int(id % 20000)) AS birth_date"
    registrations = ids.selectExpr(
        "id AS registration_id", *HOT_NAME_EXPRS, birth_date_expr, *HOT_PASSPORT_EXPRS
    )
    matches = find_best_matches(
        registrations, ids.selectExpr("id", *HOT_NAME_EXPRS, birth_date_expr), documents
    )
    assert collect_tuples(matches.groupBy(matches.columns[1:]).count()) == [
        (0, "passport", 0, ROWS, ROWS)
    ]


def test_many_misspellings_match_heavily_duplicated_passenger(spark, ids, documents):
    letters = create_dataframe(
        spark,
        [(code, chr(0x4E00 + code)) for code in range(2_000)],
        "code long, letter string",
    )
    birth_date_expr = "DATE '1980-01-01' AS birth_date"
    registrations = letters.selectExpr(
        "code AS registration_id",
        "'Ян' || letter AS firstname",
        *HOT_NAME_EXPRS[1:],
        birth_date_expr,
        *HOT_PASSPORT_EXPRS,
    )
    matches = find_best_matches(
        registrations, ids.selectExpr("id", *HOT_NAME_EXPRS, birth_date_expr), documents
    )
    assert collect_tuples(matches.groupBy(matches.columns[1:]).count()) == [
        (0, "passport", 1, ROWS, 2_000)
    ]


def test_flags_many_duplicate_registrations_with_same_timestamp(ids):
    registrations = ids.selectExpr(
        "id AS registration_id",
        "'42' AS passport_number",
        *HOT_NAME_EXPRS,
        "0L AS micros",
    )
    flags = flag_repeats_in_affected_periods(registrations, registrations)
    assert sorted(collect_tuples(flags)) == [
        (id_, "42", id_ - 1, id_) for id_ in range(1, ROWS)
    ]


def test_many_to_many_join_on_hot_id_is_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    passengers = session.range(1_500).selectExpr("1L AS id", "string(id) AS firstname")
    documents = session.range(1_500).selectExpr(
        "1L AS passenger_id", "string(id) AS doc_number"
    )
    partition_ids = holders(passengers, documents, ["firstname"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        count for _, count in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1_500**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
