"""Test that large groups do not inflate shuffle volume. All passenger and document data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import expr

from tests.support import stages_of, table, collect_tuples
from twinsift.jobs import check_suite
from twinsift.jobs.check_suite import check_tables
from twinsift.jobs.upkeep import NamePairStore
from twinsift.learning import edit_costs, field_weights
from twinsift.operators import (
    clusters,
    flags,
    fuzzy,
    linkage,
    merging,
    pooling,
    strategies,
)
from twinsift.operators.linkage import find_best_matches
from twinsift.operators.pairs import find_one_field_pairs
from twinsift.operators.variants import holders, passports
from twinsift.plans import edit_join, set_join, signatures, skew
from twinsift.plans.lineage import materialize
from twinsift.queries.estimates import approx_similar_full_names

ROWS = 1_200
PAIRS = ROWS // 2


@pytest.fixture(scope="module")
def family(spark):
    """Return passengers that share a last name, patronymic and birth date.

    The first names of ids 2n and 2n + 1 are one edit apart; all other pairs are dissimilar.
    """
    return spark.range(ROWS).selectExpr(
        "id",
        "left(md5(string(id DIV 2)), 12) || repeat('я', int(id % 2)) AS firstname",
        "'Ли' AS lastname",
        "'' AS patronymic",
        "DATE '1980-01-01' AS birth_date",
        "string(id + 1) AS phone_number",
    )


@pytest.fixture(scope="module")
def documents(family):
    """Return one passport per id. Only ids 0 and 1 share a passport number."""
    return family.selectExpr(
        "id AS passenger_id",
        "'passport' AS doc_type",
        "string(greatest(id, 1)) AS doc_number",
    )


@pytest.fixture
def rows_into(monkeypatch):
    """Provide a spy helper whose returned list records the row count of each call's first argument."""

    def spy_on(target, name):
        counts, original = [], getattr(target, name)

        def wrapper(df, *args, **kwargs):
            counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return counts

    return spy_on


@pytest.fixture
def signed(rows_into):
    """Record how many rows each call explodes into deletion signatures."""
    return rows_into(signatures, "deletions")


def test_name_matching_on_skewed_birth_date_skips_signatures(family, signed):
    assert fuzzy.find_fuzzy_names_on_birth_date(family).count() == PAIRS
    assert sum(signed) == 0


def test_unmatchable_names_are_excluded_from_merge_passes(spark):
    names = ["Анна", "Анна", "Олег", "Олек", "Тимур"]
    passengers = table(
        spark, "passengers", [(id_, name, "Ли", "") for id_, name in enumerate(names)]
    )
    indexed_names, _ = pooling._index_names(passengers)
    assert sorted(row.id for row in indexed_names.collect()) == [0, 1, 2, 3]


def test_merge_strategies_process_only_linked_ids(spark, family, documents, rows_into):
    holder_counts = rows_into(strategies, "links_to_first_holder")
    reviews = table(
        spark,
        "reviewed_pairs",
        [(1, 1, 0, True), (2, 5, 5, True), (3, 2, 3, False), (4, -1, -1, True)],
    )
    passengers = family.union(
        family.filter("id = 7").withColumn("birth_date", family.birth_date + 1)
    )
    by_passport = (ROWS - 1, 2, 1, 2, 0)
    by_name = (PAIRS, 2, 1, 2, 1)
    expected = {
        **dict.fromkeys((1, 2, 8), (ROWS, 1, 1, 1, 0)),
        3: by_name,
        7: by_name,
        11: by_passport,
    }
    result = collect_tuples(
        strategies.compare_merge_strategies(passengers, documents, reviews)
    )
    assert {row[0]: row[1:] for row in result} == expected
    assert holder_counts == [2]


def test_holders_join_shuffles_each_table_once(family, documents):
    passport_holders = holders(
        family.repartition(2), passports(documents).repartition(2)
    )
    plan = passport_holders._jdf.queryExecution().executedPlan().toString()
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert len(exchanges) == 2 and not any(
        "firstname" in line or "doc_number" in line for line in exchanges
    )
    assert passport_holders.count() == ROWS


def test_singleton_becomes_golden_record_without_voting(family, rows_into):
    voting_row_counts = rows_into(type(family), "groupingSets")
    assignments = family.selectExpr(
        "id", "if(id = 1, 0, id) AS cluster_id", "if(id < 2, 2L, 1L) AS cluster_size"
    )
    result = merging.build_golden_records(
        family.union(family.filter("id = 7")), assignments
    ).select("cluster_id", "phone_number")
    assert sorted(collect_tuples(result)) == [
        (id_, str(id_ + 1)) for id_ in range(ROWS) if id_ != 1
    ]
    assert voting_row_counts == [4]


def test_registration_matching_on_skewed_birth_date_skips_signatures(
    family, documents, signed
):
    registrations = family.selectExpr(
        "*", "id AS registration_id", "'id_card' AS doc_type", "'1' AS doc_number"
    )
    matches = find_best_matches(registrations.drop("id"), family, documents)
    assert sorted(collect_tuples(matches)) == [
        (id_, id_, "birth_date", 0, 2) for id_ in range(ROWS)
    ]
    assert sum(signed) == 0


def test_two_edit_search_in_large_block_skips_signatures(family, signed):
    assert find_one_field_pairs(family, max_distance=2).count() == PAIRS
    assert sum(signed) == 0


def test_unshared_passports_are_excluded_from_clustering(family, documents, rows_into):
    compared_counts = rows_into(clusters, "each_field_pairs")
    result = clusters.passport_clusters(family, documents)
    assert sorted(collect_tuples(result)) == [
        (0, 0, 2),
        (1, 0, 2),
        *((id_, id_, 1) for id_ in range(2, ROWS)),
    ]
    assert compared_counts == [2]


def test_adding_names_to_large_block_skips_signatures(spark, family, signed, tmp_path):
    store = NamePairStore(spark, str(tmp_path))
    assert [
        store.add(family.filter(f"id % 2 = {remainder}")).count()
        for remainder in (0, 1)
    ] == [0, PAIRS]
    assert sum(signed) == 0


def test_three_edit_check_in_large_block_skips_signatures(
    spark, family, signed, tmp_path
):
    family.write.parquet(f"{tmp_path}/people")
    (outcome,) = check_tables(
        spark, f"{tmp_path}/people", None, f"{tmp_path}/results", selection="5"
    )
    assert outcome.rows_out == PAIRS
    assert sum(signed) == 0


def test_similar_names_are_joined_without_their_trigrams(spark, messy_dir, monkeypatch):
    lookup_dtypes = set()
    original_join = set_join.skew_join

    def spy_join(df, lookup, keys):
        lookup_dtypes.update(dtype for _, dtype in lookup.dtypes)
        return original_join(df, lookup, keys)

    monkeypatch.setattr(set_join, "skew_join", spy_join)
    assert approx_similar_full_names(spark, messy_dir).count() > 0
    assert lookup_dtypes == {"string", "bigint"}


def test_flagging_large_block_skips_signatures(family, documents, signed):
    expected = [(id_, False, False, True, True, id_ < 2) for id_ in range(ROWS)]
    assert (
        sorted(collect_tuples(flags.compute_check_flags(family, documents))) == expected
    )
    assert sum(signed) == 0


def test_fuzzy_name_flags_share_one_firstname_search(family, documents, signed):
    # From id 100 on, the two first names of a pair are two edits apart.
    firstname_expr = (
        "if(id < 100, firstname, replace(firstname, 'я', 'яя')) AS firstname"
    )
    flagged = flags.compute_check_flags(
        family.selectExpr("id", firstname_expr, "lastname", "patronymic"), documents
    )
    overlap = {
        row[:2]: row[2:5] for row in collect_tuples(flags.compute_flag_overlap(flagged))
    }
    assert overlap["near_firstname", "near_name"] == (100, ROWS - 100, 0)
    assert sum(signed) == 0


def test_common_lastname_is_deduplicated_before_generating_signatures(family, signed):
    assert fuzzy.fuzzy_names(family, "each").count() == PAIRS
    assert sum(signed) <= 1


def test_records_are_not_replicated_for_unique_field_values(
    family, rows_into, monkeypatch
):
    grouped_counts = rows_into(field_weights, "_group_sizes")
    fields = ["birth_date", "phone_number"]
    expected = [0, ROWS * (ROWS - 1) // 2, 0, 0]
    assert (
        field_weights.count_agreement_patterns(family, "lastname", fields) == expected
    )
    assert sum(grouped_counts) == ROWS
    monkeypatch.setattr(field_weights, "TASK_GROUP_ROWS", 5)
    assert (
        field_weights.count_agreement_patterns(family, "lastname", fields) == expected
    )


def test_tiled_self_join_bounds_row_replication_for_large_groups(
    family, rows_into, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 1)
    replicated_counts = rows_into(skew, "spread")
    pairs = skew.tiled_self_join(family.filter("id < 100"), ["lastname"], "id").select(
        "id_1", "id_2"
    )
    assert sorted(collect_tuples(pairs)) == [
        (first, second) for first in range(100) for second in range(first + 1, 100)
    ]
    assert replicated_counts == [100 * 32] * 2


@pytest.mark.parametrize(("words", "most"), [(1, ROWS), (1 << 20, ROWS // 10)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    family, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    filtered = skew.prefilter_by_keys(
        family, family.filter("id % 10 = 0"), ["firstname", "id"]
    )
    ids = [row.id for row in filtered.collect()]
    assert set(ids) >= set(range(0, ROWS, 10)) and len(ids) == len(set(ids)) <= most
    assert filtered.dtypes == family.dtypes


def test_only_names_similar_to_a_registration_are_resolved_to_ids(
    family, documents, rows_into
):
    join_counts = rows_into(linkage, "holders")
    candidate_counts = rows_into(linkage, "_one_id_for_equals")
    registrations = family.selectExpr(
        "*", "id AS registration_id", "'passport' AS doc_type", "'7' AS doc_number"
    )
    assert collect_tuples(
        find_best_matches(registrations.filter("id = 6").drop("id"), family, documents)
    ) == [(6, 7, "passport", 1, 2)]
    assert (join_counts, candidate_counts) == ([1], [3])


def test_edit_costs_join_only_names_of_reviewed_ids(spark, family, rows_into):
    join_counts = rows_into(skew, "skew_join")
    costs = edit_costs.EditCosts.learn(
        table(spark, "reviewed_pairs", [(1, 0, 1, True)]), family
    )
    assert collect_tuples(costs.table.drop("cost")) == [("", "я", 1.0)]
    assert join_counts == [4]


def test_stored_names_dissimilar_to_batch_are_not_joined(
    spark, family, rows_into, tmp_path
):
    passengers = family.withColumn("lastname", expr("string(id DIV 2)"))
    store = NamePairStore(spark, str(tmp_path))
    store.add(passengers.filter("id > 0"))
    join_counts = rows_into(edit_join, "skew_join")
    materialized_counts = rows_into(edit_join, "materialize")
    assert store.add(passengers.filter("id < 2")).count() == 1
    assert (join_counts, materialized_counts) == ([], [4])


def test_check_suite_joins_only_passports_with_candidate_duplicates(
    family, documents, rows_into, tmp_path
):
    join_counts = rows_into(check_suite, "holders")
    outcomes = check_suite.run_checks(
        family.union(family.filter("id = 7")), documents, str(tmp_path), "2,10,11"
    )
    assert [(outcome.rows_out, outcome.count_sum) for outcome in outcomes] == [
        (0, 0),
        (1, 2),
        (2, 4),
    ]
    assert join_counts == [4]


def test_only_flagged_rows_are_joined_to_their_flags(family, documents, rows_into):
    holder_counts = rows_into(flags, "holders")
    join_counts = rows_into(flags, "skew_join")
    flagged = flags.compute_check_flags(
        family.filter("id = 1 OR id % 2 = 0"), documents
    )
    assert sorted(row for row in collect_tuples(flagged) if any(row[1:])) == [
        (id_, 0, 0, 1, 1, 1) for id_ in (0, 1)
    ]
    assert (holder_counts, join_counts) == ([2], [2, 2])


def test_flags_do_not_reread_shuffle_output(spark, family, documents):
    passengers = family.withColumn("lastname", expr("md5(string(id DIV 4))"))
    with stages_of(spark) as stages:
        result = collect_tuples(flags.compute_check_flags(passengers, documents))
    assert sorted(result) == [
        (id_, False, False, True, True, id_ < 2) for id_ in range(ROWS)
    ]
    assert sum(stage.shuffleReadRecords() for stage in stages) <= sum(
        stage.shuffleWriteRecords() for stage in stages
    )


@pytest.mark.parametrize("family_size", [4, ROWS // 4])
def test_single_field_search_shuffles_only_name_columns(family, family_size, capsys):
    names = materialize(
        family.selectExpr("firstname", f"string(id DIV {family_size}) AS lastname")
    )
    pairs = edit_join.find_pairs_differing_in_one_field(
        names, ["lastname"], ["firstname"]
    )
    pairs.explain("formatted")
    assert set(
        re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    ) == {"2"}
    assert pairs.count() == PAIRS


def test_oversized_block_signatures_are_shuffled_once(family, monkeypatch):
    monkeypatch.setattr(edit_join, "SKETCHED_BLOCK_ROWS", ROWS // 2)
    names = materialize(family.select("firstname", "lastname"))
    with stages_of(family.sparkSession) as stages:
        assert (
            len(edit_join.fuzzy_self_join(names, ["lastname"], ["firstname"]).collect())
            == PAIRS
        )
    signature_count = signatures.deletions(names, "firstname", 1).count()
    assert (
        signature_count
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 2 * signature_count
    )
