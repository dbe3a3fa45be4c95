"""Test cluster splitting and iterative merging against brute-force results. All passenger data is synthetic."""

from __future__ import annotations

import datetime
import random
import re
from collections import defaultdict
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest

from tests.support import (
    levenshtein,
    run_sql,
    compute_component_ids,
    table,
    collect_tuples,
)
from twinsift.functions.fields import DEFAULT_BIRTH_DATE
from twinsift.operators import pooling, splitting
from twinsift.operators.households import assign_households
from twinsift.plans.kernels import cut_cluster
from twinsift.queries import persons
from twinsift.queries.shared_sql import passport_links_sql

OLD = datetime.date(1950, 5, 5)
YOUNG = datetime.date(1985, 8, 8)


@pytest.mark.parametrize("core_nodes", [splitting.CORE_NODES, 5])
def test_split_clusters_are_connected_and_conflict_free(
    spark, messy_dir, messy_rows, monkeypatch, core_nodes
):
    monkeypatch.setattr(splitting, "CORE_NODES", core_nodes)
    rows = collect_tuples(persons.split_overmerged_clusters(spark, messy_dir))
    before, after = ({row[0]: row[column] for row in rows} for column in (1, 2))
    ids = {row[0] for row in messy_rows["passengers"]}
    edges = [
        tuple(row.values())
        for row in run_sql(
            messy_dir, f"FROM {passport_links_sql('passengers')}"
        ).to_pylist()
    ]
    edges += [(id_, id_) for id_ in ids]
    assert len(rows) == len(ids) and before == compute_component_ids(edges)
    assert after == compute_component_ids(
        (a, b) for a, b in edges if after[a] == after[b]
    )

    dates = {
        id_: {row[4] for row in messy_rows["passengers"] if row[0] == id_}
        - {None, DEFAULT_BIRTH_DATE}
        for id_ in ids
    }
    cannot_link = [
        (a, b)
        for a, b in combinations(ids, 2)
        if len(dates[a]) == len(dates[b]) == 1 and dates[a] != dates[b]
    ]
    cannot_link += [
        (a, b)
        for _, a, b, verdict in messy_rows["reviewed_pairs"]
        if verdict is False and a != b and {a, b} <= ids
    ]
    conflicting_clusters = {before[a] for a, b in cannot_link if before[a] == before[b]}
    assert conflicting_clusters and not any(
        after[a] == after[b] for a, b in cannot_link
    )
    assert all(
        after[id_] == before[id_]
        for id_ in ids
        if before[id_] not in conflicting_clusters
    )


def test_splits_cluster_at_minimum_cut(spark):
    firstnames = ["Ян", "Ян", "Ян", "Яна", "Яна", "Янаа", "Янааа", "Янаааа", "Янаааа"]
    dates = {1: OLD, 9: YOUNG}
    passengers = table(
        spark,
        "passengers",
        [
            (id_, name, "Ли", "", dates.get(id_))
            for id_, name in enumerate(firstnames, 1)
        ],
    )
    documents = table(
        spark, "passenger_documents", [(id_, "passport", "42") for id_ in range(1, 10)]
    )
    clusters = splitting.split_clusters(
        passengers, documents, table(spark, "reviewed_pairs", [])
    )
    assert [row.cluster_id for row in clusters.orderBy("id").collect()] == [
        1,
        1,
        1,
        1,
        1,
        1,
        7,
        7,
        7,
    ]


def get_chain_clusters(
    spark, num_ids: int, non_matches: list[tuple[int, int]]
) -> list[tuple]:
    """Split two duplicate groups bridged by a chain of similar names and return each cluster's minimum id and size."""
    middle = num_ids // 2
    suffix_length = f"CASE WHEN id < {middle} - 1 THEN 0 WHEN id > {middle} + 1 THEN 4 ELSE id - {middle} + 2 END"
    name_exprs = [
        f"'Ян' || repeat('а', int({suffix_length})) AS firstname",
        "'Ли' AS lastname",
        "'' AS patronymic",
    ]
    passengers = spark.range(num_ids).selectExpr(
        "id", *name_exprs, "date(NULL) AS birth_date"
    )
    documents = spark.range(num_ids).selectExpr(
        "id AS passenger_id", "'passport' AS doc_type", "'42' AS doc_number"
    )
    reviews = table(
        spark, "reviewed_pairs", [(0, *pair, False) for pair in non_matches]
    )
    return sorted(
        collect_tuples(
            splitting.split_clusters(passengers, documents, reviews)
            .groupBy("cluster_id")
            .count()
        )
    )


@pytest.mark.parametrize(
    ("ids", "nodes_per_task"), [(501, 1), (50_000, splitting.NODES_PER_TASK)]
)
def test_cuts_single_edge_regardless_of_cluster_size(
    spark, monkeypatch, ids, nodes_per_task
):
    monkeypatch.setattr(splitting, "NODES_PER_TASK", nodes_per_task)
    boundary = ids // 2
    assert get_chain_clusters(spark, ids, [(0, ids - 1)]) == [
        (0, boundary),
        (boundary, ids - boundary),
    ]


def test_join_based_merging_preserves_minimum_cut(spark):
    clusters = get_chain_clusters(
        spark, 1_400, [(id_, 1_399 - id_) for id_ in range(600)]
    )
    assert clusters in ([(0, 700), (700, 700)], [(0, 701), (701, 699)])


def test_small_graph_cuts_are_near_optimal():
    rng = random.Random(5)
    num_nodes = 6
    actual_cost = 0
    optimal_cost = 0
    labellings = np.array(
        list(product(*(range(node + 1) for node in range(num_nodes))))
    )
    same_cluster = labellings[:, :, None] == labellings[:, None, :]
    for _ in range(200):
        adjacency = np.zeros((num_nodes, num_nodes))
        cannot_link = np.zeros((num_nodes, num_nodes), dtype=bool)
        for a, b in combinations(range(num_nodes), 2):
            adjacency[a, b] = adjacency[b, a] = rng.random() < 0.5
            cannot_link[a, b] = cannot_link[b, a] = rng.random() < 0.15
        labels = cut_cluster(adjacency, cannot_link)
        assert not (cannot_link & (labels[:, None] == labels)).any()
        actual_cost += adjacency[labels[:, None] != labels].sum()
        optimal_cost += (
            (adjacency * ~same_cluster)[~(same_cluster & cannot_link).any(axis=(1, 2))]
            .sum(axis=(1, 2))
            .min()
        )
    assert optimal_cost <= actual_cost <= 1.05 * optimal_cost


def test_merged_attributes_link_records_missed_by_pairwise_matching(spark):
    # Record 3 fuzzy-matches record 2 on name and shares a birth date with record 1.
    passengers = table(
        spark,
        "passengers",
        [
            (1, "Ян", "Ли", "", OLD),
            (2, "Яна", "Ли", ""),
            (3, "Янаа", "Ли", "", OLD),
            (4, "Ян", "Ли", "", YOUNG),
        ],
    )
    documents = table(
        spark, "passenger_documents", [(1, "id_card", "42"), (2, "id_card", "42")]
    )
    merged = pooling.merge_until_stable(passengers, documents)
    assert sorted(collect_tuples(merged)) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
    ]


def test_merge_until_stable_matches_sequential_merging(
    spark, messy_dir, messy_rows, monkeypatch
):
    # This limit sends large and small entities through different matching paths.
    monkeypatch.setattr(pooling, "MAX_NAMES_PER_CLUE", 8)
    names = defaultdict(set)
    match_keys = defaultdict(set)
    for id_, *name, birth_date, _ in messy_rows["passengers"]:
        names[id_] |= {tuple(name)} if None not in name else set()
        match_keys[id_] |= {birth_date} - {None, DEFAULT_BIRTH_DATE}
    for id_, doc_type, doc_number in messy_rows["passenger_documents"]:
        if (
            id_ in names
            and doc_type is not None
            and re.search("[1-9]", doc_number or "")
        ):
            match_keys[id_].add((doc_type, doc_number))

    @cache
    def is_within_one_edit(left: str, right: str) -> bool:
        return abs(len(left) - len(right)) <= 1 and levenshtein(left, right) <= 1

    edges = [(id_, id_) for id_ in names]
    merged = True
    while merged:
        merged = False
        for a, b in combinations(list(names), 2):
            has_shared_key = a in names and b in names and match_keys[a] & match_keys[b]
            if has_shared_key and any(
                all(map(is_within_one_edit, x, y)) for x in names[a] for y in names[b]
            ):
                names[a], match_keys[a], merged = (
                    names[a] | names.pop(b),
                    match_keys[a] | match_keys[b],
                    True,
                )
                edges.append((a, b))
    result = persons.match_and_merge_until_stable(spark, messy_dir).select(
        "id", "person_id"
    )
    assert sorted(collect_tuples(result)) == sorted(
        compute_component_ids(edges).items()
    )


def test_assigns_households_by_phone_and_parent_passport(spark):
    child_dob = datetime.date(1966, 1, 1)
    teenager_dob = datetime.date(1965, 12, 31)
    passengers = [
        (1, "Ян", "Орлов", "", OLD, "+7 (1)"),
        (2, "Яна", "Орлов", "", None, "000"),
        (3, "Зоя", "Орлова", "", child_dob, "000"),
        (4, "Лев", "Ким", "", OLD, "71"),
        (5, "Глеб", "Орлов", "", teenager_dob),
        (6, "Ия", "Соколова", "", YOUNG),
    ]
    documents = table(
        spark,
        "passenger_documents",
        [(id_, "passport", "42") for id_ in (1, 2, 3, 5, 6)],
    )
    result = sorted(
        collect_tuples(
            assign_households(table(spark, "passengers", passengers), documents)
        )
    )
    assert result == [
        (1, 1, 1, 3),
        (2, 1, 1, 3),
        (3, 3, 1, 3),
        (4, 4, 1, 3),
        (5, 5, 5, 1),
        (6, 6, 6, 1),
    ]
