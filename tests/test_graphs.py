"""Compare connected components and shortest paths with brute force, in single-task and fully distributed modes."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.support import (
    assert_matches_sql,
    compute_component_ids,
    table,
    collect_tuples,
)
from twinsift.operators.clusters import compute_chain_depths
from twinsift.plans import components, traversal
from twinsift.queries import persons, persons_sql
from twinsift.sources.literal import create_dataframe


@pytest.mark.parametrize("task_edges", [0, 40, components.TASK_EDGES])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *((2**63 - 1, leaf) for leaf in range(2**60, 2**60 + 200)),
        (-7, -7),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    labels = compute_component_ids(edge for edge in edges if edge[0] != edge[1])
    sizes = Counter(labels.values())
    actual = components.connected_components(
        create_dataframe(spark, edges * 2, "node_1 bigint, node_2 bigint")
    )
    assert sorted(collect_tuples(actual)) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


def test_shortest_paths_match_sql_when_components_exceed_task_limit(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(traversal, "TASK_ROWS", 12)
    assert_matches_sql(
        persons.cluster_chain_depth(spark, messy_dir),
        messy_dir,
        persons_sql.CLUSTER_CHAIN_DEPTH,
    )


def test_successive_single_edit_names_form_one_chain(spark):
    ids = range(1, 151)
    passengers = table(
        spark, "passengers", [(id_, "я" * id_, "Орлов", "Ильич") for id_ in ids]
    )
    documents = table(
        spark, "passenger_documents", [(id_, "passport", "42") for id_ in ids]
    )
    assert sorted(collect_tuples(compute_chain_depths(passengers, documents))) == [
        (id_, 1, id_ - 1, id_ - 1 or None) for id_ in ids
    ]


def test_long_chain_in_large_cluster_is_traversed_in_single_task(spark, monkeypatch):
    monkeypatch.setattr(traversal, "TASK_ROWS", 1_000)
    name_lengths = dict.fromkeys(range(1, 2_001), 1) | {
        2_000 + hops: 1 + hops for hops in range(1, 91)
    }
    passengers = table(
        spark,
        "passengers",
        [(id_, "я" * length, "Орлов", "Ильич") for id_, length in name_lengths.items()],
    )
    documents = table(
        spark, "passenger_documents", [(id_, "passport", "42") for id_ in name_lengths]
    )
    chain_depths = compute_chain_depths(passengers, documents).filter("hops > 1")
    assert sorted(collect_tuples(chain_depths)) == [
        (2_000 + hops, 1, hops, 1_999 + hops) for hops in range(2, 91)
    ]
