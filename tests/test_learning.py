"""Compare learned matching with brute force and held-out review labels."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import data_dir, levenshtein, table, collect_tuples
from twinsift.functions.fields import DEFAULT_BIRTH_DATE, DEFAULT_PHONE, RECORD_FIELDS
from twinsift.learning.edit_costs import EditCosts, edit_scripts, rank_name_pairs
from twinsift.sources.literal import create_dataframe
from twinsift.sources.tables import read_passengers, read_registry_table


def field_matches(left: tuple, right: tuple, field: str) -> bool:
    index = 1 + RECORD_FIELDS.index(field)
    return left[index] == right[index] and left[index] not in (
        None,
        "",
        DEFAULT_BIRTH_DATE,
        DEFAULT_PHONE,
    )


@pytest.fixture(scope="module")
def sample(spark):
    """Return the sample data directory, its passenger IDs and the reviewed pairs among those IDs."""
    input_dir = data_dir("sf0.01")
    ids = {row.id for row in read_passengers(spark, input_dir).select("id").collect()}
    reviews = read_registry_table(spark, input_dir, "reviewed_pairs").collect()
    return input_dir, ids, [row for row in reviews if {row.id_1, row.id_2} <= ids]


def is_held_out(review) -> bool:
    return min(review.id_1, review.id_2) % 5 == 0


def test_edit_scripts_are_minimal(spark):
    expected = {
        ("кот", "кит"): {"ио"},
        ("", "я"): {"я"},
        ("анна", "ана"): {"н"},
        ("олег", "алех"): {"ао гх"},
        ("иван", "ивна"): {"ан ан", "а а", "н н"},
    }
    actual = defaultdict(set)
    for left, right, edits in edit_scripts(
        create_dataframe(spark, expected, "value_1 string, value_2 string")
    ).collect():
        actual[left, right].add(" ".join(a + b for a, b in edits))
    assert actual == expected


def test_two_common_typos_cost_less_than_one_unseen_edit(spark):
    # Synthetic training data: 30 reviewer-confirmed pairs that differ only in е versus ё.
    labeled_rows = [
        (2 * n + side, name, "Ли" + "ф" * 3 * n, "")
        for n in range(1, 31)
        for side, name in enumerate(["Петр", "Пётр"])
    ]
    unlabeled_rows = [
        (100 + n, name, "Орлов", "")
        for n, name in enumerate(["Селена", "Сёлёна", "Марина", "Карина"])
    ]
    passengers = table(spark, "passengers", labeled_rows + unlabeled_rows)
    costs = EditCosts.learn(
        table(
            spark, "reviewed_pairs", [(n, 2 * n, 2 * n + 1, True) for n in range(1, 31)]
        ),
        passengers,
    )
    ranked = rank_name_pairs(passengers.filter(col("id") >= 100), costs).orderBy(
        "pair_rank"
    )
    assert collect_tuples(ranked.select("pair_rank", "total_distance", "edits")) == [
        (1, 2, "е/ё, е/ё"),
        (2, 1, "К/М"),
    ]
