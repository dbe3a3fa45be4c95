"""Compare edit-distance joins with brute-force results across all block execution paths."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tests.support import levenshtein, add_typos, collect_tuples
from twinsift.plans import blocks, edit_join, signatures, sketches
from twinsift.plans.edit_join import fuzzy_join, fuzzy_self_join, find_incremental_pairs
from twinsift.sources.literal import create_dataframe


@pytest.fixture(autouse=True)
def small_blocks_count_as_crowded(monkeypatch):
    monkeypatch.setattr(edit_join, "DIRECT_BLOCK_SIZES", (8, 8, 8))
    monkeypatch.setattr(edit_join, "SKETCHED_BLOCK_ROWS", 8)


def texts(seed: int, max_distance: int) -> list[tuple[int, str]]:
    """Generate empty, short, repetitive, boundary-length and long strings in two large and several small blocks."""
    rng = random.Random(seed)
    length_threshold = signatures.max_length_for_deletions(max_distance)
    base_texts = [
        "",
        "аб",
        "аааааа",
        "абвабвгд",
        *(
            "".join(random.Random(n).choices("абв", k=n))
            for n in (length_threshold, length_threshold + 9)
        ),
    ]
    return sorted(
        {
            (
                rng.choice([0, 0, 1, rng.randint(2, 5)]),
                add_typos(rng, text, rng.randint(0, max_distance)),
            )
            for text in base_texts * 14
        }
    )


def is_within_distance(left: str, right: str, max_distance: int) -> bool:
    return (
        abs(len(left) - len(right)) <= max_distance
        and levenshtein(left, right) <= max_distance
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3, 5])
def test_pairs_in_one_field(spark, max_distance):
    rows = texts(1, max_distance)
    pairs_df = fuzzy_self_join(
        create_dataframe(spark, rows, "block int, text string"),
        ["block"],
        ["text"],
        max_distance,
    )
    expected = [
        (x, a, b, levenshtein(a, b))
        for (x, a), (y, b) in product(rows, rows)
        if x == y and a < b and is_within_distance(a, b, max_distance)
    ]
    assert (
        sorted(
            collect_tuples(
                pairs_df.select("block", "text_1", "text_2", "text_distance")
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_two_tables_in_one_field(spark, max_distance):
    left = texts(2, max(max_distance, 2))
    right = texts(3, max(max_distance, 2))
    input_dfs = (
        create_dataframe(spark, rows, "block int, text string")
        for rows in (left, right)
    )
    pairs_df = fuzzy_join(*input_dfs, ["block"], ["text"], max_distance).select(
        "block", "text_1", "text_2"
    )
    assert sorted(collect_tuples(pairs_df)) == [
        (x, a, b)
        for (x, a), (y, b) in product(left, right)
        if x == y and is_within_distance(a, b, max_distance)
    ]


def names(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base_names = [("ан", "ли", ""), ("анна", "лиан", "ич"), ("а" * 300, "ли", "ич")]
    return sorted(
        {
            (
                rng.choice([0, 0, rng.randint(1, 9)]),
                *(add_typos(rng, part, rng.randint(0, 1), "ан") for part in name),
            )
            for name in base_names[:2] * 60 + base_names * 6
        }
    )


@pytest.mark.parametrize(
    ("one_table", "selective_rows"), [(True, 0), (True, 1_000), (False, 0)]
)
def test_pairs_in_three_fields(spark, monkeypatch, one_table, selective_rows):
    monkeypatch.setattr(edit_join, "SELECTIVE_VALUE_ROWS", selective_rows)
    left = names(4)
    right = names(4 if one_table else 5)
    input_dfs = [
        create_dataframe(spark, rows, "block int, x string, y string, z string")
        for rows in (left, right)
    ]
    pairs_df = (
        fuzzy_self_join(input_dfs[0], ["block"], "xyz")
        if one_table
        else fuzzy_join(*input_dfs, ["block"], "xyz")
    )
    expected = [
        (*a, *b[1:])
        for a, b in product(left, right)
        if a[0] == b[0]
        and (a < b or not one_table)
        and all(
            is_within_distance(*value_pair, 1)
            for value_pair in zip(a[1:], b[1:], strict=True)
        )
    ]
    assert (
        sorted(
            collect_tuples(
                pairs_df.select("block", "x_1", "y_1", "z_1", "x_2", "y_2", "z_2")
            )
        )
        == expected
    )


def test_self_join_excludes_nulls_and_exact_matches_in_small_blocks(spark):
    rows = [
        (None, "аб", 1),
        (None, "ав", 2),
        (1, None, 3),
        (1, "", None),
        (1, "а", 5),
        (1, "а", 6),
        (2, "а", 7),
    ]
    pairs_df = fuzzy_self_join(
        create_dataframe(spark, rows, "block int, text string, id int"),
        ["block"],
        ["text"],
    )
    assert pairs_df.columns == [
        "block",
        "text_1",
        "id_1",
        "text_2",
        "id_2",
        "text_distance",
        "total_distance",
    ]
    assert sorted(collect_tuples(pairs_df)) == [
        (1, "", None, "а", id_, 1, 1) for id_ in (5, 6)
    ]


def test_results_unchanged_when_max_listed_blocks_exceeded(spark, monkeypatch):
    df = create_dataframe(spark, texts(6, 2), "block int, text string")
    expected = sorted(collect_tuples(fuzzy_self_join(df, ["block"], ["text"], 2)))
    monkeypatch.setattr(blocks, "MAX_LISTED_BLOCKS", 1)
    assert (
        sorted(collect_tuples(fuzzy_self_join(df, ["block"], ["text"], 2))) == expected
    )


def test_incremental_pairs_match_brute_force(spark):
    rows = [row for row in texts(7, 2) if len(row[1]) < 20]
    new_rows = set(rows[::3])
    input_dfs = (
        create_dataframe(spark, subset, "block int, text string")
        for subset in (new_rows, set(rows) - new_rows)
    )
    pairs_df = find_incremental_pairs(*input_dfs, ["block"], "text").select(
        "block", "text_1", "text_2", "is_new_1", "is_new_2"
    )
    expected = [
        (*a, b[1], a in new_rows, b in new_rows)
        for a, b in product(rows, rows)
        if a[0] == b[0]
        and a < b
        and new_rows & {a, b}
        and is_within_distance(a[1], b[1], 1)
    ]
    assert sorted(collect_tuples(pairs_df)) == expected


@pytest.mark.parametrize(
    ("max_distance", "listed_blocks"), [(1, 2_000), (2, 1), (3, 2_000)]
)
def test_sketches_preserve_all_single_field_matches(
    spark, monkeypatch, max_distance, listed_blocks
):
    monkeypatch.setattr(edit_join, "SKETCHED_BLOCK_ROWS", 10_000)
    monkeypatch.setattr(blocks, "MAX_LISTED_BLOCKS", listed_blocks)
    monkeypatch.setattr(sketches, "_BATCH", 7)
    test_pairs_in_one_field(spark, max_distance)
    test_two_tables_in_one_field(spark, max_distance)


@pytest.mark.parametrize("one_table", [True, False])
def test_sketches_preserve_all_three_field_matches(spark, monkeypatch, one_table):
    monkeypatch.setattr(edit_join, "SKETCHED_BLOCK_ROWS", 10_000)
    test_pairs_in_three_fields(spark, monkeypatch, one_table, selective_rows=0)


def test_deletion_signatures_split_large_block_into_small_groups(spark):
    df = spark.range(20_000).select(
        concat(lit("Неизвестно "), col("id").cast("string")).alias("text")
    )
    (max_group_size,) = (
        signatures.deletions(df, "text", 1)
        .groupBy("_signature")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_group_size < 50


@pytest.mark.parametrize("one_table", [True, False])
def test_long_texts_with_shared_substrings_match_brute_force(spark, one_table):
    rng = random.Random(8)
    templates = (
        "Пассажир не указан № {}",
        "{} фамилия не указана",
        "{0} имя не указано {0}",
    )
    numbers = ("".join(rng.choices("01", k=rng.randint(4, 7))) for _ in range(150))
    rows = sorted(
        {
            (add_typos(rng, rng.choice(templates).format(number), rng.random() < 0.15),)
            for number in numbers
        }
    )
    left, right = (rows, rows) if one_table else (rows[::2], rows[::3])
    input_dfs = [create_dataframe(spark, side, "text string") for side in (left, right)]
    pairs_df = (
        fuzzy_self_join(input_dfs[0], [], ["text"], 3)
        if one_table
        else fuzzy_join(*input_dfs, [], ["text"], 3)
    )
    expected = [
        (a, b)
        for (a,), (b,) in product(left, right)
        if (a < b or not one_table) and is_within_distance(a, b, 3)
    ]
    assert sorted(collect_tuples(pairs_df.select("text_1", "text_2"))) == expected


@pytest.fixture
def meetings(monkeypatch):
    """Record input row and candidate pair counts for each signature join, using the default block size thresholds."""
    join_metrics = []
    original_join = edit_join._EditJoin._meet

    def join_with_metrics(join, signature_dfs, *args, **kwargs):
        left, right = (
            df.groupBy("_signature", *join.block).count() for df in signature_dfs
        )
        counts_df = left.join(
            right.withColumnRenamed("count", "theirs"),
            ["_signature", *join.block],
            "full",
        ).fillna(0)
        join_metrics.append(
            counts_df.selectExpr(
                "nvl(sum(count + theirs), 0)", "nvl(sum(count * theirs), 0)"
            ).first()
        )
        return original_join(join, signature_dfs, *args, **kwargs)

    monkeypatch.undo()
    monkeypatch.setattr(edit_join._EditJoin, "_meet", join_with_metrics)
    return join_metrics


def test_shared_placeholder_prefix_keeps_candidate_count_bounded(spark, meetings):
    numbers_df = spark.range(4_000).selectExpr(
        "left(md5(string(id DIV 2)), 12 - int(id % 2)) AS number"
    )
    pairs_df = fuzzy_self_join(
        numbers_df.selectExpr("'Пассажир не указан № ' || number AS text"),
        [],
        ["text"],
        3,
    )
    assert pairs_df.filter("text_distance = 1").count() == 2_000
    assert sum(candidate_count for _, candidate_count in meetings) < 500 * 4_000


def test_fields_with_many_similar_values_avoid_row_explosion(spark, meetings):
    column_exprs = (
        f"'{column}' || lpad(pmod(xxhash64(id, '{column}'), 1000), 3, '0') AS {column}"
        for column in "xyz"
    )
    fuzzy_self_join(spark.range(20_000).selectExpr(*column_exprs).distinct(), [], "xyz")
    assert sum(row_count for row_count, _ in meetings) < 50 * 20_000
