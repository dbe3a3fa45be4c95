"""Test the numbered duplicate checks on small synthetic datasets with explicit expected rows."""

from __future__ import annotations

import pytest

from tests.support import table, collect_tuples
from twinsift.operators import exact, fuzzy
from twinsift.queries import checks


def family(spark, *firstnames):
    return table(
        spark,
        "passengers",
        [(id_, name, "Орлов", "Ильич") for id_, name in enumerate(firstnames, 1)],
    )


def matches(passengers_df, max_distance):
    return [
        row[2:]
        for row in collect_tuples(fuzzy.firstname_matches(passengers_df, max_distance))
    ]


def make_shared_passport_df(spark, *passenger_ids, doc_type="passport"):
    return table(
        spark,
        "passenger_documents",
        [(id_, doc_type, "00042") for id_ in passenger_ids],
    )


@pytest.mark.parametrize("copies", [2, 3])
def test_exact_duplicates_returns_one_row_with_count(spark, copies):
    assert collect_tuples(
        exact.exact_duplicates(family(spark, *["Глеб"] * copies))
    ) == [("Глеб", "Орлов", "Ильич", copies)]


def test_exact_duplicates_excludes_unique_names(spark):
    assert collect_tuples(
        exact.exact_duplicates(family(spark, "Лев", "Глеб", "Глеб"))
    ) == [("Глеб", "Орлов", "Ильич", 2)]


def test_exact_duplicates_excludes_nulls_and_case_or_whitespace_variants(spark):
    assert (
        collect_tuples(
            exact.exact_duplicates(family(spark, "Глеб", "глеб", "Глеб ", None, None))
        )
        == []
    )


def test_pair_is_reported_once_in_lexicographic_order(spark):
    assert matches(family(spark, "Пётр", "Петр"), 1) == [("Петр", "Пётр", 1, 2)]


def test_firstname_matches_require_same_lastname_and_patronymic(spark):
    rows = [
        (1, "Глеб", "Орлов", "Ильич"),
        (2, "Глеп", "Орлов", "Ильич"),
        (3, "Глеб", "Орлова", "Ильич"),
        (4, "Хлеб", "Орлова", "Ильич"),
    ]
    assert matches(table(spark, "passengers", rows), 1) == [
        ("Глеб", "Глеп", 1, 2),
        ("Глеб", "Хлеб", 1, 2),
    ]


def test_zero_distance_returns_only_exact_duplicates(spark):
    assert matches(family(spark, "Глеб", "Глеб", "Глеп"), 0) == [("Глеб", "Глеб", 0, 2)]


def test_unique_names_beyond_max_distance_do_not_match(spark):
    assert matches(family(spark, "Глеб", "Тимофей"), 1) == []


def test_matches_are_sorted_by_total_desc_then_distance_asc(spark):
    assert matches(family(spark, "Глеб", "Глеб", "Глеб", "Глеп", "Гляд"), 2) == [
        ("Глеб", "Глеп", 1, 4),
        ("Глеб", "Гляд", 2, 4),
        ("Глеб", "Глеб", 0, 3),
        ("Глеп", "Гляд", 2, 2),
    ]


def test_distance_counts_code_points_and_allows_empty_names(spark):
    assert matches(family(spark, "", "😀", "😀я"), 1) == [
        ("", "😀", 1, 2),
        ("😀", "😀я", 1, 2),
    ]


@pytest.mark.parametrize("limit", [-1, 1.0, "1", True, None])
def test_rejects_invalid_max_distance(spark, limit):
    with pytest.raises(ValueError, match="max_distance"):
        fuzzy.firstname_matches(family(spark), limit)


def test_duplicate_passport_row_counts_as_repeated_name_not_duplicate_passenger(spark):
    passengers_df = family(spark, "Глеб")
    documents_df = make_shared_passport_df(spark, 1, 1)
    assert collect_tuples(exact.passport_duplicates(passengers_df, documents_df)) == []
    repeated_df = fuzzy.repeated_and_fuzzy_names_on_passport(
        passengers_df, documents_df
    )
    assert [row[-3:] for row in collect_tuples(repeated_df)] == [(2, 2, 2)]


def test_typos_in_two_fields_pass_per_field_threshold_but_not_total(spark):
    passengers_df = table(
        spark,
        "passengers",
        [(1, "Глеб", "Орлова", "Ильич"), (2, "Хлеб", "Орлов", "Ильич")],
    )
    documents_df = make_shared_passport_df(spark, 1, 2)
    (pair,) = fuzzy.fuzzy_names_on_passport(
        passengers_df, documents_df, "each"
    ).collect()
    assert (pair.firstname_variant_1, pair.lastname_variant_1, pair.total_distance) == (
        "Хлеб",
        "Орлов",
        2,
    )
    assert (
        collect_tuples(
            fuzzy.fuzzy_names_on_passport(passengers_df, documents_df, "total")
        )
        == []
    )


def test_non_passport_types_count_only_in_document_duplicates(spark):
    passengers_df = family(spark, "Глеб", "Глеб")
    id_cards_df = make_shared_passport_df(spark, 1, 2, doc_type="id_card")
    assert collect_tuples(exact.passport_duplicates(passengers_df, id_cards_df)) == []
    assert collect_tuples(exact.document_duplicates(passengers_df, id_cards_df)) == [
        ("Глеб", "Орлов", "Ильич", "id_card", "00042", 2, 2)
    ]


_FIRST_VARIANT = "lastname_variant_1 firstname_variant_1 patronymic_variant_1"


@pytest.mark.parametrize(
    ("query", "descending", "ascending"),
    [
        (
            checks.exact_fio_duplicates,
            "duplicates_count",
            "firstname lastname patronymic",
        ),
        (
            checks.exact_fio_passport_duplicates,
            "duplicate_passengers_count",
            "firstname lastname patronymic passport_number",
        ),
        (
            checks.exact_first_last_passport_duplicates,
            "duplicate_passengers_count",
            "firstname lastname doc_number",
        ),
        (
            checks.fuzzy_firstname_within_2,
            "total_possible_duplicates",
            "lastname patronymic firstname_variant_1 firstname_variant_2",
        ),
        (
            checks.fio_one_edit_each,
            "total_possible_duplicates",
            f"total_distance {_FIRST_VARIANT}",
        ),
        (
            checks.fuzzy_firstname_same_passport,
            "total_possible_duplicates",
            "doc_number firstname_variant_1 firstname_variant_2",
        ),
        (
            checks.exact_and_fuzzy_fio_same_passport,
            "total_possible_duplicates",
            f"doc_number {_FIRST_VARIANT}",
        ),
        (
            checks.fio_one_edit_each_same_passport,
            "total_possible_duplicates",
            f"total_distance doc_number {_FIRST_VARIANT}",
        ),
    ],
)
def test_reports_are_sorted(spark, messy_dir, query, descending, ascending):
    sort_keys = [
        (-row[descending], *(row[column] for column in ascending.split()))
        for row in query(spark, messy_dir).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
