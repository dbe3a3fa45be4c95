"""Test queries on small examples with hand-computed results. All passenger data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.messy_registry import write_tables
from tests.support import collect_tuples
from twinsift.queries import matching, persons, reports

BORN = date(1950, 3, 4)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: sorted(
        collect_tuples(query(spark, write_tables(tables, tmp_path)))
    )


def people(*records: tuple) -> list[tuple]:
    return [(id_, *record, None) for id_, record in enumerate(records, start=1)]


def test_initials_expand_to_most_frequent_matching_name(run):
    full_name_rows = [("Иван", "Ли", "Петрович", BORN)] * 2 + [
        ("Игорь", "Ли", "Павлович", BORN),
        ("Ян", "Ли", "Петрович", BORN),
    ]
    initials_rows = [("И.", "Ли", "П", BORN), ("И.", "Ли", "П", date(1951, 3, 4))]
    result = run(
        matching.initials_matches, passengers=people(*full_name_rows, *initials_rows)
    )
    assert result == [("И.", "Ли", "П", BORN, 1, "Иван", "Петрович", 2)]


def test_detects_single_digit_typos_and_day_month_swaps_in_birth_dates(run):
    swapped = date(1950, 4, 3)
    mistyped = date(1960, 3, 4)
    passengers = people(
        *(
            ("Ян", "Ли", "", birth_date)
            for birth_date in (BORN, BORN, swapped, mistyped, date(1977, 7, 7))
        )
    )
    assert [
        row[3:] for row in run(matching.birth_date_slips, passengers=passengers)
    ] == [
        (BORN, swapped, "day_and_month", 2, 1),
        (BORN, mistyped, "one_digit", 2, 1),
    ]


def test_only_opposite_genders_mismatch(run):
    name_dictionary = [
        ("Яна", "firstname", "female"),
        ("Саша", "firstname", "unisex"),
        ("Орлов", "lastname", "male"),
    ]
    passengers = people(
        *((firstname, "Орлов", "", None) for firstname in ("Яна", "Саша", "Зоя"))
    )
    result = run(
        reports.gender_mismatches,
        passengers=passengers,
        name_dictionary=name_dictionary,
    )
    assert result == [("Яна", "Орлов", "", "female", "male", None, 1)]


def test_non_match_verdict_conflicts_with_transitive_matches(run):
    reviews = [
        (1, 1, 2, True),
        (2, 3, 2, True),
        (3, 3, 1, False),
        (4, 2, 1, False),
        (5, 3, 4, False),
        (6, 1, 4, None),
    ]
    assert run(reports.verdict_conflicts, reviewed_pairs=reviews) == [
        (3, 1, 3, 1, 3, False),
        (4, 1, 2, 1, 3, True),
    ]


def test_looser_checks_merge_more_records(run):
    result = run(
        persons.merge_strategy_comparison,
        passengers=people(
            ("Ян", "Ли", "", BORN),
            ("Ян", "Ли", "", date(1980, 1, 1)),
            ("Яна", "Ли", "", None),
            ("Ян", "Лии", "", BORN),
        ),
        passenger_documents=[(id_, "passport", "0000000000") for id_ in (1, 3, 4)],
        reviewed_pairs=[(1, 1, 4, True), (2, 2, 1, False)],
    )
    assert result == [
        (1, 3, 2, 1, 0, 1),
        (2, 4, 1, 0, 0, 0),
        (3, 2, 3, 1, 0, 1),
        (7, 1, 4, 1, 1, 1),
        (8, 3, 2, 0, 1, 0),
        (11, 2, 3, 0, 1, 0),
    ]


def test_transliteration_supports_large_letter_maps(run):
    letter_map = [(chr(0x4E00 + offset), f"L{offset}") for offset in range(3_000)]
    passengers = people(("一", "丁", "", BORN), ("l0", "L1", "", BORN))
    (row,) = run(
        matching.transliterated_fio_duplicates,
        passengers=passengers,
        letter_map=letter_map,
    )
    assert row[:5] == ("L0", "L1", "", BORN, 2)
