"""Reference SQL for the numbered duplicate checks."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    COUNT_COLUMNS,
    FIELD_DISTANCES,
    FIRSTNAME_CANDIDATES,
    IS_ORDERED_PAIR,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    IS_FUZZY_NAME_MATCH,
    PASSPORT_ROWS,
    TOTAL_DISTANCE,
    VARIANT_COLUMNS,
    near_names,
    within_one_edit_sql,
)


def _shared_passports_sql(*fields: str) -> str:
    return f"""SELECT {", ".join(fields)}, doc_type, doc_number,
        count(DISTINCT id) AS duplicate_passengers_count, count(*) AS matched_rows_count
    FROM {PASSPORT_ROWS} WHERE {" AND ".join(f"{field} IS NOT NULL" for field in fields)}
    GROUP BY ALL HAVING duplicate_passengers_count > 1"""


def _firstname_matches_sql(limit: int) -> str:
    return f"""SELECT * FROM {FIRSTNAME_CANDIDATES} WHERE name_distance <= {limit}
    UNION ALL SELECT lastname, patronymic, firstname, firstname, 0, n, n, n FROM {NAME_COUNTS} WHERE n > 1"""


_PASSPORT_NAMES = f"""(SELECT doc_type, doc_number, {NAME}, count(*) AS n FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME}
    GROUP BY ALL)"""

EXACT_FIO_DUPLICATES = (
    f"SELECT {NAME}, n AS duplicates_count FROM {NAME_COUNTS} WHERE n > 1"
)

EXACT_FIO_PASSPORT_DUPLICATES = f"""
SELECT {NAME}, doc_number AS passport_number, duplicate_passengers_count, matched_rows_count
FROM ({_shared_passports_sql("firstname", "lastname", "patronymic")})"""

EXACT_FIRSTNAME_PASSPORT_DUPLICATES = _shared_passports_sql("firstname")
EXACT_FIRST_LAST_PASSPORT_DUPLICATES = _shared_passports_sql("firstname", "lastname")

FUZZY_FIRSTNAME_WITHIN_1 = _firstname_matches_sql(1)
FUZZY_FIRSTNAME_WITHIN_2 = _firstname_matches_sql(2)
FUZZY_FIRSTNAME_WITHIN_3 = _firstname_matches_sql(3)

FUZZY_FIRSTNAME_LENGTH_BOUNDED = f"""
SELECT * FROM ({FUZZY_FIRSTNAME_WITHIN_3}) WHERE abs(length(firstname_variant_1) - length(firstname_variant_2)) <= 3"""

FUZZY_FIRSTNAME_BY_MAX_DISTANCE = f"""
SELECT * EXCLUDE (variant_1_count, variant_2_count)
FROM range(3) limits(max_distance) JOIN ({FUZZY_FIRSTNAME_WITHIN_2}) ON name_distance <= max_distance"""

FIO_ONE_EDIT_EACH = f"""
SELECT {VARIANT_COLUMNS}, {FIELD_DISTANCES}, {TOTAL_DISTANCE} AS total_distance, {COUNT_COLUMNS} FROM {near_names(NAME_COUNTS)}"""

FIO_ONE_EDIT_TOTAL = f"WITH pairs AS MATERIALIZED ({FIO_ONE_EDIT_EACH}) SELECT * FROM pairs WHERE total_distance = 1"

FUZZY_FIRSTNAME_SAME_PASSPORT = f"""
WITH spellings AS (
    SELECT doc_type, doc_number, firstname, count(*) AS n FROM {PASSPORT_ROWS} WHERE firstname IS NOT NULL GROUP BY ALL)
SELECT doc_type, doc_number, a.firstname AS firstname_variant_1, b.firstname AS firstname_variant_2,
    1::BIGINT AS firstname_distance, {COUNT_COLUMNS}
FROM spellings a JOIN spellings b USING (doc_type, doc_number)
WHERE a.firstname < b.firstname AND {within_one_edit_sql("a.firstname", "b.firstname")}"""

FIO_ONE_EDIT_EACH_SAME_PASSPORT = f"""
SELECT doc_type, doc_number, {VARIANT_COLUMNS}, {FIELD_DISTANCES}, {TOTAL_DISTANCE} AS total_distance, {COUNT_COLUMNS}
FROM {_PASSPORT_NAMES} a JOIN {_PASSPORT_NAMES} b USING (doc_type, doc_number) WHERE {IS_ORDERED_PAIR} AND {IS_FUZZY_NAME_MATCH}"""

FIO_ONE_EDIT_SAME_PASSPORT = f"""
WITH pairs AS MATERIALIZED ({FIO_ONE_EDIT_EACH_SAME_PASSPORT}) SELECT * FROM pairs WHERE total_distance = 1"""

EXACT_AND_FUZZY_FIO_SAME_PASSPORT = f"""
SELECT * EXCLUDE (total_distance) FROM ({FIO_ONE_EDIT_EACH_SAME_PASSPORT})
UNION ALL SELECT doc_type, doc_number, {NAME}, {NAME}, 0, 0, 0, n, n, n FROM {_PASSPORT_NAMES} WHERE n > 1"""

_PASSENGERS = "duplicate_passengers_count"
_TOTAL = "total_possible_duplicates"
_CASES = {
    1: ("exact_fio_duplicates", EXACT_FIO_DUPLICATES, "duplicates_count"),
    2: ("exact_fio_passport_duplicates", EXACT_FIO_PASSPORT_DUPLICATES, _PASSENGERS),
    3: ("fuzzy_firstname_within_1", FUZZY_FIRSTNAME_WITHIN_1, _TOTAL),
    4: ("fuzzy_firstname_within_2", FUZZY_FIRSTNAME_WITHIN_2, _TOTAL),
    5: ("fuzzy_firstname_within_3", FUZZY_FIRSTNAME_WITHIN_3, _TOTAL),
    8: (
        "exact_firstname_passport_duplicates",
        EXACT_FIRSTNAME_PASSPORT_DUPLICATES,
        _PASSENGERS,
    ),
    9: (
        "exact_first_last_passport_duplicates",
        EXACT_FIRST_LAST_PASSPORT_DUPLICATES,
        _PASSENGERS,
    ),
    10: ("fuzzy_firstname_same_passport", FUZZY_FIRSTNAME_SAME_PASSPORT, _TOTAL),
    11: (
        "exact_and_fuzzy_fio_same_passport",
        EXACT_AND_FUZZY_FIO_SAME_PASSPORT,
        _TOTAL,
    ),
    12: ("fuzzy_firstname_length_bounded", FUZZY_FIRSTNAME_LENGTH_BOUNDED, _TOTAL),
    13: ("fio_one_edit_same_passport", FIO_ONE_EDIT_SAME_PASSPORT, _TOTAL),
    14: ("fio_one_edit_each_same_passport", FIO_ONE_EDIT_EACH_SAME_PASSPORT, _TOTAL),
}


def _summary_sql(case: int) -> str:
    check_name, query, count_col = _CASES[case]
    return f"""SELECT {case}::BIGINT AS case_no, '{check_name}' AS check_name, count(*) AS rows_out,
    coalesce(sum({count_col}), 0)::BIGINT AS count_sum FROM ({query})"""


DUPLICATE_CHECK_SUITE = "\nUNION ALL ".join(map(_summary_sql, _CASES))

SELECTED_CHECKS_WITH_RESTART = f"""
SELECT case_no, check_name, rows_out, if(case_no = 2, 1, 2)::BIGINT AS completed_in_run
FROM ({" UNION ALL ".join(map(_summary_sql, (2, 10, 13)))})"""
