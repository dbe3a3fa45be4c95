"""Reference SQL for the additional matching queries."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    COUNT_COLUMNS,
    IS_ORDERED_PAIR,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    IS_FUZZY_NAME_MATCH,
    PASSPORT_ROWS,
    HAS_KNOWN_BIRTH_DATE,
    HAS_VALID_DOC_NUMBER,
    TOTAL_DISTANCE,
    VARIANT_COLUMNS,
    distance,
    within_one_edit_sql,
)

_FIELDS = NAME.split(", ")
_NAME_BIRTH_DATE_COUNTS = f"""(
    SELECT birth_date, {NAME}, count(*) AS n FROM passengers WHERE {HAS_FULL_NAME} AND {HAS_KNOWN_BIRTH_DATE} GROUP BY ALL)"""


def _normalize_field_sql(field: str) -> str:
    normalized = f"translate(lower(nfc_normalize({field})), 'ёaceopxy', 'еасеорху')"
    return f"trim(regexp_replace({normalized}, '[ \\t\\n\\r\\xA0]+', ' ', 'g'), ' ') AS {field}"


def _latin(field: str) -> str:
    transliterated_char = "coalesce(letters[c], if(c BETWEEN 'a' AND 'z', upper(c), c))"
    return f"coalesce(array_to_string([{transliterated_char} FOR c IN string_split({field}, '')], ''), '') AS {field}_latin"


def _transposed_pairs_sql(field: str) -> str:
    transposed = f"left(a.{field}, i - 1) || a.{field}[i + 1] || a.{field}[i] || substr(a.{field}, i + 2)"
    return f"""SELECT {VARIANT_COLUMNS}, '{field}' AS differing_field, {COUNT_COLUMNS}
    FROM {NAME_COUNTS} a JOIN {NAME_COUNTS} b USING ({", ".join(other for other in _FIELDS if other != field)})
    WHERE a.{field} < b.{field} AND list_contains([{transposed} FOR i IN range(1, length(a.{field}))], b.{field})"""


EXACT_FIO_ANY_DOCUMENT_DUPLICATES = f"""
SELECT {NAME}, doc_type, doc_number, count(DISTINCT id) AS duplicate_passengers_count, count(*) AS matched_rows_count
FROM passengers JOIN passenger_documents ON passenger_id = id
WHERE {HAS_FULL_NAME} AND doc_type IS NOT NULL AND doc_number IS NOT NULL
GROUP BY ALL HAVING duplicate_passengers_count > 1"""

DUPLICATE_GROUP_MEMBERS = f"""
SELECT *, min(id) OVER same AS first_id, count(*) OVER same AS duplicate_passengers_count
FROM (SELECT DISTINCT {NAME}, doc_number AS passport_number, id FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME})
WINDOW same AS (PARTITION BY {NAME}, passport_number) QUALIFY duplicate_passengers_count > 1"""

NORMALIZED_FIO_DUPLICATES = f"""
SELECT {NAME}, sum(n)::BIGINT AS duplicates_count, count(*) AS spellings_count
FROM (SELECT {", ".join(map(_normalize_field_sql, _FIELDS))}, n FROM {NAME_COUNTS}) GROUP BY ALL HAVING duplicates_count > 1"""

TRANSLITERATED_FIO_DUPLICATES = f"""
WITH forms AS (
    SELECT {", ".join(map(_latin, _FIELDS))}, birth_date, id,
        list_has_any(string_split(firstname || lastname || patronymic, ''), map_keys(letters)) AS is_cyrillic
    FROM passengers, (SELECT map(list(letter), list(latin)) AS letters FROM letter_map)
    WHERE {HAS_FULL_NAME} AND {HAS_KNOWN_BIRTH_DATE})
SELECT firstname_latin, lastname_latin, patronymic_latin, birth_date, count(DISTINCT id) AS passengers_count,
    count(*) FILTER (is_cyrillic) AS cyrillic_rows, count(*) FILTER (NOT is_cyrillic) AS latin_rows
FROM forms GROUP BY ALL HAVING passengers_count > 1 AND cyrillic_rows > 0 AND latin_rows > 0"""

SWAPPED_NAME_FIELDS = f"""
WITH sorted AS (SELECT *, list_sort([{NAME}]) AS contents FROM {NAME_COUNTS})
SELECT {VARIANT_COLUMNS}, {COUNT_COLUMNS} FROM sorted a JOIN sorted b USING (contents) WHERE {IS_ORDERED_PAIR}"""

FIO_TRANSPOSED_LETTERS = "\nUNION ALL ".join(map(_transposed_pairs_sql, _FIELDS))

FUZZY_FIO_SAME_BIRTH_DATE = f"""
SELECT birth_date, {VARIANT_COLUMNS}, {TOTAL_DISTANCE} AS total_distance, {COUNT_COLUMNS}
FROM {_NAME_BIRTH_DATE_COUNTS} a JOIN {_NAME_BIRTH_DATE_COUNTS} b USING (birth_date) WHERE {IS_ORDERED_PAIR} AND total_distance <= 2"""

FUZZY_PASSPORT_NUMBER_SAME_FIO = f"""
WITH numbers AS (
    SELECT {NAME}, doc_number, count(DISTINCT id) AS n FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME} AND {HAS_VALID_DOC_NUMBER}
    GROUP BY ALL)
SELECT {NAME}, a.doc_number AS passport_number_1, b.doc_number AS passport_number_2,
    a.n AS passengers_1_count, b.n AS passengers_2_count
FROM numbers a JOIN numbers b USING ({NAME})
WHERE a.doc_number < b.doc_number AND {within_one_edit_sql("a.doc_number", "b.doc_number")}"""

CHANGED_LASTNAME_CANDIDATES = f"""
WITH people AS (
    SELECT {NAME}, birth_date, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits, count(DISTINCT id) AS n
    FROM passengers WHERE {HAS_FULL_NAME} AND {HAS_KNOWN_BIRTH_DATE} AND regexp_matches(phone_number, '[1-9]') GROUP BY ALL)
SELECT firstname, patronymic, birth_date, phone_digits, a.lastname AS lastname_variant_1,
    b.lastname AS lastname_variant_2,
    {distance("a.lastname", "b.lastname")} AS lastname_distance, a.n AS passengers_1_count, b.n AS passengers_2_count
FROM people a JOIN people b USING (firstname, patronymic, birth_date, phone_digits)
WHERE a.lastname < b.lastname AND lastname_distance > 3"""

DICTIONARY_NAME_CORRECTIONS = f"""
WITH seen AS (
    SELECT name_kind, spelling, count(*) AS n FROM (SELECT {NAME} FROM passengers)
        UNPIVOT (spelling FOR name_kind IN ({NAME}))
    GROUP BY ALL),
unlisted AS (SELECT * FROM seen ANTI JOIN name_dictionary USING (name_kind, spelling) WHERE spelling <> ''),
-- Two edits leave the start, the middle or the end of a longer value as it is, and bring two new letters at most.
plausible AS MATERIALIZED (
    SELECT name_kind, u.spelling, d.spelling AS entry FROM unlisted u JOIN name_dictionary d USING (name_kind)
    WHERE abs(length(u.spelling) - length(d.spelling)) <= 2 AND (length(u.spelling) < 6
        OR starts_with(d.spelling, left(u.spelling, 2)) OR contains(d.spelling, substr(u.spelling, 3, 2))
        OR ends_with(d.spelling, substr(u.spelling, 5))) AND length(translate(u.spelling, d.spelling, '')) <= 2),
nearest AS (
    SELECT p.name_kind, p.spelling, entry, {distance("p.spelling", "entry")} AS edits
    FROM plausible p LEFT JOIN seen ON seen.name_kind = p.name_kind AND seen.spelling = entry WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY p.name_kind, p.spelling ORDER BY edits, n DESC NULLS LAST, entry) = 1)
SELECT name_kind, spelling AS observed, n AS records_count, entry AS suggestion, edits AS name_distance
FROM unlisted LEFT JOIN nearest USING (name_kind, spelling)"""

LINK_REGISTRATIONS = f"""
WITH forms AS (SELECT DISTINCT * FROM registrations WHERE {HAS_FULL_NAME}),
matches AS (
    SELECT registration_id, b.id, 'passport' AS matched_by, {TOTAL_DISTANCE} AS total_distance
    FROM forms a JOIN (FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME} AND {HAS_VALID_DOC_NUMBER}) b USING (doc_type, doc_number) WHERE {IS_FUZZY_NAME_MATCH}
    UNION ALL
    SELECT registration_id, b.id, 'birth_date', {TOTAL_DISTANCE}
    FROM forms a JOIN (FROM passengers WHERE {HAS_FULL_NAME} AND {HAS_KNOWN_BIRTH_DATE}) b USING (birth_date) WHERE {IS_FUZZY_NAME_MATCH})
SELECT registration_id, id AS passenger_id, matched_by, total_distance,
    count(DISTINCT id) OVER (PARTITION BY registration_id) AS candidates_count
FROM (SELECT DISTINCT registration_id FROM registrations) LEFT JOIN matches USING (registration_id)
QUALIFY row_number() OVER (PARTITION BY registration_id ORDER BY matched_by DESC, total_distance, id) = 1"""

INITIALS_MATCHES = f"""
WITH marked AS (
    SELECT *, regexp_full_match(firstname, '\\pL[.]?') AS short_1, regexp_full_match(patronymic, '\\pL[.]?') AS short_2
    FROM {_NAME_BIRTH_DATE_COUNTS})
SELECT a.firstname, lastname, a.patronymic, birth_date, a.n AS records_count,
    first(b.firstname ORDER BY b.n DESC, b.firstname, b.patronymic) AS full_firstname,
    first(b.patronymic ORDER BY b.n DESC, b.firstname, b.patronymic) AS full_patronymic, count(*) AS candidates_count
FROM marked a JOIN marked b USING (lastname, birth_date)
WHERE (a.short_1 OR a.short_2) AND NOT (b.short_1 OR b.short_2)
    AND if(a.short_1, a.firstname[1] = b.firstname[1], a.firstname = b.firstname)
    AND if(a.short_2, a.patronymic[1] = b.patronymic[1], a.patronymic = b.patronymic)
GROUP BY ALL"""

BIRTH_DATE_SLIPS = f"""
SELECT {NAME}, a.birth_date AS birth_date_1, b.birth_date AS birth_date_2,
    CASE WHEN levenshtein(a.birth_date::VARCHAR, b.birth_date::VARCHAR) = 1 THEN 'one_digit'
        WHEN strftime(a.birth_date, '%Y-%d-%m') = b.birth_date::VARCHAR THEN 'day_and_month' END AS slip,
    a.n AS records_count_1, b.n AS records_count_2
FROM {_NAME_BIRTH_DATE_COUNTS} a JOIN {_NAME_BIRTH_DATE_COUNTS} b USING ({NAME}) WHERE a.birth_date < b.birth_date AND slip IS NOT NULL"""
