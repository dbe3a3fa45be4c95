"""Reference SQL for the report queries."""

from __future__ import annotations

from twinsift.queries.checks_sql import (
    FIO_ONE_EDIT_EACH_SAME_PASSPORT,
    FIO_ONE_EDIT_SAME_PASSPORT,
    FIO_ONE_EDIT_TOTAL,
)
from twinsift.queries.matching_sql import DUPLICATE_GROUP_MEMBERS
from twinsift.queries.shared_sql import (
    FIELD_DISTANCES,
    FIRSTNAME_CANDIDATES,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    PASSPORT_ROWS,
    HAS_KNOWN_BIRTH_DATE,
    HAS_VALID_DOC_NUMBER,
    TOTAL_DISTANCE,
    connected_components_sql,
)

_UNNEST_NAME_VARIANTS = ", ".join(
    f"unnest([{field}_variant_1, {field}_variant_2]) AS {field}"
    for field in NAME.split(", ")
)


def _passport_group_sizes_sql(case_no: int, *fields: str) -> str:
    return f"""SELECT {case_no}, count(DISTINCT id) FROM {PASSPORT_ROWS}
    WHERE {" AND ".join(f"{field} IS NOT NULL" for field in fields)} GROUP BY doc_number, {", ".join(fields)}"""


def _blocking_costs_sql(scheme: str, names_table: str, blocking_key: str) -> str:
    return f"""SELECT '{scheme}' AS scheme, count(*) AS blocks_count, coalesce(sum(size), 0)::BIGINT AS members_count,
        coalesce(max(size), 0) AS largest_block, coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS candidate_pairs
    FROM (SELECT count(*) AS size FROM {names_table} GROUP BY {blocking_key})"""


def _column_profile_sql(table: str, column: str) -> str:
    top_value_sql = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column}::VARCHAR LIMIT 1"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_count,
        count(*) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count, count(DISTINCT v) AS distinct_count,
        max(length(v)) AS max_length, (SELECT {column}::VARCHAR {top_value_sql}) AS top_value,
        coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
    FROM (SELECT {column}::VARCHAR AS v FROM {table})"""


PASSENGER_CHECK_FLAGS = f"""
WITH near_firstnames AS (
    SELECT lastname, patronymic, unnest([firstname_variant_1, firstname_variant_2]) AS firstname
    FROM {FIRSTNAME_CANDIDATES} WHERE name_distance <= 3),
near_names AS (SELECT {_UNNEST_NAME_VARIANTS} FROM ({FIO_ONE_EDIT_TOTAL})),
near_on_passport AS (SELECT doc_number, {_UNNEST_NAME_VARIANTS} FROM ({FIO_ONE_EDIT_EACH_SAME_PASSPORT}))
SELECT id,
    id IN (SELECT id FROM passengers JOIN {NAME_COUNTS} USING ({NAME}) WHERE n > 1) AS exact_name,
    id IN (SELECT id FROM ({DUPLICATE_GROUP_MEMBERS})) AS exact_name_passport,
    id IN (SELECT id FROM passengers JOIN near_firstnames USING ({NAME})) AS near_firstname,
    id IN (SELECT id FROM passengers JOIN near_names USING ({NAME})) AS near_name,
    id IN (SELECT id FROM {PASSPORT_ROWS} JOIN near_on_passport USING (doc_number, {NAME})) AS near_name_passport
FROM (SELECT DISTINCT id FROM passengers)"""

CHECK_OVERLAP = f"""
WITH flagged AS MATERIALIZED (UNPIVOT ({PASSENGER_CHECK_FLAGS}) ON COLUMNS(* EXCLUDE (id)) INTO NAME flag VALUE raised),
checks(flag) AS (
    VALUES ('exact_name'), ('exact_name_passport'), ('near_firstname'), ('near_name'), ('near_name_passport'))
SELECT x.flag AS check_1, y.flag AS check_2, count(*) FILTER (a.raised AND b.raised) AS both_count,
    count(*) FILTER (a.raised AND NOT b.raised) AS only_1_count, count(*) FILTER (b.raised
        AND NOT a.raised) AS only_2_count,
    both_count / nullif(both_count + only_1_count + only_2_count, 0) AS overlap_share
FROM checks x JOIN checks y ON x.flag < y.flag
LEFT JOIN flagged a ON a.flag = x.flag LEFT JOIN flagged b ON b.flag = y.flag AND b.id = a.id
GROUP BY x.flag, y.flag"""

DUPLICATE_GROUP_SIZES = f"""
SELECT case_no, group_size, count(*) AS groups_count, count(*) * (group_size - 1) AS surplus_count
FROM (SELECT 1::BIGINT AS case_no, n AS group_size FROM {NAME_COUNTS}
    UNION ALL {_passport_group_sizes_sql(2, "firstname", "lastname", "patronymic")}
    UNION ALL {_passport_group_sizes_sql(8, "firstname")}
    UNION ALL {_passport_group_sizes_sql(9, "firstname", "lastname")})
GROUP BY case_no, group_size"""

FIRSTNAME_THRESHOLD_SWEEP = f"""
WITH pairs AS MATERIALIZED (FROM {FIRSTNAME_CANDIDATES}),
ends AS (
    SELECT lastname, patronymic, unnest([firstname_variant_1, firstname_variant_2]) AS firstname, name_distance
    FROM pairs)
SELECT max_distance, (SELECT count(*) FROM pairs) AS candidate_pairs,
    (SELECT count(*) FROM pairs WHERE abs(length(firstname_variant_1) - length(firstname_variant_2)) <= max_distance)
        AS length_bound_pairs,
    (SELECT count(*) FROM pairs WHERE name_distance <= max_distance) AS matched_pairs,
    (SELECT count(DISTINCT ({NAME})) FROM ends WHERE name_distance <= max_distance) AS matched_names
FROM range(1, 4) limits(max_distance)"""

BLOCKING_COST_REPORT = "\nUNION ALL ".join(
    [
        _blocking_costs_sql("lastname_patronymic", NAME_COUNTS, "lastname, patronymic"),
        _blocking_costs_sql(
            "firstname_patronymic", NAME_COUNTS, "firstname, patronymic"
        ),
        _blocking_costs_sql("firstname_lastname", NAME_COUNTS, "firstname, lastname"),
        _blocking_costs_sql(
            "passport",
            f"(SELECT DISTINCT doc_number, {NAME} FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME})",
            "doc_number",
        ),
    ]
)

RULE_PRECISION_RECALL = f"""
WITH decided AS (
    FROM reviewed_pairs
    WHERE same_person IS NOT NULL AND id_1 IN (SELECT id FROM passengers) AND id_2 IN (SELECT id FROM passengers)),
named AS (SELECT DISTINCT id, {NAME} FROM passengers WHERE {HAS_FULL_NAME}),
compared AS (SELECT review_id, {FIELD_DISTANCES} FROM decided JOIN named a ON a.id = id_1 JOIN named b ON b.id = id_2),
numbers AS (SELECT DISTINCT id, doc_number FROM {PASSPORT_ROWS}),
sharing AS (
    SELECT review_id FROM decided JOIN numbers a ON a.id = id_1 JOIN numbers b ON b.id = id_2
        AND a.doc_number = b.doc_number),
rules(name_rule, first_limit, other_limit, total_limit) AS (VALUES
    ('exact', 0, 0, 0), ('firstname_1', 1, 0, 1), ('firstname_2', 2, 0, 2), ('firstname_3', 3, 0, 3),
    ('total_1', 1, 1, 1), ('each_1', 1, 1, 3)),
satisfied AS (
    SELECT DISTINCT name_rule, review_id, true AS names_fit FROM rules, compared
    WHERE firstname_distance <= first_limit AND greatest(lastname_distance, patronymic_distance) <= other_limit
        AND firstname_distance + lastname_distance + patronymic_distance <= total_limit),
trials AS (
    SELECT name_rule, needs_passport, same_person,
        names_fit IS NOT NULL AND (NOT needs_passport OR review_id IN (FROM sharing)) AS fires
    FROM rules CROSS JOIN (VALUES (false), (true)) needs(needs_passport) LEFT JOIN decided ON true
    LEFT JOIN satisfied USING (name_rule, review_id))
SELECT name_rule, needs_passport, count(*) FILTER (fires AND same_person) AS true_positives,
    count(*) FILTER (fires AND NOT same_person) AS false_positives, count(*) FILTER (NOT fires
        AND same_person) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
FROM trials GROUP BY name_rule, needs_passport"""

NAMESAKE_EVIDENCE = f"""
WITH shared AS (SELECT {NAME}, count(DISTINCT id) AS passengers_count FROM passengers WHERE {HAS_FULL_NAME} GROUP BY ALL),
per_date AS (SELECT {NAME}, birth_date, count(DISTINCT id) AS ids FROM passengers WHERE {HAS_KNOWN_BIRTH_DATE} GROUP BY ALL),
dates AS (SELECT {NAME}, count(*) AS found_dates, max(ids) AS largest FROM per_date GROUP BY ALL),
numbers AS (
    SELECT {NAME}, count(DISTINCT doc_number) AS found_numbers FROM {PASSPORT_ROWS} WHERE {HAS_VALID_DOC_NUMBER} GROUP BY ALL)
SELECT {NAME}, passengers_count, coalesce(found_dates, 0) AS birth_dates_count,
    coalesce(largest, 0) AS largest_birth_date_group, coalesce(found_numbers, 0) AS passports_count
FROM shared LEFT JOIN dates USING ({NAME}) LEFT JOIN numbers USING ({NAME}) WHERE passengers_count > 1"""

SHARED_PASSPORT_CONFLICTS = f"""
WITH held AS (SELECT DISTINCT doc_number, {NAME}, id FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME} AND {HAS_VALID_DOC_NUMBER}),
spellings AS (SELECT doc_number, {NAME}, count(*) AS ids FROM held GROUP BY ALL),
leaders AS (
    FROM spellings QUALIFY row_number() OVER (PARTITION BY doc_number
        ORDER BY ids DESC, lastname, firstname, patronymic) = 1),
numbers AS (SELECT doc_number, count(DISTINCT id) AS passengers_count FROM held GROUP BY ALL)
SELECT doc_number AS passport_number, a.firstname, a.lastname, a.patronymic, passengers_count, count(*) AS names_count,
    count(*) FILTER ({TOTAL_DISTANCE} > 3) AS conflicting_names_count
FROM leaders a JOIN spellings b USING (doc_number) JOIN numbers USING (doc_number)
WHERE passengers_count > 1 GROUP BY ALL HAVING conflicting_names_count > 0"""

TYPO_PATTERNS = f"""
WITH distinct_pairs AS (SELECT DISTINCT COLUMNS('_variant_') FROM ({FIO_ONE_EDIT_SAME_PASSPORT}) WHERE {HAS_VALID_DOC_NUMBER}),
differing AS (
    SELECT unnest(['firstname', 'lastname', 'patronymic']) AS differing_field,
        unnest([firstname_variant_1, lastname_variant_1, patronymic_variant_1]) AS x,
        unnest([firstname_variant_2, lastname_variant_2, patronymic_variant_2]) AS y
    FROM distinct_pairs),
placed AS (SELECT *, list_min([i FOR i IN range(1, length(x) + 2) IF x[i] <> y[i]]) AS p FROM differing WHERE x <> y)
SELECT differing_field, if(length(x) = length(y), 'substitution', 'insert_or_delete') AS edit_kind,
    if(length(x) = length(y), least(x[p], y[p]), '') AS character_1,
    CASE WHEN length(x) > length(y) THEN x[p] WHEN length(x) < length(y) THEN y[p]
        ELSE greatest(x[p], y[p]) END AS character_2,
    count(*) AS pairs_count
FROM placed GROUP BY ALL"""

COLUMN_QUALITY_PROFILE = "\nUNION ALL ".join(
    [
        *(
            _column_profile_sql("passengers", column)
            for column in (
                "firstname",
                "lastname",
                "patronymic",
                "birth_date",
                "phone_number",
            )
        ),
        *(
            _column_profile_sql("passenger_documents", column)
            for column in ("doc_type", "doc_number")
        ),
    ]
)

DOCUMENT_LINK_AUDIT = f"""
WITH people AS (SELECT id, count(*) AS n, count(DISTINCT p) AS kinds FROM passengers p GROUP BY id),
papers AS (
    SELECT passenger_id AS id, count(*) AS n, count(DISTINCT d) AS kinds,
        count(DISTINCT doc_number) FILTER (doc_type = 'passport' AND {HAS_VALID_DOC_NUMBER}) AS passports
    FROM passenger_documents d GROUP BY passenger_id)
SELECT id AS passenger_id, 'orphan_documents' AS issue, n AS issue_count FROM papers ANTI JOIN people USING (id)
UNION ALL SELECT id, 'repeated_passenger', n - kinds FROM people WHERE n > kinds
UNION ALL SELECT id, 'conflicting_passenger', kinds FROM people WHERE kinds > 1
UNION ALL SELECT id, 'repeated_document', n - kinds FROM papers SEMI JOIN people USING (id) WHERE n > kinds
UNION ALL SELECT id, 'no_passport', coalesce(papers.n, 0) FROM people LEFT JOIN papers USING (id)
WHERE coalesce(passports, 0) = 0
UNION ALL SELECT id, 'several_passports', passports FROM papers SEMI JOIN people USING (id) WHERE passports > 1"""

GENDER_MISMATCHES = f"""
SELECT {NAME}, f.gender AS firstname_gender, l.gender AS lastname_gender, p.gender AS patronymic_gender,
    n AS records_count
FROM {NAME_COUNTS}
LEFT JOIN name_dictionary f ON f.name_kind = 'firstname' AND f.spelling = firstname
LEFT JOIN name_dictionary l ON l.name_kind = 'lastname' AND l.spelling = lastname
LEFT JOIN name_dictionary p ON p.name_kind = 'patronymic' AND p.spelling = patronymic
WHERE 'male' IN (f.gender, l.gender, p.gender) AND 'female' IN (f.gender, l.gender, p.gender)"""

VERDICT_CONFLICTS = f"""
WITH confirmed AS (
    SELECT unnest([id_1, id_2]) AS id, unnest([id_2, id_1]) AS other FROM reviewed_pairs WHERE same_person),
joined AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM {connected_components_sql("confirmed", "confirmed")})
SELECT review_id, least(a.id, b.id) AS id_1, greatest(a.id, b.id) AS id_2, a.cluster_id AS group_id,
    a.size AS group_size, EXISTS (FROM confirmed c WHERE c.id = a.id AND c.other = b.id) AS also_confirmed
FROM reviewed_pairs r JOIN joined a ON a.id = r.id_1 JOIN joined b ON b.id = r.id_2
WHERE NOT same_person AND a.id <> b.id AND a.cluster_id = b.cluster_id"""
