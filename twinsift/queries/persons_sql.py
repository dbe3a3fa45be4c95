"""Reference SQL for the clustering and record merging queries."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    ACCEPTED_DOCUMENTS,
    ACCEPTED_PASSENGERS,
    CLUSTERS,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    IS_FUZZY_NAME_MATCH,
    PASSPORT_ROWS,
    HAS_KNOWN_BIRTH_DATE,
    HAS_VALID_DOC_NUMBER,
    TOTAL_DISTANCE,
    apply_document_changes_sql,
    apply_passenger_changes_sql,
    connected_components_sql,
    distance,
    near_names,
    passport_links_sql,
)


def _most_frequent_value_join_sql(field: str, placeholder_values: str) -> str:
    return f"""LEFT JOIN (
        SELECT cluster_id, {field} FROM records WHERE {field} NOT IN ({placeholder_values}) GROUP BY cluster_id, {field}
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(DISTINCT id) DESC, {field}) = 1)
            USING (cluster_id)"""


PERSON_CLUSTERS = f"SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM {CLUSTERS}"

CLUSTER_CHAIN_DEPTH = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {passport_links_sql("passengers")}),
walks(id, cluster_id, cluster_size, steps) AS (
    SELECT id, cluster_id, cluster_size, 0::BIGINT FROM ({PERSON_CLUSTERS}) WHERE id = cluster_id AND cluster_size > 1
    UNION SELECT other, cluster_id, cluster_size, steps + 1 FROM walks JOIN links USING (id)
    WHERE steps < cluster_size),
depths AS (SELECT id, cluster_id, min(steps) AS hops FROM walks GROUP BY ALL)
SELECT d.id, d.cluster_id, d.hops, min(nearer.id) AS via_id
FROM depths d JOIN links USING (id) LEFT JOIN depths nearer ON nearer.id = links.other AND nearer.hops = d.hops - 1
GROUP BY ALL"""

SHARED_IDENTIFIER_GROUPS = f"""
WITH identifiers AS (
    SELECT id, [doc_type, doc_number] AS identifier FROM passengers JOIN passenger_documents ON passenger_id = id
    WHERE doc_type IS NOT NULL AND {HAS_VALID_DOC_NUMBER}
    UNION SELECT id, [regexp_replace(phone_number, '[^0-9]', '', 'g')] FROM passengers
    WHERE regexp_matches(phone_number, '[1-9]')),
links AS (SELECT a.id, b.id AS other FROM identifiers a JOIN identifiers b USING (identifier))
SELECT id, cluster_id AS group_id, count(*) OVER (PARTITION BY cluster_id) AS group_size
FROM {connected_components_sql("passengers", "links")}"""

NAME_VARIANT_FAMILIES = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY n DESC, lastname, firstname, patronymic) AS id FROM {NAME_COUNTS}),
pairs AS MATERIALIZED (SELECT a.id, b.id AS other, {TOTAL_DISTANCE} AS edits FROM {near_names("ranked")}),
links AS (SELECT id, other FROM pairs WHERE edits = 1 UNION ALL SELECT other, id FROM pairs WHERE edits = 1)
SELECT own.firstname, own.lastname, own.patronymic, own.n AS records_count,
    main.firstname AS main_firstname, main.lastname AS main_lastname, main.patronymic AS main_patronymic,
    count(*) OVER (PARTITION BY cluster_id) AS family_names,
        (sum(own.n) OVER (PARTITION BY cluster_id))::BIGINT AS family_records
FROM {connected_components_sql("links", "links")} JOIN ranked own USING (id) JOIN ranked main ON main.id = cluster_id"""

_MERGED_RECORDS = f"""
SELECT cluster_id, {NAME}, birth_date, phone_number, passengers_count
FROM (SELECT cluster_id, count(DISTINCT id) AS passengers_count FROM records GROUP BY ALL)
{_most_frequent_value_join_sql("firstname", "''")} {_most_frequent_value_join_sql("lastname", "''")} {_most_frequent_value_join_sql("patronymic", "''")}
{_most_frequent_value_join_sql("birth_date", "DATE '1990-01-01'")} {_most_frequent_value_join_sql("phone_number", "'', '00000000000'")}"""

GOLDEN_RECORDS = f"WITH records AS MATERIALIZED (FROM passengers JOIN {CLUSTERS} USING (id)) {_MERGED_RECORDS}"

MERGED_PERSON_DOCUMENTS = f"""
SELECT cluster_id, doc_type, doc_number, count(DISTINCT id) AS holders_count, count(*) AS rows_count
FROM passenger_documents JOIN {CLUSTERS} ON id = passenger_id
WHERE doc_type IS NOT NULL AND doc_number IS NOT NULL GROUP BY ALL"""

REMOVE_EXACT_DUPLICATES = f"""
SELECT *, count(*) OVER same - 1 AS removed_count FROM passengers
WINDOW same AS (PARTITION BY {NAME}, birth_date, CASE WHEN {HAS_FULL_NAME} AND {HAS_KNOWN_BIRTH_DATE} THEN NULL
    ELSE (id, phone_number) END)
QUALIFY row_number() OVER (same ORDER BY id, phone_number NULLS LAST) = 1"""

HOUSEHOLD_GROUPS = f"""
WITH persons AS MATERIALIZED (SELECT id, cluster_id AS person_id FROM {CLUSTERS}),
phones AS (SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone FROM passengers
    WHERE regexp_matches(phone_number, '[1-9]')),
held AS MATERIALIZED (FROM {PASSPORT_ROWS} WHERE {HAS_VALID_DOC_NUMBER} AND {HAS_KNOWN_BIRTH_DATE} AND lastname IS NOT NULL),
ties AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM persons a JOIN persons b USING (person_id)
    UNION SELECT a.id, b.id FROM phones a JOIN phones b USING (phone)
    UNION SELECT a.id, b.id FROM held a JOIN held b USING (doc_number)
    WHERE abs(year(a.birth_date) - year(b.birth_date)) >= 16 AND {distance("a.lastname", "b.lastname")} <= 2)
SELECT id, person_id, cluster_id AS household_id,
    count(DISTINCT person_id) OVER (PARTITION BY cluster_id) AS persons_count
FROM persons JOIN {connected_components_sql("passengers", "ties")} USING (id)"""


def _merge_strategy_sql(case_no: int, table: str, join_condition: str) -> str:
    edges = (
        f"(SELECT a.id, b.id AS other FROM {table} a, {table} b WHERE {join_condition})"
    )
    review_count_sql = """SELECT count(*) FROM reviewed_pairs JOIN placed a ON a.id = id_1 JOIN placed b ON b.id = id_2
        WHERE a.cluster_id = b.cluster_id"""
    return f"""(WITH placed AS MATERIALIZED (FROM {connected_components_sql("passengers", edges)})
    SELECT {case_no}::BIGINT AS case_no, count(*) AS persons_count, coalesce(max(ids), 0) AS largest_person,
        count(*) FILTER (dates > 1) AS mixed_birth_persons,
        ({review_count_sql} AND same_person) AS confirmed_joined, ({review_count_sql} AND NOT same_person) AS denied_joined
    FROM (SELECT count(DISTINCT id) AS ids, count(DISTINCT birth_date) FILTER ({HAS_KNOWN_BIRTH_DATE}) AS dates
        FROM placed JOIN passengers USING (id) GROUP BY cluster_id))"""


def _equi_join_condition(*columns: str) -> str:
    return " AND ".join(f"a.{column} = b.{column}" for column in columns)


MERGE_STRATEGY_COMPARISON = f"""
{_merge_strategy_sql(1, "passengers", _equi_join_condition("firstname", "lastname", "patronymic"))}
UNION ALL {_merge_strategy_sql(2, PASSPORT_ROWS, _equi_join_condition("firstname", "lastname", "patronymic", "doc_number"))}
UNION ALL {_merge_strategy_sql(3, "passengers", f"{_equi_join_condition('lastname', 'patronymic')} AND {IS_FUZZY_NAME_MATCH}")}
UNION ALL {_merge_strategy_sql(7, "passengers", IS_FUZZY_NAME_MATCH)}
UNION ALL {_merge_strategy_sql(8, PASSPORT_ROWS, _equi_join_condition("firstname", "doc_number"))}
UNION ALL {_merge_strategy_sql(11, PASSPORT_ROWS, f"{_equi_join_condition('doc_number')} AND {IS_FUZZY_NAME_MATCH}")}"""

BUILD_PERSON_REGISTRY = f"""
WITH all_passengers AS (FROM passengers UNION ALL SELECT * EXCLUDE (line_id, received_at) FROM {ACCEPTED_PASSENGERS}),
all_documents AS (FROM passenger_documents UNION ALL SELECT * EXCLUDE (line_id) FROM {ACCEPTED_DOCUMENTS}),
people AS MATERIALIZED (FROM {apply_passenger_changes_sql("all_passengers")}),
papers AS MATERIALIZED (FROM {apply_document_changes_sql("all_documents")}),
placed AS MATERIALIZED (FROM {connected_components_sql("people", passport_links_sql("people", "papers"))}),
records AS MATERIALIZED (FROM people JOIN placed USING (id))
SELECT *,
    (SELECT count(*) FROM placed ANTI JOIN passengers USING (id) WHERE cluster_id = merged.cluster_id)
        AS new_passengers_count,
    (SELECT count(DISTINCT (doc_type, doc_number)) FROM papers JOIN placed ON id = passenger_id
        WHERE cluster_id = merged.cluster_id AND doc_type IS NOT NULL AND doc_number IS NOT NULL) AS documents_count
FROM ({_MERGED_RECORDS}) merged"""
