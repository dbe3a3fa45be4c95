"""Batch SQL equivalents of the streaming jobs, computing their final results over the complete feeds."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    ACCEPTED_DOCUMENTS,
    ACCEPTED_PASSENGERS,
    PASSENGERS_AFTER_CHANGES,
    NAME,
    HAS_FULL_NAME,
    IS_FUZZY_NAME_MATCH,
    PASSPORT_ROWS,
    HAS_VALID_DOC_NUMBER,
    TOTAL_DISTANCE,
    name_counts,
    within_one_edit_sql,
)

_FORMS = f"(SELECT DISTINCT * FROM registrations WHERE {HAS_FULL_NAME})"
_ON_TIME = "abs(epoch_us(registered_at) - epoch_us(received_at)) <= 86400000000"

STREAM_INGEST_PASSENGER_LINES = f"""
SELECT line_id, make_timestamp(epoch_us(received_at))::DATE AS received_date, id, {NAME}, birth_date, phone_number
FROM {ACCEPTED_PASSENGERS}"""

STREAM_PASSPORT_DUPLICATES_TWO_FEEDS = f"""
SELECT {NAME}, doc_number AS passport_number, count(DISTINCT id) AS duplicate_passengers_count,
    count(*) AS matched_rows_count
FROM {ACCEPTED_PASSENGERS} JOIN {ACCEPTED_DOCUMENTS} ON passenger_id = id
WHERE doc_type = 'passport' GROUP BY ALL HAVING duplicate_passengers_count > 1"""

STREAM_EXACT_FIO_DUPLICATES = f"""
SELECT {NAME}, count(*) AS duplicates_count, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {_FORMS} GROUP BY ALL HAVING duplicates_count > 1"""

STREAM_FUZZY_FIRSTNAME_PAIRS = f"""
WITH seen AS (SELECT {NAME}, min(received_at) AS first_seen FROM {_FORMS} GROUP BY ALL)
SELECT lastname, patronymic, a.firstname AS firstname_variant_1, b.firstname AS firstname_variant_2,
    greatest(a.first_seen, b.first_seen) AS found_at
FROM seen a JOIN seen b USING (lastname, patronymic)
WHERE a.firstname < b.firstname AND {within_one_edit_sql("a.firstname", "b.firstname")}"""

STREAM_SCREEN_REGISTRATIONS = f"""
SELECT registration_id, b.id AS passenger_id, doc_number AS passport_number, min({TOTAL_DISTANCE}) AS total_distance
FROM {_FORMS} a JOIN (FROM {PASSPORT_ROWS} WHERE {HAS_FULL_NAME} AND {HAS_VALID_DOC_NUMBER}) b USING (doc_type, doc_number)
WHERE {IS_FUZZY_NAME_MATCH} GROUP BY ALL"""

STREAM_REPEAT_REGISTRATIONS = f"""
WITH forms AS (
    SELECT *, epoch_us(registered_at) AS micros FROM {_FORMS}
    WHERE {_ON_TIME} AND doc_type = 'passport' AND {HAS_VALID_DOC_NUMBER})
SELECT a.registration_id, doc_number AS passport_number,
    last(b.registration_id ORDER BY b.micros, b.registration_id) AS previous_id, count(*) AS repeated_count
FROM forms a JOIN forms b USING (doc_number)
WHERE (b.micros, b.registration_id) < (a.micros, a.registration_id) AND a.micros - b.micros <= 3600000000 AND {IS_FUZZY_NAME_MATCH}
GROUP BY ALL"""

STREAM_DAILY_DUPLICATE_RATE = f"""
SELECT make_timestamp(epoch_us(registered_at))::DATE AS registered_date, coalesce(agency, 'unknown') AS agency,
    count(*) AS registrations_count, count(DISTINCT ({NAME})) AS names_count,
    (registrations_count - names_count) / registrations_count AS duplicate_rate
FROM {_FORMS} WHERE {_ON_TIME} GROUP BY 1, 2"""

STREAM_FIRST_REGISTRATIONS = f"""
SELECT registration_id, received_at, {NAME}, doc_type, doc_number FROM (SELECT DISTINCT * FROM registrations)
QUALIFY ({HAS_FULL_NAME} AND doc_type IS NOT NULL AND {HAS_VALID_DOC_NUMBER}) IS NOT TRUE
    OR row_number() OVER (PARTITION BY {NAME}, doc_type, doc_number ORDER BY received_at, registration_id) = 1"""

STREAM_DUPLICATES_UNDER_CHANGES = f"""SELECT {NAME}, n AS duplicates_count FROM {name_counts(PASSENGERS_AFTER_CHANGES)}
    WHERE n > 1"""
