"""Reference SQL for the load and ingestion queries."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    ACCEPTED_DOCUMENTS,
    ACCEPTED_PASSENGERS,
    PASSENGERS_AFTER_CHANGES,
    VALIDATED_DOCUMENT_LINES,
    VALIDATED_PASSENGER_LINES,
    distance,
    name_counts,
)

_TABLE_IDS = """(SELECT 'passengers' AS table_name, id FROM passengers UNION ALL SELECT 'passenger_documents', passenger_id
    FROM passenger_documents)"""

LOAD_TABLES_BY_MODE = """
SELECT run_no::BIGINT AS run_no, table_name, load_mode, n AS rows_written, copies * n AS rows_stored, distinct_ids
FROM (VALUES (1, 'append', 1), (2, 'append', 2), (3, 'truncate', 1), (4, 'drop', 1)) runs(run_no, load_mode, copies),
    (SELECT 'passengers' AS table_name, count(*) AS n, count(DISTINCT id) AS distinct_ids FROM passengers
    UNION ALL SELECT 'passenger_documents', count(*), count(DISTINCT passenger_id) FROM passenger_documents)"""

LOAD_IN_BATCHES_WITH_RESTART = f"""
SELECT table_name, batch_no, count(*) AS rows_stored, min(id) AS min_id, max(id) AS max_id
FROM (SELECT *, (row_number() OVER (whole ORDER BY id NULLS LAST) - 1) // ((count(*) OVER whole + 3) // 4) + 1
    AS batch_no
    FROM {_TABLE_IDS} WINDOW whole AS (PARTITION BY table_name))
GROUP BY ALL"""

INGEST_PASSENGER_LINES = f"SELECT * EXCLUDE (received_at) FROM {ACCEPTED_PASSENGERS}"

INGEST_DOCUMENT_LINES = f"SELECT * FROM {ACCEPTED_DOCUMENTS}"

INGEST_REJECT_REPORT = f"""
SELECT 'passenger_lines' AS source_table, line_id, json_line, reason FROM {VALIDATED_PASSENGER_LINES}
WHERE reason IS NOT NULL
UNION ALL SELECT 'document_lines', line_id, json_line, reason FROM {VALIDATED_DOCUMENT_LINES} WHERE reason IS NOT NULL"""

INGEST_AND_CHECK_NAMES = f"""
WITH loaded AS MATERIALIZED (FROM {name_counts(ACCEPTED_PASSENGERS)})
SELECT lastname, patronymic, a.firstname AS firstname_variant_1, b.firstname AS firstname_variant_2,
    {distance("a.firstname", "b.firstname")} AS name_distance, a.n + b.n AS total_possible_duplicates
FROM loaded a JOIN loaded b USING (lastname, patronymic) WHERE a.firstname < b.firstname AND name_distance <= 2
UNION ALL SELECT lastname, patronymic, firstname, firstname, 0, n FROM loaded WHERE n > 1"""


def _release_summary_sql(
    release_no: int, table_name: str, relation: str, id_col: str
) -> str:
    return f"""SELECT {release_no}::BIGINT AS release_no, '{table_name}' AS table_name, unnest(['name', 'path']) AS read_by,
    count(*) AS rows_count, count(DISTINCT t) AS distinct_rows, count(DISTINCT {id_col}) AS distinct_ids
    FROM {relation} t"""


PUBLISH_LOADED_TABLES = f"""
{_release_summary_sql(1, "passengers", "passengers", "id")}
UNION ALL {_release_summary_sql(1, "passenger_documents", "passenger_documents", "passenger_id")}
UNION ALL {_release_summary_sql(2, "passengers", f"(SELECT * EXCLUDE (change_id) FROM {PASSENGERS_AFTER_CHANGES})", "id")}
UNION ALL {_release_summary_sql(2, "passenger_documents", "passenger_documents", "passenger_id")}"""
