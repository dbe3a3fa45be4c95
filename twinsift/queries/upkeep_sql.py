"""SQL equivalents of the incremental jobs, recomputing their results from scratch."""

from __future__ import annotations

from twinsift.queries.shared_sql import (
    PASSENGERS_AFTER_CHANGES,
    CLUSTERS,
    NAME,
    HAS_FULL_NAME,
    NAME_COUNTS,
    TOTAL_DISTANCE,
    VARIANT_COLUMNS,
    apply_document_changes_sql,
    connected_components_sql,
    name_counts,
    near_names,
    passport_links_sql,
)

APPLY_PASSENGER_CHANGES = f"SELECT * FROM {PASSENGERS_AFTER_CHANGES}"

REFRESH_DUPLICATE_COUNTS = f"""
SELECT {NAME}, coalesce(a.n, 0) AS count_before, coalesce(b.n, 0) AS count_after,
    CASE WHEN count_before < 2 THEN 'new' WHEN count_after < 2 THEN 'resolved'
        WHEN count_after > count_before THEN 'grown' ELSE 'shrunk' END AS outcome
FROM {NAME_COUNTS} a FULL JOIN {name_counts(PASSENGERS_AFTER_CHANGES)} b USING ({NAME})
WHERE count_before <> count_after AND greatest(count_before, count_after) > 1"""

UPDATE_PERSON_CLUSTERS = f"""
SELECT id, a.cluster_id AS cluster_before, b.cluster_id AS cluster_after
FROM {CLUSTERS} a FULL JOIN {connected_components_sql(PASSENGERS_AFTER_CHANGES, passport_links_sql(PASSENGERS_AFTER_CHANGES))} b USING (id)
WHERE cluster_before IS DISTINCT FROM cluster_after"""

UPDATE_CLUSTERS_AFTER_DOCUMENT_CHANGES = f"""
WITH papers AS MATERIALIZED (FROM {apply_document_changes_sql("passenger_documents")})
SELECT id, a.cluster_id AS cluster_before, b.cluster_id AS cluster_after
FROM {CLUSTERS} a JOIN {connected_components_sql("passengers", passport_links_sql("passengers", "papers"))} b USING (id)
WHERE cluster_before <> cluster_after"""

NEW_FUZZY_PAIRS_AFTER_LOAD = f"""
WITH everyone AS MATERIALIZED (
    SELECT {NAME}, bool_and(arrived) AS is_new
    FROM (SELECT {NAME}, false AS arrived FROM passengers UNION ALL SELECT {NAME}, true FROM registrations)
    WHERE {HAS_FULL_NAME} GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT {VARIANT_COLUMNS}, a.is_new AS variant_1_is_new, b.is_new AS variant_2_is_new, {TOTAL_DISTANCE} AS edits
    FROM {near_names("everyone")})
SELECT * EXCLUDE (edits) FROM pairs WHERE edits = 1 AND (variant_1_is_new OR variant_2_is_new)"""
