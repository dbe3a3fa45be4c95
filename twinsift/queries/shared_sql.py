"""Pieces of the plain SQL, in DuckDB's dialect, that states what the queries return.

That SQL compares rows pair by pair, so it suits small tables only. The tests hold the queries to it.
"""

from __future__ import annotations

_FIELDS = ("lastname", "firstname", "patronymic")
_ASCII_CHARS = "array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '')"

NAME = "firstname, lastname, patronymic"
HAS_FULL_NAME = (
    "firstname IS NOT NULL AND lastname IS NOT NULL AND patronymic IS NOT NULL"
)
HAS_VALID_DOC_NUMBER = "regexp_matches(doc_number, '[1-9]')"
HAS_KNOWN_BIRTH_DATE = "birth_date <> DATE '1990-01-01'"
IS_ORDERED_PAIR = (
    "(a.lastname, a.firstname, a.patronymic) < (b.lastname, b.firstname, b.patronymic)"
)
VARIANT_COLUMNS = """
    a.firstname AS firstname_variant_1, a.lastname AS lastname_variant_1, a.patronymic AS patronymic_variant_1,
    b.firstname AS firstname_variant_2, b.lastname AS lastname_variant_2, b.patronymic AS patronymic_variant_2"""
COUNT_COLUMNS = "a.n AS variant_1_count, b.n AS variant_2_count, a.n + b.n AS total_possible_duplicates"


def distance(first: str, second: str) -> str:
    """Edit distance over code points. DuckDB counts bytes, so each letter of the two texts becomes one byte."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({first} || {second}, ''))), '')"
    recoded = ", ".join(
        f"translate({text}, {alphabet}, {_ASCII_CHARS})" for text in (first, second)
    )
    return f"(CASE WHEN {first} = {second} THEN 0 ELSE levenshtein({recoded}) END)"


def within_one_edit_sql(first: str, second: str) -> str:
    """At most one edit apart. One edit cannot change both ends of a longer text, which saves most of the work."""
    ends_differ = " AND ".join(
        f"{end}({first}, 3) <> {end}({second}, 3)" for end in ("left", "right")
    )
    hopeless = f"abs(length({first}) - length({second})) > 1 OR (length({first}) > 6 AND {ends_differ})"
    return f"""(CASE WHEN {hopeless} THEN false WHEN levenshtein({first}, {second}) > 4 THEN false
        ELSE {distance(first, second)} <= 1 END)"""


def name_counts(table: str) -> str:
    """Each full name of a passengers table with its number of rows, ``n``."""
    return f"(SELECT {NAME}, count(*) AS n FROM {table} WHERE {HAS_FULL_NAME} GROUP BY ALL)"


def passport_rows_sql(table: str, documents: str = "passenger_documents") -> str:
    """Each row of a passengers table with each of its id's passport rows."""
    return f"""(SELECT p.*, doc_type, doc_number FROM {table} p JOIN {documents} d ON d.passenger_id = p.id
        WHERE doc_type = 'passport' AND doc_number IS NOT NULL)"""


def connected_components_sql(nodes: str, links: str) -> str:
    """Each ``id`` of ``nodes`` with the least id that the two-way ``links`` (``id``, ``other``) lead to."""
    return f"""(WITH RECURSIVE edges AS MATERIALIZED (SELECT DISTINCT id, other FROM {links}),
        reach(id, origin) AS (
            SELECT id, id FROM {nodes} WHERE id NOT IN (SELECT id FROM edges WHERE other < id)
            UNION SELECT other, origin FROM reach JOIN edges USING (id) WHERE other > origin)
        SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id)"""


IS_FUZZY_NAME_MATCH = " AND ".join(
    within_one_edit_sql(f"a.{field}", f"b.{field}") for field in _FIELDS
)
TOTAL_DISTANCE = (
    "(" + " + ".join(distance(f"a.{field}", f"b.{field}") for field in _FIELDS) + ")"
)
FIELD_DISTANCES = ", ".join(
    f"{distance(f'a.{field}', f'b.{field}')} AS {field}_distance"
    for field in NAME.split(", ")
)
NAME_COUNTS = name_counts("passengers")
PASSPORT_ROWS = passport_rows_sql("passengers")


def near_names(names: str) -> str:
    """A FROM clause that pairs the rows ``a`` and ``b`` of ``names`` within one edit in each field."""
    lastnames = f"(SELECT DISTINCT lastname FROM {names})"
    return f"""(SELECT DISTINCT x.lastname AS one, y.lastname AS other FROM {lastnames} x, {lastnames} y
            WHERE x.lastname <= y.lastname AND {within_one_edit_sql("x.lastname", "y.lastname")}) close
        JOIN {names} a ON a.lastname = close.one JOIN {names} b ON b.lastname = close.other
        WHERE {IS_ORDERED_PAIR} AND {IS_FUZZY_NAME_MATCH}"""


def passport_links_sql(table: str, documents: str = "passenger_documents") -> str:
    """Every ``id`` with every ``other`` that holds one of its real passports under a near name."""
    rows = passport_rows_sql(table, documents)
    held = f"(SELECT DISTINCT id, {NAME}, doc_number FROM {rows} WHERE {HAS_FULL_NAME} AND {HAS_VALID_DOC_NUMBER})"
    return f"""(SELECT DISTINCT a.id, b.id AS other FROM {held} a JOIN {held} b USING (doc_number)
        WHERE a.id <> b.id AND {IS_FUZZY_NAME_MATCH})"""


CLUSTERS = connected_components_sql("passengers", passport_links_sql("passengers"))

FIRSTNAME_CANDIDATES = f"""(SELECT lastname, patronymic, a.firstname AS firstname_variant_1,
    b.firstname AS firstname_variant_2,
        {distance("a.firstname", "b.firstname")} AS name_distance, {COUNT_COLUMNS}
    FROM {NAME_COUNTS} a JOIN {NAME_COUNTS} b USING (lastname, patronymic) WHERE a.firstname < b.firstname)"""


def apply_passenger_changes_sql(table: str) -> str:
    """A passengers table after the latest change of each id."""
    return f"""(
    SELECT *, NULL::BIGINT AS change_id FROM {table} WHERE id NOT IN (SELECT passenger_id FROM passenger_changes)
    UNION ALL
    SELECT passenger_id, {NAME}, birth_date, phone_number, change_id FROM passenger_changes
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_deleted)"""


def apply_document_changes_sql(table: str) -> str:
    """A documents table after the latest change that names each document."""
    return f"""(WITH winners AS (
        SELECT * FROM (SELECT *, unnest([old_number, new_number]) AS doc_number FROM document_changes)
        WHERE doc_type IS NOT NULL AND doc_number IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY passenger_id, doc_type, doc_number ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT * FROM {table} ANTI JOIN winners USING (passenger_id, doc_type, doc_number)
    UNION ALL SELECT passenger_id, doc_type, doc_number FROM winners WHERE doc_number = new_number)"""


PASSENGERS_AFTER_CHANGES = apply_passenger_changes_sql("passengers")


def _integer_check_sql(key: str) -> str:
    return f"""WHEN (json_type(o, '{key}') IN ('BIGINT', 'UBIGINT')
        AND try_cast(o->>'{key}' AS BIGINT) IS NOT NULL) IS NOT TRUE THEN '{key}'"""


def _string_check_sql(key: str) -> str:
    return f"WHEN json_type(o, '{key}') IS DISTINCT FROM 'VARCHAR' THEN '{key}'"


def _validate_lines_sql(table: str, failures: str) -> str:
    return f"""(SELECT *, CASE
            WHEN json_type(o) IS DISTINCT FROM 'OBJECT' OR list_unique(json_keys(o)) < len(json_keys(o))
            THEN 'malformed' {failures} END AS reason
        FROM (SELECT *, try_cast(json_line AS JSON) AS o FROM {table}))"""


VALIDATED_PASSENGER_LINES = _validate_lines_sql(
    "passenger_lines",
    f"""{_integer_check_sql("id")} {_string_check_sql("firstname")} {_string_check_sql("lastname")} {_string_check_sql("patronymic")}
    WHEN (o->>'birthDate') IS DISTINCT FROM try_cast(o->>'birthDate' AS DATE)::VARCHAR THEN 'birthDate'
    WHEN json_type(o, 'phoneNumber') NOT IN ('NULL', 'VARCHAR') THEN 'phoneNumber'""",
)
VALIDATED_DOCUMENT_LINES = _validate_lines_sql(
    "document_lines",
    f"{_integer_check_sql('passengerId')} {_string_check_sql('docType')} {_string_check_sql('docNumber')}",
)

ACCEPTED_PASSENGERS = f"""(SELECT line_id, received_at, try_cast(o->>'id' AS BIGINT) AS id,
        o->>'firstname' AS firstname, o->>'lastname' AS lastname, o->>'patronymic' AS patronymic,
        coalesce(try_cast(o->>'birthDate' AS DATE), DATE '1990-01-01') AS birth_date,
        coalesce(o->>'phoneNumber', '00000000000') AS phone_number
    FROM {VALIDATED_PASSENGER_LINES} WHERE reason IS NULL)"""
ACCEPTED_DOCUMENTS = f"""(SELECT line_id, try_cast(o->>'passengerId' AS BIGINT) AS passenger_id,
        o->>'docType' AS doc_type, o->>'docNumber' AS doc_number
    FROM {VALIDATED_DOCUMENT_LINES} WHERE reason IS NULL)"""
