"""Load stored tables in a single write or in resumable batches, from DataFrames, JSON lines or synthetic data."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from enum import StrEnum
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, struct, to_json, xxhash64

from twinsift.arguments import positive_count
from twinsift.functions.fields import NAME_FIELDS
from twinsift.operators.quality import get_counts_and_samples
from twinsift.plans.running import SortedRows
from twinsift.plans.skew import union_all
from twinsift.sources.json_lines import (
    REJECTED_LINES_SCHEMA,
    JsonField,
    accepted,
    parse_lines,
    read_lines,
    rejected,
    build_parsed_schema,
)
from twinsift.sources.schemas import BIGINT, STRING, TABLE_SCHEMAS, build_schema
from twinsift.sources.stored_table import TransactionId, StoredTable
from twinsift.sources.synthetic import SyntheticRegistry, add_typos

log = logging.getLogger(__name__)

DEFAULT_ROWS = 100_000
# Passenger id column for each registry table, in load order.
ID_COLUMNS = {"passengers": "id", "passenger_documents": "passenger_id"}


class LoadMode(StrEnum):
    """How to handle a table's existing rows before a load."""

    APPEND = "append"
    TRUNCATE = "truncate"
    DROP = "drop"


class IngestResult(NamedTuple):
    """The target table for valid lines and the quarantine table for rejected lines."""

    table: StoredTable
    quarantine: StoredTable


def registry_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """Return the stored passengers and documents tables in ``folder``, keyed by name."""
    keys = {"passengers": ["id"], "passenger_documents": []}
    return {
        name: StoredTable(spark, f"{folder}/{name}", TABLE_SCHEMAS[name], keys[name])
        for name in ID_COLUMNS
    }


def prepare_table(table: StoredTable, mode: LoadMode | str) -> None:
    """Drop or truncate the table if ``mode`` requires it, then ensure it exists."""
    if LoadMode(mode) is LoadMode.DROP:
        table.drop()
    elif LoadMode(mode) is LoadMode.TRUNCATE:
        table.truncate()
    table.create()


def load(
    table: StoredTable, rows: DataFrame, mode: LoadMode | str = LoadMode.APPEND
) -> DataFrame:
    """Write all rows to a table unchanged and return the rows written by this load."""
    prepare_table(table, mode)
    table.append(rows)
    return table.read_parts()[-1]


def load_in_batches(
    table: StoredTable, rows: DataFrame, order_by: str, batch_size: int | str
) -> Iterator[int]:
    """Load rows in ascending order, nulls last, and yield each batch number once it is committed.

    An interrupted load resumes from the first uncommitted batch. Ties are broken by all remaining
    columns, so batch boundaries are deterministic. Raises ``ValueError`` if the table already holds
    batches from a different input or with a different batch size.
    """
    size = positive_count(batch_size, "batch size")
    row_count, content_hash = _fingerprint(rows)
    writer = f"{row_count} rows ({content_hash}) in batches of {size}"
    if other_writers := set(table.progress()) - {writer}:
        raise ValueError(
            f"{table.path} holds a load of {other_writers.pop()}; truncate it to load {writer}"
        )

    @cache
    def get_sorted_rows() -> SortedRows:
        return SortedRows(
            rows, [asc_nulls_last(order_by), *rows.drop(order_by).columns]
        )

    return _append_batches(
        table,
        lambda offset, limit: get_sorted_rows().stretch(offset, limit),
        row_count,
        size,
        writer,
    )


def batch_summary(table: StoredTable, id_column: str) -> DataFrame:
    """Return ``batch_no``, ``rows_stored`` and the minimum and maximum id for each stored batch."""
    parts = table.read_parts() or [table.read()]
    batches = (
        part.selectExpr(f"{batch_no}L AS batch_no", id_column)
        for batch_no, part in enumerate(parts, start=1)
    )
    return (
        union_all(batches)
        .groupBy("batch_no")
        .agg(
            count("*").alias("rows_stored"),
            F.min(id_column).alias("min_id"),
            F.max(id_column).alias("max_id"),
        )
    )


def ingest(lines: DataFrame, fields: Sequence[JsonField], path: str) -> IngestResult:
    """Append valid JSON lines to the table at ``path`` and quarantine the rest.

    Previously ingested ``line_id`` values are skipped, so a log can be re-ingested after an interruption
    or as it grows. Raises ``ValueError`` if an existing ``line_id`` arrives with different content.
    """
    validated_table = _get_validated_lines_table(lines.sparkSession, fields, path)
    if validated_table.exists():
        existing_hashes = validated_table.read().select("line_id", "line_hash")
        joined_df = lines.select("line_id", "json_line").join(
            existing_hashes, "line_id", "left"
        )
        if conflict := joined_df.filter("line_hash <> xxhash64(json_line)").first():
            raise ValueError(
                f"{path} has taken another line under the line_id {conflict.line_id}"
            )
        lines = joined_df.filter("line_hash IS NULL")
    return _commit_lines(lines, fields, path)


def ingest_files(
    spark: SparkSession, source: str, fields: Sequence[JsonField], path: str
) -> IngestResult:
    """Ingest text files as in :func:`ingest`, assigning line ids that follow the highest existing one.

    Rerunning with the same input completes an interrupted run. After a successful run, it appends the lines again.
    """
    (last_id,) = (
        _get_validated_lines_table(spark, fields, path)
        .read()
        .agg(F.max("line_id"))
        .first()
    )
    lines = read_lines(spark, source, first_id=0 if last_id is None else last_id + 1)
    txn_id = TransactionId(
        _fingerprint(lines.select("json_line"))[1],
        StoredTable(spark, path, build_parsed_schema(fields)).version(),
    )
    return _commit_lines(lines, fields, path, txn_id)


def generate(
    dictionary: DataFrame,
    folder: str,
    rows: int | str = DEFAULT_ROWS,
    batch_size: int | str | None = None,
    mode: LoadMode | str = LoadMode.APPEND,
    seed: int = 0,
    typo_rate: float = 0.0,
) -> dict[str, StoredTable]:
    """Populate both registry tables in ``folder`` with synthetic data and log what was written."""
    rows = positive_count(rows, "rows")
    size = None if batch_size is None else positive_count(batch_size, "batch size")
    registry = SyntheticRegistry(dictionary, rows, seed)

    def generate_passengers(offset: int, limit: int) -> DataFrame:
        passengers = registry.passengers(offset, limit)
        noisy_columns = {field: col(f"noisy_{field}") for field in NAME_FIELDS}
        return (
            add_typos(passengers, typo_rate, seed).withColumns(noisy_columns)
            if typo_rate
            else passengers
        )

    tables = registry_tables(dictionary.sparkSession, folder)
    sources = [
        (generate_passengers, registry.passenger_rows),
        (registry.documents, registry.document_rows),
    ]
    for (name, table), (get_batch, row_count) in zip(
        tables.items(), sources, strict=True
    ):
        start_time = time.monotonic()
        prepare_table(table, mode)
        batch_count = sum(
            1
            for _ in _append_batches(
                table, get_batch, row_count, size or row_count, writer=None
            )
        )
        log.info(
            "%s: wrote %d rows in %d batches, %.1f s",
            name,
            row_count,
            batch_count,
            time.monotonic() - start_time,
        )
    log.info("wrote %d rows in total", registry.passenger_rows + registry.document_rows)
    log_contents(tables)
    return tables


def log_contents(tables: dict[str, StoredTable], sample_size: int = 5) -> None:
    """Log each table's row count and a sample of its rows."""
    samples = get_counts_and_samples(
        {name: table.read() for name, table in tables.items()}, sample_size
    )
    for row in samples.take(len(tables) * sample_size):
        log.info("%s (%d rows stored): %s", row.table_name, row.row_count, row.row_json)


def _fingerprint(rows: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent content hash."""
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(28,0)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
    return row_count, f"{int(hash_sum or 0) % 2**64:016x}"


def _get_validated_lines_table(
    spark: SparkSession, fields: Sequence[JsonField], path: str
) -> StoredTable:
    schema = build_schema(
        build_parsed_schema(fields), json_line=STRING, reason=STRING, line_hash=BIGINT
    )
    return StoredTable(spark, f"{path}_lines", schema)


def _commit_lines(
    lines: DataFrame,
    fields: Sequence[JsonField],
    path: str,
    txn_id: TransactionId | None = None,
) -> IngestResult:
    """Commit validated lines once, then sync both output tables from it, so a failure between writes loses no data."""
    spark = lines.sparkSession
    validated_table = _get_validated_lines_table(spark, fields, path)
    hashed_lines = lines.selectExpr(
        "line_id", "json_line", "xxhash64(json_line) AS line_hash"
    )
    validated_table.append(parse_lines(hashed_lines, fields), txn_id)
    table = StoredTable(spark, path, build_parsed_schema(fields))
    quarantine = StoredTable(spark, f"{path}_quarantine", REJECTED_LINES_SCHEMA)
    for target, filter_lines in ((quarantine, rejected), (table, accepted)):
        pending_changes = validated_table.changes_unseen_by(target)
        target.append(filter_lines(pending_changes.after), pending_changes.step)
    return IngestResult(table, quarantine)


def _append_batches(
    table: StoredTable,
    get_batch: Callable[[int, int], DataFrame],
    rows: int,
    size: int,
    writer: str | None,
) -> Iterator[int]:
    table.create()
    for batch_no, offset in enumerate(range(0, rows, size), start=1):
        txn_id = TransactionId(writer, batch_no) if writer else None
        if not table.has_taken(txn_id):
            table.append(get_batch(offset, size), txn_id)
            yield batch_no
