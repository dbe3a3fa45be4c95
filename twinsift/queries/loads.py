"""Queries that generate, load and ingest the two registry tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, struct

from twinsift.jobs import loading
from twinsift.jobs.loading import ID_COLUMNS, LoadMode
from twinsift.jobs.publishing import publish, published_folder
from twinsift.jobs.upkeep import get_latest_changes
from twinsift.operators.fuzzy import firstname_matches
from twinsift.operators.quality import get_counts_and_samples
from twinsift.plans.lineage import materialize, new_workspace_path
from twinsift.plans.skew import union_all
from twinsift.sources import json_lines
from twinsift.sources.json_lines import (
    DOCUMENT_LINE_FIELDS,
    PASSENGER_LINE_FIELDS,
    REJECTED_LINES_SCHEMA,
)
from twinsift.sources.stored_table import store
from twinsift.sources.synthetic import add_typos
from twinsift.sources.tables import read_passengers, read_registry_table


def generate_and_load_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate a synthetic registry as large as the real one; return each passenger with their documents."""
    tables = loading.generate(
        read_registry_table(spark, data_dir, "name_dictionary"),
        output or new_workspace_path(spark, "generated"),
        rows=read_passengers(spark, data_dir).count(),
        mode=LoadMode.DROP,
        seed=seed,
    )
    passengers, documents = (table.read() for table in tables.values())
    # Documents are uniformly distributed, two per passenger on average, so the collected arrays stay small.
    document_lists = documents.groupBy(col("passenger_id").alias("id")).agg(
        collect_list(struct("doc_type", "doc_number")).alias("documents")
    )
    return passengers.join(document_lists, "id", "left").withColumn(
        "documents", coalesce("documents", array())
    )


def inject_name_typos(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return each passenger's names alongside copies with random typos, to measure the recall of the checks."""
    return add_typos(read_passengers(spark, data_dir), rate, seed).drop(
        "birth_date", "phone_number"
    )


def load_tables_by_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both tables in append (twice), truncate and drop modes; return the row counts after each load."""
    tables = loading.registry_tables(
        spark, output or new_workspace_path(spark, "load-modes")
    )
    load_stats = []
    for run_no, mode in enumerate(
        [LoadMode.APPEND, LoadMode.APPEND, LoadMode.TRUNCATE, LoadMode.DROP], start=1
    ):
        for name, table in tables.items():
            written = loading.load(
                table, read_registry_table(spark, data_dir, name), mode
            )
            labels = [
                f"{run_no}L AS run_no",
                f"'{name}' AS table_name",
                f"'{mode}' AS load_mode",
            ]
            counts = [
                "count(*) AS rows_stored",
                f"count(DISTINCT {ID_COLUMNS[name]}) AS distinct_ids",
            ]
            load_stats += [
                written.selectExpr(*labels, "count(*) AS rows_written"),
                table.read().selectExpr(*labels, *counts),
            ]
    aggregations = (
        F.max(metric).alias(metric)
        for metric in ("rows_written", "rows_stored", "distinct_ids")
    )
    return (
        union_all(load_stats)
        .groupBy("run_no", "table_name", "load_mode")
        .agg(*aggregations)
    )


def load_in_batches_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 4
) -> DataFrame:
    """Load both tables in batches, stop after the second batch, resume, and summarize the stored batches."""
    tables = loading.registry_tables(
        spark, output or new_workspace_path(spark, "batch-load")
    )

    def run_batch_load() -> Iterator[int]:
        for name, table in tables.items():
            source_df = read_registry_table(spark, data_dir, name)
            batch_size = max(1, (source_df.count() + batches - 1) // batches)
            yield from loading.load_in_batches(
                table, source_df, ID_COLUMNS[name], batch_size
            )

    list(islice(run_batch_load(), 2))
    list(run_batch_load())
    loading.log_contents(tables)
    return union_all(
        loading.batch_summary(table, ID_COLUMNS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )


def publish_loaded_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish both tables to the catalog before and after changes; count the rows visible to external readers."""
    tables = loading.registry_tables(
        spark, output or new_workspace_path(spark, "published")
    )
    names = names or {name: f"{name}_{uuid.uuid4().hex}" for name in tables}

    def publish_and_count(release_no: int) -> Iterator[DataFrame]:
        for name, table in tables.items():
            publish(table, names[name])
            parquet_df = spark.read.parquet(
                published_folder(spark, names[name]), recursiveFileLookup=True
            )
            for read_by, df in (
                ("name", spark.table(names[name])),
                ("path", parquet_df),
            ):
                labels = [
                    f"{release_no}L AS release_no",
                    f"'{name}' AS table_name",
                    f"'{read_by}' AS read_by",
                ]
                counts = [
                    "nvl(sum(count), 0) AS rows_count",
                    "count(*) AS distinct_rows",
                ]
                distinct_id_count = (
                    f"count(DISTINCT {ID_COLUMNS[name]}) AS distinct_ids"
                )
                yield df.groupBy(df.columns).count().selectExpr(
                    *labels, *counts, distinct_id_count
                )

    for name, table in tables.items():
        loading.load(table, read_registry_table(spark, data_dir, name), LoadMode.DROP)
    initial_counts = materialize(union_all(publish_and_count(1)))
    changes = read_registry_table(
        spark, data_dir, "passenger_changes"
    ).withColumnRenamed("passenger_id", "id")
    tables["passengers"].merge(
        get_latest_changes(changes, ["id"]), remove=col("is_deleted")
    )
    loading.load(
        tables["passenger_documents"],
        read_registry_table(spark, data_dir, "passenger_documents"),
        LoadMode.DROP,
    )
    return union_all([initial_counts, *publish_and_count(2)])


def table_counts_and_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and five sample rows for each table."""
    return get_counts_and_samples(
        {name: read_registry_table(spark, data_dir, name) for name in ID_COLUMNS}
    )


def ingest_passenger_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "passengers",
) -> DataFrame:
    """Ingest the valid passenger lines with defaults filled in, and quarantine the rest."""
    path = f"{output or new_workspace_path(spark, 'ingest')}/{table}"
    return loading.ingest(
        read_registry_table(spark, data_dir, "passenger_lines"),
        PASSENGER_LINE_FIELDS,
        path,
    ).table.read()


def ingest_document_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "passenger_documents",
) -> DataFrame:
    """Ingest the valid document lines, and quarantine the rest."""
    path = f"{output or new_workspace_path(spark, 'ingest')}/{table}"
    return loading.ingest(
        read_registry_table(spark, data_dir, "document_lines"),
        DOCUMENT_LINE_FIELDS,
        path,
    ).table.read()


def ingest_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines from both feeds, each with its rejection reason."""
    parsed_lines = union_all(
        json_lines.parse_lines(
            read_registry_table(spark, data_dir, name), fields
        ).withColumn("source_table", lit(name))
        for name, fields in (
            ("passenger_lines", PASSENGER_LINE_FIELDS),
            ("document_lines", DOCUMENT_LINE_FIELDS),
        )
    )
    rejected_lines = json_lines.rejected(
        materialize(parsed_lines.select("source_table", *REJECTED_LINES_SCHEMA.names))
    )
    return store(
        rejected_lines, f"{output or new_workspace_path(spark, 'rejects')}/quarantine"
    )


def ingest_and_check_names(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "new_passengers",
    max_distance: int = 2,
) -> DataFrame:
    """Load passenger lines into a table, run the first-name check on it and export the result as JSON lines."""
    output = output or new_workspace_path(spark, "ingest-and-check")
    report = firstname_matches(
        ingest_passenger_lines(spark, data_dir, output, table), max_distance
    )
    return json_lines.write_json_lines(report, f"{output}/{table}_firstname_matches")
