"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import os
import random
import uuid
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.literal import create_dataframe
from twinsift.sources.schemas import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named registry table's schema, padding short rows with trailing nulls."""
    schema = TABLE_SCHEMAS[name]
    return create_dataframe(
        spark, [(*row, *[None] * (len(schema) - len(row))) for row in rows], schema
    )


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.collect()]


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, normalizing floats and timestamps for comparison across engines."""
    arrow_table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            ),
            strict=True,
        )
    )


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with the tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    rows: DataFrame, tables_dir: str, query: str, at_least: int = 0
) -> None:
    actual = rows.toArrow()
    expected = run_sql(tables_dir, query)
    assert expected.num_rows >= at_least
    assert actual.column_names == expected.column_names
    assert [_kind(field.type) for field in actual.schema] == [
        _kind(field.type) for field in expected.schema
    ]
    unexpected = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark._jsc.sc()
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    # In a long-running session, Spark evicts skipped stages from the status store first.
    retained_stages = (
        sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id).isDefined()
    )
    stages.extend(stage for stage in retained_stages if stage.numCompleteTasks())


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(
    rng: random.Random, text: str, max_edits: int, alphabet: str = "абвoa 😀"
) -> str:
    """Apply up to ``max_edits`` random substitutions, deletions and insertions to ``text``."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def compute_component_ids(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict = {}
    for src, dst in edges:
        src_component = components.setdefault(src, {src})
        dst_component = components.setdefault(dst, {dst})
        if src_component is not dst_component:
            src_component |= dst_component
            components.update(dict.fromkeys(dst_component, src_component))
    return {node: min(nodes) for node, nodes in components.items()}


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return value.timestamp() if isinstance(value, datetime.datetime) else value


def _kind(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_").removesuffix("_view")
    )
