"""Compare every query expressible in plain SQL with its reference SQL, row by row."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql, data_dir
from twinsift.cli import discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_messy_data(spark, messy_dir, name):
    result = QUERIES[name](spark, messy_dir)
    assert_matches_sql(result, messy_dir, STATEMENTS[name], at_least=1)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_check_suite",
        "fio_one_edit_total",
        "fio_one_edit_each",
        "ingest_reject_report",
    ],
)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir("sf0.01")),
        data_dir("sf0.01"),
        STATEMENTS[name],
        at_least=1,
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_check_suite",
        "blocking_cost_report",
        "check_overlap",
        "cluster_chain_depth",
        "column_quality_profile",
        "firstname_threshold_sweep",
        "load_in_batches_with_restart",
        "rule_precision_recall",
        "stream_repeat_registrations",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, STATEMENTS[name])
