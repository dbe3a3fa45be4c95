"""Test that the checks avoid redundant scans. All passenger and document data is synthetic."""

from __future__ import annotations

import pytest

from tests.support import stages_of, table
from tests.test_jobs import read_output_rows
from twinsift.jobs.check_suite import CHECKS, check_tables, result_folder, run_checks
from twinsift.sources.tables import read_registry

PASSENGERS = [
    (1, "Анна", "Ли", ""),
    (1, "Анна", "Ли", ""),
    (2, "Анна", "Ли", ""),
    (3, "Инна", "Ли", ""),
    (4, "Анна", None, ""),
    (5, None, None, None),
    (6, "Тимур", "Ким", "Олегович"),
]
DOCUMENTS = [
    *((id_, "passport", "7") for id_ in (1, 2, 2, 3, 4, 5, None)),
    (6, "passport", "8"),
    (6, "passport", None),
    (6, "id_card", "7"),
    (6, None, "7"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    registry_dir = tmp_path_factory.mktemp("registry")
    for name, rows in (("passengers", PASSENGERS), ("passenger_documents", DOCUMENTS)):
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{registry_dir}/{name}.parquet"
        )
    return registry_dir


def assert_outcomes_match_files(outcomes, output_dir):
    for outcome in outcomes:
        counts = [
            row[CHECKS[outcome.case_no].counted]
            for row in read_output_rows(result_folder(output_dir, outcome.case_no))
        ]
        assert (outcome.rows_out, outcome.count_sum) == (len(counts), sum(counts))


def test_written_results_are_not_read_back(spark, folder, tmp_path):
    with stages_of(spark) as stages:
        outcomes = check_tables(
            spark,
            f"{folder}/passengers.parquet",
            None,
            str(tmp_path),
            selection="1,3,12",
        )
    assert [(outcome.rows_out, outcome.count_sum) for outcome in outcomes] == [
        (1, 3),
        (2, 7),
        (2, 7),
    ]
    assert sum(stage.inputRecords() for stage in stages) == len(PASSENGERS)


def test_passport_checks_scan_documents_once_and_passengers_twice(
    spark, folder, tmp_path
):
    expected = {
        2: (1, 2),
        8: (1, 3),
        9: (1, 2),
        10: (1, 6),
        11: (2, 9),
        13: (1, 5),
        14: (1, 5),
    }
    with stages_of(spark) as stages:
        outcomes = list(
            run_checks(
                *read_registry(spark, folder), str(tmp_path), "2,8,9,10,11,13,14"
            )
        )
    assert {
        outcome.case_no: (outcome.rows_out, outcome.count_sum) for outcome in outcomes
    } == expected
    assert sum(stage.inputRecords() for stage in stages) == len(DOCUMENTS) + 2 * len(
        PASSENGERS
    )


def test_stage_retries_do_not_double_count_rows(
    spark, folder, tmp_path, losing_executors
):
    outcomes = list(run_checks(*read_registry(spark, folder), str(tmp_path)))
    assert all(outcome.rows_out for outcome in outcomes)
    assert_outcomes_match_files(outcomes, tmp_path)


def test_empty_results_count_as_zero(spark, tmp_path):
    registry = table(spark, "passengers", []), table(spark, "passenger_documents", [])
    outcomes = run_checks(*registry, str(tmp_path))
    assert [(outcome.rows_out, outcome.count_sum) for outcome in outcomes] == [
        (0, 0)
    ] * len(CHECKS)
