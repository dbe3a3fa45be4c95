"""The fourteen numbered duplicate checks, as individual queries and as a suite."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.check_suite import run_checks, summarize_outcomes
from twinsift.operators import exact, fuzzy
from twinsift.plans.lineage import new_workspace_path
from twinsift.sources.tables import read_passengers, read_registry


def exact_fio_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 1: find full names shared by multiple records."""
    return exact.exact_duplicates(read_passengers(spark, data_dir))


def exact_fio_passport_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 2: find duplicate passengers by full name and passport number."""
    return exact.with_passport_number(
        exact.passport_duplicates(*read_registry(spark, data_dir))
    )


def fuzzy_firstname_within_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 3: find duplicate names, and first names one edit apart with the same surname and patronymic."""
    return fuzzy.fuzzy_firstnames(read_passengers(spark, data_dir), max_distance=1)


def fuzzy_firstname_within_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 4: run case 3 with a maximum edit distance of 2."""
    return fuzzy.fuzzy_firstnames(read_passengers(spark, data_dir), max_distance=2)


def fuzzy_firstname_within_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 5: run case 3 with a maximum edit distance of 3."""
    return fuzzy.fuzzy_firstnames(read_passengers(spark, data_dir), max_distance=3)


def fio_one_edit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 6: find all pairs of full names exactly one edit apart."""
    return fuzzy.fuzzy_names(read_passengers(spark, data_dir), rule="total")


def fio_one_edit_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 7: find all pairs of full names within one edit per field."""
    return fuzzy.fuzzy_names(read_passengers(spark, data_dir), rule="each")


def exact_firstname_passport_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Case 8: find duplicate passengers by first name and passport number."""
    return exact.passport_duplicates(*read_registry(spark, data_dir), ["firstname"])


def exact_first_last_passport_duplicates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Case 9: find duplicate passengers by first name, surname and passport number."""
    return exact.passport_duplicates(
        *read_registry(spark, data_dir), ["firstname", "lastname"]
    )


def fuzzy_firstname_same_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 10: find first names one edit apart with the same passport number."""
    return fuzzy.fuzzy_firstnames_on_passport(*read_registry(spark, data_dir))


def exact_and_fuzzy_fio_same_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 11: find full names that match exactly or within one edit per field, with the same passport number."""
    return fuzzy.repeated_and_fuzzy_names_on_passport(*read_registry(spark, data_dir))


def fuzzy_firstname_length_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 12: run case 5 with a length-difference prefilter, which every fuzzy check here already applies."""
    return fuzzy_firstname_within_3(spark, data_dir)


def fio_one_edit_same_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 13: find full names exactly one edit apart with the same passport number."""
    return fuzzy.fuzzy_names_on_passport(*read_registry(spark, data_dir), rule="total")


def fio_one_edit_each_same_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case 14: find distinct full names within one edit per field with the same passport number."""
    return fuzzy.fuzzy_names_on_passport(*read_registry(spark, data_dir), rule="each")


def fuzzy_firstname_by_max_distance(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Run the first-name check for each maximum edit distance in ``limits``; 0 returns exact duplicates only."""
    return fuzzy.find_firstname_matches_by_limit(
        read_passengers(spark, data_dir), limits
    )


def duplicate_check_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the twelve checks of the suite, write their results and summarize them."""
    outcomes = run_checks(
        *read_registry(spark, data_dir), output or new_workspace_path(spark, "suite")
    )
    return summarize_outcomes(spark, outcomes).select(
        "case_no", "check_name", "rows_out", "count_sum"
    )


def selected_checks_with_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: str = "13, 2,6,10,99,2",
) -> DataFrame:
    """Run selected checks, stop after the first, and resume the rest in a second run."""
    output = output or new_workspace_path(spark, "selected-checks")
    list(islice(run_checks(*read_registry(spark, data_dir), output, selection), 1))
    outcomes = run_checks(*read_registry(spark, data_dir), output, selection)
    return summarize_outcomes(spark, outcomes).select(
        "case_no", "check_name", "rows_out", "completed_in_run"
    )
