"""Run the numbered duplicate checks and write each result as JSON lines."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from twinsift.functions.fields import NAME_FIELDS
from twinsift.functions.measures import total
from twinsift.operators import exact, fuzzy
from twinsift.operators.pairs import each_field_pairs, firstname_pairs
from twinsift.operators.tuning import PASSPORT_CASES
from twinsift.operators.variants import (
    holders,
    name_counts,
    passport_groups,
    prune_singleton_passports,
)
from twinsift.plans.lineage import materialize
from twinsift.sources.files import Journal, HadoopPath
from twinsift.sources.json_lines import write_json_lines
from twinsift.sources.literal import create_dataframe
from twinsift.sources.schemas import (
    BIGINT,
    DOUBLE,
    PASSENGER_DOCUMENTS_SCHEMA,
    PASSENGERS_SCHEMA,
    STRING,
    build_schema,
)
from twinsift.sources.tables import read_available_columns

log = logging.getLogger(__name__)

# Exact checks whose groups are reused as the name variants that the fuzzy checks compare.
_FULL_NAME_CASE, _FIRSTNAME_CASE = 2, 8


@dataclass
class SharedIntermediates:
    """Intermediate DataFrames shared across checks. Each is computed on first use and cached."""

    passengers: DataFrame
    documents: DataFrame | None

    @cached_property
    def names(self) -> DataFrame:
        return materialize(name_counts(self.passengers))

    @cached_property
    def firstname_report(self) -> DataFrame:
        """The first-name report at the maximum edit distance. Stricter checks filter it, preserving its sort order."""
        pairs = materialize(firstname_pairs(self.names, 3))
        return materialize(fuzzy.firstname_report(self.names, pairs, _sort_rows))

    @cached_property
    def passport_groups(self) -> DataFrame:
        holders_df = materialize(
            holders(
                *prune_singleton_passports(self.passengers, self.documents),
                required=["firstname"],
            )
        )
        is_needed = col("case_no").isin(_FULL_NAME_CASE, _FIRSTNAME_CASE) | (
            col("passengers_count") > 1
        )
        return materialize(
            passport_groups(holders_df, PASSPORT_CASES)
            .filter(is_needed)
            .drop("first_id")
        )

    @cached_property
    def passport_pairs(self) -> DataFrame:
        return materialize(
            each_field_pairs(
                self.passport_names(_FULL_NAME_CASE), fuzzy.PASSPORT_BLOCKING_KEY
            )
        )

    def passport_names(self, case_no: int) -> DataFrame:
        groups = self.passport_groups.filter(col("case_no") == case_no)
        return groups.select(*PASSPORT_CASES[case_no], "doc_number", "records_count")

    def exact_names(self) -> DataFrame:
        return exact.build_exact_duplicate_report(self.names, NAME_FIELDS, _sort_rows)

    def exact_on_passport(self, case_no: int) -> DataFrame:
        fields = PASSPORT_CASES[case_no]
        report = exact.build_shared_document_report(
            self.passport_groups.filter(col("case_no") == case_no), fields, _sort_rows
        )
        return exact.with_passport_number(report) if fields == NAME_FIELDS else report

    def firstnames_within(self, limit: int) -> DataFrame:
        return self.firstname_report.filter(col("name_distance") <= limit)

    def firstnames_on_passport(self) -> DataFrame:
        return fuzzy.build_passport_firstname_report(
            self.passport_names(_FIRSTNAME_CASE)
        )

    def repeats_on_passport(self) -> DataFrame:
        return fuzzy.build_passport_repeat_report(
            self.passport_names(_FULL_NAME_CASE), self.passport_pairs, _sort_rows
        )

    def names_on_passport(self, max_distance: int) -> DataFrame:
        return fuzzy.build_passport_name_report(
            self.passport_pairs.filter(col("total_distance") <= max_distance),
            _sort_rows,
        )


def _sort_rows(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort with a single shuffle. The extra sampling pass is cheap because the input is materialized."""
    return rows.orderBy(*order)


class Check(NamedTuple):
    """A check definition: its name, result function and the column holding each row's record count."""

    name: str
    result: Callable[[SharedIntermediates], DataFrame]
    counted: str = "total_possible_duplicates"


class CheckOutcome(NamedTuple):
    """Metrics for a completed check, or the ``missing_columns`` that caused it to be skipped."""

    case_no: int
    check_name: str
    rows_out: int | None = None
    count_sum: int | None = None
    completed_in_run: int | None = None
    seconds: float | None = None
    missing_columns: str | None = None


_PASSENGERS = "duplicate_passengers_count"

# Keyed by case number. Cases 6 and 7 require no exact match on any field and are run separately.
CHECKS = {
    1: Check(
        "exact_fio_duplicates", SharedIntermediates.exact_names, "duplicates_count"
    ),
    2: Check(
        "exact_fio_passport_duplicates",
        lambda shared: shared.exact_on_passport(2),
        _PASSENGERS,
    ),
    3: Check("fuzzy_firstname_within_1", lambda shared: shared.firstnames_within(1)),
    4: Check("fuzzy_firstname_within_2", lambda shared: shared.firstnames_within(2)),
    5: Check("fuzzy_firstname_within_3", lambda shared: shared.firstnames_within(3)),
    8: Check(
        "exact_firstname_passport_duplicates",
        lambda shared: shared.exact_on_passport(8),
        _PASSENGERS,
    ),
    9: Check(
        "exact_first_last_passport_duplicates",
        lambda shared: shared.exact_on_passport(9),
        _PASSENGERS,
    ),
    10: Check(
        "fuzzy_firstname_same_passport", SharedIntermediates.firstnames_on_passport
    ),
    11: Check(
        "exact_and_fuzzy_fio_same_passport", SharedIntermediates.repeats_on_passport
    ),
    12: Check(
        "fuzzy_firstname_length_bounded", lambda shared: shared.firstnames_within(3)
    ),
    13: Check("fio_one_edit_same_passport", lambda shared: shared.names_on_passport(1)),
    14: Check(
        "fio_one_edit_each_same_passport", lambda shared: shared.names_on_passport(3)
    ),
}
_CASES_WITHOUT_DOCUMENTS = {1, 3, 4, 5, 12}
_NAMES_READ = {**PASSPORT_CASES, 10: ("firstname",)}


def missing_columns(
    case_no: int, passengers: DataFrame, documents: DataFrame | None
) -> list[str]:
    """Return the columns required by a case that are missing from the input tables."""
    required = _NAMES_READ.get(case_no, NAME_FIELDS)
    if case_no not in _CASES_WITHOUT_DOCUMENTS:
        required = ["id", *required, *PASSENGER_DOCUMENTS_SCHEMA.names]
    available = passengers.columns + ([] if documents is None else documents.columns)
    return [column for column in required if column not in available]


def parse_case_selection(selection: str | None) -> list[int]:
    """Parse comma-separated case numbers into a sorted list, ignoring invalid entries. Defaults to all cases."""
    if not selection:
        return sorted(CHECKS)
    entries = (entry.strip() for entry in selection.split(","))
    return sorted(
        {int(entry) for entry in entries if entry.isdecimal()} & CHECKS.keys()
    )


def result_folder(output: str, case_no: int) -> str:
    """Return the directory under ``output`` for a case's JSON lines result."""
    return f"{output}/case_{case_no:02d}_{CHECKS[case_no].name}"


def run_checks(
    passengers: DataFrame,
    documents: DataFrame | None,
    output: str,
    selection: str | None = None,
) -> Iterator[CheckOutcome]:
    """Run the selected checks in ascending order, yielding each outcome once it is written.

    A case is complete when its directory contains ``_outcome.json``. Rerunning with the same ``output``
    reuses completed cases and recomputes the rest, after moving any partial output to
    ``_unfinished``. Use a new ``output`` whenever the input tables change.

    Only the columns used by the selected cases are required. Cases with missing columns are reported and skipped.
    """
    spark = passengers.sparkSession
    cases = parse_case_selection(selection)
    shared = SharedIntermediates(passengers, documents)
    run_journal = Journal(HadoopPath(spark, output) / "_runs")
    run_no = run_journal.last_number() + 1
    run_journal.write(run_no, {"cases": cases})

    for case_no in cases:
        if missing := ", ".join(missing_columns(case_no, passengers, documents)):
            log.warning(
                "case %d, %s: the tables have no %s",
                case_no,
                CHECKS[case_no].name,
                missing,
            )
            yield CheckOutcome(case_no, CHECKS[case_no].name, missing_columns=missing)
            continue
        result_dir = HadoopPath(spark, result_folder(output, case_no))
        outcome_path = result_dir / "_outcome.json"
        if not outcome_path.exists():
            if result_dir.exists():
                result_dir.move_to(
                    HadoopPath(
                        spark,
                        f"{output}/_unfinished/case_{case_no:02d}_before_run_{run_no}",
                    )
                )
            check = CHECKS[case_no]
            start_time = time.monotonic()
            row_count, count_sum = _write_with_counts(
                check.result(shared), check.counted, str(result_dir)
            )
            outcome_path.write_json(
                CheckOutcome(
                    case_no,
                    check.name,
                    row_count,
                    count_sum,
                    run_no,
                    time.monotonic() - start_time,
                )._asdict()
            )
        outcome = CheckOutcome(**outcome_path.read_json())
        log.info(
            "case %d, %s: %d rows in %.1f s",
            case_no,
            outcome.check_name,
            outcome.rows_out,
            outcome.seconds,
        )
        yield outcome


def _write_with_counts(report: DataFrame, counted: str, path: str) -> tuple[int, int]:
    """Write a report and return its row count and the sum of its ``counted`` column.

    Metrics are observed in the write tasks. Observing before the sort would double-count rows in its sampling pass.
    """
    metrics = Observation()
    write_json_lines(
        report.observe(metrics, count("*").alias("rows"), total(counted).alias("sum")),
        path,
    )
    return metrics.get["rows"], metrics.get["sum"]


def check_tables(
    spark: SparkSession,
    passengers: str,
    documents: str | None,
    output: str,
    columns: Mapping[str, str] | None = None,
    selection: str | None = None,
) -> list[CheckOutcome]:
    """Run the checks on user-supplied tables, each specified as a path or ``catalog:NAME``.

    ``columns`` maps expected column names to source names where they differ, such as ``{"firstname": "given"}``.
    """
    documents_df = (
        read_available_columns(spark, documents, PASSENGER_DOCUMENTS_SCHEMA, columns)
        if documents
        else None
    )
    return list(
        run_checks(
            read_available_columns(spark, passengers, PASSENGERS_SCHEMA, columns),
            documents_df,
            output,
            selection,
        )
    )


def summarize_outcomes(
    spark: SparkSession, outcomes: Iterable[CheckOutcome]
) -> DataFrame:
    """Convert check outcomes to a DataFrame."""
    column_types = (BIGINT, STRING, BIGINT, BIGINT, BIGINT, DOUBLE, STRING)
    return create_dataframe(
        spark,
        outcomes,
        build_schema(**dict(zip(CheckOutcome._fields, column_types, strict=True))),
    )
