"""Queries that replay stored feeds through the streaming jobs in micro-batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.plans.lineage import new_workspace_path
from twinsift.sources.tables import read_registry_table
from twinsift.streaming.changes import DuplicatesUnderChanges
from twinsift.streaming.job import StreamJob
from twinsift.streaming.lines import PassengerLineIngest, TwoFeedPassportDuplicates
from twinsift.streaming.registrations import (
    FirstnamePairs,
    FirstRegistrations,
    NameDuplicates,
    RegistrationScreen,
)
from twinsift.streaming.replay import replay
from twinsift.streaming.timed import DailyDuplicateRate, RepeatRegistrations


def stream_ingest_passenger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream passenger JSON lines into a typed table with exactly-once semantics."""
    return _replay_stream(PassengerLineIngest, spark, data_dir)


def stream_passport_duplicates_two_feeds(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find duplicates by name and passport as passengers and documents arrive on separate feeds."""
    return _replay_stream(TwoFeedPassportDuplicates, spark, data_dir)


def stream_exact_fio_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the duplicate full name report as registrations arrive."""
    return _replay_stream(NameDuplicates, spark, data_dir)


def stream_fuzzy_firstname_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each pair of first names one edit apart when its second spelling arrives."""
    return _replay_stream(FirstnamePairs, spark, data_dir)


def stream_screen_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for registrations whose passport and name match an existing passenger."""
    return _replay_stream(RegistrationScreen, spark, data_dir)


def stream_repeat_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations resubmitted within an hour with the same passport and a fuzzy name match."""
    return _replay_stream(RepeatRegistrations, spark, data_dir)


def stream_daily_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of registrations that repeat a full name, per day and agency."""
    return _replay_stream(DailyDuplicateRate, spark, data_dir)


def stream_first_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registrations by full name and document, keeping the first."""
    return _replay_stream(FirstRegistrations, spark, data_dir)


def stream_duplicates_under_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the duplicate full name report from CDC events that may arrive out of order."""
    return _replay_stream(DuplicatesUnderChanges, spark, data_dir, order_by="change_id")


def _replay_stream(
    kind: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    order_by: str = "received_at",
) -> DataFrame:
    job = kind(
        spark,
        new_workspace_path(spark, "stream"),
        *(read_registry_table(spark, data_dir, name) for name in kind.tables),
    )
    return replay(
        job,
        *(read_registry_table(spark, data_dir, name) for name in kind.feeds),
        order_by=order_by,
    )
