"""Test streaming jobs for crash recovery and correctness across micro-batch boundaries."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, table, collect_tuples
from twinsift.queries import loads_sql, streams_sql
from twinsift.sources import stored_table
from twinsift.sources.schemas import REGISTRATIONS_SCHEMA
from twinsift.sources.stored_table import StoredTable
from twinsift.sources.tables import read_passengers, read_registry_table
from twinsift.streaming.changes import DuplicatesUnderChanges
from twinsift.streaming.job import StreamJob
from twinsift.streaming.lines import PassengerLineIngest, TwoFeedPassportDuplicates
from twinsift.streaming.registrations import (
    FirstnamePairs,
    FirstRegistrations,
    NameDuplicates,
    RegistrationScreen,
)
from twinsift.streaming.replay import read_feed, replay
from twinsift.streaming.timed import DailyDuplicateRate, RepeatRegistrations

NOON = datetime.datetime(2025, 3, 3, 12, tzinfo=datetime.UTC)


@pytest.fixture(autouse=True)
def small_tables_are_looked_up_too(monkeypatch):
    monkeypatch.setattr(stored_table, "LOOKUP_WORTH_BYTES", 0)


def make_registration(
    id_: int, registered_minute: int, received_minute: int, firstname: str = "Глеб"
) -> tuple:
    """Build a synthetic registration row from times given in minutes after noon."""
    timestamps = (
        NOON + datetime.timedelta(minutes=minutes)
        for minutes in (registered_minute, received_minute)
    )
    return (
        id_,
        *timestamps,
        "north",
        firstname,
        "Орлов",
        "Ильич",
        None,
        None,
        "passport",
        "42",
    )


def inject_crash(job: StreamJob, target_table: StoredTable, monkeypatch) -> StreamJob:
    """Fail the job's second batch after it writes to ``target_table`` but before it commits, then retry the batch."""
    catch_up, calls = job.catch_up, []

    def fail_commit(*_):
        raise OSError("lost on purpose")

    def crash_then_catch_up(*feeds):
        calls.append(feeds)
        if len(calls) == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost on purpose"
            ):
                patch.setattr(target_table, "_commit", fail_commit)
                catch_up(*feeds)
        catch_up(*feeds)

    monkeypatch.setattr(job, "catch_up", crash_then_catch_up)
    return job


def test_lines_are_ingested_exactly_once_after_crash(
    spark, messy_dir, tmp_path, monkeypatch
):
    job = PassengerLineIngest(spark, tmp_path)
    ingested = replay(
        inject_crash(job, job.passengers, monkeypatch),
        read_registry_table(spark, messy_dir, "passenger_lines"),
        batches=2,
    )
    assert_matches_sql(ingested, messy_dir, streams_sql.STREAM_INGEST_PASSENGER_LINES)
    rejects_sql = f"""SELECT line_id, json_line, reason FROM ({loads_sql.INGEST_REJECT_REPORT})
        WHERE source_table = 'passenger_lines'"""
    assert_matches_sql(job.quarantine.read(), messy_dir, rejects_sql, at_least=1)


def test_crash_after_matching_two_feeds_does_not_double_count(
    spark, messy_dir, tmp_path, monkeypatch
):
    job = TwoFeedPassportDuplicates(spark, tmp_path)
    feeds = (
        read_registry_table(spark, messy_dir, name)
        for name in ("passenger_lines", "document_lines")
    )
    report = replay(inject_crash(job, job.lines, monkeypatch), *feeds, batches=2)
    assert_matches_sql(
        report, messy_dir, streams_sql.STREAM_PASSPORT_DUPLICATES_TWO_FEEDS
    )
    quarantined = job.quarantine.read().select(
        "source_table", "line_id", "json_line", "reason"
    )
    assert_matches_sql(quarantined, messy_dir, loads_sql.INGEST_REJECT_REPORT)


def test_crash_after_storing_pairs_does_not_emit_duplicates(
    spark, messy_dir, tmp_path, monkeypatch
):
    job = FirstnamePairs(spark, tmp_path)
    pairs = replay(
        inject_crash(job, job.names, monkeypatch),
        read_registry_table(spark, messy_dir, "registrations"),
        batches=4,
    )
    assert_matches_sql(pairs, messy_dir, streams_sql.STREAM_FUZZY_FIRSTNAME_PAIRS)


def test_report_catches_up_with_passengers_table_after_crash(
    spark, messy_dir, tmp_path, monkeypatch
):
    job = DuplicatesUnderChanges(spark, tmp_path, read_passengers(spark, messy_dir))
    changes = read_registry_table(spark, messy_dir, "passenger_changes")
    report = replay(
        inject_crash(job, job.report, monkeypatch),
        changes,
        order_by="change_id",
        batches=2,
    )
    assert_matches_sql(report, messy_dir, streams_sql.STREAM_DUPLICATES_UNDER_CHANGES)


@pytest.mark.parametrize(
    ("kind", "victim", "statement"),
    [
        (NameDuplicates, "report", "STREAM_EXACT_FIO_DUPLICATES"),
        (FirstRegistrations, "passed", "STREAM_FIRST_REGISTRATIONS"),
        (RegistrationScreen, "alerts", "STREAM_SCREEN_REGISTRATIONS"),
        (DailyDuplicateRate, "figures", "STREAM_DAILY_DUPLICATE_RATE"),
        (RepeatRegistrations, "flags", "STREAM_REPEAT_REGISTRATIONS"),
    ],
)
def test_mid_batch_crash_does_not_change_results(
    spark, messy_dir, tmp_path, monkeypatch, kind, victim, statement
):
    job = kind(
        spark,
        tmp_path,
        *(read_registry_table(spark, messy_dir, name) for name in kind.tables),
    )
    registrations = read_registry_table(spark, messy_dir, "registrations")
    result = replay(
        inject_crash(job, getattr(job, victim), monkeypatch), registrations, batches=2
    )
    assert_matches_sql(result, messy_dir, getattr(streams_sql, statement), at_least=1)


def test_watermark_causes_no_data_loss_across_batches(spark, messy_dir, tmp_path):
    job = DailyDuplicateRate(spark, tmp_path)
    daily_metrics = replay(
        job, read_registry_table(spark, messy_dir, "registrations"), batches=6
    )
    assert_matches_sql(
        daily_metrics, messy_dir, streams_sql.STREAM_DAILY_DUPLICATE_RATE
    )
    invalid_time_filter = "registered_at IS NULL OR abs(epoch_us(registered_at) - epoch_us(received_at)) > 86400000000"
    assert_matches_sql(
        job.set_aside.read(),
        messy_dir,
        f"SELECT DISTINCT * FROM registrations WHERE {invalid_time_filter}",
        at_least=1,
    )


def test_late_registration_updates_flags_from_earlier_batches(spark, tmp_path):
    registrations = [
        make_registration(1, 0, 0),
        make_registration(2, 60, 60, "Глеп"),
        make_registration(3, 121, 121),
        make_registration(4, 30, 900, "Глеб"),
        make_registration(5, 200, 901, "Лев"),
        make_registration(4, 30, 900, "Глеб"),
    ]
    flags = replay(
        RepeatRegistrations(spark, tmp_path),
        table(spark, "registrations", registrations),
        batches=2,
    )
    assert sorted(collect_tuples(flags)) == [(2, "42", 4, 2), (4, "42", 1, 1)]


def test_running_job_deduplicates_redeliveries_across_batches(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    first_batch = [
        make_registration(9, 0, 0),
        make_registration(8, 0, 0),
        make_registration(7, 0, 1),
        make_registration(1, 0, 1, None),
    ]
    second_batch = [
        make_registration(8, 0, 0),
        make_registration(1, 0, 1, None),
        make_registration(2, 0, 5, None),
    ]
    job = FirstRegistrations(spark, tmp_path / "job")
    (query,) = job.start(read_feed(spark, landing_dir, REGISTRATIONS_SCHEMA))
    try:
        for batch in (first_batch, second_batch):
            table(spark, "registrations", batch).coalesce(1).write.mode(
                "append"
            ).parquet(str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.registration_id for row in job.result().collect()) == [1, 2, 8]
    assert spark.conf.getAll == original_conf
