"""Streaming job for the change data capture (CDC) feed of inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from twinsift.functions.fields import NAME_FIELDS
from twinsift.jobs.tallies import publish
from twinsift.jobs.upkeep import NAME_COUNTS, PassengerStore
from twinsift.sources.stored_table import TransactionId
from twinsift.streaming.job import StreamFlow, StreamJob


class DuplicatesUnderChanges(StreamJob):
    """Maintains the passengers table and its duplicate full name report. Changes may arrive out of order.

    The first run stores ``passengers`` as the initial snapshot that changes are applied to.
    """

    feeds = ("passenger_changes",)
    tables = ("passengers",)

    def __init__(self, spark: SparkSession, folder: str, passengers: DataFrame):
        super().__init__(spark, folder)
        self.store = PassengerStore(spark, self.folder)
        self.report = self._table("report", NAME_COUNTS, key=NAME_FIELDS)
        self._passengers = passengers

    def start(
        self, *feeds: DataFrame, **trigger_options: object
    ) -> list[StreamingQuery]:
        if not self.report.exists():
            self.store.start_from(self._passengers)
            self._refresh_report()
        return super().start(*feeds, **trigger_options)

    def flows(self, changes: DataFrame) -> list[StreamFlow]:
        return [StreamFlow("changes", changes, self._apply)]

    def result(self) -> DataFrame:
        return self.report.read()

    def _apply(self, changes: DataFrame, txn_id: TransactionId) -> None:
        self.store.apply(changes, txn_id)
        self._refresh_report()

    def _refresh_report(self) -> None:
        self.store.refresh_name_counts()
        publish(self.store.name_counts, self.report, col("duplicates_count") > 1)
