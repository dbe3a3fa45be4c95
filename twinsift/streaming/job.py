"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twinsift.plans.lineage import spool, temporary_spools
from twinsift.session import by_default, get_parallelism
from twinsift.sources.stored_table import TransactionId, StoredTable

# Defaults that session settings override. RocksDB keeps state on disk, as it is unbounded without a watermark.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamFlow(NamedTuple):
    """A stream and its micro-batch handler. The transaction ID makes writes idempotent when a batch is retried."""

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, TransactionId], None]


class StreamJob(ABC):
    """Base class for streaming jobs that store their output tables and checkpoints in one folder.

    ``feeds`` names the input streams passed to ``start``. ``tables`` names the static inputs,
    which the constructor takes after ``folder``.
    """

    feeds: ClassVar[tuple[str, ...]]
    tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    @abstractmethod
    def flows(self, *feeds: DataFrame) -> list[StreamFlow]:
        """Define the transformations and batch handlers for the input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, *feeds: DataFrame, **trigger_options: object
    ) -> list[StreamingQuery]:
        """Start or resume the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        partition_settings = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with by_default(self.spark, STREAM_SETTINGS | partition_settings):
            return [
                self._start_flow(flow, trigger_options) for flow in self.flows(*feeds)
            ]

    def catch_up(self, *feeds: DataFrame) -> None:
        """Resume the job, process all available data, and stop."""
        queries = self.start(*feeds, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key, lookup, folds_appends=True
        )

    def _start_flow(
        self, flow: StreamFlow, trigger_options: dict[str, object]
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so stateful operators run only once. This also moves the rows to a session
            # that, unlike the stream's own, has adaptive query execution (AQE) to split skewed joins.
            with temporary_spools(self.spark):
                flow.handle(
                    spool(batch_df, self.spark), TransactionId(flow.name, batch_id)
                )

        writer = flow.rows.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{flow.name}"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per key in the batch where it first appears, choosing the smallest by the non-key columns.

    Unlike ``dropDuplicates``, this is deterministic and uses partial aggregation before the shuffle, so a
    hot key sends only one row per task to its state partition. The aggregation re-emits a key in every
    batch that contains it, so a key is new only if its first and last batch timestamps are equal.
    """
    payload = struct(
        *(column for column in stream.columns if column not in key),
        lit(True).alias("_present"),
    )
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*key)
    state = grouped.agg(
        F.min(payload).alias("_row"),
        F.min("_batch").alias("_first"),
        F.max("_batch").alias("_last"),
    )
    return (
        state.filter(col("_first") == col("_last"))
        .select(*key, "_row.*")
        .select(stream.columns)
    )
