"""Streaming jobs for the registrations feed that accept arbitrarily late data.

The feed is ordered by ``received_at``. A redelivered registration is counted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when

from twinsift.functions.fields import (
    NAME_FIELDS,
    has_nonzero_digit,
    is_usable_passport,
    all_not_null,
)
from twinsift.operators.linkage import find_passport_matches
from twinsift.operators.pairs import (
    FAMILY_BLOCKING_KEY,
    variant_columns,
    variant_column_names,
)
from twinsift.operators.variants import holders, filter_usable_passports
from twinsift.plans.edit_join import find_incremental_pairs
from twinsift.sources.schemas import (
    BIGINT,
    DOCUMENT_SCHEMA,
    FULL_NAME_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from twinsift.sources.stored_table import TransactionId
from twinsift.streaming.job import StreamFlow, StreamJob, deduplicate_stream


class NameDuplicates(StreamJob):
    """Maintains a report of full names shared by multiple registrations."""

    feeds = ("registrations",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = build_schema(
            FULL_NAME_SCHEMA,
            duplicates_count=BIGINT,
            first_received_at=TIMESTAMP,
            last_received_at=TIMESTAMP,
        )
        self.report = self._table("report", schema, key=NAME_FIELDS)

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        names = registrations.filter(all_not_null(NAME_FIELDS)).select(
            "registration_id", "received_at", *NAME_FIELDS
        )
        name_counts = (
            names.dropDuplicates(["registration_id"])
            .groupBy(*NAME_FIELDS)
            .agg(
                count("*").alias("duplicates_count"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return [
            StreamFlow(
                "names",
                name_counts.filter(col("duplicates_count") > 1),
                self.report.merge,
            )
        ]

    def result(self) -> DataFrame:
        return self.report.read()


class FirstRegistrations(StreamJob):
    """Deduplicates registrations by full name and non-placeholder document, keeping the earliest."""

    feeds = ("registrations",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_schema = build_schema(registration_id=BIGINT, received_at=TIMESTAMP)
        self.passed = self._table(
            "passed", build_schema(metadata_schema, FULL_NAME_SCHEMA, DOCUMENT_SCHEMA)
        )

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        identity_key = [*NAME_FIELDS, *DOCUMENT_SCHEMA.names]
        # Rows with an incomplete or placeholder identity are also keyed by ID, so only their redeliveries are dropped.
        fallback_key = when(
            ~(all_not_null(identity_key) & has_nonzero_digit("doc_number")),
            col("registration_id"),
        ).alias("alone")
        keyed_df = registrations.select(
            "received_at", "registration_id", *identity_key, fallback_key
        )
        return [
            StreamFlow(
                "firsts",
                deduplicate_stream(keyed_df, [*identity_key, "alone"]),
                self.passed.append,
            )
        ]

    def result(self) -> DataFrame:
        return self.passed.read()


class FirstnamePairs(StreamJob):
    """Incrementally reports pairs of first names one edit apart that share a surname and patronymic."""

    feeds = ("registrations",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        pair_fields = dict.fromkeys(
            [*FAMILY_BLOCKING_KEY, *variant_column_names(["firstname"])], STRING
        )
        self.names = self._table(
            "names",
            build_schema(FULL_NAME_SCHEMA, received_at=TIMESTAMP),
            lookup=FAMILY_BLOCKING_KEY,
        )
        self.pairs = self._table(
            "pairs", build_schema(**pair_fields, found_at=TIMESTAMP)
        )

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        names = registrations.filter(all_not_null(NAME_FIELDS)).select(
            *NAME_FIELDS, "received_at"
        )
        return [StreamFlow("names", deduplicate_stream(names, NAME_FIELDS), self._pair)]

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, new_names: DataFrame, txn_id: TransactionId) -> None:
        # Write the pairs first: they are computed from the names table as it was before this batch.
        if not self.pairs.has_taken(txn_id):
            pairs = find_incremental_pairs(
                new_names,
                self.names.read(only=new_names.select(*FAMILY_BLOCKING_KEY).distinct()),
                FAMILY_BLOCKING_KEY,
                "firstname",
            )
            found_at = greatest("received_at_1", "received_at_2").alias("found_at")
            self.pairs.append(
                pairs.select(
                    *FAMILY_BLOCKING_KEY, *variant_columns(["firstname"]), found_at
                ),
                txn_id,
            )
        self.names.append(new_names, txn_id)


class RegistrationScreen(StreamJob):
    """Emits an alert for each existing passenger with the same passport as a registration and a similar name."""

    feeds = ("registrations",)
    tables = ("passengers", "passenger_documents")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        passengers: DataFrame,
        documents: DataFrame,
    ):
        super().__init__(spark, folder)
        alert_schema = build_schema(
            registration_id=BIGINT,
            passenger_id=BIGINT,
            passport_number=STRING,
            total_distance=BIGINT,
        )
        self.alerts = self._table("alerts", alert_schema)
        holder_schema = build_schema(FULL_NAME_SCHEMA, id=BIGINT, doc_number=STRING)
        self._holders = self._table("holders", holder_schema, lookup=["doc_number"])
        self._holders.overwrite(holders(passengers, filter_usable_passports(documents)))

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        valid_df = registrations.filter(is_usable_passport()).select(
            "registration_id", *NAME_FIELDS, *DOCUMENT_SCHEMA.names
        )
        return [
            StreamFlow(
                "forms", deduplicate_stream(valid_df, ["registration_id"]), self._screen
            )
        ]

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _screen(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        candidates = self._holders.read(only=batch_df.select("doc_number").distinct())
        self.alerts.append(find_passport_matches(batch_df, candidates), txn_id)
