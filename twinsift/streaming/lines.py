"""Streaming jobs for the raw JSON Lines feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from twinsift.functions.fields import NAME_FIELDS, PASSPORT, all_not_null
from twinsift.functions.measures import utc_date
from twinsift.jobs.tallies import increment_counts, publish
from twinsift.plans.blocks import tiled_join
from twinsift.plans.lineage import spool
from twinsift.plans.skew import union_all
from twinsift.sources.json_lines import (
    DOCUMENT_LINE_FIELDS,
    PASSENGER_LINE_FIELDS,
    REJECTED_LINES_SCHEMA,
    accepted,
    parse_lines,
    rejected,
)
from twinsift.sources.schemas import (
    BIGINT,
    DATE,
    FULL_NAME_SCHEMA,
    PASSENGERS_SCHEMA,
    STRING,
    build_schema,
)
from twinsift.sources.stored_table import TransactionId
from twinsift.streaming.job import StreamFlow, StreamJob


class PassengerLineIngest(StreamJob):
    """Loads passenger lines into a typed table; each line is stored or quarantined exactly once."""

    feeds = ("passenger_lines",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metadata_schema = build_schema(line_id=BIGINT, received_date=DATE)
        self.passengers = self._table(
            "passengers", build_schema(metadata_schema, PASSENGERS_SCHEMA)
        )
        self.quarantine = self._table("quarantine", REJECTED_LINES_SCHEMA)

    def flows(self, lines: DataFrame) -> list[StreamFlow]:
        return [
            StreamFlow("lines", parse_lines(lines, PASSENGER_LINE_FIELDS), self._store)
        ]

    def result(self) -> DataFrame:
        return self.passengers.read()

    def _store(self, parsed_lines: DataFrame, txn_id: TransactionId) -> None:
        self.quarantine.append(rejected(parsed_lines), txn_id)
        self.passengers.append(
            accepted(parsed_lines).withColumn("received_date", utc_date("received_at")),
            txn_id,
        )


class TwoFeedPassportDuplicates(StreamJob):
    """Finds full name and passport pairs shared by multiple passengers, from separate name and document feeds.

    A matching line can arrive arbitrarily late, so both feeds are persisted in one table, where each row has
    either a name or a passport number. Each batch pre-aggregates duplicate lines, joins only the affected
    IDs, and adds the resulting deltas to the group counts.
    """

    feeds = ("passenger_lines", "document_lines")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = build_schema(FULL_NAME_SCHEMA, passport_number=STRING)
        counts_schema = build_schema(
            key_schema, duplicate_passengers_count=BIGINT, matched_rows_count=BIGINT
        )
        self.lines = self._table(
            "lines", build_schema(key_schema, id=BIGINT), lookup=["id"]
        )
        self.groups = self._table("groups", counts_schema, key=key_schema.names)
        self.report = self._table("report", counts_schema, key=key_schema.names)
        self.quarantine = self._table(
            "quarantine", build_schema(REJECTED_LINES_SCHEMA, source_table=STRING)
        )

    def flows(
        self, passenger_lines: DataFrame, document_lines: DataFrame
    ) -> list[StreamFlow]:
        passengers = parse_lines(passenger_lines, PASSENGER_LINE_FIELDS).selectExpr(
            "'passenger_lines' AS source_table",
            *REJECTED_LINES_SCHEMA.names,
            "id",
            *NAME_FIELDS,
        )
        documents = parse_lines(document_lines, DOCUMENT_LINE_FIELDS).selectExpr(
            "'document_lines' AS source_table",
            *REJECTED_LINES_SCHEMA.names,
            "passenger_id AS id",
            f"if(doc_type = '{PASSPORT}', doc_number, NULL) AS passport_number",
        )
        return [StreamFlow("lines", union_all([passengers, documents]), self._match)]

    def result(self) -> DataFrame:
        return self.report.read()

    def _match(self, parsed_lines: DataFrame, txn_id: TransactionId) -> None:
        self.quarantine.append(rejected(parsed_lines), txn_id)
        new_lines = accepted(parsed_lines).filter(
            all_not_null(NAME_FIELDS) | all_not_null(["passport_number"])
        )
        # Update the group counts first: the deltas are computed from the lines table as it was before this batch.
        increment_counts(self.groups, self._gains(new_lines), txn_id)
        self.lines.append(new_lines, txn_id)
        publish(self.groups, self.report, col("duplicate_passengers_count") > 1)

    def _gains(self, new_lines: DataFrame) -> DataFrame:
        """Compute the passenger and matched row count deltas for each affected (ID, name, passport)."""
        existing_lines = self.lines.read(only=new_lines.select("id").distinct())
        lines = spool(
            union_all([existing_lines.withColumn("is_old", lit(True)), new_lines])
        )

        def count_lines_by(columns: list[str], alias: str) -> DataFrame:
            counts = [count("*").alias(alias), count("is_old").alias(f"old_{alias}")]
            return (
                lines.filter(all_not_null(columns)).groupBy("id", *columns).agg(*counts)
            )

        names = count_lines_by([*NAME_FIELDS], "names")
        passports = count_lines_by(["passport_number"], "passports")
        return tiled_join(names, passports, ["id"], counted=lines).selectExpr(
            *self.groups.key,
            "bigint(old_names * old_passports = 0) AS duplicate_passengers_count",
            "names * passports - old_names * old_passports AS matched_rows_count",
        )
