"""Streaming jobs for the registrations feed that use the agency's timestamp as event time.

A registration is on time if ``registered_at`` is within one day of ``received_at``; all others are
quarantined. Since the feed is ordered by ``received_at``, an on-time row lags the latest event time by at
most two days. Watermark delays just above that keep state bounded without dropping rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from twinsift.functions.fields import NAME_FIELDS, is_usable_passport, all_not_null
from twinsift.functions.measures import MICROS_PER_DAY, bigint, floor_divide, utc_date
from twinsift.jobs.tallies import increment_counts
from twinsift.operators.repeats import WINDOW_MICROS, flag_repeats_in_affected_periods
from twinsift.sources.schemas import (
    BIGINT,
    DATE,
    FULL_NAME_SCHEMA,
    REGISTRATIONS_SCHEMA,
    STRING,
    build_schema,
)
from twinsift.sources.stored_table import TransactionId
from twinsift.streaming.job import StreamFlow, StreamJob, deduplicate_stream

UNKNOWN_AGENCY = "unknown"


def is_on_time() -> Column:
    """Return whether ``registered_at`` is non-null and within one day of ``received_at``."""
    gap_micros = F.abs(unix_micros("registered_at") - unix_micros("received_at"))
    return col("registered_at").isNotNull() & (gap_micros <= MICROS_PER_DAY)


class EventTimeJob(StreamJob):
    """Base class for event-time jobs. Registrations that are not on time are written once to ``set_aside``."""

    feeds = ("registrations",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.set_aside = self._table("set_aside", REGISTRATIONS_SCHEMA)

    def _setting_aside(self, registrations: DataFrame) -> StreamFlow:
        rejected_df = registrations.filter(~is_on_time()).withWatermark(
            "received_at", "49 hours"
        )
        return StreamFlow(
            "set_aside",
            deduplicate_stream(rejected_df, ["registration_id", "received_at"]),
            self.set_aside.append,
        )


class DailyDuplicateRate(EventTimeJob):
    """Tracks the rate of duplicate full names among registrations, per UTC day and agency."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_schema = build_schema(
            registered_date=DATE,
            agency=STRING,
            registrations_count=BIGINT,
            names_count=BIGINT,
        )
        self.figures = self._table(
            "daily_figures", metrics_schema, key=["registered_date", "agency"]
        )

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        day_start = timestamp_micros(
            floor_divide(unix_micros("registered_at"), MICROS_PER_DAY) * MICROS_PER_DAY
        )
        # Explode each row into an ID key and a name key, so one deduplication yields both distinct counts.
        exploded_keys = (
            registrations.filter(is_on_time() & all_not_null(NAME_FIELDS))
            .withColumn("by_name", explode(lit([False, True])))
            .select(
                day_start.alias("day"),
                coalesce("agency", lit(UNKNOWN_AGENCY)).alias("agency"),
                when(~col("by_name"), col("registration_id")).alias("registration_id"),
                when(col("by_name"), struct(*NAME_FIELDS)).alias("name"),
            )
            .withWatermark("day", "3 days")
        )
        distinct_keys = deduplicate_stream(exploded_keys, exploded_keys.columns)
        return [
            StreamFlow("sightings", distinct_keys, self._count),
            self._setting_aside(registrations),
        ]

    def result(self) -> DataFrame:
        rate_expr = "(registrations_count - names_count) / registrations_count AS duplicate_rate"
        return self.figures.read().selectExpr("*", rate_expr)

    def _count(self, new_keys: DataFrame, txn_id: TransactionId) -> None:
        delta_columns = {
            "registered_date": utc_date("day"),
            "registrations_count": bigint(col("name").isNull()),
            "names_count": bigint(col("name").isNotNull()),
        }
        increment_counts(self.figures, new_keys.withColumns(delta_columns), txn_id)


class RepeatRegistrations(EventTimeJob):
    """Flags registrations that repeat one from the preceding hour with the same passport and a similar name.

    A late registration can affect the flags of rows already processed, so each batch recomputes the
    affected hours for each passport and upserts the flags.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = build_schema(registration_id=BIGINT, passport_number=STRING)
        flag_schema = build_schema(
            base_schema, previous_id=BIGINT, repeated_count=BIGINT
        )
        self.forms = self._table(
            "forms", build_schema(base_schema, FULL_NAME_SCHEMA, micros=BIGINT)
        )
        self.flags = self._table("repeats", flag_schema, key=["registration_id"])

    def flows(self, registrations: DataFrame) -> list[StreamFlow]:
        valid_df = (
            registrations.filter(
                is_on_time() & is_usable_passport() & all_not_null(NAME_FIELDS)
            )
            .selectExpr(
                "registration_id",
                "registered_at",
                "doc_number AS passport_number",
                *NAME_FIELDS,
            )
            .withWatermark("registered_at", "49 hours")
        )
        deduplicated_df = deduplicate_stream(
            valid_df, ["registration_id", "registered_at"]
        )
        deduplicated_df = deduplicated_df.withColumn(
            "micros", unix_micros("registered_at")
        )
        return [
            StreamFlow("forms", deduplicated_df, self._flag),
            self._setting_aside(registrations),
        ]

    def result(self) -> DataFrame:
        return self.flags.read()

    def _flag(self, batch_df: DataFrame, txn_id: TransactionId) -> None:
        self.forms.append(batch_df, txn_id)
        (min_micros,) = batch_df.agg(F.min("micros")).first()
        if min_micros is not None:
            # Predicate pushdown uses the Parquet statistics to skip older registrations.
            recent_df = self.forms.read().filter(
                col("micros") >= min_micros - 2 * WINDOW_MICROS
            )
            self.flags.merge(
                flag_repeats_in_affected_periods(batch_df, recent_df), txn_id
            )
