"""Detect registrations that repeat one from the previous hour with the same passport and a similar name.

A registration has ``registration_id``, ``passport_number``, a full name and a timestamp in ``micros``.
Registrations are ordered by timestamp, then by id. Time is bucketed into periods of the window length,
so a registration can only repeat those in its own period or the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from twinsift.functions.fields import NAME_FIELDS, NAME_ORDER
from twinsift.functions.measures import (
    MICROS_PER_HOUR,
    bigint,
    floor_divide,
    explode_records,
)
from twinsift.plans.edit_join import fuzzy_join
from twinsift.plans.lineage import materialize
from twinsift.plans.running import with_running_aggregates
from twinsift.plans.skew import skew_join, union_all

WINDOW_MICROS = MICROS_PER_HOUR

_BLOCKING_KEY = ["passport_number", "period"]


def flag_repeats_in_affected_periods(
    new_registrations: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Flag repeats for every passport and period that ``new_registrations`` can affect.

    ``registrations`` holds all registrations, including the new ones. Each flag has the id of the latest
    earlier match (``previous_id``) and the number of earlier matches (``repeated_count``).
    """
    affected_keys = _explode_periods(new_registrations).select(_BLOCKING_KEY).distinct()
    registrations = materialize(
        skew_join(
            _explode_periods(registrations), affected_keys, _BLOCKING_KEY, "left_semi"
        )
    )

    variant_key = [*_BLOCKING_KEY, *NAME_FIELDS]
    variants = materialize(
        registrations.select(variant_key)
        .distinct()
        .withColumn("spelling", monotonically_increasing_id())
    )
    similar_pairs = fuzzy_join(
        variants, variants, _BLOCKING_KEY, NAME_ORDER
    ).selectExpr("spelling_1 AS spelling", "spelling_2")
    return _count_repeats(
        skew_join(registrations, variants, variant_key), similar_pairs
    )


def _explode_periods(registrations: DataFrame) -> DataFrame:
    """Emit each registration for its own period and for the next one, where it can also be repeated."""
    period = floor_divide(col("micros"), WINDOW_MICROS)
    return registrations.select(
        "*",
        explode_records(
            [
                {"period": period, "is_own": True},
                {"period": period + 1, "is_own": False},
            ]
        ),
    )


def _count_repeats(registrations: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    """Count the earlier matches of each registration without a self-join.

    Registrations are sorted globally by spelling and time. For each similar spelling, a registration adds
    a marker row at each bound of its window. The difference in the running count between the two markers
    is the number of matches, so a burst of identical registrations costs only one sort.
    """
    events = registrations.selectExpr(
        "spelling",
        "micros",
        "registration_id AS place",
        "true AS is_form",
        "1 AS forms_so_far",
        "struct(spelling, micros, registration_id) AS latest",
    )
    window_bounds = [
        {"micros": col("micros") - WINDOW_MICROS, "place": bigint(None), "sign": -1},
        {"micros": col("micros"), "place": col("registration_id"), "sign": 1},
    ]
    markers = skew_join(
        registrations.filter("is_own"), similar_pairs, ["spelling"]
    ).select(
        "registration_id",
        "passport_number",
        col("spelling_2").alias("spelling"),
        lit(False).alias("is_form"),
        explode_records(window_bounds),
    )
    sort_columns = ["spelling", "micros", "place", "is_form", "registration_id"]
    previous_match = when(
        expr("latest.spelling = spelling"),
        struct("latest.micros", "latest.registration_id"),
    )
    return (
        with_running_aggregates(
            union_all([events, markers]),
            sort_columns,
            {"forms_so_far": F.sum, "latest": F.max},
        )
        .filter("NOT is_form")
        .groupBy("registration_id", "passport_number")
        .agg(
            F.max(previous_match)["registration_id"].alias("previous_id"),
            F.sum(col("sign") * col("forms_so_far")).alias("repeated_count"),
        )
        .filter("repeated_count > 0")
    )
