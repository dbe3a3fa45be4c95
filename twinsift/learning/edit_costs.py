"""Weighted edit distance with learned costs: typos common in confirmed duplicates cost less than unseen ones.

An edit is an unordered pair of letters, the first of which is empty for an insertion or deletion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    struct,
    substr,
    transform,
    when,
)

from twinsift.functions.edits import (
    distance_up_to,
    first_difference,
    letter_at,
    letters,
)
from twinsift.functions.fields import NAME_FIELDS, NAME_ORDER
from twinsift.functions.measures import total
from twinsift.operators.pairs import (
    find_one_field_pairs,
    build_pair_rows,
    variant_column_names,
)
from twinsift.operators.variants import name_counts
from twinsift.operators.verdicts import PAIR, pairs_judged, rows_of_each_side
from twinsift.plans.edit_join import fuzzy_join, reassemble_pairs
from twinsift.plans.lineage import materialize, spool
from twinsift.plans.running import SortedRows
from twinsift.plans.skew import skew_join, spread, add_side_suffix

MAX_EDITS = 2
# Pseudocount of error-free occurrences added to every letter, so that a single observation carries little weight.
_SMOOTHING = 10
# Sum weights and costs as decimals so that the result does not depend on summation order.
_DECIMAL_TYPE = "decimal(24,6)"

_VALUE_COLUMNS = ["value_1", "value_2"]
_EDIT_COLUMNS = ["letter_1", "letter_2"]


@dataclass(frozen=True)
class EditCosts:
    """Learned edit costs. ``table`` holds the ``cost`` of each observed edit; any other edit costs ``unseen``."""

    table: DataFrame
    unseen: float

    @classmethod
    def learn(cls, reviews: DataFrame, passengers: DataFrame) -> EditCosts:
        """Learn costs by aligning the similar name fields of confirmed duplicates and counting their edits.

        An edit's cost is the negative log of its frequency relative to the occurrences of its rarer letter.
        If a pair has several shortest alignments, its weight is split evenly among them.
        """
        field_values = passengers.unpivot(
            "id", list(NAME_FIELDS), "field", "value"
        ).filter("value <> ''")
        join_sides = rows_of_each_side(
            pairs_judged(reviews, same_person=True), field_values
        )
        value_pairs = materialize(
            fuzzy_join(*join_sides, [*PAIR, "field"], ["value"], MAX_EDITS)
            .groupBy(_VALUE_COLUMNS)
            .count()
        )
        letter_counts = materialize(
            value_pairs.withColumn("letter", explode(letters(concat(*_VALUE_COLUMNS))))
            .groupBy("letter")
            .agg(F.sum("count").alias("seen"))
        )
        unseen_cost = math.log(letter_counts.agg(total("seen")).first()[0] + _SMOOTHING)

        weight = col("count") / count("*").over(Window.partitionBy(_VALUE_COLUMNS))
        cost = log((least("seen_1", "seen_2") + _SMOOTHING) / col("slips"))
        cost_table = (
            edit_scripts(value_pairs.filter("value_1 <> value_2"))
            .withColumn("weight", weight.cast(_DECIMAL_TYPE))
            .select("weight", inline("edits"))
            .groupBy(_EDIT_COLUMNS)
            .agg(F.sum("weight").cast("double").alias("slips"))
            .join(add_side_suffix(letter_counts, 1), "letter_1", "left")
            .join(add_side_suffix(letter_counts, 2), "letter_2", "left")
            .select(
                *_EDIT_COLUMNS, "slips", least(cost, lit(unseen_cost)).alias("cost")
            )
        )
        return cls(spool(cost_table), unseen_cost)

    def distances(self, value_pairs: DataFrame) -> DataFrame:
        """Score distinct similar pairs by their lowest-cost shortest alignment, as ``edits`` and ``learned_distance``."""
        formatted_edits = transform(
            "edits", lambda edit: concat_ws("/", edit["letter_1"], edit["letter_2"])
        )
        exploded_edits = (
            edit_scripts(spread(value_pairs, *_VALUE_COLUMNS))
            .distinct()
            .select(
                *_VALUE_COLUMNS,
                array_join(formatted_edits, ", ").alias("script"),
                inline("edits"),
            )
        )
        return (
            skew_join(exploded_edits, self.table, _EDIT_COLUMNS, "left")
            .groupBy(*_VALUE_COLUMNS, "script")
            .agg(
                F.sum(coalesce("cost", lit(self.unseen)).cast(_DECIMAL_TYPE))
                .cast("double")
                .alias("cost")
            )
            .groupBy(_VALUE_COLUMNS)
            .agg(F.min(struct("cost", "script")).alias("best"))
            .selectExpr(
                *_VALUE_COLUMNS, "best.script AS edits", "best.cost AS learned_distance"
            )
        )


def rank_name_pairs(passengers: DataFrame, costs: EditCosts) -> DataFrame:
    """Rank all pairs of full names that differ in one field by one or two edits, most likely typos first."""
    pairs = find_one_field_pairs(
        materialize(name_counts(passengers)), max_distance=MAX_EDITS
    )
    # Keep only one copy of each string per pair until the pair has been scored.
    shared_field_exprs = (
        f"if(differing_field = '{field}', '', {field}_1) AS {field}"
        for field in NAME_FIELDS
    )
    metric_columns = ["total_distance", "records_count_1", "records_count_2"]
    pairs = materialize(
        pairs.selectExpr(
            "differing_field", *shared_field_exprs, *_VALUE_COLUMNS, *metric_columns
        )
    )
    scored_pairs = skew_join(
        pairs, costs.distances(pairs.select(_VALUE_COLUMNS).distinct()), _VALUE_COLUMNS
    )
    scored_pairs = reassemble_pairs(
        scored_pairs.withColumn("value_distance", col("total_distance")), NAME_FIELDS
    )
    pair_rows = build_pair_rows(
        scored_pairs,
        (),
        NAME_FIELDS,
        ["differing_field", "total_distance", "edits", "learned_distance"],
    )
    return SortedRows(
        pair_rows, ["learned_distance", *variant_column_names(NAME_ORDER)]
    ).numbered("pair_rank")


def edit_scripts(value_pairs: DataFrame) -> DataFrame:
    """Return one row per shortest edit script from ``value_1`` to ``value_2``, with the script in ``edits``.

    A pair yields at most ``3 ** MAX_EDITS`` rows.
    """
    empty_edits_expr = (
        "CAST(array() AS array<struct<letter_1: string, letter_2: string>>) AS edits"
    )
    scripts = value_pairs.selectExpr(
        "*", "value_1 AS _rest_1", "value_2 AS _rest_2", empty_edits_expr
    )
    for _ in range(MAX_EDITS):
        scripts = _extend_edit_scripts(scripts)
    return scripts.select(*value_pairs.columns, "edits")


def _extend_edit_scripts(scripts: DataFrame) -> DataFrame:
    """Try a substitution, deletion and insertion at the first mismatch, keeping those that reduce the edit distance."""
    left = col("_rest_1")
    right = col("_rest_2")
    position = col("_at")
    distance = col("_distance")
    left_char = letter_at(left, position)
    right_char = letter_at(right, position)
    empty = lit("")
    candidate_edits = array_distinct(
        array(
            array(left_char, right_char),
            array(left_char, empty),
            array(empty, right_char),
        )
    )
    consumed_chars = [get("_taken", side) for side in (0, 1)]
    edit = struct(
        least(*consumed_chars).alias("letter_1"),
        greatest(*consumed_chars).alias("letter_2"),
    )
    updated_columns = {
        "_rest_1": substr(left, position + length(consumed_chars[0])),
        "_rest_2": substr(right, position + length(consumed_chars[1])),
        "edits": array_append("edits", edit),
    }
    remaining_distance = distance_up_to(left, right, MAX_EDITS)
    return (
        scripts.withColumns(
            {"_at": first_difference(left, right), "_distance": remaining_distance}
        )
        .withColumn("_taken", explode_outer(when(distance > 0, candidate_edits)))
        .withColumns(
            {
                name: when(distance > 0, value).otherwise(col(name))
                for name, value in updated_columns.items()
            }
        )
        .filter((distance == 0) | (remaining_distance == distance - 1))
    )
