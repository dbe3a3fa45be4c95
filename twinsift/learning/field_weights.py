"""Unsupervised estimation of per-field match weights for record linkage.

This is the model of Fellegi and Sunter (1969), fitted by expectation maximization (EM). It needs only the
number of pairs with each agreement pattern, which is derived from group sizes without generating any pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, getbit, lit, sequence, when

from twinsift.functions.fields import RECORD_FIELDS, all_of, null_if_unknown
from twinsift.functions.measures import count_unordered_pairs
from twinsift.plans.blocks import SkewedBlocks
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import union_all
from twinsift.sources.literal import create_dataframe

COMPARED_FIELDS = ("firstname", "patronymic", "birth_date", "phone_number")
ITERATIONS = 20
# Initial EM estimates: the share of matches, and the agreement probability among matches (m) and non-matches (u).
FIRST_GUESS = (0.1, 0.9, 0.1)
# Skew threshold: up to this many records sharing a block and value are counted in one task. Does not affect results.
TASK_GROUP_ROWS = 10_000

_COLUMNS = (
    "field_name string, candidate_pairs bigint, agreeing_pairs bigint, "
    "m_probability double, u_probability double, match_share double"
)


def field_weights(passengers: DataFrame) -> DataFrame:
    """Estimate the probability that two distinct records with the same surname agree on each field,
    given a match (``m_probability``) and given a non-match (``u_probability``)."""
    records = (
        passengers.filter(col("lastname").isNotNull())
        .select("id", *RECORD_FIELDS)
        .distinct()
    )
    pattern_counts = count_agreement_patterns(records, "lastname", COMPARED_FIELDS)
    rows = []
    if sum(pattern_counts):
        m_probs, u_probs, match_share = _fit(pattern_counts, len(COMPARED_FIELDS))
        for bit, field in enumerate(COMPARED_FIELDS):
            agreeing_pairs = sum(
                count
                for pattern, count in enumerate(pattern_counts)
                if pattern >> bit & 1
            )
            rows.append(
                (
                    field,
                    sum(pattern_counts),
                    agreeing_pairs,
                    m_probs[bit],
                    u_probs[bit],
                    match_share,
                )
            )
    return create_dataframe(passengers.sparkSession, rows, _COLUMNS)


def count_agreement_patterns(
    records: DataFrame, block: str, fields: Sequence[str]
) -> list[int]:
    """Count the within-block pairs that agree on exactly each subset of the fields, indexed by subset bitmask.

    Grouping by a subset counts the pairs that agree on at least that subset; inclusion-exclusion
    then subtracts those that agree on more. All subsets with the same last field share one shuffle on
    that field, so list the most selective fields last.
    """
    num_subsets = 2 ** len(fields)
    normalized = materialize(
        records.select(
            block, *(null_if_unknown(field).alias(field) for field in fields)
        )
    )
    group_size_dfs = [
        normalized.groupBy(block).count().selectExpr("0 AS subset", "count")
    ]
    for bit, field in enumerate(fields):
        key, preceding_fields = [block, field], fields[:bit]
        rows = normalized.filter(col(field).isNotNull()).select(*key, *preceding_fields)
        skewed_blocks = SkewedBlocks(rows, rows, key, TASK_GROUP_ROWS)
        non_skewed_rows = skewed_blocks.outside(rows).withColumn(
            "_records", F.count("*").over(Window.partitionBy(key))
        )
        group_size_dfs += [
            _group_sizes(df, key, preceding_fields)
            for df in (
                non_skewed_rows.filter("_records > 1"),
                skewed_blocks.inside(rows),
            )
        ]
    group_sizes = union_all(group_size_dfs)
    pairs_per_subset = (
        group_sizes.filter("count > 1")
        .groupBy("subset")
        .agg(F.sum(count_unordered_pairs(col("count"))))
    )
    inclusive_counts = dict(pairs_per_subset.take(num_subsets))

    pattern_counts = [
        int(inclusive_counts.get(subset, 0)) for subset in range(num_subsets)
    ]
    for bit in range(len(fields)):
        pattern_counts = [
            count if subset >> bit & 1 else count - pattern_counts[subset | 1 << bit]
            for subset, count in enumerate(pattern_counts)
        ]
    return pattern_counts


def _group_sizes(
    rows: DataFrame, key: Sequence[str], preceding_fields: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each group of rows that agree on the key and on a ``subset`` of the preceding fields."""
    min_subset = 2 ** len(preceding_fields)
    in_subset = {
        field: getbit("subset", lit(bit)) == 1
        for bit, field in enumerate(preceding_fields)
    }
    rows = rows.withColumn(
        "subset", explode(sequence(lit(min_subset), lit(2 * min_subset - 1)))
    )
    rows = rows.filter(
        all_of(
            [
                lit(True),
                *(
                    ~in_subset[field] | col(field).isNotNull()
                    for field in preceding_fields
                ),
            ]
        )
    )
    groups = rows.groupBy(
        "subset",
        *key,
        *(when(in_subset[field], col(field)) for field in preceding_fields),
    )
    return groups.count().select("subset", "count")


def _fit(
    pattern_counts: Sequence[int], fields: int
) -> tuple[list[float], list[float], float]:
    counts = np.array(pattern_counts, dtype=float)
    patterns = (np.arange(len(pattern_counts))[:, None] >> np.arange(fields) & 1)[
        counts > 0
    ]
    counts = counts[counts > 0]
    match_share, *initial_probs = FIRST_GUESS
    priors = np.array([match_share, 1 - match_share])
    agreement_probs = np.outer(initial_probs, np.ones(fields))
    for _ in range(ITERATIONS):
        joint_probs = priors[:, None] * np.where(
            patterns, agreement_probs[:, None], 1 - agreement_probs[:, None]
        ).prod(axis=2)
        expected_counts = counts * joint_probs / joint_probs.sum(axis=0)
        class_sizes = expected_counts.sum(axis=1, keepdims=True)
        priors = class_sizes[:, 0] / counts.sum()
        agreement_probs = np.divide(
            expected_counts @ patterns,
            class_sizes,
            out=agreement_probs,
            where=class_sizes > 0,
        )
    return agreement_probs[0].tolist(), agreement_probs[1].tolist(), float(priors[0])
