"""Selection of the two-field blocking keys that cover the most confirmed duplicate pairs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, lit

from twinsift.functions.fields import RECORD_FIELDS, null_if_unknown, all_not_null
from twinsift.functions.measures import explode_records
from twinsift.operators.verdicts import PAIR, known_reviews, pairs_judged
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import find_common_members, filter_to_paired_owners
from twinsift.sources.literal import create_dataframe

CANDIDATE_KEYS = tuple(combinations(sorted(RECORD_FIELDS), 2))

_RESULT_SCHEMA = (
    "round_no bigint, blocking_key string, newly_covered bigint, covered_share double"
)


def choose_blocking_keys(
    reviews: DataFrame, passengers: DataFrame, num_keys: int = 3
) -> DataFrame:
    """Select blocking keys by greedy set cover: each round picks the key covering the most remaining confirmed pairs.

    A key covers a pair if some row of each id has the same non-missing values in both of its fields. Spark
    counts the pairs by the bitmask of keys that cover them, giving at most ``2 ** len(CANDIDATE_KEYS)`` groups.
    """
    pairs = materialize(
        known_reviews(pairs_judged(reviews, same_person=True), passengers)
    )
    key_records = (
        {
            "key": 1 << bit,
            "first": null_if_unknown(a).cast("string"),
            "second": null_if_unknown(b),
        }
        for bit, (a, b) in enumerate(CANDIDATE_KEYS)
    )
    key_values = (
        filter_to_paired_owners(passengers, pairs, "id")
        .select("id", explode_records(key_records))
        .filter(all_not_null(["first", "second"]))
    )
    covering_keys = (
        find_common_members(pairs, key_values, "id")
        .select(*PAIR, "key")
        .union(pairs.select(*PAIR, lit(0)))
    )
    uncovered_counts = dict(
        covering_keys.groupBy(PAIR)
        .agg(bit_or("key").alias("keys"))
        .groupBy("keys")
        .count()
        .take(2 ** len(CANDIDATE_KEYS))
    )

    total_pairs = sum(uncovered_counts.values())
    remaining_bits = list(range(len(CANDIDATE_KEYS)))
    rows = []
    for round_no in range(1, min(num_keys, len(CANDIDATE_KEYS)) + 1):
        gains = {
            bit: sum(
                count for mask, count in uncovered_counts.items() if mask >> bit & 1
            )
            for bit in remaining_bits
        }
        best_bit = max(remaining_bits, key=gains.get)
        remaining_bits.remove(best_bit)
        uncovered_counts = {
            mask: count
            for mask, count in uncovered_counts.items()
            if not mask >> best_bit & 1
        }
        covered_share = (
            (total_pairs - sum(uncovered_counts.values())) / total_pairs
            if total_pairs
            else None
        )
        rows.append(
            (
                round_no,
                "+".join(CANDIDATE_KEYS[best_bit]),
                gains[best_bit],
                covered_share,
            )
        )
    return create_dataframe(passengers.sparkSession, rows, _RESULT_SCHEMA)
