"""Cheap estimates of a full check's results and cost, for use before running it."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from twinsift.functions.draws import DeterministicRandom
from twinsift.functions.fields import NAME_FIELDS, NAME_ORDER, all_not_null
from twinsift.functions.measures import bigint, explode_records, total
from twinsift.functions.text import trigrams
from twinsift.operators.pairs import FAMILY_BLOCKING_KEY, variant_columns
from twinsift.operators.tuning import (
    FULL_NAME_CASE,
    PASSPORT_CASES,
    compute_block_sizes,
    build_passport_case_keys,
)
from twinsift.operators.variants import name_counts, passports
from twinsift.plans.edit_join import fuzzy_join, order_pair_sides
from twinsift.plans.lineage import materialize
from twinsift.plans.set_join import find_similar_sets
from twinsift.plans.skew import union_all
from twinsift.sources.literal import create_dataframe, add_placeholder_rows

# A HyperLogLog sketch with 2**16 buckets has a standard error of 0.4%.
HLL_BUCKET_BITS = 16
# Per-partition sketches are first merged in this many groups, to avoid merging them all in a single task.
SKETCH_GROUPS = 512

# Initial sample size (number of probe names), and the stopping criteria for adaptive sampling.
FIRST_PROBES = 20_000
MIN_PROBES_WITH_PARTNERS = 1_000
MAX_RELATIVE_ERROR = 0.04

# Maps each fuzzy join (blocking key, fields, max distance) to the pair filter of every case that uses it.
_FUZZY_JOINS = {
    (FAMILY_BLOCKING_KEY, ("firstname",), 3): {
        3: "total_distance = 1",
        4: "total_distance IN (1, 2)",
        5: "total_distance > 0",
    },
    ((), NAME_ORDER, 1): {6: "total_distance = 1", 7: "total_distance > 0"},
}


def estimate_duplicate_volume(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each exact check's row count and a HyperLogLog estimate of its distinct keys, without grouping by key."""
    name_keys = passengers.filter(all_not_null(NAME_FIELDS)).selectExpr(
        f"{FULL_NAME_CASE}L AS case_no", *NAME_FIELDS, "1L AS matches_count"
    )
    keys = union_all([name_keys, build_passport_case_keys(passengers, documents)])
    keys = keys.withColumn("key", xxhash64("doc_number", *NAME_FIELDS))
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), total("rows"))
    return (
        add_placeholder_rows(keys, "case_no", [FULL_NAME_CASE, *PASSPORT_CASES])
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("case_no", "group")
        .agg(
            F.sum("matches_count").alias("rows"),
            hll_sketch_agg("key", HLL_BUCKET_BITS).alias("sketch"),
        )
        .groupBy("case_no")
        .agg(
            total("rows").alias("rows_count"), estimate.alias("distinct_keys_estimate")
        )
        .selectExpr("*", "rows_count - distinct_keys_estimate AS surplus_estimate")
    )


def find_frequent_values(values: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: every ``key_value`` in at least ``share`` of the rows of its ``key_kind``.

    Values below ``share / 2`` are never returned. Uses a single-pass frequent-items sketch whose
    frequency error is less than ``share / 6``.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, not {share!r}")
    max_tracked = math.ceil(24 / share)
    top_k = math.ceil(2 / share)
    return (
        values.filter("key_value IS NOT NULL")
        .withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("key_kind", "group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_tracked}) AS sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows_count"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            "key_kind", "rows_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= 0.75 * share * col("rows_count"))
        .selectExpr(
            "key_kind", "item AS key_value", "count AS count_estimate", "rows_count"
        )
    )


def find_hot_keys(
    passengers: DataFrame, documents: DataFrame, share: float = 0.002
) -> DataFrame:
    """Find very frequent passport numbers, phone numbers and last names, including placeholder values."""
    passenger_keys = passengers.unpivot(
        [], ["phone_number", "lastname"], "key_kind", "key_value"
    )
    passport_keys = passports(documents).selectExpr(
        "'passport_number' AS key_kind", "doc_number AS key_value"
    )
    return find_frequent_values(passenger_keys.unionByName(passport_keys), share)


def estimate_block_size_quantiles(
    passengers: DataFrame,
    documents: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute approximate block size quantiles for the blocking schemes used by the fuzzy checks."""
    quantiles = percentile_approx(
        "size", [permille / 1000 for permille in permilles], accuracy=20_000
    )
    quantile_records = (
        {"permille": bigint(permille), "block_size": col("sizes")[i]}
        for i, permille in enumerate(permilles)
    )
    return (
        compute_block_sizes(passengers, documents, [FAMILY_BLOCKING_KEY])
        .groupBy("scheme")
        .agg(count("*").alias("blocks_count"), quantiles.alias("sizes"))
        .select("scheme", "blocks_count", explode_records(quantile_records))
        .select("scheme", "permille", "blocks_count", "block_size")
    )


def estimate_fuzzy_pair_counts(passengers: DataFrame, seed: int = 0) -> DataFrame:
    """Estimate how many pairs each of the fuzzy name checks 3 to 7 would return.

    A random sample of names is matched against all names, and the match counts are extrapolated.
    Each check's sample grows until its standard error is small enough or it covers every name,
    in which case the count is exact. No name is sampled twice.
    """
    names = materialize(name_counts(passengers).select(*NAME_FIELDS))
    names_count = names.count()
    initial_share = min(1.0, FIRST_PROBES / max(names_count, 1))
    estimates = [
        (case_no, names_count, pairs_estimate)
        for join_args, cases in _FUZZY_JOINS.items()
        for case_no, pairs_estimate in _estimate_counts_from_sample(
            names, join_args, cases, initial_share, seed
        ).items()
    ]
    return create_dataframe(
        passengers.sparkSession,
        estimates,
        "case_no bigint, names_count bigint, pairs_estimate bigint",
    )


def find_similar_names(passengers: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of full names with high trigram similarity, ignoring case and field order. May miss a few pairs."""
    names = materialize(
        name_counts(passengers).select(
            *NAME_FIELDS, monotonically_increasing_id().alias("set_id")
        )
    )
    pairs = find_similar_sets(names, threshold, tokenize=trigrams, columns=NAME_FIELDS)
    return order_pair_sides(pairs, NAME_ORDER).select(*variant_columns(), "similarity")


def _estimate_counts_from_sample(
    names: DataFrame, join_args: tuple, cases: dict[int, str], share: float, seed: int
) -> dict[int, int]:
    rng, sampled_share = DeterministicRandom(seed, NAME_FIELDS), 0.0
    stats_by_case = {case_no: Counter() for case_no in cases}
    while sampled_share < 1 and not all(
        _is_precise(stats, sampled_share) for stats in stats_by_case.values()
    ):
        new_probes = names.filter(
            rng.chance("probe", share) & ~rng.chance("probe", sampled_share)
        )
        for case_no, batch_stats in _collect_match_stats(
            fuzzy_join(new_probes, names, *join_args), cases
        ):
            stats_by_case[case_no].update(batch_stats.asDict())
        sampled_share, share = share, min(1.0, share * 8)
    return {
        case_no: round(stats["partners"] / sampled_share / 2)
        for case_no, stats in stats_by_case.items()
    }


def _collect_match_stats(pairs: DataFrame, cases: dict[int, str]) -> list[Row]:
    """Collect one row per check: total matches, sum of squared per-probe match counts, and number of matched probes."""
    probe_columns = [
        field if field in pairs.columns else f"{field}_1" for field in NAME_FIELDS
    ]
    match_counts = (
        expr(f"count_if({predicate}) AS case_{case}")
        for case, predicate in cases.items()
    )
    stats_records = (
        {
            "case_no": case,
            "figures": struct(
                total(f"case_{case}").alias("partners"),
                coalesce(F.sum(F.pow(f"case_{case}", 2)), lit(0.0)).alias("squares"),
                count_if(col(f"case_{case}") > 0).alias("probes"),
            ),
        }
        for case in cases
    )
    return (
        pairs.groupBy(probe_columns)
        .agg(*match_counts)
        .select(explode_records(stats_records))
        .take(len(cases))
    )


def _is_precise(stats: Counter, share: float) -> bool:
    if stats["probes"] < MIN_PROBES_WITH_PARTNERS:
        return False
    return (
        math.sqrt((1 - share) * stats["squares"])
        <= MAX_RELATIVE_ERROR * stats["partners"]
    )
