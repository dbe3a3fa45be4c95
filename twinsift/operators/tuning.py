"""Reports for choosing a matching strategy: what each check finds and what it costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    row_number,
    shiftright,
)

from twinsift.arguments import validate_integer
from twinsift.functions.draws import DeterministicRandom
from twinsift.functions.fields import NAME_FIELDS, PASSPORT, all_not_null
from twinsift.functions.measures import (
    bigint,
    count_unordered_pairs,
    explode_records,
    total,
)
from twinsift.operators.pairs import (
    FAMILY_BLOCKING_KEY,
    explode_pair,
    firstname_pairs,
    variant_columns,
    variant_column_names,
)
from twinsift.operators.variants import holders, name_counts, passports
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join, union_all
from twinsift.sources.literal import add_placeholder_rows

FULL_NAME_CASE = 1
# Name fields of each exact check that also requires a matching passport, keyed by case number.
PASSPORT_CASES = {2: NAME_FIELDS, 8: ("firstname",), 9: ("firstname", "lastname")}

# Pairs of name fields that can serve as a blocking key. The remaining scheme blocks on passport number.
NAME_BLOCKING_SCHEMES = (
    ("lastname", "patronymic"),
    ("firstname", "patronymic"),
    ("firstname", "lastname"),
)


def build_passport_case_keys(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per passport holder and exact passport check (``case_no``), with unused name fields blank."""
    passport_holders = holders(passengers, passports(documents), required=["firstname"])
    case_keys = (
        {
            "case_no": bigint(case_no),
            **{
                field: col(field) if field in case_fields else ""
                for field in NAME_FIELDS
            },
        }
        for case_no, case_fields in PASSPORT_CASES.items()
    )
    return passport_holders.select(
        "id", "doc_number", "matches_count", explode_records(case_keys)
    ).filter(all_not_null(NAME_FIELDS))


def compute_group_size_histogram(
    passengers: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count groups and redundant records by exact check and group size."""
    name_groups = name_counts(passengers).selectExpr(
        f"{FULL_NAME_CASE}L AS case_no", "records_count AS group_size"
    )
    passport_groups = (
        build_passport_case_keys(passengers, documents)
        .groupBy("case_no", "doc_number", *NAME_FIELDS)
        .agg(count_distinct("id").alias("group_size"))
    )
    return (
        union_all([name_groups, passport_groups])
        .groupBy("case_no", "group_size")
        .agg(
            count("*").alias("groups_count"),
            F.sum(col("group_size") - 1).alias("surplus_count"),
        )
    )


def compute_block_sizes(
    passengers: DataFrame, documents: DataFrame, name_schemes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the ``scheme`` and ``size`` of each block in the given name schemes and the passport scheme."""
    blocking_keys = (
        {"scheme": f"{a}_{b}", "first": col(a), "second": col(b)}
        for a, b in name_schemes
    )
    name_blocks = (
        name_counts(passengers)
        .select(explode_records(blocking_keys))
        .groupBy("scheme", "first", "second")
        .count()
    )
    passport_names = (
        holders(passengers, passports(documents))
        .select("doc_number", *NAME_FIELDS)
        .distinct()
    )
    passport_blocks = (
        passport_names.groupBy("doc_number").count().withColumn("scheme", lit(PASSPORT))
    )
    return union_all([name_blocks, passport_blocks]).selectExpr(
        "scheme", "count AS size"
    )


def compute_blocking_costs(passengers: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the name comparisons each blocking scheme would require, using only block sizes."""
    schemes = [*map("_".join, NAME_BLOCKING_SCHEMES), PASSPORT]
    block_sizes = add_placeholder_rows(
        compute_block_sizes(passengers, documents, NAME_BLOCKING_SCHEMES),
        "scheme",
        schemes,
    )
    return block_sizes.groupBy("scheme").agg(
        count("size").alias("blocks_count"),
        total("size").alias("members_count"),
        coalesce(F.max("size"), lit(0)).alias("largest_block"),
        total(count_unordered_pairs(col("size"))).alias("candidate_pairs"),
    )


def sweep_thresholds(
    passengers: DataFrame, thresholds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Count candidate pairs, pairs passing the length filter, and matches for each first-name distance threshold.

    The first two counts come from each block's length histogram, without generating the pairs.
    """
    thresholds = sorted(
        {
            validate_integer(threshold, "max_distance", least=1)
            for threshold in thresholds
        }
    )
    names = materialize(name_counts(passengers).select(*NAME_FIELDS))

    def count_pairs_in_range(range_start: int) -> Column:
        shorter_count = F.sum("count").over(
            Window.partitionBy(*FAMILY_BLOCKING_KEY)
            .orderBy("length")
            .rangeBetween(range_start, -1)
        )
        return count_unordered_pairs(col("count")) + col("count") * coalesce(
            shorter_count, lit(0)
        )

    length_histogram = names.groupBy(
        *FAMILY_BLOCKING_KEY, length("firstname").alias("length")
    ).count()
    candidate_counts = length_histogram.select(
        count_pairs_in_range(Window.unboundedPreceding).alias("candidates"),
        *(
            count_pairs_in_range(-threshold).alias(f"bounded_{threshold}")
            for threshold in thresholds
        ),
    )
    match_counts = (
        firstname_pairs(names, max(thresholds))
        .select(*FAMILY_BLOCKING_KEY, "firstname_distance", explode_pair(["firstname"]))
        .groupBy(*FAMILY_BLOCKING_KEY, "firstname")
        .agg(
            *(
                count_if(col("firstname_distance") <= threshold).alias(
                    f"partners_{threshold}"
                )
                for threshold in thresholds
            )
        )
    )
    metrics = (
        {
            "max_distance": bigint(threshold),
            "candidate_pairs": total("candidates"),
            "length_bound_pairs": total(f"bounded_{threshold}"),
            "matched_pairs": shiftright(total(f"partners_{threshold}"), 1),
            "matched_names": count_if(col(f"partners_{threshold}") > 0),
        }
        for threshold in thresholds
    )
    return union_all([candidate_counts, match_counts]).select(explode_records(metrics))


def sample_pairs_for_review(
    passengers: DataFrame, per_distance: int = 100, max_distance: int = 3, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of first-name pairs stratified by distance, with each stratum's size.

    The pairs with the smallest seeded hashes are selected. Only the low end of the hash range is ranked, sized
    for twice the sample plus 100 rows, so a large stratum is never shuffled into a single task.
    """
    validate_integer(per_distance, "per_distance", least=1)
    pairs = firstname_pairs(
        materialize(name_counts(passengers).select(*NAME_FIELDS)), max_distance
    )
    distance = col("firstname_distance").alias("name_distance")
    pairs = materialize(
        pairs.select(distance, *FAMILY_BLOCKING_KEY, *variant_columns(["firstname"]))
    )

    pair_key = [*FAMILY_BLOCKING_KEY, *variant_column_names(["firstname"])]
    sample_hash = DeterministicRandom(seed, pair_key).bits("sample")
    return (
        skew_join(pairs, pairs.groupBy("name_distance").count(), ["name_distance"])
        .filter((sample_hash / 2.0**64 + 0.5) * col("count") <= 2 * per_distance + 100)
        .withColumn(
            "sample_no",
            row_number().over(
                Window.partitionBy("name_distance").orderBy(sample_hash, *pair_key)
            ),
        )
        .filter(col("sample_no") <= per_distance)
        .selectExpr(
            "name_distance",
            "bigint(sample_no) AS sample_no",
            *pair_key,
            "count AS stratum_pairs",
        )
    )
