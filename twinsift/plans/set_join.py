"""An approximate Jaccard self-join: it misses a few true pairs and reports no false one."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    size,
    sort_array,
    struct,
    xxhash64,
)

from twinsift.plans.blocks import SkewedBlocks
from twinsift.plans.lineage import materialize
from twinsift.plans.skew import skew_join, spread, add_side_suffix

HASHES_PER_BAND = 6
# A bucket with more rows than this is split further instead of being compared directly.
DIRECT_BUCKET_SIZE = 200
# Keeps rounding errors from tightening a bound that a pair meets exactly.
_SLACK = 1e-9


def choose_lsh_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Bands, and hashes in each, such that a pair right at the threshold is found with chance ``recall``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    if threshold == 1:
        return 1, HASHES_PER_BAND
    hashes = max(
        1, min(HASHES_PER_BAND, math.floor(math.log(0.25) / math.log(threshold)))
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**hashes)), hashes


def find_similar_sets(
    sets: DataFrame,
    threshold: float,
    recall: float = 0.97,
    tokenize: Callable[..., Column] = col,
    columns: Sequence[str] = ("tokens",),
) -> DataFrame:
    """Pairs of rows whose tokens, non-empty arrays without repeats, have this Jaccard similarity or more.

    ``sets`` is materialized and has a unique bigint ``set_id``. The result has its columns as ``_1``
    and ``_2``, and the exact ``similarity``. Candidates share a MinHash band (Broder, 1997). A crowded
    bucket is split by its rows' rarest tokens, of which similar sets must share one (Bayardo, Ma and
    Srikant, 2007), so the split loses no pair.

    A row's tokens are ``tokenize(*columns)``. They are made where they are needed, so only the columns are shuffled.
    """
    bands, hashes = choose_lsh_bands(threshold, recall)
    tokens = spread(sets, "set_id").select(
        "set_id", explode(tokenize(*columns)).alias("token")
    )
    tokens = tokens.withColumn("token", xxhash64("token"))
    minima = [
        [f"min(xxhash64(token, {band * hashes + place}))" for place in range(hashes)]
        for band in range(bands)
    ]
    band_keys = expr(
        f"array({', '.join('xxhash64(' + ', '.join(band) + ')' for band in minima)})"
    )
    parity = expr("bit_xor(shiftleft(1L, int(token & 63))) AS parity")
    signed = materialize(
        tokens.groupBy("set_id").agg(
            count("*").alias("size"), parity, band_keys.alias("bands")
        )
    )
    buckets = signed.select(
        "set_id", "size", "parity", explode("bands").alias("bucket")
    )

    crowded = SkewedBlocks(buckets, buckets, ["bucket"], DIRECT_BUCKET_SIZE)
    if crowded:
        split = _split_buckets_by_rare_token(
            crowded.inside(buckets), sets, tokenize(*columns), threshold
        )
        buckets = crowded.outside(buckets).unionByName(split)
    met = add_side_suffix(buckets, 1, ["bucket"]).join(
        add_side_suffix(buckets, 2, ["bucket"]).hint("merge"), "bucket"
    )
    # Each token flips one bit of the parity, so two sets differ in at least as many tokens as bits.
    may_differ = f"(size_1 + size_2) * {(1 - threshold) / (1 + threshold) + _SLACK}D"
    plausible = met.filter(
        f"set_id_1 < set_id_2 AND bit_count(parity_1 ^ parity_2) <= {may_differ}"
    )
    pairs = plausible.select("set_id_1", "set_id_2").distinct()

    for side in (1, 2):
        pairs = skew_join(
            pairs, add_side_suffix(sets, side).hint("merge"), [f"set_id_{side}"]
        )
    # As the output of a generator, the tokens are made once and not again for each use.
    both = (
        tokenize(*(f"{column}_{side}" for column in columns)).alias(f"_tokens_{side}")
        for side in (1, 2)
    )
    measured = pairs.select("*", inline(array(struct(*both))))
    measured = measured.select(
        *pairs.columns, jaccard(col("_tokens_1"), col("_tokens_2")).alias("similarity")
    )
    return measured.filter(col("similarity") >= threshold)


def jaccard(first: Column, second: Column) -> Column:
    """The elements that two arrays without repeats share, over those that either has."""
    shared = size(array_intersect(first, second))
    return shared / (size(first) + size(second) - shared)


def _split_buckets_by_rare_token(
    buckets: DataFrame, sets: DataFrame, of_set: Column, threshold: float
) -> DataFrame:
    tokens = sets.join(buckets, "set_id", "left_semi").select(
        "set_id", explode(of_set).alias("token")
    )
    ranked = skew_join(tokens, tokens.groupBy("token").count(), ["token"])
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    may_differ = count("*") - ceil(count("*") * (threshold - _SLACK))
    rarest = ranked.groupBy("set_id").agg(
        F.slice(rarest_first, 1, may_differ.cast("int") + 1).alias("rarest")
    )
    split = buckets.join(rarest, "set_id").withColumn("token", explode("rarest"))
    return split.withColumn("bucket", xxhash64("bucket", "token")).drop(
        "token", "rarest"
    )
