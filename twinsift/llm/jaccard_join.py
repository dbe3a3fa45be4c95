"""Exact Jaccard similarity self-join of documents on word shingles.

Each document is represented by its set of distinct ``width``-word shingles, with A-Z lowercased. A shorter document
is treated as a single shingle. Two documents are linked if the intersection of their sets is at least ``percent``
percent of the union. Shingles are compared by 64-bit hash.

1. Count shingles across the corpus, prune sets with too few shared shingles, and deduplicate identical sets.
2. Pack similar sets into bundles of bounded size and self-join each bundle.
3. Build posting lists from the bundle prefixes, split them into tiles, and probe them for candidate bundle pairs.
4. Join the candidate bundle pairs.

Steps 2 to 4 use the skipping algorithm in :mod:`twinsift.llm.set_skipping`.

Rows with null or blank text, or a null id, have an empty set and no links. Duplicate rows are treated as exact copies.
Different texts with the same id are considered connected. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from twinsift.arguments import validate_integer
from twinsift.llm.arrays import flatten_bytes, coalesce_batches, run_starts
from twinsift.llm.corpus import map_batches, repeat_rows
from twinsift.llm.set_skipping import (
    Bundle,
    Postings,
    find_linked_sets,
    probe_posting_lists,
)
from twinsift.llm.shingles import build_shingle_sets
from twinsift.plans.components import connected_components
from twinsift.plans.kernels import label_components
from twinsift.plans.lineage import release_spooled, spool
from twinsift.plans.skew import skew_join, add_side_suffix, union_all

# These limits bound the work per task and do not affect results.
BUNDLE_SETS = 128
BUNDLE_TOKENS = 150_000
TILE_ENTRIES = 256

_ENTRY = pa.struct(dict.fromkeys(("token", "label", "size", "left"), pa.int64()))
_MEMBER = pa.struct(dict.fromkeys(("node_1", "node_2"), pa.int64()))
_BUNDLES = pa.schema(
    {
        "bundle": pa.int64(),
        "body": pa.binary(),
        "members": pa.list_(_MEMBER),
        "entries": pa.list_(_ENTRY),
    }
)
_LINKS = pa.schema(
    dict.fromkeys(("set_id_1", "set_id_2", "n_common", "n_union"), pa.int64())
)
_EDGES = pa.schema(dict.fromkeys(("node_1", "node_2", "links"), pa.int64()))
_PAIRS = pa.schema(dict.fromkeys(("bundle_1", "bundle_2"), pa.int64()))


class JaccardJoin(NamedTuple):
    """Result of a Jaccard join: the document-to-set mapping and the links between distinct sets.

    ``members`` has ``doc_id`` and ``set_id``, the smallest id with the same non-empty set. ``links`` has
    ``set_id_1 < set_id_2``, ``n_common`` and ``n_union``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> JaccardJoin:
    """Find all links between distinct shingle sets.

    Near-duplicates are linked pairwise, so prefer :func:`jaccard_components` for large clusters of them.
    """
    _, members, bundles = _build_set_bundles(docs, width, percent)
    entries = _get_shared_postings(bundles).withColumn("label", F.col("bundle"))
    self_pairs = bundles.selectExpr("bundle AS bundle_1", "bundle AS bundle_2")
    pairs = _with_bodies(
        _candidate_pairs(entries, percent).unionByName(self_pairs), bundles
    )
    links = map_batches(pairs, partial(_find_set_links, percent=percent), _LINKS)
    return JaccardJoin(members, links.where("set_id_1 < set_id_2").distinct())


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Sets already known to be connected are not compared again. Each bundle is first compared only with the largest
    bundle in its posting lists, which connects large near-duplicate clusters at linear cost. A full candidate search
    then covers the remaining pairs.
    """
    sets, members, bundles = _build_set_bundles(docs, width, percent)
    entries = _get_shared_postings(bundles)

    def compute_edges(pairs: DataFrame) -> DataFrame:
        compare = partial(_find_label_links, percent=percent)
        return spool(map_batches(_with_bodies(pairs, bundles), compare, _EDGES))

    lead_pairs = entries.groupBy(F.col("bundle").alias("bundle_1")).agg(
        F.max("lead")["bundle"].alias("bundle_2")
    )
    lead_edges = compute_edges(lead_pairs.where("bundle_1 != bundle_2"))
    label_map = lead_edges.groupBy(F.col("node_1").alias("label")).agg(
        F.max(struct("links", "node_2")).alias("best")
    )
    joined = skew_join(entries, label_map, ["label"], "left")
    relabelled = spool(
        joined.withColumn("label", coalesce("best.node_2", "label")).drop("best")
    )
    remaining_edges = compute_edges(_candidate_pairs(relabelled, percent))

    duplicate_edges = members.toDF("node_1", "node_2")
    intra_bundle_edges = bundles.select(inline("members"))
    components = connected_components(
        union_all([duplicate_edges, intra_bundle_edges, lead_edges, remaining_edges])
    )
    release_spooled(bundles, entries, lead_edges, relabelled, remaining_edges)
    sizes = sets.select("doc_id", "n_shingles")
    doc_components = skew_join(
        sizes, components.selectExpr("node AS doc_id", "component"), ["doc_id"], "left"
    )
    return doc_components.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows with the smallest id in each component, plus rows with a null id. All columns are preserved."""
    drop_ids = (
        jaccard_components(docs, width, percent)
        .where("doc_id != component_id")
        .select("doc_id")
        .distinct()
    )
    return repeat_rows(
        docs,
        drop_ids.withColumn("copies", lit(0)),
        {"doc_id": F.col("doc_id").cast("long")},
    )


def _build_set_bundles(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the document-to-set mapping, and bundles of the distinct sets that may have a link."""
    if validate_integer(percent, "percent", least=1) > 100:
        raise ValueError(f"percent must be at most 100, not {percent}")
    sets = spool(
        build_shingle_sets(docs, validate_integer(width, "width", least=1), percent)
    )
    non_empty = sets.where("digest IS NOT NULL")
    canonical_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    members = skew_join(non_empty, canonical_ids, ["digest"]).select("doc_id", "set_id")
    candidates = non_empty.where("tokens IS NOT NULL").withColumnRenamed(
        "doc_id", "set_id"
    )
    distinct_sets = candidates.join(
        canonical_ids, ["digest", "set_id"], "left_semi"
    ).drop("digest")
    sorted_sets = distinct_sets.repartitionByRange(
        "family", "set_id"
    ).sortWithinPartitions("family", "set_id")
    return (
        sets,
        members,
        spool(
            map_batches(
                sorted_sets, partial(_build_bundle_rows, percent=percent), _BUNDLES
            )
        ),
    )


def _split_into_bundles(batch: pa.RecordBatch) -> Iterator[Bundle]:
    """Split sets into single-family bundles of bounded size. The batch must be sorted by family."""
    data, offsets = flatten_bytes(batch["tokens"])
    sets = np.split(data.view(np.int64), offsets[1:-1] // 8)
    ids, sizes, families = (
        batch[name].to_numpy() for name in ("set_id", "n_shingles", "family")
    )
    start = 0
    while start < len(sets):
        family_end = np.searchsorted(families, families[start], "right")
        stop = min(
            family_end,
            start + BUNDLE_SETS,
            np.searchsorted(offsets, offsets[start] + 8 * BUNDLE_TOKENS),
        )
        yield Bundle.of(ids[start:stop], sizes[start:stop], sets[start:stop])
        start = stop


def _build_bundle_rows(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        bundles = (
            _label_components(bundle, percent) for bundle in _split_into_bundles(batch)
        )
        yield pa.concat_batches(
            [_build_bundle_row(bundle, percent) for bundle in bundles]
        )


def _label_components(bundle: Bundle, percent: int) -> Bundle:
    """Label each set with the smallest id in its connected component within the bundle."""
    if len(bundle.ids) == 1:
        return bundle
    left_idx, right_idx, _ = find_linked_sets(bundle, bundle, percent)
    all_idx = np.arange(len(bundle.ids))
    edges = pd.DataFrame(
        {
            "node_1": np.append(left_idx, all_idx),
            "node_2": np.append(right_idx, all_idx),
        }
    )
    return bundle._replace(labels=bundle.ids[label_components(edges)["leader"]])


def _build_bundle_row(bundle: Bundle, percent: int) -> pa.RecordBatch:
    """Serialize a bundle, its members and its index entries into one row.

    Connected sets share one entry per token, using the least restrictive size and position among them.
    """
    token, row, size, remaining = bundle.prefixes(percent)
    order = np.lexsort((bundle.labels[row], token))
    token = token[order]
    label = bundle.labels[row[order]]
    starts = run_starts(token, label)
    bounds = np.minimum.reduceat(size[order], starts), np.maximum.reduceat(
        remaining[order], starts
    )
    entries = pa.StructArray.from_arrays(
        [token[starts], label[starts], *bounds], type=_ENTRY
    )
    members = pa.StructArray.from_arrays([bundle.ids, bundle.labels], type=_MEMBER)
    list_columns = (
        pa.ListArray.from_arrays([0, len(items)], items) for items in (members, entries)
    )
    return pa.record_batch([bundle.ids[:1], [bundle.pack()], *list_columns], _BUNDLES)


def _get_shared_postings(bundles: DataFrame) -> DataFrame:
    """Return the entries of posting lists that have more than one entry.

    Each includes its bundle's ``weight`` (set count and bundle id) and ``lead``, the maximum weight in its list.
    """
    weight = struct(F.size("members").alias("sets"), "bundle").alias("weight")
    entries = bundles.select("bundle", weight, "entries").select(
        "bundle", "weight", inline("entries")
    )
    token_stats = entries.groupBy("token").agg(
        F.max("weight").alias("lead"), count("*").alias("length")
    )
    return spool(
        skew_join(entries, token_stats.where("length > 1").drop("length"), ["token"])
    )


def _candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Find bundle pairs in which sets with different labels share a posting list and pass the positional filter.

    In any linked pair, the smaller set has enough remaining tokens to match a set of its own size, so only such
    entries are indexed. Entries with a posting list's most frequent label are indexed in a separate list, which
    entries with that label do not probe.
    """
    label_counts = entries.groupBy("token", "label").count()
    top_labels = label_counts.groupBy("token").agg(
        F.max(struct("count", "label")).alias("main")
    )
    entries = skew_join(entries, top_labels, ["token"]).withColumn(
        "is_main", F.col("label") == F.col("main.label")
    )
    is_indexed = (100 + percent) * F.col("left") >= 2 * percent * F.col("size")
    roles = array(
        when(
            is_indexed,
            struct(F.col("is_main").alias("apart"), lit(False).alias("probes")),
        ),
        when(
            ~F.col("is_main"),
            struct(lit(True).alias("apart"), lit(True).alias("probes")),
        ),
        struct(lit(False).alias("apart"), lit(True).alias("probes")),
    )
    postings = entries.select(
        "token", "bundle", "label", "size", "left", inline(array_compact(roles))
    )
    grid_sizes = postings.groupBy("token", "apart").agg(
        ceil(count_if("probes") / TILE_ENTRIES).alias("across"),
        ceil(count_if(~F.col("probes")) / TILE_ENTRIES).alias("down"),
    )
    salted = skew_join(
        postings, grid_sizes.where("across > 0 AND down > 0"), ["token", "apart"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(bundle, label), if(probes, across, down)) AS own",
        "explode(sequence(0, if(probes, down, across) - 1)) AS other",
    )
    tile_expr = (
        "xxhash64(token, apart, if(probes, own, other), if(probes, other, own)) AS tile"
    )
    tiles = salted.selectExpr(tile_expr, "probes", "bundle", "label", "size", "left")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        sorted_tiles, partial(_probe_tiles, percent=percent), _PAIRS
    ).distinct()


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = run_starts(batch["tile"].to_numpy())[-1]
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _probe_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        tile, is_probe, bundle, label, size, remaining = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        sides = (
            Postings(tile[mask], np.flatnonzero(mask), size[mask], remaining[mask])
            for mask in (is_probe, ~is_probe)
        )
        matches = np.stack(probe_posting_lists(*sides, percent))
        pairs = np.sort(
            bundle[matches[:, label[matches[0]] != label[matches[1]]]], axis=0
        )
        pairs = pa.table(list(pairs[:, pairs[0] != pairs[1]]), schema=_PAIRS)
        yield from pairs.group_by(_PAIRS.names, use_threads=False).aggregate(
            []
        ).to_batches()


def _with_bodies(pairs: DataFrame, bundles: DataFrame) -> DataFrame:
    for side in (1, 2):
        pairs = skew_join(
            pairs,
            add_side_suffix(bundles.select("bundle", "body"), side),
            [f"bundle_{side}"],
        )
    return pairs.select("body_1", "body_2")


def _compare_bundle_pairs(batch: pa.RecordBatch, percent: int) -> Iterator[tuple]:
    for left_body, right_body in zip(*batch.columns, strict=True):
        left = Bundle.unpack(left_body.as_py())
        right = left if left_body == right_body else Bundle.unpack(right_body.as_py())
        yield left, right, *find_linked_sets(left, right, percent)


def _find_set_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, left_idx, right_idx, n_common in _compare_bundle_pairs(
            batch, percent
        ):
            ids = np.sort([left.ids[left_idx], right.ids[right_idx]], axis=0)
            yield pa.record_batch(
                [
                    *ids,
                    n_common,
                    left.sizes[left_idx] + right.sizes[right_idx] - n_common,
                ],
                _LINKS,
            )


def _find_label_links(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, left_idx, right_idx, _ in _compare_bundle_pairs(
            batch, percent
        ):
            edges = pa.table(
                {"node_1": left.labels[left_idx], "node_2": right.labels[right_idx]}
            )
            edge_counts = edges.group_by(
                edges.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from edge_counts.rename_columns(_EDGES.names).to_batches()
