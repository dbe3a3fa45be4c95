"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A *window* is a substring of ``length`` bytes. It is repeated if it also occurs at any other position, in the same
text or another. An index of the whole corpus would not fit on one machine, so it is built in chunks:

1. Equal windows have equal minimizers. Long minimizers are counted across the corpus, and windows whose minimizer
   occurs only once are pruned.
2. The remaining windows are grouped into *segments* that share a short minimizer, the *anchor*, and sorted by it.
3. Each bounded chunk of sorted segments gets a run-length index, whose matching statistics identify repeated windows.
4. When an anchor spans several chunks, as very frequent anchors do, each chunk also emits a 128-bit digest of each
   distinct window. A window whose digest appears in more than one chunk is also repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from twinsift.arguments import validate_integer
from twinsift.llm.arrays import (
    binary_array,
    sliding_uint64,
    expand_ranges,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    pack_arrays,
    run_starts,
    mix64,
    chunk_slices,
    split_batches_by_text_size,
    true_runs,
    unpack_arrays,
)
from twinsift.llm.corpus import document_key, alias_columns, text_or_empty, join_results
from twinsift.llm.distinct_keys import (
    Block,
    build_count_block,
    join_distinct_keys,
    rank_shared,
    choose_shard_count,
)
from twinsift.llm.run_index import RunIndex
from twinsift.plans.lineage import release_spooled, spool
from twinsift.plans.skew import skew_join

# These limits bound the work per step and do not affect results.
PIECE_BYTES = 256 << 10
_BLOCK_BYTES = 3 << 20
_SHARD_BYTES = 32 << 20
_HASHED_WINDOWS = 1 << 15
_PLACE_MASK = np.uint64((1 << 24) - 1)

_PLACE = {"doc_id": pa.int64(), "text_hash": pa.int64(), "start": pa.int64()}
_SEGMENTS = pa.schema({**_PLACE, "anchor": pa.int64(), "bytes": pa.binary()})
_FINDINGS = pa.schema({**_PLACE, "end": pa.int64(), "digest": pa.binary()})
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUT = pa.struct({"removed": pa.list_(_SPAN), "kept": pa.binary()})


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add ``removed``, the maximal byte spans covered by repeated windows, and ``kept``, the remaining bytes in order.

    Texts are processed as UTF-8 bytes and a span may split a character, so ``kept`` is binary. All occurrences are
    removed, including the first and any that overlap. Null text is treated as empty. Duplicate rows count as repeats,
    and ids may be null or non-unique. Other columns are preserved unless an output column has the same name.
    """
    validate_integer(length, "length", least=8)
    keys = document_key()
    texts_df = docs.select(
        *alias_columns(keys), text_or_empty().cast("binary").alias("text")
    )
    build_blocks = partial(
        _blocks, length=length, shards=choose_shard_count(docs, _SHARD_BYTES)
    )
    build_segments = partial(_segments, length=length)
    segments_df = spool(
        join_distinct_keys(
            texts_df.sortWithinPartitions(*keys),
            build_blocks,
            rank_shared,
            build_segments,
            _SEGMENTS,
        )
    )

    sort_cols = ["anchor", "content", *_PLACE]
    sorted_df = (
        segments_df.withColumn("content", xxhash64("bytes"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    findings_df = spool(
        sorted_df.mapInArrow(
            partial(_find_repeats, length=length), from_arrow_schema(_FINDINGS)
        )
    )
    release_spooled(segments_df)

    digests_df = findings_df.where("digest IS NOT NULL")
    duplicate_digests_df = digests_df.groupBy("digest").count().where("count > 1")
    cross_chunk_df = skew_join(
        digests_df.where("start < end"), duplicate_digests_df, ["digest"], "left_semi"
    )
    repeats_df = findings_df.where("digest IS NULL").unionByName(cross_chunk_df)
    spans_df = repeats_df.groupBy(*keys).agg(
        sort_array(collect_set(struct("start", "end"))).alias("removed")
    )
    result = arrow_udf(_remove_spans, from_arrow_type(_CUT))(
        text_or_empty().cast("binary"), "removed"
    )
    return join_results(docs, spans_df, keys).withColumns(
        {name: result[name] for name in _CUT.names}
    )


def _minimizers(
    data: np.ndarray, ngram_size: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of each run of windows whose minimum-hash n-gram is at the same position."""
    chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(data) - length + 1, _HASHED_WINDOWS):
        prefix_sums = np.cumulative_sum(
            mix64(
                sliding_uint64(data[offset : offset + _HASHED_WINDOWS + length - 1])[
                    :-8
                ]
            ),
            include_initial=True,
        )
        hashes = prefix_sums[ngram_size - 7 :] - prefix_sums[: 7 - ngram_size]
        min_keys = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, length - ngram_size + 1 - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        starts = run_starts(min_keys)
        positions = (min_keys[starts] & _PLACE_MASK).astype(np.int64)
        chunks.append((offset + starts, offset + positions, hashes[positions]))
    starts, positions, hashes = map(np.concatenate, zip(*chunks, strict=True))
    distinct_idx = run_starts(positions)
    # Minimum hashes are skewed toward small values; rehash to distribute them across all shards.
    return starts[distinct_idx], mix64(hashes[distinct_idx])


def _long_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _minimizers(data, max(8, length - length // 6), length)


def _blocks(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[Block]:
    for batch in split_batches_by_text_size(coalesce_batches(batches), _BLOCK_BYTES):
        ids, text_hashes, texts = batch.columns
        data, offsets = flatten_bytes(texts)
        columns = (
            column.to_numpy(zero_copy_only=False)
            for column in (ids.fill_null(0), ids.is_null(), text_hashes)
        )
        hashes, counts = np.unique(
            _long_minimizers(data, length)[1], return_counts=True
        )
        yield build_count_block(
            pack_arrays(*columns, data, offsets), hashes, counts, shards
        )


def _segments(layout: bytes, ranks: np.ndarray, _: np.ndarray, length: int) -> pa.Table:
    """Split a block into segments so that each potentially repeated window belongs to exactly one."""
    ids, is_null_id, text_hashes, data, offsets = unpack_arrays(layout)
    if len(data) < length:
        return _SEGMENTS.empty_table()
    starts, hashes = _long_minimizers(data, length)
    is_shared = ranks[np.unique(hashes, return_inverse=True)[1]] > 0
    is_candidate = np.repeat(is_shared, np.diff(starts, append=len(data)))
    is_candidate[
        expand_ranges(np.maximum(offsets[:-1], offsets[1:] - length + 1), offsets[1:])[
            1
        ]
    ] = False

    anchor_starts, anchors = _minimizers(data, max(8, length // 12), length)
    bounds = np.unique(
        np.concatenate([anchor_starts[run_starts(anchors)], *true_runs(is_candidate)])
    )
    starts, stops = (
        bounds[:-1][is_candidate[bounds[:-1]]],
        bounds[1:][is_candidate[bounds[:-1]]],
    )
    # Cap the segment size, since periodic text can keep the same anchor indefinitely.
    run_idx, part_idx = expand_ranges(
        np.zeros_like(starts), -((starts - stops) // length)
    )
    starts = starts[run_idx] + part_idx * length
    ends = np.minimum(stops[run_idx], starts + length) + length - 1

    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    text = data.tobytes()
    location_cols = (
        pa.array(ids[doc_idx], mask=is_null_id[doc_idx]),
        text_hashes[doc_idx],
        starts - offsets[doc_idx],
    )
    segment_anchors = anchors[np.searchsorted(anchor_starts, starts, "right") - 1].view(
        np.int64
    )
    contents = [
        text[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return pa.table([*location_cols, segment_anchors, contents], schema=_SEGMENTS)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches):
        anchors = batch["anchor"].to_numpy()
        content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
        sizes = np.diff(flatten_bytes(batch["bytes"])[1]) * (
            np.diff(content_ids, prepend=-1) != 0
        )
        for rows in chunk_slices(lengths_to_offsets(sizes), PIECE_BYTES):
            boundary_anchors = anchors[
                [max(rows.start - 1, 0), min(rows.stop, len(anchors) - 1)]
            ]
            yield from _find_repeats_in_chunk(
                batch[rows], np.isin(anchors[rows], boundary_anchors), length
            )


def _find_repeats_in_chunk(
    segments: pa.RecordBatch, may_span_chunks: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a chunk, then digests of the distinct windows whose anchor may span chunks."""
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    _, first_rows, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    data, offsets = flatten_bytes(segments["bytes"].take(first_rows))
    # Two copies of a segment are enough for the index to detect a repeat.
    lcp_prev, lcp_next = RunIndex(
        data, offsets, np.minimum(counts, 2)
    ).matching_statistics()
    is_repeated = np.maximum(lcp_prev, lcp_next) >= length

    def build_findings_batch(
        rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        ids, text_hashes, segment_starts = (
            segments.select(list(_PLACE)).take(rows).columns
        )
        starts = segment_starts.to_numpy() + starts
        return pa.record_batch(
            [ids, text_hashes, starts, starts + sizes, digests], _FINDINGS
        )

    starts, stops = true_runs(is_repeated)
    row_idx, run_idx = expand_ranges(
        np.searchsorted(starts, offsets[content_ids]),
        np.searchsorted(starts, offsets[content_ids + 1]),
    )
    sizes = (stops - starts + length - 1)[run_idx]
    yield build_findings_batch(
        row_idx,
        starts[run_idx] - offsets[content_ids[row_idx]],
        sizes,
        pa.nulls(len(row_idx), pa.binary()),
    )

    segment_idx, window_starts = expand_ranges(
        offsets[:-1],
        np.where(may_span_chunks[first_rows], offsets[1:] - length + 1, offsets[:-1]),
    )
    segment_idx, window_starts = (
        segment_idx[lcp_prev[window_starts] < length],
        window_starts[lcp_prev[window_starts] < length],
    )
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(data[start : start + length])
            for start in window_starts.tolist()
        ],
        pa.binary(),
    )
    # Windows already marked as repeated get an empty span; their digests are only needed to match other chunks.
    yield build_findings_batch(
        first_rows[segment_idx],
        window_starts - offsets[segment_idx],
        length * ~is_repeated[window_starts],
        digests,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans and remove them from the text."""
    data, offsets = flatten_bytes(texts)
    doc_idx = spans.value_parent_indices().to_numpy()
    starts, ends = (
        offsets[doc_idx] + column.to_numpy() for column in spans.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(doc_idx), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, ends = (
        doc_idx[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )

    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], type=_SPAN
    )
    sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    cleaned_texts = binary_array(
        remaining_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, merged_spans), cleaned_texts], type=_CUT
    )
