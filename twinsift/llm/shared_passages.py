"""Find passages shared between documents, measured in words regardless of byte length.

A *window* is a sequence of ``width`` consecutive words in one text, with A-Z lowercased and any whitespace as the
separator. It is shared if it also occurs in another row. Windows are counted across the corpus by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinsift.arguments import validate_integer
from twinsift.llm.arrays import (
    BATCH_BYTES,
    expand_ranges,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    pack_arrays,
    mix64,
    chunk_slices,
    split_batches_by_text_size,
    unpack_arrays,
)
from twinsift.llm.corpus import document_key, alias_columns, text_or_empty
from twinsift.llm.distinct_keys import (
    Block,
    build_count_block,
    distinct_hashes,
    join_distinct_keys,
    rank_shared,
    choose_shard_count,
)
from twinsift.llm.shingles import hash_words
from twinsift.plans.lineage import spool

# These limits bound the work per step and do not affect results.
_BLOCK_BYTES = 5 << 20
_HASH_BATCH_BYTES = 128 << 10
_SHARD_BYTES = 8 << 20

_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "start", "end"), pa.int64())
)


def find_shared_passages(docs: DataFrame, width: int = 51) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``end`` for each maximal word span covered by shared windows.

    Word offsets are zero-based, and ``end`` is exclusive. Null text has no words, and a passage repeated only within
    its own text is not shared. Duplicate rows match each other and are reported once. Ids may be null or non-unique,
    so ``text_hash``, the ``xxhash64`` of the text, distinguishes documents. Other columns are ignored.
    """
    validate_integer(width, "width", least=1)
    keys = document_key()
    texts_df = docs.select(
        *alias_columns(keys), text_or_empty().cast("binary").alias("text")
    ).sortWithinPartitions(*keys)
    build_blocks = partial(
        _blocks, width=width, shards=choose_shard_count(docs, _SHARD_BYTES)
    )
    return spool(
        join_distinct_keys(
            texts_df,
            build_blocks,
            rank_shared,
            partial(_merge_shared_windows, width=width),
            _PASSAGE_SCHEMA,
        ).distinct()
    )


def _windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all window hashes in order, and the number of windows in each text."""
    hashes, offsets = hash_words(*flatten_bytes(texts))
    current_width = 1
    while step := min(current_width, width - current_width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width = current_width + step
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return (
        hashes[expand_ranges(offsets[:-1], offsets[:-1] + window_counts)[1]],
        window_counts,
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[Block]:
    for batch in split_batches_by_text_size(
        coalesce_batches(batches, _BLOCK_BYTES - BATCH_BYTES), _BLOCK_BYTES
    ):
        yield _block(*batch.columns, width, shards)


def _block(
    ids: pa.Array, text_hashes: pa.Array, texts: pa.Array, width: int, shards: int
) -> Block:
    chunks = (
        _windows(texts[rows], width)
        for rows in chunk_slices(flatten_bytes(texts)[1], _HASH_BATCH_BYTES)
    )
    hashes, window_counts = map(np.concatenate, zip(*chunks, strict=True))
    hashes, hash_idx = distinct_hashes(hashes)
    # Count the distinct rows containing each window, capped at two. Repeats within a row count once.
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), window_counts)
    representative_rows = np.empty(len(hashes), np.int32)
    doc_counts = np.ones(len(hashes), np.uint8)
    representative_rows[hash_idx] = rows
    doc_counts[hash_idx[representative_rows[hash_idx] != rows]] = 2
    columns = (
        column.to_numpy(zero_copy_only=False)
        for column in (ids.fill_null(0), ids.is_null(), text_hashes)
    )
    return build_count_block(
        pack_arrays(*columns, lengths_to_offsets(window_counts), hash_idx),
        hashes,
        doc_counts,
        shards,
    )


def _merge_shared_windows(
    layout: bytes, ranks: np.ndarray, _: np.ndarray, width: int
) -> pa.Table:
    """Merge a block's overlapping or adjacent shared windows into passages."""
    ids, is_null_id, text_hashes, offsets, hash_idx = unpack_arrays(layout)
    shared_idx = np.flatnonzero(ranks[hash_idx])
    doc_idx = np.searchsorted(offsets, shared_idx, "right") - 1
    starts = shared_idx - offsets[doc_idx]
    is_new_span = np.ones(len(doc_idx), bool)
    is_new_span[1:] = (np.diff(starts) > width) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx, starts, ends = (
        doc_idx[is_new_span],
        starts[is_new_span],
        starts[np.roll(is_new_span, -1)] + width,
    )
    return pa.table(
        [
            pa.array(ids[doc_idx], mask=is_null_id[doc_idx]),
            text_hashes[doc_idx],
            starts,
            ends,
        ],
        schema=_PASSAGE_SCHEMA,
    )
