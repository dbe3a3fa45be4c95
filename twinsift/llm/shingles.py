"""Build per-document word shingle sets, keeping only the shingles shared with other documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinsift.llm.arrays import (
    ASCII_LOWER,
    ASCII_SPACE,
    BATCH_BYTES,
    sliding_uint64,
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
from twinsift.llm.corpus import text_or_empty
from twinsift.llm.distinct_keys import (
    Block,
    build_count_block,
    distinct_hashes,
    join_distinct_keys,
    rank_shared,
    choose_shard_count,
    assign_shards,
)

_BLOCK_BYTES = 5 << 20
# Hashing needs over 20x the text size in memory, so each block is hashed in smaller batches.
_HASH_BATCH_BYTES = 128 << 10
_SHARD_BYTES = 8 << 20
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "family": pa.int64(),
        "tokens": pa.binary(),
    }
)


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``digest``, ``family`` and ``tokens``.

    ``digest`` is a 128-bit hash of the shingle set, or null for an empty set or a null id. Shingle frequencies
    are computed over the whole corpus. ``tokens`` holds a 64-bit id for each shingle that also occurs in another
    set, rarest first. ``family`` is a MinHash of the tokens, so similar sets tend to share it. Both are null when
    fewer than ``percent`` percent of the shingles are shared, and may be null when a document with a smaller id
    has the same set.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    build_blocks = partial(
        _blocks, width=width, shards=choose_shard_count(docs, _SHARD_BYTES)
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return join_distinct_keys(
        sorted_texts,
        build_blocks,
        rank_shared,
        partial(_build_shared_shingle_table, percent=percent),
        _SHINGLE_SET_SCHEMA,
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word and the per-text offsets into those hashes."""
    data = ASCII_LOWER[np.insert(data, offsets, ord(" "))]
    boundaries = np.flatnonzero(np.diff(ASCII_SPACE[data])) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    chunk_counts = (lengths + 7) // 8
    word_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining = lengths[word_idx] - 8 * chunk_idx
    chunks = sliding_uint64(data)[starts[word_idx] + 8 * chunk_idx] << (
        8 * np.maximum(8 - remaining, 0)
    ).astype(np.uint64)
    hashes = np.add.reduceat(
        mix64(chunks ^ mix64(remaining)), lengths_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words yields one shingle."""
    word_hashes, offsets = hash_words(*flatten_bytes(texts))
    counts = np.diff(offsets)
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text_idx, starts = expand_ranges(offsets[:-1], offsets[:-1] + counts)
    shingles = np.zeros(len(starts), np.uint64)
    text_ends = offsets[1:][text_idx]
    for step in range(width):
        shingles = mix64(
            shingles
            + word_hashes.take(starts + step, mode="clip") * (starts + step < text_ends)
        )
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return np.split(
        shingles[is_first],
        np.searchsorted(text_idx[is_first], np.arange(1, len(counts))),
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[Block]:
    for docs in split_batches_by_text_size(
        coalesce_batches(batches, _BLOCK_BYTES - BATCH_BYTES), _BLOCK_BYTES
    ):
        yield _block(docs["doc_id"], docs["text"], width, shards)


def _block(ids: pa.Array, texts: pa.Array, width: int, shards: int) -> Block:
    has_id = ids.is_valid().to_numpy(zero_copy_only=False)
    sizes, digests, unique_rows, shingles = _deduplicate_sets(texts, has_id, width)
    shingles, inverse = distinct_hashes(shingles)
    index_deltas = np.diff(inverse, prepend=np.int32(0))
    shard_ids = assign_shards(shingles, shards).astype(np.int32)
    layout = pack_arrays(
        ids.fill_null(0).to_numpy(),
        has_id,
        sizes,
        digests,
        unique_rows,
        index_deltas,
        shard_ids,
    )
    return build_count_block(layout, shingles, np.bincount(inverse), shards)


def _deduplicate_sets(
    texts: pa.Array, has_id: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return set sizes and digests, the first row of each distinct set, and those rows' concatenated shingles."""
    sets = [
        hashes
        for rows in chunk_slices(flatten_bytes(texts)[1], _HASH_BATCH_BYTES)
        for hashes in _hash_shingles(texts[rows], width)
    ]
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "V16")
    # Duplicate sets within a block are counted once, under the smallest id.
    unique_rows = np.sort(
        np.flatnonzero(has_id)[np.unique(digests[has_id], return_index=True)[1]]
    )
    shingles = np.concatenate(
        [np.empty(0, np.uint64), *(sets[row] for row in unique_rows)]
    )
    return np.array([len(hashes) for hashes in sets]), digests, unique_rows, shingles


def _build_shared_shingle_table(
    layout: bytes, ranks: np.ndarray, _: np.ndarray, percent: int
) -> pa.Table:
    ids, has_id, sizes, digests, unique_rows, index_deltas, shard_ids = unpack_arrays(
        layout
    )
    tokens = np.where(ranks > 0, ranks.astype(np.int64) << 31 | shard_ids, 0)[
        np.cumsum(index_deltas)
    ]
    families = [None] * len(ids)
    token_bytes = [None] * len(ids)
    for row, (start, stop) in zip(
        unique_rows,
        pairwise(lengths_to_offsets(sizes[unique_rows]).tolist()),
        strict=True,
    ):
        num_shared = np.count_nonzero(tokens[start:stop])
        if num_shared and 100 * num_shared >= percent * (stop - start):
            shared_tokens = np.sort(tokens[start:stop])[-num_shared:]
            families[row], token_bytes[row] = (
                mix64(shared_tokens).view(np.int64).min(),
                shared_tokens.tobytes(),
            )
    digests = pa.array(digests.tolist(), pa.binary(), mask=~has_id | (sizes == 0))
    return pa.table(
        [pa.array(ids, mask=~has_id), sizes, digests, families, token_bytes],
        schema=_SHINGLE_SET_SCHEMA,
    )
