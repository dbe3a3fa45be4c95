"""Join documents to a lookup table of their distinct keys (words, shingles) without a row per occurrence.

Shuffling one row per key occurrence is too expensive at corpus scale. Instead, each block of a few megabytes of
documents is dictionary-encoded: its distinct keys are hash-partitioned across the shards of the lookup table, and
its layout (the key at each position) is stored compressed. Each shard computes the value of each key once and
responds to each block in request order, so values can be joined back by position.

Even a hot key is sent to its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from twinsift.llm.arrays import (
    binary_array,
    flatten_bytes,
    rebatch_table,
    release_memory,
    run_starts,
)
from twinsift.llm.corpus import map_batches, total_text_bytes

# A block's address is its id; shard s has address -1 - s. Layout chunks store their byte offset in ``sender``.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "numbers": pa.binary(),
        "data": pa.binary(),
    }
)
_LAYOUT_PART_BYTES = 256 << 10
_RANK_BITS = 27


class PackedItems(NamedTuple):
    """A packed batch of keys or values. Each item has a 32-bit integer and a ``data`` slice given by ``offsets``."""

    numbers: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class Block(NamedTuple):
    """A dictionary-encoded group of documents: the layout, the distinct keys sorted by shard, and each key's shard."""

    layout: bytes
    keys: PackedItems
    shards: np.ndarray


def choose_shard_count(docs: DataFrame, bytes_per_shard: int) -> int:
    """Return a shard count that gives at most ``bytes_per_shard`` of text per shard and at least one shard per core."""
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        -(-total_text_bytes(docs) // bytes_per_shard),
    )


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to a shard id. The mapping preserves sort order."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def join_distinct_keys(
    df: DataFrame,
    split: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]],
    look_up: Callable[[np.ndarray, np.ndarray], PackedItems],
    assemble: Callable[[bytes, np.ndarray, np.ndarray], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """``split`` rows into blocks, ``look_up`` the keys of each shard and ``assemble`` each block's result.

    ``look_up`` receives the ``numbers`` and ``data`` of all keys sent to a shard and returns one value per key.
    ``assemble`` receives a block's layout, plus the ``numbers`` and ``data`` of the values returned for its keys.

    ``df`` must be sorted within partitions so that a retried task produces the same blocks.
    """

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            split(batches), TaskContext.get().partitionId() << 32
        ):
            shard_starts = run_starts(block.shards)
            yield _pack_messages(
                -1 - block.shards[shard_starts], block_id, block.keys, shard_starts
            )
            for start in range(0, len(block.layout), _LAYOUT_PART_BYTES):
                chunk = block.layout[start : start + _LAYOUT_PART_BYTES]
                yield pa.record_batch(
                    [[block_id], [start], [b""], [chunk]], _MESSAGE_SCHEMA
                )

    def handle_requests(address: tuple, requests: pa.Table) -> pa.Table:
        if address[0].as_py() >= 0:
            return _MESSAGE_SCHEMA.empty_table()
        numbers, data, starts = _unpack_messages(requests)
        responses = _pack_messages(
            requests["sender"].to_numpy(),
            address[0].as_py(),
            look_up(numbers, data),
            starts,
        )
        release_memory()
        return rebatch_table(responses)

    def assemble_block(
        address: tuple, chunks: pa.Table, responses: pa.Table
    ) -> pa.Table:
        if address[0].as_py() < 0:
            return schema.empty_table()
        numbers, data, _ = _unpack_messages(
            responses.sort_by([("sender", "descending")])
        )
        layout = b"".join(
            chunks["data"][row].as_buffer()
            for row in np.argsort(chunks["sender"].to_numpy())
        )
        result = assemble(layout, numbers, data)
        release_memory()
        return rebatch_table(result)

    # Layouts and requests share one shuffle that both steps below reuse, so the documents are split only once.
    messages = map_batches(df, build_messages, _MESSAGE_SCHEMA).repartition("address")
    shard_responses = messages.groupBy("address").applyInArrow(
        handle_requests, messages.schema
    )
    by_block = (
        messages.toDF(*messages.columns)
        .groupBy("address")
        .cogroup(shard_responses.toDF(*messages.columns).groupBy("address"))
    )
    return by_block.applyInArrow(assemble_block, from_arrow_schema(schema))


def build_count_block(
    layout: bytes, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> Block:
    """Build a block from sorted distinct hashes and their counts, for lookup with :func:`rank_shared`."""
    keys = PackedItems(
        counts.astype(np.uint32), hashes, np.arange(len(hashes) + 1, dtype=np.int32)
    )
    return Block(layout, keys, assign_shards(hashes, shards))


def rank_shared(counts: np.ndarray, hashes: np.ndarray) -> PackedItems:
    """Assign each repeated hash a shard-unique rank, lower for rare hashes. Hashes seen once in the corpus get 0."""
    inverse = distinct_hashes(hashes.view(np.uint64))[1]
    totals = np.bincount(inverse, counts)
    is_shared = totals > 1
    log_counts = np.minimum(np.log2(totals, out=totals).astype(np.uint32), 31)
    ranks = (
        log_counts << _RANK_BITS | np.cumsum(is_shared, dtype=np.uint32)
    ) * is_shared
    return PackedItems(
        ranks[inverse], np.empty(0, np.uint8), np.zeros(len(inverse) + 1, np.int8)
    )


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices, using half the memory of ``np.unique``."""
    order = np.argsort(hashes).astype(np.int32)
    sorted_hashes = hashes[order]
    is_first = np.ones(len(order), bool)
    inverse = np.empty_like(order)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def _pack_messages(
    addresses: np.ndarray, sender: int, items: PackedItems, starts: np.ndarray
) -> pa.RecordBatch:
    bounds = np.append(starts, len(items.numbers))
    numbers = binary_array(items.numbers.astype(np.uint32), bounds)
    data = binary_array(items.data, items.offsets[bounds])
    return pa.record_batch(
        [addresses, np.full(len(addresses), sender), numbers, data], _MESSAGE_SCHEMA
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated ``numbers`` and ``data`` of all items, and the index of each message's first item."""
    numbers, offsets = flatten_bytes(messages["numbers"].combine_chunks())
    return (
        numbers.view(np.uint32),
        flatten_bytes(messages["data"].combine_chunks())[0],
        offsets[:-1] // 4,
    )
