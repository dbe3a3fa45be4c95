"""BPE encoding via a lookup table of distinct words, and decoding via a broadcast join with the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    struct,
    when,
)
from tokenizers import decoders

from twinsift.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    pack_arrays,
    release_memory,
    run_starts,
    chunk_slices,
    unpack_arrays,
)
from twinsift.llm.corpus import columns_except, limit_arrow_batch_size, text_or_empty
from twinsift.llm.distinct_keys import (
    Block,
    PackedItems,
    join_distinct_keys,
    choose_shard_count,
    assign_shards,
)
from twinsift.llm.vocabulary import encode_words, load_tokenizer, broadcast_tokenizer
from twinsift.plans.lineage import spool
from twinsift.sources.literal import create_dataframe
from twinsift.sources.schemas import STRING, build_schema

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_SPACED_WORD = r"(?U)\s*\S+|\s+"
# Tuning constants: they limit the work per step and do not affect results.
BLOCK_WORDS = 4_500_000
_SHARD_BYTES = 16 << 20
_WORDS_PER_BATCH = 250_000
_HASHED_WORDS = 10_000
_LENGTH_CLASSES = 16
# Per-row overhead far exceeds the cost of a lookup, so each row of the decoding join holds several ids.
_IDS_PER_ROW = 8
# The vocabulary is broadcast, so tokenizer files above this size are rejected.
_MAX_VOCABULARY_BYTES = 256 << 20
_ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, equivalent to tokenizing the full text with no special tokens added.

    Spark splits the texts into words. Each distinct word in the corpus is encoded once, in its shard of the lookup
    table, and its ids are joined back to every occurrence (see :mod:`twinsift.llm.distinct_keys`).

    Null or empty text produces no token ids. Rows with a null or duplicate ``doc_id`` are encoded normally; other
    columns are ignored. A special token that appears literally in the text is encoded as that token's id.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_type = np.min_scalar_type(
        max(load_tokenizer(definition.value).get_vocab().values())
    ).type
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    words = regexp_extract_all(make_valid_utf8("text"), lit(_SPACED_WORD), 0)
    return join_distinct_keys(
        texts.select("doc_id", words.alias("words")),
        partial(_blocks, shards=choose_shard_count(docs, _SHARD_BYTES)),
        partial(_encode_shard, definition=definition, id_type=id_type),
        partial(_assemble_token_ids, id_type=id_type),
        _ENCODED,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with ``text``, decoded using a byte-level vocabulary.

    Each id is joined to its token's bytes. Special tokens are kept in the output, null and unknown ids are skipped,
    a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD. Other columns are preserved, except
    that an existing ``text`` column is overwritten.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    passthrough = struct(lit(True), *columns_except(encoded, "ids", "text")).alias(
        "row"
    )
    starts = sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(_IDS_PER_ROW))
    slots = range(_IDS_PER_ROW)
    tokens = (
        encoded.select(passthrough, "ids")
        .select("*", explode_outer(starts).alias("start"))
        .select(
            when(col("start") == 0, col("row")).alias("row"),
            *(get("ids", col("start") + slot).alias(f"id_{slot}") for slot in slots),
        )
    )
    # Broadcast the vocabulary to avoid a shuffle, which keeps each document's tokens contiguous and in order.
    vocabulary = broadcast(spool(piece_table(encoded.sparkSession, tokenizer_path)))
    for slot in slots:
        tokens = tokens.join(
            vocabulary.toDF(f"id_{slot}", f"piece_{slot}"), f"id_{slot}", "left"
        )
    pieces = tokens.select(
        "row",
        concat(*(coalesce(f"piece_{slot}", lit(b"")) for slot in slots)).alias("piece"),
    )
    return pieces.mapInArrow(
        _reassemble_documents,
        build_schema(encoded.drop("ids", "text").schema, text=STRING),
    )


def piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Return the ``id`` and bytes (``piece``) of every token in a byte-level vocabulary."""
    tokenizer = load_tokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{tokenizer_path} is not a byte-level tokenizer")
    if Path(tokenizer_path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to broadcast")
    # A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points from U+0100.
    extra_code_points = count(256)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points)
        ): byte
        for byte in range(256)
    }
    pieces = [
        (
            token_id,
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            ),
        )
        for token, token_id in tokenizer.get_vocab().items()
    ]
    return create_dataframe(spark, pieces, "id int, piece binary")


def _blocks(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[Block]:
    """Combine batches into blocks, since larger blocks have a lower proportion of distinct words."""
    buffered, size = [], 0
    for batch in batches:
        words = batch["words"].flatten().cast(pa.binary()).dictionary_encode()
        ids = pa.array(batch["doc_id"].to_pylist(), pa.int64())
        word_counts = batch["words"].value_lengths()
        codes = words.indices.to_numpy().astype(
            np.min_scalar_type(len(words.dictionary))
        )
        buffered.append((ids, word_counts, words.dictionary, codes))
        if (size := size + len(ids) + len(words)) >= BLOCK_WORDS:
            yield _block(*_drain_batches(buffered), shards)
            size = 0
    if buffered:
        yield _block(*_drain_batches(buffered), shards)


def _drain_batches(
    buffered: list[tuple],
) -> tuple[pa.Array, pa.Array, pa.Array, np.ndarray]:
    """Merge and clear the buffered batches, returning document ids, word counts, a shared dictionary and its codes."""
    ids, word_counts, words, codes = zip(*buffered, strict=True)
    buffered.clear()
    dictionary_offsets, words = lengths_to_offsets(
        [len(part) for part in words]
    ), pa.concat_arrays(words)
    release_memory()
    words, code_mapping = _deduplicate_words(words)
    release_memory()
    code_offsets = lengths_to_offsets([len(part) for part in codes])
    merged_codes = np.empty(code_offsets[-1], np.int32)
    for i, batch_codes in enumerate(codes):
        merged_codes[code_offsets[i] : code_offsets[i + 1]] = code_mapping[
            dictionary_offsets[i] :
        ][batch_codes]
    return pa.concat_arrays(ids), pa.concat_arrays(word_counts), words, merged_codes


def _deduplicate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in order of first occurrence, and each input word's index into them.

    Words are bucketed by length because a single hash table would be several times the size of the input.
    """
    buckets = pc.binary_length(words).to_numpy() % _LENGTH_CLASSES
    first_indices = np.empty(len(words), np.int32)
    for bucket in range(_LENGTH_CLASSES):
        rows = np.flatnonzero(buckets == bucket)
        codes = words.take(rows).dictionary_encode().indices.to_numpy()
        first_indices[rows] = rows[run_starts(np.maximum.accumulate(codes))][codes]
    is_first = first_indices == np.arange(len(words), dtype=np.int32)
    return (
        words.filter(is_first),
        (np.cumsum(is_first, dtype=np.int32) - 1)[first_indices],
    )


def _block(
    ids: pa.Array,
    word_counts: pa.Array,
    words: pa.Array,
    codes: np.ndarray,
    shards: int,
) -> Block:
    chunks = (
        words[start : start + _HASHED_WORDS].to_pylist()
        for start in range(0, len(words), _HASHED_WORDS)
    )
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(chunks))
    shard_ids = assign_shards(np.fromiter(hashes, np.uint64, len(words)), shards)
    order = pc.sort_indices(
        pa.table({"home": shard_ids, "word": words}),
        [("home", "ascending"), ("word", "ascending")],
    )
    columns = (
        ids.fill_null(0),
        ids.is_null(),
        word_counts,
        pa.array(codes),
        order.cast(pa.int32()),
    )
    release_memory()
    layout = pack_arrays(*(column.to_numpy(zero_copy_only=False) for column in columns))
    data, offsets = flatten_bytes(words.take(order))
    return Block(layout, PackedItems(np.diff(offsets), data, offsets), shard_ids[order])


def _encode_shard(
    lengths: np.ndarray, data: np.ndarray, definition: Broadcast[str], id_type: type
) -> PackedItems:
    requested_words = binary_array(
        data, lengths_to_offsets(lengths)
    ).dictionary_encode()
    encoded_words = encode_words(
        load_tokenizer(definition.value), requested_words.dictionary, id_type
    )
    ids, offsets = flatten_bytes(encoded_words.take(requested_words.indices))
    return PackedItems(np.diff(offsets), ids, offsets)


def _assemble_token_ids(
    layout: bytes, lengths: np.ndarray, data: np.ndarray, id_type: type
) -> pa.Table:
    doc_ids, is_null_id, word_counts, codes, order = unpack_arrays(layout)
    lookup = binary_array(data, lengths_to_offsets(lengths)).take(np.argsort(order))
    starts = lengths_to_offsets(word_counts)

    def build_batch(rows: slice) -> pa.RecordBatch:
        ids, byte_offsets = flatten_bytes(
            lookup.take(codes[starts[rows.start] : starts[rows.stop]])
        )
        token_offsets = (
            byte_offsets[lengths_to_offsets(word_counts[rows])]
            // np.dtype(id_type).itemsize
        )
        token_lists = pa.ListArray.from_arrays(
            token_offsets, ids.view(id_type).astype(np.int32)
        )
        return pa.record_batch(
            [pa.array(doc_ids[rows], mask=is_null_id[rows]), token_lists], _ENCODED
        )

    return pa.Table.from_batches(
        map(build_batch, chunk_slices(starts, _WORDS_PER_BATCH)), _ENCODED
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate token bytes into documents. The first row of each document holds its passthrough columns."""

    def build_batch(rows: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        columns = [
            *rows.flatten()[1:],
            pa.array([text.decode(errors="replace") for text in texts], pa.string()),
        ]
        return pa.record_batch(columns, [*rows.type.names[1:], "text"])

    pending_row, texts = [], [bytearray()]
    for batch in batches:
        data, offsets = flatten_bytes(batch["piece"])
        doc_starts = pc.indices_nonzero(batch["row"].is_valid())
        continuation, *new_texts = np.split(data, offsets[doc_starts])
        texts[-1] += continuation.data
        if new_texts:
            rows = pa.concat_arrays([*pending_row, batch["row"].take(doc_starts)])
            texts = [*texts, *map(bytearray, new_texts)][-len(rows) :]
            yield build_batch(rows[:-1], texts[:-1])
            pending_row, texts = [rows[-1:]], texts[-1:]
    if pending_row:
        yield build_batch(pending_row[0], texts)
    release_memory()
