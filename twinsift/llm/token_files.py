"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference blocks.

The stream is split into *parts*, one per file, and each part into *chunks* of whole documents. A chunk holds its
packed blocks (:mod:`twinsift.llm.patched_blocks`), an index of block offsets, and its document ids and lengths.
Chunks are stored as rows of uncompressed Parquet so that Spark can commit them safely to any file system.
``manifest.json`` is written last and records each part's start offset in the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from twinsift.arguments import validate_integer
from twinsift.llm.arrays import (
    ASCII_SPACE,
    binary_array,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    release_memory,
    chunk_slices,
    split_batches_by_text_size,
)
from twinsift.llm.corpus import total_text_bytes, limit_arrow_batch_size, text_or_empty
from twinsift.llm.patched_blocks import pack_blocks, unpack_blocks
from twinsift.llm.vocabulary import encode_words, load_tokenizer, broadcast_tokenizer
from twinsift.sources.files import HadoopPath
from twinsift.sources.literal import create_dataframe

_TOKENS_PER_CHUNK = 1 << 17
_ENCODE_BATCH_BYTES = 10 << 20
_MAX_CACHED_WORDS = 1_500_000
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

_CHUNK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.binary(),
        "blocks": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    part_bytes: int = 256 << 20,
) -> int:
    """Write each document's token ids followed by ``end_id``, in ``doc_id`` order, and return the total token count.

    ``path`` must not exist. Each part holds about ``part_bytes`` of text, or less if that improves parallelism.

    A null or empty text produces only ``end_id``. Null ids sort first, ties on id are broken by a hash of the
    text, and duplicate rows are preserved. Invalid UTF-8 bytes are replaced with U+FFFD. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    output_dir = HadoopPath(docs.sparkSession, path)
    limit_arrow_batch_size(spark)
    encode_partition = partial(
        _encode_chunks,
        definition=broadcast_tokenizer(spark, tokenizer_path),
        end_id=validate_integer(end_id, "end_id", 0),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-total_text_bytes(docs) // part_bytes)
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
        num_partitions, "doc_id", "tie"
    )
    chunks = partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
        encode_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )
    chunks.write.options(**_PARQUET_WRITE_OPTIONS).parquet(str(output_dir / "parts"))

    part_sizes = sorted(
        _read_chunks(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    offsets = list(accumulate((size for _, size in part_sizes), initial=0))
    part_starts = [
        (part, start) for (part, _), start in zip(part_sizes, offsets, strict=False)
    ]
    (output_dir / "manifest.json").write_json(
        {"end_id": end_id, "n_tokens": offsets[-1], "part_starts": part_starts}
    )
    return offsets[-1]


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read a token stream as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    Only documents that begin in the token range [``start``, ``stop``) are decoded; the default is the whole stream.
    """
    limit_arrow_batch_size(spark)
    manifest = (HadoopPath(spark, path) / "manifest.json").read_json()
    stop = manifest["n_tokens"] if stop is None else stop
    part_starts = create_dataframe(
        spark, manifest["part_starts"], "part int, part_start long"
    )
    # Small enough to broadcast: one row of two numbers per file.
    chunks = _read_chunks(spark, path).join(broadcast(part_starts), "part")
    with_global_offsets = chunks.withColumn("offset", col("part_start") + col("offset"))
    overlapping_chunks = with_global_offsets.where(
        (col("offset") < stop) & (col("offset") + col("n_tokens") > start)
    )
    return overlapping_chunks.mapInArrow(
        partial(_extract_documents, start=start, stop=stop),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
        str(HadoopPath(spark, path) / "parts")
    )


class _CachingEncoder:
    """Word-by-word text encoder with a bounded cache of token ids per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_positions[word_positions >= 0]] = np.flatnonzero(
            word_positions >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, encode_words(self._tokenizer, words.take(misses))]
        )
        if len(ids) <= _MAX_CACHED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_indices)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace after non-whitespace, and periods or commas after a letter."""
    spaces = np.flatnonzero((data[1:] <= ord(" ")) & (data[:-1] > ord(" "))) + 1
    preceding_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ASCII_SPACE[data[spaces]] & ~np.isin(
        preceding_bytes, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], definition: Broadcast[str], end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = _CachingEncoder(load_tokenizer(definition.value))
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for docs in split_batches_by_text_size(
        coalesce_batches(batches), _ENCODE_BATCH_BYTES
    ):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        for rows in chunk_slices(offsets, _TOKENS_PER_CHUNK):
            bounds = offsets[rows.start : rows.stop + 1]
            blocks, block_starts = pack_blocks(ids[bounds[0] : bounds[-1]])
            metadata = (
                partition_id,
                tokens_written,
                bounds[-1] - bounds[0],
                docs["doc_id"][rows].to_pylist(),
                np.diff(bounds),
            )
            payload = block_starts.astype("<u4").tobytes(), blocks.tobytes()
            yield pa.record_batch(
                [[value] for value in (*metadata, *payload)], _CHUNK_SCHEMA
            )
            tokens_written += bounds[-1] - bounds[0]
        release_memory()


def _extract_documents(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        offsets = lengths_to_offsets(chunk["doc_lengths"])
        start_doc, stop_doc = np.searchsorted(
            chunk["offset"] + offsets[:-1], [start, max(start, stop)]
        )
        bounds = offsets[start_doc : stop_doc + 1]
        blocks = np.frombuffer(chunk["blocks"], np.uint8)
        block_starts = np.frombuffer(chunk["block_starts"], "<u4")
        ids = binary_array(
            unpack_blocks(blocks, block_starts, bounds[0], bounds[-1]),
            bounds - bounds[0],
        )
        columns = [
            chunk["doc_ids"][start_doc:stop_doc],
            chunk["offset"] + bounds[:-1],
            np.diff(bounds),
            ids,
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)
