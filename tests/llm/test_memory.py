"""Test that corpus operators use bounded memory outside the JVM heap and that the limits do not affect results."""

from __future__ import annotations

import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import generate_text
from tests.support import collect_tuples
from twinsift.llm import bpe, shingles
from twinsift.llm.arrays import (
    coalesce_batches,
    rebatch_table,
    release_memory,
    unpack_arrays,
)
from twinsift.llm.corpus import map_batches, limit_arrow_batch_size
from twinsift.llm.distinct_keys import (
    build_count_block,
    join_distinct_keys,
    rank_shared,
)
from twinsift.llm.vocabulary import encode_words, load_tokenizer

MB = 1 << 20


def test_shingling_peak_memory_is_bounded_relative_to_input_size():
    rng = random.Random(0)
    batch = pa.record_batch(
        {
            "doc_id": range(1_000),
            "text": [generate_text(rng, 700).encode() for _ in range(1_000)],
        }
    )
    tracemalloc.start()
    try:
        (block,) = shingles._blocks(iter([batch]), width=5, shards=4)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * batch.nbytes
    hashes, counts = np.unique(
        np.concatenate(shingles._hash_shingles(batch["text"], 5)), return_counts=True
    )
    assert np.array_equal(block.keys.data, hashes) and np.array_equal(
        block.keys.numbers, counts
    )


def test_tokenizer_does_not_leak_memory():
    tokenizer = Tokenizer(models.BPE({str(digit): digit for digit in range(10)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    words = pa.array([f" {number:012}" for number in range(10_000)])
    rss_samples = []
    for _ in range(12):
        encode_words(load_tokenizer(tokenizer.to_str()), words)
        release_memory()
        rss_samples.append(
            1024
            * int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
        )
    assert rss_samples[-1] - rss_samples[1] < 8 * MB


def test_tasks_use_system_memory_pool(spark):
    def get_pool_backends(batches):
        return (
            pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})
            for _ in batches
        )

    assert collect_tuples(
        map_batches(
            spark.range(0, 1, 1, 1), get_pool_backends, pa.schema({"pool": pa.string()})
        )
    ) == [("system",)]


def test_arrow_input_batches_are_limited_to_about_one_megabyte(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    limit_arrow_batch_size(spark)
    docs = spark.range(0, 45, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    row_counts, sizes = zip(
        *docs.mapInArrow(measure_batches, "rows long, size long").collect(), strict=True
    )
    assert sum(row_counts) == 45 and max(sizes) < 1.2 * MB


def test_join_distinct_keys_preserves_large_layouts(spark):
    def build_blocks(batches):
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            yield build_count_block(
                random.Random(seed).randbytes(3 * MB + seed),
                np.ones(1, np.uint64),
                np.ones(1, int),
                2,
            )

    def assemble(layout, ranks, _):
        seed = len(layout) - 3 * MB
        return pa.table(
            {
                "seed": [seed],
                "whole": [layout == random.Random(seed).randbytes(len(layout))],
            }
        )

    schema = pa.schema({"seed": pa.int64(), "whole": pa.bool_()})
    result_df = join_distinct_keys(
        spark.range(0, 3, 1, 2), build_blocks, rank_shared, assemble, schema
    )
    assert sorted(collect_tuples(result_df)) == [(0, True), (1, True), (2, True)]


@pytest.mark.parametrize(("rows", "row_bytes"), [(0, 1), (3, 2 * MB), (500, 10_000)])
def test_rebatch_table_limits_batch_size(rows, row_bytes):
    table = pa.table(
        {
            "data": pa.array(
                [bytes([i % 256]) * row_bytes for i in range(rows)], pa.binary()
            )
        }
    )
    rebatched = rebatch_table(table)
    assert rebatched.equals(table)
    assert all(
        batch.nbytes <= MB or len(batch) == 1 for batch in rebatched.to_batches()
    )


def test_coalesce_batches_buffers_only_full_batches():
    full_batch, small_batch = (
        pa.record_batch({"text": [b"x" * size]}) for size in (MB, 10)
    )
    assert [
        len(batch)
        for batch in coalesce_batches(
            [*[full_batch] * 5, small_batch, small_batch, full_batch], 4 * MB
        )
    ] == [4, 2, 1, 1]


@pytest.mark.parametrize("length", [0, 300])
def test_batches_share_word_dictionary(length):
    rng = random.Random(0)
    word_lists = [
        generate_text(rng, length, language).split()
        for language in ("aa", "bb", "cc", "aa")
    ]
    batches = (
        pa.record_batch(
            {"doc_id": [1], "words": pa.array([words], pa.list_(pa.string()))}
        )
        for words in word_lists
    )
    (block,) = bpe._blocks(batches, shards=3)
    word_ids = {}
    expected = [
        word_ids.setdefault(word, len(word_ids))
        for words in word_lists
        for word in words
    ]
    assert unpack_arrays(block.layout)[3].tolist() == expected and len(
        block.shards
    ) == len(word_ids)
