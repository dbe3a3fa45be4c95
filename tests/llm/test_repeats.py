"""Test the run-length index and repeated passage removal against brute-force window counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
)
from twinsift.llm import repeats
from twinsift.llm.arrays import lengths_to_offsets
from twinsift.llm.repeats import remove_repeats
from twinsift.llm.run_index import RunIndex


def build_run_index(strings, copies):
    offsets = lengths_to_offsets([len(string) for string in strings])
    return RunIndex(
        np.frombuffer(b"".join(strings), np.uint8), offsets, np.array(copies)
    )


@pytest.mark.parametrize("seed", range(8))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\x00a\xff"[: 1 + seed % 3], k=rng.randint(1, 40)))
        for _ in range(1 + seed)
    ]
    strings += strings[: seed % 2]
    copies = [1 + (i % 4 == 3) for i in range(len(strings))]
    duplicates = [
        string for string, count in zip(strings, copies, strict=True) if count > 1
    ]
    suffixes = [
        string[pos:] for string in strings + duplicates for pos in range(len(string))
    ]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for j, other in enumerate(suffixes)
                if j != i
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        np.maximum(*build_run_index(strings, copies).matching_statistics()).tolist()
        == expected[: sum(map(len, strings))]
    )


def test_duplicate_strings_add_few_runs():
    text = generate_text(random.Random(0), 300).encode()
    assert (
        build_run_index([text] * 20, [1] * 20).runs
        <= build_run_index([text], [20]).runs + 20
    )


def test_length_threshold_counts_bytes_not_words(spark):
    # Two synthetic 55-word passages, 329 and 439 bytes long.
    short, long = (
        " ".join(f"{prefix}{i:02}" for i in range(55)) for prefix in ("abc", "vwxyz")
    )
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (short, long)
        for delimiter in "+-"
    ]
    result = (
        remove_repeats(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [bytes(row.kept).decode() for row in result] == [*texts[:2], "++", "--"]


def test_minimizers_are_evenly_distributed_across_shards():
    batch = pa.record_batch(
        {
            "doc_id": [1],
            "text_hash": [1],
            "text": [generate_text(random.Random(0), 50_000).encode()],
        }
    )
    (block,) = repeats._blocks(iter([batch]), length=400, shards=20)
    assert np.bincount(block.shards).max() < 0.07 * len(block.shards)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            removed_mask[pos : pos + length] |= (
                window_counts[text[pos : pos + length]] > 1
            )
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


@pytest.mark.parametrize(
    ("length", "piece_bytes"), [(400, 256 << 10), (400, 1_500), (31, 200), (8, 5_000)]
)
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, piece_bytes):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece_bytes)
    rng = random.Random(length)
    passage = generate_text(rng, 90, "cc")
    original = generate_text(rng, 600, "bb")
    intra_doc_repeat = generate_text(rng, 100)
    at_threshold = generate_text(rng, 200)[:length]
    below_threshold = generate_text(rng, 200)[: length - 1]
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))}{passage}{generate_text(rng, rng.randint(0, 40))}"
        for _ in range(30)
    ]
    texts += [apply_random_edits(rng, original, 6) for _ in range(6)]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        f"{intra_doc_repeat} and again {intra_doc_repeat}",
        generate_text(rng, 20_000),
    ]
    # These two halves would form a repeated window only if matches crossed document boundaries.
    texts += [
        at_threshold[: length // 2],
        at_threshold[length // 2 :],
        "z" * length,
        "y" * (length + 1),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, passage),
        *[(7, generate_text(rng, 100))] * 2,
    ]

    result = remove_repeats(documents(spark, rows), length).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(brute_force_repeats(rows, length))
    assert {(row.text_hash, row["odd.name"]) for row in result} == {("extra", "extra")}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "nothing here comes twice")]])
def test_removes_nothing_without_repeats(spark, rows):
    result = remove_repeats(documents(spark, rows), 10).collect()
    assert [(row.removed, bytes(row.kept)) for row in result] == [
        ([], (text or "").encode()) for _, text in rows
    ]
