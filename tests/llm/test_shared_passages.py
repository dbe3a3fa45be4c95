"""Test shared passage detection against a brute-force comparison of all word windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_tuples
from twinsift.llm.shared_passages import find_shared_passages


def brute_force_shared_passages(rows, width):
    tokenized_docs = [tuple((text or "").encode().lower().split()) for _, text in rows]
    windows = [
        [words[pos : pos + width] for pos in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    doc_frequency = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    for words, doc_windows in zip(tokenized_docs, windows, strict=True):
        shared_mask = np.zeros(len(words) + 2, bool)
        for pos, window in enumerate(doc_windows, 1):
            shared_mask[pos : pos + width] |= doc_frequency[window] > 1
        yield np.flatnonzero(np.diff(shared_mask)).reshape(-1, 2).tolist()


@pytest.mark.parametrize(("width", "partitions"), [(51, 3), (51, 1), (8, 3), (1, 3)])
def test_find_shared_passages_matches_brute_force(spark, width, partitions):
    rng = random.Random(width)
    passage = generate_text(rng, 60, "cc")
    other_passage = generate_text(rng, 60)
    original = generate_text(rng, 600, "bb")
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage} {generate_text(rng, rng.randint(0, 40))}"
        for _ in range(200)
    ]
    texts += [apply_random_edits(rng, original, 6) for _ in range(6)]
    texts += [
        f"{passage} {other_passage}",
        f"{other_passage} apart {passage}",
        other_passage.upper().replace(" ", "\n\t"),
        generate_text(rng, 30_000),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, 100),
        (None, passage),
        (None, other_passage),
        *[(7, generate_text(rng, 100))] * 2,
    ]

    expected_spans = dict(
        zip(rows, brute_force_shared_passages(rows, width), strict=True)
    )
    result_df = find_shared_passages(documents(spark, rows, partitions), width).drop(
        "text_hash"
    )
    assert Counter(collect_tuples(result_df)) == Counter(
        (doc_id, *span)
        for (doc_id, _), doc_spans in expected_spans.items()
        for span in doc_spans
    )


def test_passage_requires_over_fifty_consecutive_words_in_two_documents(spark):
    rng = random.Random(0)
    long, short, intra_doc_repeat, split_passage = (
        generate_text(rng, size).split() for size in (51, 50, 60, 60)
    )
    texts = [
        ["a", *long, "b"],
        long,
        ["c", *short, "d"],
        short,
        intra_doc_repeat * 2,
        split_passage,
        split_passage[:30],
        split_passage[30:],
        long[::-1],
    ]
    result_df = find_shared_passages(
        documents(spark, list(enumerate(map(" ".join, texts))), 1)
    ).drop("text_hash")
    assert sorted(collect_tuples(result_df)) == [(0, 1, 52), (1, 0, 51)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too few words"), (2, "too few words")]]
)
def test_returns_empty_without_full_windows(spark, rows):
    assert find_shared_passages(documents(spark, rows)).isEmpty()
