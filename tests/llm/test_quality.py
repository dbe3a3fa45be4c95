"""Test quality statistics and scores against a Python reference, and filtering on synthetic held-out low-quality text."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpora import make_edge_case_rows, documents, generate_text, split_words
from tests.support import collect_tuples
from twinsift.llm.quality import fit_quality_model, evaluate_quality, filter_by_quality


def compute_expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(
            rng.choices(["a ", "b ", "😀#", "\n", "\r\n", " \n"], k=rng.randint(0, 90))
        )
        for _ in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*noisy_texts, generate_text(rng, 60_000) * 2], 100),
    ]
    docs = documents(spark, rows)
    quality_df = evaluate_quality(docs, fit_quality_model(docs, docs.limit(0)))
    actual = collect_tuples(quality_df.drop("text_hash", "score", "kept"))
    assert Counter(actual) == Counter(
        (doc_id, *compute_expected_statistics(text)) for doc_id, text in set(rows)
    )
    assert quality_df.filter("score != 0 OR kept = base_failed").count() == 0


def test_score_is_mean_log_likelihood_ratio(spark):
    texts = ["a b a c", "a b b", "c c d", "d"]
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(sum(ngrams[:2], []))
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 4)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 4)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, enumerate(texts))
    scored_rows = (
        evaluate_quality(docs, fit_quality_model(docs, docs.filter("doc_id < 2")))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        sum(map(log_ratios.get, doc_ngrams)) / len(doc_ngrams) for doc_ngrams in ngrams
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected, abs=1e-6)


def test_filter_drops_only_low_quality_unlabelled_text(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 150) for _ in range(400)] + [
        generate_text(rng, 150).replace(" ", " | ") for _ in range(30)
    ]
    docs = documents(spark, [*enumerate(texts), (399, texts[399])])
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id < 200"), max_trusted=120)
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(400), 399]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, fit_quality_model(docs, docs)).collect() == []
