"""Test MinHash fingerprints against the exact Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.llm.test_jaccard_join import shingles
from twinsift.llm.fingerprints import MinHashScheme, fingerprint_documents
from twinsift.sources.literal import create_dataframe


def estimate_similarities(spark, scheme, pairs):
    pairs_df = create_dataframe(spark, pairs, "first string, second string")
    similarity = scheme.likeness(
        scheme.fingerprint(col("first")), scheme.fingerprint(col("second"))
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize(
    "scheme",
    [
        MinHashScheme(),
        MinHashScheme(bins=512, bits=1),
        MinHashScheme(bins=256, bits=16),
    ],
)
@pytest.mark.parametrize("words", [9, 60, 1_500])
def test_estimates_are_accurate_and_unbiased_regardless_of_empty_bins(
    spark, scheme, words
):
    rng = random.Random(words)
    pairs = [
        (
            text := generate_text(rng, words),
            apply_random_edits(rng, text, 1 + words // 12),
        )
        for _ in range(120)
    ]
    exact_similarities = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, scheme, pairs), exact_similarities, strict=True
        )
    ]
    assert abs(mean(errors)) < 0.015 and mean(map(abs, errors)) < 0.05


def test_similarity_of_identical_unrelated_and_empty_texts(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 500)
    long_text = generate_text(rng, 50_000)
    equivalent_pairs = [
        (long_text, long_text),
        ("a b", " a\n\tb "),
        (None, ""),
        ("", " "),
    ]
    dissimilar_pairs = [
        ("a", "b"),
        ("", "a"),
        (f"{prefix} {long_text}", f"{prefix} {generate_text(rng, 50_000)}"),
    ]
    assert estimate_similarities(spark, MinHashScheme(), equivalent_pairs) == [1.0] * 4
    assert max(estimate_similarities(spark, MinHashScheme(), dissimilar_pairs)) < 0.08


def test_edge_case_rows_get_one_fingerprint_per_word_sequence(spark):
    rows = fingerprint_documents(documents(spark, make_edge_case_rows())).collect()
    assert len(rows) == len(make_edge_case_rows()) and {
        len(row.fingerprint) for row in rows
    } == {256}
    pairs = {(tuple(split_words(row.text)), row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_handles_nulls_and_shadowed_columns(spark):
    pairs_df = create_dataframe(
        spark, [("0" * 256, "f" * 256), (None, "0" * 256)], "a string, b string"
    )
    result_df = pairs_df.select(
        col("a").alias("b"), MinHashScheme().likeness(col("a"), col("b"))
    )
    assert [row[1] for row in result_df.collect()] == [0.0, None]
