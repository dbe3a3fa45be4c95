"""Test the Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import compute_component_ids, collect_tuples
from twinsift.llm import jaccard_join as joining
from twinsift.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from twinsift.llm.set_skipping import Bundle, find_linked_sets


def shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(sets, percent):
    return {
        (left_id, right_id, len(left_set & right_set), len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            sorted(sets.items()), 2
        )
        if not left_set.isdisjoint(right_set)
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    corpus = list(EDGE_CASE_TEXTS)
    for n_words, n_copies in ((8, 5), (30, 10), (120, 60), (400, 5)):
        original = generate_text(rng, n_words)
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 25))
            for _ in range(n_copies)
        ]
    for _ in range(40):
        corpus.append(apply_random_edits(rng, corpus[-1], 6))
    passage = generate_text(rng, 60)
    corpus += [f"{passage} {generate_text(rng, rng.randint(1, 16))}" for _ in range(50)]
    # Boundary cases: a Jaccard similarity of 4/5 is exactly at the threshold; 4/6 is below it.
    corpus += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q r s t u v w",
        "p q r s t u v w x y",
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(joining, "BUNDLE_SETS", 3)
    monkeypatch.setattr(joining, "TILE_ENTRIES", 4)


@pytest.mark.parametrize("is_tiny", [False, True])
def test_components_match_brute_force(spark, texts, is_tiny, request):
    if is_tiny:
        request.getfixturevalue("tiny_tasks")
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    component_ids = compute_component_ids(
        link[:2] for link in brute_force_links(sets, 80)
    )
    expected = [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in sets.items()
    ]
    assert (
        sorted(collect_tuples(jaccard_components(documents(spark, texts.items()))))
        == expected
    )


def test_finds_all_links_between_distinct_sets(spark, texts, tiny_tasks):
    sets = {doc_id: shingles(text, 3) for doc_id, text in texts.items()}
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(sets.items())
    }
    members_df, links_df = jaccard_join(
        documents(spark, texts.items()), width=3, percent=60
    )
    assert sorted(collect_tuples(members_df)) == [
        (doc_id, min_id_by_set[shingle_set])
        for doc_id, shingle_set in sets.items()
        if shingle_set
    ]
    assert sorted(collect_tuples(links_df)) == sorted(
        brute_force_links(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 60
        )
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_set_skipping_matches_brute_force(percent):
    rng = random.Random(percent)
    sets = dict(
        enumerate(
            frozenset(rng.sample(range(14), rng.randint(1, 13))) for _ in range(90)
        )
    )
    bundle = Bundle.of(
        np.arange(90),
        np.array([len(elements) for elements in sets.values()]),
        [*map(sorted, sets.values())],
    )
    actual = set(zip(*find_linked_sets(bundle, bundle, percent), strict=True))
    assert actual == {link[:3] for link in brute_force_links(sets, percent)}


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_with_bodies = joining._with_bodies

    def with_bodies_spy(pairs, bundles):
        pair_counts.append(pairs.count())
        return original_with_bodies(pairs, bundles)

    monkeypatch.setattr(joining, "BUNDLE_SETS", 10)
    monkeypatch.setattr(joining, "_with_bodies", with_bodies_spy)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    docs = documents(
        spark,
        ((doc_id, apply_random_edits(rng, original, 2)) for doc_id in range(3_000)),
    )
    assert collect_tuples(
        jaccard_components(docs).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 1_500


def test_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows) - Counter(
        collect_tuples(deduplicated_df.select("doc_id", "text"))
    ) == Counter([(4, "ONE")])


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
