"""Test language identification accuracy on held-out data and network gradients against finite differences."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from tests.llm.corpora import SYLLABLES, make_edge_case_rows, documents, generate_text
from tests.support import collect_tuples
from twinsift.llm.byte_network import WINDOW_BYTES, ByteNetwork, train_network
from twinsift.llm.language_id import fit_languages, identify_languages, keep_identified


def make_labelled_rows(seed, n_rows):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 4, 1], k=n_rows)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 80), language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        documents(
            spark,
            [*make_labelled_rows(1, 600), *make_edge_case_rows(), (1, None, "dd")],
        ),
        max_documents=90,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 257, (6, WINDOW_BYTES))
    labels = np.arange(6) % 3
    network = ByteNetwork(
        *(weights.astype(float) for weights in train_network(windows, labels, steps=1))
    )
    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            weights[index] += delta
            losses.append(
                -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.02
        )


def test_held_out_accuracy(spark, model):
    assert model.languages == list(SYLLABLES)
    assert (
        identify_languages(documents(spark, make_labelled_rows(2, 500)), model)
        .filter("lang = lang_pred")
        .count()
        >= 495
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text(rng, 50_000, 'aa')} {generate_text(rng, 150_000, 'bb')}",
                "aa",
            )
        ],
    )
    (row,) = identify_languages(docs, model).collect()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.85


def test_model_is_independent_of_partitioning(spark):
    first_model, second_model = (
        fit_languages(
            documents(spark, make_labelled_rows(4, 200), n_partitions), 50, steps=5
        )
        for n_partitions in (1, 5)
    )
    assert all(map(np.array_equal, first_model.network, second_model.network))


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = documents(spark, make_edge_case_rows())
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == any(map(str.isalpha, row.text or ""))
        )
    filtered_df = keep_identified(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.lang_pred != "und" for row in rows
    )


@pytest.mark.parametrize("learned", [["aa"], ["cc"], ["aa", "cc"], list(SYLLABLES)])
def test_filter_drops_only_unseen_languages_and_gibberish(spark, learned):
    rng = random.Random(5)
    training_rows = [
        (doc_id, generate_text(rng, 60, language), language)
        for doc_id, language in enumerate(learned * 40)
    ]
    texts = [
        (generate_text(rng, rng.randint(5, 80), language), language)
        for language in list(SYLLABLES) * 50
    ]
    texts += [(text.upper(), language) for text, language in texts[:9]]
    # Synthetic gibberish made of random letters.
    texts += [
        ("".join(rng.choices(string.ascii_lowercase + "    ", k=200)), "junk")
        for _ in range(50)
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    filtered_df = keep_identified(docs, fit_languages(documents(spark, training_rows)))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, row in enumerate(texts) if row[1] in learned
    ]


def test_filter_keeps_single_words_and_short_texts_with_hex_key(spark, model):
    # The hex key is a dummy value, not a real credential.
    texts = [
        "ka",
        "Ein.",
        "что",
        "7fed1cc4ba9ef0d3b282c6ad51937740e615fa0c kato miru senno",
    ]
    assert keep_identified(
        documents(spark, list(enumerate(texts))), model
    ).count() == len(texts)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_languages(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "kato")]), untrained_model
    )
    assert collect_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0)]
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
