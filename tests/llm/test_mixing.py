"""Test domain classifier accuracy on held-out data and mixing rates against target token totals."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    split_words,
)
from twinsift.llm.domains import domain_posteriors, fit_domains
from twinsift.llm.mixing import fit_mixture, resample


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=1_500)
    labelled_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40), language), language)
        for doc_id, language in enumerate(languages)
    ]
    # Out-of-vocabulary words spread these documents' posteriors across all domains.
    return labelled_rows + [
        (doc_id, f"unseen{doc_id} " * 10, None) for doc_id in range(1_500, 1_700)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(docs):
    return fit_domains(
        docs,
        docs.filter("doc_id < 700").selectExpr("doc_id", "lang AS domain"),
        max_labelled=600,
    )


def totals(rates):
    return sum(
        row.rate * row.n_rows * row.n_tokens * np.array(row.posterior) for row in rates
    )


def test_held_out_accuracy(docs, rows, model):
    predictions = domain_posteriors(
        docs.filter("doc_id BETWEEN 700 AND 1499"), model
    ).collect()
    assert sum(
        model.domains[np.argmax(row.posterior)] == rows[row.doc_id][2]
        for row in predictions
    ) >= 0.95 * len(predictions)
    assert all(sum(row.posterior) == pytest.approx(1) for row in predictions)


@pytest.mark.parametrize(
    "targets", [{"aa": 1, "bb": 1, "cc": 2}, {"aa": 0.02, "bb": 0.9, "cc": 0.08}]
)
def test_expected_and_sampled_totals_match_targets(docs, rows, model, targets):
    mixture = fit_mixture(
        docs,
        model,
        targets,
        20_000 / sum(len(split_words(row[1])) for row in rows),
        max_rate=8,
    )
    rates = mixture.rates.collect()
    target_tokens = 20_000 * np.array(list(targets.values())) / sum(targets.values())
    assert all(0 <= row.rate <= 8 and abs(row.copies - row.rate) < 1 for row in rates)
    assert totals(rates) == pytest.approx(target_tokens, abs=60)
    assert list(mixture.expected.values()) == pytest.approx(totals(rates))
    sampled_df = resample(docs, mixture)
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in rates}
    )
    assert sum(row.copies * row.n_tokens for row in rates) == pytest.approx(
        20_000, rel=0.05
    )


def test_infeasible_targets_yield_least_squares_mixture(docs, model):
    mixture = fit_mixture(docs, model, {"cc": 1, "unlearned": 5}, size=30, max_rate=2)
    rates = mixture.rates.collect()
    available_tokens = sum(row.n_tokens * np.array(row.posterior) for row in rates)
    gradient = (totals(rates) - list(mixture.wanted.values())) / available_tokens
    # At the least-squares optimum, any rate with a nonzero gradient must be at the corresponding bound.
    for row in rates:
        rate_gradient = np.dot(row.posterior, gradient)
        assert abs(rate_gradient) < 0.02 or row.rate == (0 if rate_gradient > 0 else 2)


def test_underrepresented_domain_does_not_shrink_majority_domain(docs, model):
    mixture = fit_mixture(docs, model, {"aa": 5, "bb": 1, "cc": 4}, size=0.9)
    assert mixture.expected["aa"] == pytest.approx(mixture.wanted["aa"], rel=0.02)
    assert mixture.expected["bb"] == pytest.approx(mixture.wanted["bb"], rel=0.1)
    assert mixture.expected["cc"] < 0.5 * mixture.wanted["cc"]


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    rates = fit_mixture(
        documents(spark, rows), model, {"aa": 1, "bb": 1}, max_steps=3
    ).rates.collect()
    expected = [
        (doc_id, count, len(split_words(text)))
        for (doc_id, text), count in Counter(rows).items()
    ]
    assert Counter((row.doc_id, row.n_rows, row.n_tokens) for row in rates) == Counter(
        expected
    )
    assert all(0 <= row.rate <= 1 for row in rates)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_keeps_all_rows_when_there_are_no_labels(spark, rows):
    docs = documents(spark, rows)
    mixture = fit_mixture(
        docs, fit_domains(docs, docs.selectExpr("doc_id", "lang AS domain")), {"aa": 1}
    )
    assert resample(docs, mixture).count() == len(rows)
