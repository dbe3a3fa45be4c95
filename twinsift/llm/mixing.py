"""Corpus resampling to target domain weights, using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r * t * p[d]`` tokens
to domain ``d``. Rates are fitted by projected gradient descent on the squared residuals between those totals and the
targets, each divided by the domain's available tokens. With that weighting, and rates weighted by token count, a step
size of 1 never overshoots. Each step runs one aggregation over all documents and collects only one value per domain.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, pmod, xxhash64

from twinsift.llm.corpus import document_key, repeat_rows
from twinsift.llm.domains import DomainModel, domain_posteriors
from twinsift.plans.lineage import release_spooled, spool

_STEPS_PER_WRITE = 6


class Mixture(NamedTuple):
    """Fitted sampling ``rates``, with the target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has the columns of :func:`twinsift.llm.domains.domain_posteriors`, each document's ``rate``, and
    ``copies``: the rate stochastically rounded using a document hash, so that its expected value equals the rate.
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    size: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate from 0 to ``max_rate`` per document so that domain token proportions match ``targets``.

    Targets are relative weights. Domains without a target get weight 0, and domains unknown to the model are
    ignored. The mixture has ``size`` times the corpus token count. By default it is as large as the data allows: the
    domain with the fewest tokens relative to its weight is targeted in full, at ``max_rate``, and the others are
    scaled proportionally. Fitting starts from uniform rates and stops when no residual exceeds ``tolerance`` times
    the total, when the totals converge, or after ``max_steps``. Infeasible targets produce the closest feasible
    mixture, so an underrepresented domain contributes the tokens it has. If no target domain has tokens, every
    document keeps a rate of 1.

    Null or blank texts have no tokens and get the rate implied by the priors. Ids may be null or non-unique.
    Duplicate rows share a rate and are all counted. Other columns are ignored.
    """
    if (
        (size is not None and size <= 0)
        or max_rate <= 0
        or any(weight < 0 for weight in targets.values())
    ):
        raise ValueError("size and max_rate must be positive and no target negative")
    posteriors = spool(domain_posteriors(docs, model))
    available = _expected_tokens(posteriors, lit(1.0), len(model.domains))
    weights = [
        targets.get(domain, 0) * (tokens >= 1)
        for domain, tokens in zip(model.domains, available, strict=True)
    ]
    target_tokens = (
        _compute_target_tokens(available, weights, size, max_rate)
        if any(weights)
        else available
    )

    rates = _run_gradient_descent(
        posteriors, available, target_tokens, max_rate, tolerance, max_steps
    )
    uniform_noise = pmod(xxhash64(lit(seed), *document_key()), 2**40) / 2**40
    rates = rates.withColumn("copies", floor(col("rate") + uniform_noise))
    expected = _expected_tokens(rates, col("rate"), len(available))
    return Mixture(
        rates,
        *(
            dict(zip(model.domains, tokens, strict=True))
            for tokens in (target_tokens, expected)
        ),
    )


def resample(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row, unchanged, ``copies`` times. The mixture must have been fitted to the same rows."""
    return repeat_rows(docs, mixture.rates, document_key())


def _compute_target_tokens(
    available: list[float], weights: list[float], size: float | None, max_rate: float
) -> list[float]:
    if size is None:
        scale = max_rate * min(
            tokens / weight
            for tokens, weight in zip(available, weights, strict=True)
            if weight
        )
    else:
        scale = size * sum(available) / sum(weights)
    return [scale * weight for weight in weights]


def _expected_tokens(docs: DataFrame, rate: Column, n_domains: int) -> list[float]:
    weighted = docs.select(
        (rate * col("n_rows") * col("n_tokens")).alias("tokens"), "posterior"
    )
    sums = (
        F.sum(col("tokens") * col("posterior")[domain]) for domain in range(n_domains)
    )
    # Round to remove floating-point differences caused by partition summation order.
    return (
        [float(f"{total or 0:.9g}") for total in weighted.agg(*sums).first()]
        if n_domains
        else []
    )


def _run_gradient_descent(
    docs: DataFrame,
    available: list[float],
    target_tokens: list[float],
    max_rate: float,
    tolerance: float,
    steps: int,
) -> DataFrame:
    """Fit and add each document's ``rate``, evaluating gradients at the lookahead point ``ahead`` (Nesterov, 1983)."""
    state = docs.withColumns(dict.fromkeys(("rate", "ahead"), lit(min(1.0, max_rate))))
    spooled = ()
    totals = [math.inf] * len(available)
    for step in range(steps):
        prev_totals, totals = totals, _expected_tokens(
            state, col("ahead"), len(available)
        )
        residuals = [
            tokens - target
            for tokens, target in zip(totals, target_tokens, strict=True)
        ]
        grad = sum(
            col("posterior")[i] * (resid / available[i])
            for i, resid in enumerate(residuals)
            if available[i]
        )
        updated = state.withColumn(
            "moved", least(greatest(col("ahead") - grad, lit(0.0)), lit(max_rate))
        )
        lookahead = col("moved") + step / (step + 3) * (col("moved") - col("rate"))
        state = updated.select(
            *docs.columns, col("moved").alias("rate"), lookahead.alias("ahead")
        )
        has_converged = math.dist(prev_totals, totals) <= tolerance * sum(totals) / 20
        if has_converged or all(
            abs(resid) <= tolerance * sum(target_tokens) for resid in residuals
        ):
            break
        if (step + 1) % _STEPS_PER_WRITE == 0:
            state = spool(state)
            release_spooled(*spooled)
            spooled = (state,)
    return state.drop("ahead")
