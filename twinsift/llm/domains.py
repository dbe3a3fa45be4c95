"""Soft domain classification with naive Bayes over hashed words, using only built-in DataFrame functions."""

from __future__ import annotations

import math
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    pmod,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from twinsift.arguments import validate_integer
from twinsift.llm.corpus import (
    document_key,
    sample_by_hash,
    let,
    alias_columns,
    text_or_empty,
    split_words,
)
from twinsift.plans.lineage import spool

# These limits cap the broadcast weights (one per bucket and domain) at 128 MB.
MAX_DOMAINS = 64
BUCKETS = 1 << 18


class DomainModel(NamedTuple):
    """A fitted model: domain names, log priors, and log-likelihood ``weights`` for each word hash ``bucket``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    domain_labels: DataFrame,
    max_labelled: int = 50_000,
    smoothing: float = 5.0,
) -> DomainModel:
    """Fit the classifier on documents that have a ``domain`` in ``domain_labels``, joined on ``doc_id``.

    At most ``max_labelled`` labels are sampled by hash, so they can be broadcast to avoid shuffling the text.
    Labels that contain nulls or match no document with words are ignored; a document may have several labels. Each
    domain's word counts are smoothed towards the pooled counts of all domains, so rare words carry little weight.
    """
    labels = (
        domain_labels.select("doc_id", "domain")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = sample_by_hash(
        labels, validate_integer(max_labelled, "max_labelled", least=1)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    words = _explode_word_buckets(examples.select("domain", "text")).filter(
        "bucket IS NOT NULL"
    )
    aggregates = count("*").alias("words"), count_if(col("position") == 0).alias(
        "documents"
    )
    counts = spool(words.groupBy("bucket", "domain").agg(*aggregates))

    totals = sorted(
        counts.groupBy("domain").sum("words", "documents").take(MAX_DOMAINS + 1)
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    total_words, total_docs = (
        sum(total[column] for total in totals) for column in (1, 2)
    )
    weights = [
        log(F.sum(when(col("domain") == domain, col("words")).otherwise(0)) + smoothing)
        - log(F.sum("words") * (domain_words / total_words) + smoothing)
        for domain, domain_words, _ in totals
    ]
    weights_df = counts.groupBy("bucket").agg(
        array(*weights).cast("array<double>").alias("weights")
    )
    return DomainModel(
        [total[0] for total in totals],
        [math.log(total[2] / total_docs) for total in totals],
        weights_df,
    )


def domain_posteriors(
    docs: DataFrame, model: DomainModel, temperature: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens`` and the domain ``posterior`` for each document.

    ``n_tokens`` is the word count. Duplicate rows are collapsed into one document and counted in ``n_rows``. For null
    text or text without words, the posterior equals the prior. A ``temperature`` above 1 scales down the
    log-likelihoods, which softens the posterior.
    """
    keys = document_key()
    words = _explode_word_buckets(docs.select(*alias_columns(keys), "text"))
    # Use fixed-point weights (integer millionths) so the sums do not depend on aggregation order.
    fixed_point_weights = transform(
        "weights", lambda weight: F.round(weight * 1e6).cast("long")
    )
    weighted = words.join(
        broadcast(model.weights.withColumn("weights", fixed_point_weights)),
        "bucket",
        "left",
    )
    sums = (
        coalesce(F.sum(col("weights")[i]), lit(0)) for i in range(len(model.domains))
    )
    scores = weighted.groupBy(*keys).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        count("bucket").alias("words"),
        array(*sums).cast("array<double>").alias("evidence"),
    )
    scale = col("n_rows") * 1e6 * temperature
    logits = array(
        *(
            col("evidence")[i] / scale + log_prior
            for i, log_prior in enumerate(model.log_priors)
        )
    )
    posterior = let(logits.cast("array<double>"), _softmax)
    return scores.select(
        *keys,
        "n_rows",
        expr("words DIV n_rows").alias("n_tokens"),
        posterior.alias("posterior"),
    )


def _softmax(logits: Column) -> Column:
    def normalise(values: Column) -> Column:
        return let(
            aggregate(values, lit(0.0), add),
            lambda total: transform(values, lambda x: x / total),
        )

    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))), normalise
    )


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Explode ``text`` into a ``position`` and hash ``bucket`` per word. Text without words yields one row of nulls."""
    other_columns = [name for name in df.columns if name != "text"]
    words = df.select(
        *other_columns,
        posexplode_outer(split_words(text_or_empty())).alias("position", "word"),
    )
    bucket = when(col("word").isNotNull(), pmod(xxhash64("word"), BUCKETS))
    return words.select(*other_columns, "position", bucket.alias("bucket"))
