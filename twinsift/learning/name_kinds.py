"""Classification of first names, surnames and patronymics by character features, to find values in the wrong field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    right,
)

from twinsift.functions.fields import NAME_FIELDS, sum_of
from twinsift.functions.text import to_match_key, char_ngrams
from twinsift.operators.dictionary import count_field_values
from twinsift.plans.lineage import spool
from twinsift.plans.skew import skew_join, spread

# Suffixes are the strongest predictor of a name's kind; character n-grams add robustness to typos in the suffix.
ENDING_LENGTHS = (1, 2, 3, 4, 5, 6, 7)
NGRAM_SIZE = 4
# Additive smoothing: the pseudocount, in spellings, added to every feature count.
_SMOOTHING = 0.5


def fit_name_kind_model(dictionary: DataFrame) -> DataFrame:
    """Fit a naive Bayes model with one row per ``feature`` and one log-probability column per name kind.

    The kinds are weighted equally, regardless of how many spellings of each the dictionary contains.
    """
    is_kind = {kind: col("name_kind") == kind for kind in NAME_FIELDS}
    class_sizes = dictionary.agg(
        *(count_if(is_kind[kind]).alias(kind) for kind in NAME_FIELDS)
    ).first()
    mean_class_size = sum(class_sizes) / len(class_sizes)
    feature_counts = (
        _extract_features(spread(dictionary, "spelling"))
        .groupBy("feature")
        .agg(
            *(
                (
                    count_if(is_kind[kind])
                    * mean_class_size
                    / max(class_sizes[kind], 1)
                    + _SMOOTHING
                ).alias(kind)
                for kind in NAME_FIELDS
            )
        )
    )
    feature_total = sum_of(map(col, NAME_FIELDS))
    return spool(
        feature_counts.select(
            "feature",
            *(log(col(kind) / feature_total).alias(kind) for kind in NAME_FIELDS),
        )
    )


def misplaced_values(passengers: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the kind of each name value, regardless of its case, script or field, and flag misplaced values."""
    group_columns = ["name_kind", "spelling", "records_count"]
    value_counts = spread(
        count_field_values(passengers).filter("spelling <> ''"), "spelling"
    )
    feature_scores = skew_join(
        _extract_features(value_counts), model, ["feature"], "left"
    )
    # Decimal sums do not depend on summation order, so equal values always get equal scores.
    scores = (
        expr(f"struct(sum(CAST({kind} AS decimal(8,4))) AS score, '{kind}' AS kind)")
        for kind in NAME_FIELDS
    )
    predictions = feature_scores.groupBy(group_columns).agg(
        greatest(*scores)["kind"].alias("predicted_kind")
    )
    return predictions.select(
        col("name_kind").alias("field_name"),
        col("spelling").alias("observed"),
        "records_count",
        "predicted_kind",
        (col("predicted_kind") != col("name_kind")).alias("misplaced"),
    )


def _extract_features(spellings: DataFrame) -> DataFrame:
    """Return one row per feature of each ``spelling``. Every spelling has at least one feature."""
    padded = spellings.withColumn(
        "_text", concat(lit("^"), to_match_key("spelling"), lit("$"))
    )
    text = col("_text")
    suffixes = array(text, *(right(text, lit(length + 1)) for length in ENDING_LENGTHS))
    features = array_union(suffixes, char_ngrams(text, NGRAM_SIZE))
    return padded.select(*spellings.columns, explode(features).alias("feature"))
