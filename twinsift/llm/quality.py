"""Document quality filtering using heuristic rules and an n-gram likelihood ratio of trusted text to the raw corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted to
trusted documents and one to the whole corpus. A document's score is its mean log-likelihood ratio per n-gram between
the two (following Xie, Santurkar, Ma and Liang, 2023). Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    get,
    inline_outer,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from twinsift.arguments import validate_integer
from twinsift.llm.corpus import (
    WORD_PATTERN,
    document_key,
    hash_words,
    sample_by_hash,
    let,
    alias_columns,
    repeat_rows,
    text_or_empty,
    window_hashes,
    split_words,
)
from twinsift.plans.lineage import spool

# Typical text scores about 0. At this threshold, the average n-gram is 14% rarer in trusted text than in the corpus.
MIN_SCORE = -0.15
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Capped because the weights are broadcast, one value per bucket.
MAX_BUCKETS = 1 << 22

_GRAMS = ("word", "pair")
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    """The log-likelihood ratio (``weight``) of each ``bucket`` observed in the corpus."""

    weights: DataFrame
    buckets: int


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 17,
    smoothing: float = 4.0,
    max_trusted: int = 500_000,
) -> QualityModel:
    """Fit bucket weights by counting, in one pass, the n-grams of all documents and of the ``trusted`` ones.

    At most ``max_trusted`` values of ``doc_id`` are sampled by hash from ``trusted``, so they can be broadcast and no
    text is shuffled. ``smoothing`` pseudocounts are added to each trusted bucket and a proportional amount to each
    raw bucket, which keeps the weights of rare n-grams near 0. Without trusted text, all weights are 0.
    """
    if validate_integer(buckets, "buckets", least=1) > MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"buckets must be at most {MAX_BUCKETS}, and smoothing positive"
        )
    ids = sample_by_hash(
        trusted.select("doc_id"), validate_integer(max_trusted, "max_trusted", least=1)
    )
    flagged = docs.select("doc_id", "text").join(
        broadcast(ids.withColumn("is_trusted", lit(1))), "doc_id", "left"
    )
    exploded = _explode_ngrams(
        flagged.select(
            "is_trusted", hash_words(split_words(text_or_empty())).alias("hashes")
        ),
        buckets,
    )
    ngrams = exploded.select(
        "is_trusted", explode_outer(array(*_GRAMS)).alias("bucket")
    )
    count_exprs = count("*").alias("raw"), count("is_trusted").alias("target")
    counts = spool(
        ngrams.filter("bucket IS NOT NULL").groupBy("bucket").agg(*count_exprs)
    )

    raw_total, target_total = counts.agg(F.sum("raw"), F.sum("target")).first()
    expected = col("raw") * (target_total / raw_total if raw_total else 0.0)
    weight = log((col("target") + smoothing) / (expected + smoothing))
    return QualityModel(counts.select("bucket", weight.alias("weight")), buckets)


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return one row of quality metrics per document, keyed by ``doc_id`` and ``text_hash``.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by five-word windows that occur more than once in the text;
    - ``base_failed``: the text has fewer than ten words, or more than 20% of its words are repeated;
    - ``score``: the mean weight of the text's n-grams, or 0 if it has none;
    - ``kept``: the base rules pass and the score is at least ``min_score``.

    Null text is treated as empty. Ids may be null or non-unique; duplicate rows produce a single result row. Other
    columns are ignored.
    """
    # Scale weights to integer millionths so that the score does not depend on summation order.
    weights = broadcast(
        model.weights.select(
            "bucket", F.round(col("weight") * 1e6).cast("long").alias("weight")
        )
    )
    weighted = _explode_ngrams(_compute_statistics(docs), model.buckets)
    for ngram_col in _GRAMS:
        weighted = weighted.join(
            weights.toDF(ngram_col, f"{ngram_col}_weight"), ngram_col, "left"
        )
    mean = try_divide(
        expr("sum(nvl(word_weight, 0) + nvl(pair_weight, 0))"),
        count("word") + count("pair"),
    )
    scored = weighted.groupBy(*document_key(), *_STATISTICS).agg(
        coalesce(mean / 1e6, lit(0.0)).alias("score")
    )
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("score") >= min_score)}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, that :func:`evaluate_quality` marks as ``kept``."""
    metrics = evaluate_quality(docs, model, min_score)
    return repeat_rows(
        docs, metrics.withColumn("copies", col("kept").cast("int")), document_key()
    )


def _explode_ngrams(df: DataFrame, buckets: int) -> DataFrame:
    """Explode ``hashes`` into one row per word, with the buckets of the unigram and bigram starting at that word.

    An empty array produces a single row with null buckets.
    """
    other_cols = df.drop("hashes").columns
    next_hashes = F.slice("hashes", 2, size("hashes")).alias("following")
    bigrams = df.select(
        *other_cols,
        inline_outer(arrays_zip("hashes", next_hashes)).alias("own", "next"),
    )
    bigram_bucket = when(
        col("next").isNotNull(), pmod(xxhash64("own", "next"), buckets)
    )
    return bigrams.select(
        *other_cols, pmod("own", buckets).alias("word"), bigram_bucket.alias("pair")
    )


def _compute_statistics(docs: DataFrame) -> DataFrame:
    """Return the document key, text statistics and word ``hashes`` for each row."""
    keys = document_key()
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = docs.select(
        *alias_columns(keys),
        split_words(text_or_empty()).alias("words"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        let(lines, lambda arr: size(arr) - size(array_distinct(arr))).alias(
            "n_dup_lines"
        ),
    )
    word_cols = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "hashes": hash_words("words"),
    }
    windowed = tokenized.withColumns(word_cols).withColumn(
        "windows", window_hashes(col("hashes"), REPEAT_WINDOW)
    )
    stats = windowed.withColumn("n_repeat_words", _count_repeated_words(col("windows")))
    return stats.select(
        *keys, *(col(name).cast("long") for name in _STATISTICS), "hashes"
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows with duplicate hashes. Sorting avoids quadratic cost on long texts.

    Primitive values sort fastest, so candidates are first found by packing half of each hash and the window's start
    position into one long, then verified against the full hash.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(arr: Column) -> Column:
            return F.filter(
                arr,
                lambda item, i: key(item).isin(
                    *(key(get(arr, i + offset)) for offset in (-1, 1))
                ),
            )

        return let(sort_array(items), keep_adjacent_duplicates)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed = transform(windows, lambda window, i: shiftleft(window, 32) + i)
    candidates = transform(
        find_duplicates(packed, lambda x: shiftright(x, 32)),
        lambda x: x.bitwiseAND(2**31 - 1),
    )
    indexed = transform(
        candidates.cast("array<int>"),
        lambda i: struct(windows[i].alias("hash"), i.alias("start")),
    )
    n_repeated = let(
        sort_array(find_duplicates(indexed, lambda window: window["hash"])["start"]),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), n_repeated).otherwise(0)
