"""Language identification using a byte-level convolutional network trained on labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from twinsift.arguments import validate_integer
from twinsift.functions.text import lower_case
from twinsift.llm.arrays import flatten_bytes
from twinsift.llm.byte_network import (
    STRIDE,
    WINDOW_BYTES,
    ByteNetwork,
    byte_windows,
    covering_windows,
    train_network,
)
from twinsift.llm.corpus import limit_arrow_batch_size
from twinsift.llm.spelling import (
    ByteNgramModel,
    fit_byte_ngram_model,
    count_letter_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_WINDOWS_PER_DOCUMENT = 4
_WINDOWS_PER_BATCH = 8192


class LanguageModel(NamedTuple):
    """Language classifier. ``languages`` is in class order; if it is empty, ``network`` and ``spelling`` are None."""

    languages: list[str]
    network: ByteNetwork | None
    spelling: ByteNgramModel | None = None

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict each text's most likely language and its probability, as a byte-weighted mean over all windows."""
        # Class 0 (undetermined) is predicted only for texts with no windows.
        class_scores = np.zeros((len(texts), 1 + len(self.languages)))
        for text_idx, windows, sizes in self._windows(texts):
            np.add.at(
                class_scores[:, 1:],
                text_idx,
                self.network.probabilities(windows) * sizes[:, None],
            )
        languages = pa.array([UNDETERMINED, *self.languages]).take(
            class_scores.argmax(axis=1)
        )
        scores = class_scores.max(axis=1) / np.maximum(class_scores.sum(axis=1), 1e-9)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    def known_shares(self, texts: pa.Array) -> pa.Array:
        """Return the fraction of each text's letters in windows that match a known language; null if no windows."""
        n_known = np.zeros(len(texts))
        n_letters = np.zeros(len(texts))
        null_mask = np.ones(len(texts), bool)
        for text_idx, windows, _ in self._windows(texts):
            letter_counts = count_letter_bytes(windows[:, :STRIDE])
            predicted_classes = self.network.probabilities(windows).argmax(axis=1)
            np.add.at(
                n_known,
                text_idx,
                letter_counts * self.spelling.accepts(windows, predicted_classes),
            )
            np.add.at(n_letters, text_idx, letter_counts)
            null_mask[text_idx] = False
        return pa.array(n_known / np.maximum(n_letters, 1), mask=null_mask)

    def _windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of windows covering the texts, as (text indices, window bytes, non-overlapping byte counts)."""
        data, offsets = flatten_bytes(texts)
        all_text_idx, all_starts = covering_windows(offsets)
        for i in range(0, len(all_text_idx) if self.network else 0, _WINDOWS_PER_BATCH):
            text_idx = all_text_idx[i : i + _WINDOWS_PER_BATCH]
            starts = all_starts[i : i + _WINDOWS_PER_BATCH]
            base, ends = starts[0], offsets[text_idx + 1]
            windows = byte_windows(
                data[base : starts[-1] + WINDOW_BYTES], starts - base, ends - base
            )
            yield text_idx, windows, np.minimum(ends - starts, STRIDE)


def fit_languages(
    docs: DataFrame, max_documents: int = 8_000, steps: int = 800
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``max_documents`` rows are sampled by text hash, roughly balanced across languages. Only four windows per
    document are collected to the driver. The model does not depend on partitioning or row order.
    """
    validate_integer(max_documents, "max_documents", least=1)
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", col("text").cast("binary")
    )
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel([], None)

    count_by_lang = create_map(*(lit(part) for pair in counts.items() for part in pair))
    rank = pmod(xxhash64("text"), 2**40) / 2**40 * count_by_lang[col("lang")]
    max_start = greatest(length("text") - STRIDE // 2, lit(1))
    starts = (
        1 + pmod(F.hash("text", lit(i)), max_start)
        for i in range(_WINDOWS_PER_DOCUMENT)
    )
    windows = array(*(substring("text", start, WINDOW_BYTES) for start in starts))
    ranked = labelled.select(rank.alias("rank"), "lang", windows.alias("windows"))
    sample = (
        ranked.filter(col("rank") < max_documents)
        .distinct()
        .orderBy(*ranked.columns)
        .take(max_documents)
    )
    if not sample:
        return LanguageModel([], None)

    languages, classes = np.unique(
        [row.lang for row in sample for _ in row.windows], return_inverse=True
    )
    data, offsets = flatten_bytes(
        pa.array([bytes(window) for row in sample for window in row.windows])
    )
    examples = byte_windows(data, offsets[:-1], offsets[1:])
    ngram_model = fit_byte_ngram_model(
        examples, classes, np.arange(len(classes)) // _WINDOWS_PER_DOCUMENT
    )
    return LanguageModel(
        languages.tolist(), train_network(examples, classes, steps), ngram_model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` (0 to 1), using the full text as the only input.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. Rows are classified independently, without a shuffle. Existing
    ``lang_pred`` and ``score`` columns are overwritten; other columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose fraction of letters in known languages is at least ``min_score``.

    Each window is compared with a language-neutral background model, so unknown languages and gibberish are dropped
    even if the model was trained on few languages. Scoring is case-insensitive. Texts that
    :func:`identify_languages` labels ``und`` are always dropped.
    """

    def known_shares(texts: pa.Array) -> pa.Array:
        return model.known_shares(texts)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        arrow_udf(known_shares, "double")(
            lower_case(_blank_if_no_letters()).cast("binary")
        )
        >= min_score
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _blank_if_no_letters() -> Column:
    return when(_has_letter(), col("text")).otherwise("")


def _predict_language(model: LanguageModel) -> Column:
    def identify(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    return arrow_udf(identify, "lang_pred string, score double")(
        _blank_if_no_letters().cast("binary")
    )
