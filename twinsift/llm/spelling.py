"""Open-set language detection: check whether a byte window matches any of the trained languages.

A classifier can only rank the languages it was trained on. This module scores each language's byte trigram model
against a unigram background model, so the result does not depend on the number of other languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BUCKET_BITS = 20
# Weights of the unigram, bigram and trigram probabilities when predicting the next byte.
_INTERPOLATION_WEIGHTS = (0.1, 0.3, 0.6)
# The background model uses the language's unigram probability, floored at 1 / _ALPHABET_SIZE.
_ALPHABET_SIZE = 32
# Prior odds for each window, so that a single unusual word does not get a text rejected.
_PRIOR_ODDS = 100
# Always accept windows within this many median absolute deviations of the language's median held-out score.
_NUM_STD_DEVS = 4
# Padding and all ASCII bytes other than a-z map to symbol 0, the word separator.
_BYTE_TO_SYMBOL = np.array(
    [code * (ord("a") <= code <= ord("z") or 128 <= code < 256) for code in range(257)],
    np.uint32,
)


class ByteNgramModel(NamedTuple):
    """Hashed byte n-gram ``counts`` (n = 1 to 3), with per-language byte totals and log-odds thresholds."""

    counts: np.ndarray
    totals: np.ndarray
    floors: np.ndarray

    def accepts(self, windows: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Return whether each window meets its ``predicted`` language's threshold or has log odds >= 0 for another."""
        accepted = self.log_odds(windows, predicted) >= self.floors[predicted]
        for language in range(len(self.floors)):
            remaining = np.flatnonzero(~accepted & (predicted != language))
            accepted[remaining] = (
                self.log_odds(windows[remaining], np.full(len(remaining), language))
                >= 0
            )
        return accepted

    def log_odds(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each window's log odds of its language vs. the background, averaged over letters and word ends."""
        symbols = _encode_symbols(windows)
        unigrams, bigrams, trigrams = (
            self.counts.take(buckets) for buckets in _runs(symbols, labels)
        )
        p_unigram = (unigrams[:, 2:] + 1) / (self.totals[labels, None] + 256)
        p_bigram = _conditional_probability(bigrams[:, 1:], unigrams[:, 1:-1])
        p_trigram = _conditional_probability(trigrams, bigrams[:, :-1])
        odds = (
            _INTERPOLATION_WEIGHTS[0] * p_unigram
            + _INTERPOLATION_WEIGHTS[1] * p_bigram
            + _INTERPOLATION_WEIGHTS[2] * p_trigram
        ) / np.maximum(p_unigram, 1 / _ALPHABET_SIZE)
        word_mask = _word_byte_mask(symbols)
        return (
            np.log(_PRIOR_ODDS) + (np.log(odds) * word_mask).sum(axis=1)
        ) / np.maximum(word_mask.sum(axis=1), 1)


def fit_byte_ngram_model(
    windows: np.ndarray, labels: np.ndarray, text_ids: np.ndarray
) -> ByteNgramModel:
    """Fit the model on byte windows, their language labels and the ids of their source texts.

    The log-odds threshold defaults to 0. Two-fold cross-validation over the texts lowers it for any language
    whose held-out scores do not exceed it by a safe margin, for example when training data is scarce.
    """
    num_languages = labels.max() + 1
    held_out_scores = np.zeros(len(windows))
    for fold in (text_ids % 2 == 0, text_ids % 2 == 1):
        held_out_scores[fold] = _fit_ngram_counts(
            windows[~fold], labels[~fold], num_languages
        ).log_odds(windows[fold], labels[fold])
    model = _fit_ngram_counts(windows, labels, num_languages)
    has_letters = count_letter_bytes(windows) > 0
    for language in np.unique(labels[has_letters]):
        scores = held_out_scores[has_letters & (labels == language)]
        model.floors[language] = min(
            0,
            np.median(scores)
            - _NUM_STD_DEVS * np.median(np.abs(scores - np.median(scores))),
        )
    return model


def count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the a-z and non-ASCII bytes in each window, excluding those adjacent to a digit."""
    return np.count_nonzero(_encode_symbols(windows), axis=1)


def _fit_ngram_counts(
    windows: np.ndarray, labels: np.ndarray, num_languages: int
) -> ByteNgramModel:
    symbols = _encode_symbols(windows)
    word_mask = _word_byte_mask(symbols)
    bucket_ids = np.concatenate(
        [
            buckets[:, -windows.shape[1] :][word_mask]
            for buckets in _runs(symbols, labels)
        ]
    )
    counts = np.bincount(bucket_ids, minlength=1 << _BUCKET_BITS)
    totals = np.bincount(labels, word_mask.sum(1), num_languages)
    return ByteNgramModel(
        counts.astype(np.float32), totals.astype(np.float32), np.zeros(num_languages)
    )


def _encode_symbols(windows: np.ndarray) -> np.ndarray:
    """Map window bytes to symbols, left-padded with two separators for context.

    Letters adjacent to digits, as in keys and codes, also become separators.
    """
    is_digit = np.pad((windows >= ord("0")) & (windows <= ord("9")), ((0, 0), (1, 1)))
    return np.pad(
        _BYTE_TO_SYMBOL.take(windows) * ~(is_digit[:, :-2] | is_digit[:, 2:]),
        ((0, 0), (2, 0)),
    )


def _word_byte_mask(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the window bytes that are letters or word-ending separators."""
    return (symbols[:, 1:-1] | symbols[:, 2:]) > 0


def _runs(symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Return the hash buckets of all unigrams, bigrams and trigrams, salted by n-gram length and language."""
    bigrams = symbols[:, :-1] << 8 | symbols[:, 1:]
    ngrams = symbols, bigrams, bigrams[:, :-1] << 8 | symbols[:, 2:]
    salts = (
        (3 * labels[:, None] + length).astype(np.uint32) * np.uint32(0x85EBCA6B)
        for length in (1, 2, 3)
    )
    return [
        (ngram ^ salt) * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
        for ngram, salt in zip(ngrams, salts, strict=True)
    ]


def _conditional_probability(
    ngram_counts: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    return np.minimum(ngram_counts, context_counts) / np.maximum(context_counts, 1)
