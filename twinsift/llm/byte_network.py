"""A small convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, convolutional filters of several widths, global max pooling and a softmax
classifier (Kim, 2014, applied to bytes instead of words).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from twinsift.llm.arrays import ASCII_LOWER, expand_ranges

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
# Windows start every STRIDE bytes and overlap just enough to apply the widest filter once at every position.
STRIDE = 64
WINDOW_BYTES = STRIDE + max(FILTER_WIDTHS) - 1

_PADDING = 256
_PATCH_SIZE = max(FILTER_WIDTHS) * EMBEDDING_SIZE
# All filters share one weight matrix; this mask keeps the weights beyond each filter's width at zero.
_IN_FILTER = np.arange(_PATCH_SIZE)[:, None] < EMBEDDING_SIZE * np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)
_BATCH_WINDOWS = 64


def byte_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract a window at each start offset, lowercasing ASCII letters and padding past the end of the text."""
    padded = np.concatenate([ASCII_LOWER[data], np.zeros(WINDOW_BYTES, np.uint8)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts].astype(np.int16)
    windows[np.arange(WINDOW_BYTES) >= (ends - starts)[:, None]] = _PADDING
    return windows


def covering_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each window needed to cover the texts delimited by ``offsets``."""
    text_indices, window_indices = expand_ranges(
        np.zeros(len(offsets) - 1, np.int64), -(-np.diff(offsets) // STRIDE)
    )
    return text_indices, offsets[text_indices] + STRIDE * window_indices


class ByteNetwork(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_filters = (
            np.einsum("nfp,nf->pf", patches[max_positions, rows], grad_pooled)
            * _IN_FILTER
        )
        patch_bytes = windows[
            rows[:, :, None], max_positions[:, :, None] + np.arange(max(FILTER_WIDTHS))
        ].ravel()
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [
                np.bincount(patch_bytes, column, _PADDING + 1)
                for column in grad_patches.T
            ]
        )
        return (
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = (
            sliding_window_view(embedded, _PATCH_SIZE, axis=1)[:, ::EMBEDDING_SIZE]
            .swapaxes(0, 1)
            .copy()
        )
        return patches, (patches.reshape(-1, _PATCH_SIZE) @ self.filters).reshape(
            STRIDE, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network on windows and their zero-based class labels, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    num_filters = _IN_FILTER.shape[1]
    num_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, _IN_FILTER.shape) * _IN_FILTER,
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(windows), size=_BATCH_WINDOWS)
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
