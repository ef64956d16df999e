"""A convolutional classifier for byte windows, based on Kim (EMNLP 2014).

The network embeds the bytes, applies convolution filters of several widths, max-pools each filter's
activations, and computes class probabilities with a softmax layer. Narrow filters are zero-padded
to the maximum width so that a single matrix multiplication applies them all.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 64
PADDING = 256

_EMBEDDING_SIZE = 8
_FILTER_WIDTHS = np.repeat([2, 3, 4, 5], 16)
_WIDEST = int(_FILTER_WIDTHS.max())
_FILTER_MASK = np.arange(_WIDEST).repeat(_EMBEDDING_SIZE)[:, None] < _FILTER_WIDTHS
# Inference batch size, small enough to keep the activations in the CPU cache.
_BATCH_WINDOWS = 64


class Network(NamedTuple):
    """The model weights, a few tens of kilobytes in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(_FILTER_WIDTHS)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            pooled[batch] = self._responses(_extract_patches(windows[batch])).max(
                axis=0
            )
        return self._head(pooled)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the mean cross-entropy gradient, which flows only through max-pooled patches."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        activations = self._responses(patches)
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        features, d_logits = self._head(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        d_pooled = d_logits @ self.output.T * (features > 0)
        inputs = self.embedding[max_patches].reshape(*d_pooled.shape, -1)
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING_SIZE)
        d_embedding = [
            np.bincount(max_patches.ravel(), grad, PADDING + 1) for grad in d_inputs.T
        ]
        return Network(
            embedding=np.stack(d_embedding, axis=1),
            filters=np.einsum("bfi,bf->if", inputs, d_pooled) * _FILTER_MASK,
            filter_bias=d_pooled.sum(axis=0),
            output=features.T @ d_logits,
            output_bias=d_logits.sum(axis=0),
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one right-padded row per window, holding ``lengths[i]`` bytes from ``starts[i]``."""
    width = WINDOW_BYTES + _WIDEST - 1
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts].astype(
        np.int16
    )
    windows[np.arange(width) >= lengths[:, None]] = PADDING
    return windows


def init_network(n_classes: int, rng: np.random.Generator) -> Network:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        embedding=sample_normal(0.5, PADDING + 1, _EMBEDDING_SIZE),
        filters=sample_normal(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        filter_bias=sample_normal(0, len(_FILTER_WIDTHS)),
        output=sample_normal(0.1, len(_FILTER_WIDTHS), n_classes),
        output_bias=sample_normal(0, n_classes),
    )


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train ``network`` in place on (windows, labels) batches, using Adam with linear LR decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = network.gradient(*next_batch())
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding byte patches of the maximum filter width, indexed by (position, window)."""
    return sliding_window_view(windows, _WIDEST, axis=1).transpose(1, 0, 2)
