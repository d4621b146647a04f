"""A small character-level CNN over a string and its left and right context.

Character embeddings pass through one convolutional layer, followed by max and mean pooling over each of the three
zones. A hidden layer maps the pooled features to log-odds. Variable-length examples are concatenated, so none is
padded to a fixed length or truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from seqlytics.llm.calibration import sigmoid
from seqlytics.llm.texts import counts_to_offsets, parent_indices, slice_bounds

# (left context, string, right context)
Example = tuple[str, str, str]

_SYMBOLS = 128
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 40
_HIDDEN = 32
_NUM_ZONES = 3
_CHARACTERS_AT_ONCE = 1 << 14


class CharCNN(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _encode(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding window of symbols around each character of the examples, and the zone offsets.

    Control characters delimit the string and separate examples. All non-ASCII characters map to one symbol.
    """
    pad = "\0" * (_WIDTH // 2)
    zones = [
        zone
        for before, value, after in examples
        for zone in (pad + before, f"\2{value}\3", after + pad)
    ]
    code_points = np.frombuffer(
        (pad + "".join(zones) + pad).encode("utf-32-le"), np.uint32
    )
    symbols = np.minimum(code_points, _SYMBOLS - 1).astype(np.uint8)
    return sliding_window_view(symbols, _WIDTH), counts_to_offsets(
        [len(zone) for zone in zones]
    )


def _forward_conv(
    network: CharCNN, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    embedded = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    return embedded, np.maximum(embedded @ network.filters + network.filter_bias, 0)


def _forward_head(
    network: CharCNN, maxima: np.ndarray, sums: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the hidden layer's input, its output and the log-odds from each zone's pooled activations."""
    lengths = lengths.astype(sums.dtype)[:, None]
    pooled = np.hstack((maxima, sums / lengths, np.log(lengths) - 3)).reshape(
        len(lengths) // _NUM_ZONES, -1
    )
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return pooled, hidden, hidden @ network.output + network.output_bias


def log_odds(network: CharCNN, examples: Sequence[Example]) -> np.ndarray:
    """Predict the log-odds of each example. Activations are computed in fixed-size chunks to bound memory."""
    results = np.empty(len(examples))
    sizes = np.array([sum(map(len, example)) for example in examples], np.int64)
    for first, last in slice_bounds(sizes, _CHARACTERS_AT_ONCE):
        windows, offsets = _encode(examples[first:last])
        maxima, sums = np.zeros((2, len(offsets) - 1, _FILTERS), network.filters.dtype)
        zone_ids = parent_indices(offsets)
        for start in range(0, len(windows), _CHARACTERS_AT_ONCE):
            chunk = slice(start, start + _CHARACTERS_AT_ONCE)
            zones, starts = np.unique(zone_ids[chunk], return_index=True)
            _, activations = _forward_conv(network, windows[chunk])
            maxima[zones] = np.maximum(
                maxima[zones], np.maximum.reduceat(activations, starts)
            )
            sums[zones] += np.add.reduceat(activations, starts)
        results[first:last] = _forward_head(network, maxima, sums, np.diff(offsets))[-1]
    return results


def gradient(
    network: CharCNN, examples: Sequence[Example], labels: np.ndarray
) -> CharCNN:
    """Compute the gradient of the mean cross-entropy loss over the examples."""
    windows, offsets = _encode(examples)
    lengths = np.diff(offsets)
    zone_ids = parent_indices(offsets)
    embedded, activations = _forward_conv(network, windows)
    maxima = np.maximum.reduceat(activations, offsets[:-1])
    pooled, hidden, logits = _forward_head(
        network, maxima, np.add.reduceat(activations, offsets[:-1]), lengths
    )

    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, network.output) * (hidden > 0)
    d_pooled = (d_hidden @ network.hidden.T).reshape(len(lengths), -1)
    d_max = d_pooled[:, :_FILTERS]
    d_mean = d_pooled[:, _FILTERS:-1] / lengths[:, None].astype(d_pooled.dtype)
    d_activations = (
        d_max[zone_ids] * (activations == maxima[zone_ids]) + d_mean[zone_ids]
    ) * (activations > 0)
    d_embedded = (d_activations @ network.filters.T).reshape(-1, _EMBEDDING)
    symbols = windows.ravel().astype(np.intp)
    return CharCNN(
        embedding=np.column_stack(
            [np.bincount(symbols, column, _SYMBOLS) for column in d_embedded.T]
        ),
        filters=embedded.T @ d_activations,
        filter_bias=d_activations.sum(axis=0),
        hidden=pooled.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=hidden.T @ d_logits,
        output_bias=d_logits.sum(keepdims=True),
    )


def init_network(rng: np.random.Generator) -> CharCNN:
    def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.standard_normal((fan_in, *output_dims), np.float32) / fan_in**0.5

    return CharCNN(
        embedding=rng.standard_normal((_SYMBOLS, _EMBEDDING), np.float32) / 2,
        filters=init_weights(_WIDTH * _EMBEDDING, _FILTERS),
        filter_bias=np.zeros(_FILTERS, np.float32),
        hidden=init_weights(_NUM_ZONES * (2 * _FILTERS + 1), _HIDDEN),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=init_weights(_HIDDEN),
        output_bias=np.zeros(1, np.float32),
    )


def train(
    examples: Sequence[Example],
    labels: np.ndarray,
    steps: int,
    batch_size: int = 48,
    rate: float = 0.02,
    seed: int = 0,
) -> CharCNN:
    """Train a network on boolean labels using Adam, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        grads = gradient(
            network, [examples[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)
    return network
