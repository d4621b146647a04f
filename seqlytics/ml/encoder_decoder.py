"""A sequence-to-sequence LSTM encoder-decoder with attention (Luong et al., 2015) over token ids.

The decoder accesses the source only through attention, which has a diagonal prior and attends to each source token's
embedding as well as the encoder state (Nguyen and Chiang, 2018). Both improve generalisation on small training sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seqlytics.ml import layers
from seqlytics.ml.local_sgd import Weights, iter_chunks

# Marks both the start and the end of a sequence (BOS/EOS). Regular token ids start at 1.
BOUNDARY_TOKEN_ID = 0


def init_translator_weights(
    source_vocab_size: int,
    target_vocab_size: int,
    stride: float,
    units: int,
    seed: int = 0,
) -> Weights:
    """Initialise the model weights. ``stride`` is the average number of source tokens per target token."""
    rng = np.random.default_rng(seed)
    return {
        "source": rng.normal(0, 0.1, (source_vocab_size, units)),
        "encoder": layers.init_lstm_gates(rng, units, units),
        "target": rng.normal(0, 0.1, (target_vocab_size, units)),
        "decoder": layers.init_lstm_gates(rng, units, units),
        "query": np.zeros((units + 1, 2 * units)),
        "output": np.zeros((3 * units + 1, target_vocab_size)),
        "stride": np.array([stride]),
    }


def _encode(
    weights: Weights, sources: np.ndarray, dropout: layers.Dropout
) -> layers.Layer:
    """Return each source token's embedding concatenated with its encoder state, and the backward function."""
    embeddings, source_backward = layers.embedding(weights["source"], sources)
    dropout_mask = dropout(embeddings.shape)
    states, encoder_backward = layers.lstm(
        weights["encoder"], embeddings * dropout_mask
    )

    def backward(grad_memory: np.ndarray) -> Weights:
        grad_embeddings, grad_states = np.split(grad_memory, 2, axis=2)
        grad_gates, grad_inputs = encoder_backward(grad_states)
        return {
            "encoder": grad_gates,
            "source": source_backward(grad_embeddings + grad_inputs * dropout_mask)[0],
        }

    return np.concatenate([embeddings, states], axis=2), backward


def _diagonal_prior(
    weights: Weights, lengths: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return a Gaussian log-prior for attention, with shape (batch, target step, source position).

    With each target step, its centre advances by the stride and its variance grows.
    """
    positions = np.arange(lengths.max() + 1)
    stride = weights["stride"][0]
    lengths = lengths[:, None, None]
    centres = np.minimum((steps[:, None] + 0.5) * stride - 0.5, lengths)
    return np.where(
        positions <= lengths,
        -((positions - centres) ** 2) / (stride**2 * (1 + steps[:, None] / 4)),
        -np.inf,
    )


def translation_loss(
    weights: Weights, rows: pa.RecordBatch, dropout: layers.Dropout
) -> tuple[float, Callable]:
    """Return the per-token cross-entropy of ``target`` given ``source``, and a function computing its gradients.

    Uses teacher forcing and includes the end-of-sequence token.
    """
    (sources, source_lengths), (targets, target_lengths) = layers.padded(
        rows["source"], 1
    ), layers.padded(rows["target"], 1)
    steps = np.arange(targets.shape[1])
    memory, memory_backward = _encode(weights, sources, dropout)
    decoder_inputs, target_backward = layers.embedding(
        weights["target"], np.roll(targets, 1, axis=1)
    )
    input_dropout_mask = dropout(decoder_inputs.shape)
    states, decoder_backward = layers.lstm(
        weights["decoder"], decoder_inputs * input_dropout_mask
    )
    queries, query_backward = layers.dense(weights["query"], states)
    context, attention_backward = layers.attention(
        queries, memory, _diagonal_prior(weights, source_lengths, steps)
    )

    token_mask = steps <= target_lengths[:, None]
    features = np.concatenate([states, context], axis=2)
    output_dropout_mask = dropout(features[token_mask].shape)
    logits, output_backward = layers.dense(
        weights["output"], features[token_mask] * output_dropout_mask
    )
    token_weights = np.repeat(
        rows["weight"].to_numpy() / (target_lengths + 1), target_lengths + 1
    )
    loss, grad_logits = layers.cross_entropy(logits, targets[token_mask], token_weights)

    def compute_gradients() -> Weights:
        grads = {}
        grad_features = np.zeros(features.shape)
        grads["output"], grad_token_features = output_backward(grad_logits)
        grad_features[token_mask] = grad_token_features * output_dropout_mask
        grad_states, grad_context = np.split(grad_features, [states.shape[2]], axis=2)
        grad_queries, grad_memory = attention_backward(grad_context)
        grads["query"], grad_query_inputs = query_backward(grad_queries)
        grads["decoder"], grad_decoder_inputs = decoder_backward(
            grad_states + grad_query_inputs
        )
        return (
            grads
            | {"target": target_backward(grad_decoder_inputs * input_dropout_mask)[0]}
            | memory_backward(grad_memory)
        )

    return loss, compute_gradients


def greedy_decode(weights: Weights, sequences: pa.Array) -> list[list[int]]:
    """Decode greedily until the end-of-sequence token or twice the target length implied by the stride."""
    sources, lengths = layers.padded(sequences, 1)
    memory = _encode(weights, sources, layers.no_dropout)[0]
    max_lengths = np.ceil(2 * lengths / weights["stride"])
    state = cell = np.zeros((len(sequences), weights["target"].shape[1]))
    tokens = np.full(len(sequences), BOUNDARY_TOKEN_ID)
    is_active = max_lengths > 0
    decoded = [[] for _ in range(len(sequences))]
    for step in range(int(max_lengths.max())):
        state, cell, _ = layers.lstm_step(
            weights["decoder"], weights["target"][tokens], state, cell
        )
        queries = layers.dense(weights["query"], state[:, None])[0]
        context = layers.attention(
            queries, memory, _diagonal_prior(weights, lengths, np.array([step]))
        )[0]
        tokens = layers.dense(weights["output"], np.hstack([state, context[:, 0]]))[
            0
        ].argmax(axis=1)
        is_active &= (tokens != BOUNDARY_TOKEN_ID) & (step < max_lengths)
        if not is_active.any():
            break
        for row in np.flatnonzero(is_active):
            decoded[row].append(int(tokens[row]))
    return decoded


def translate_ids(weights: Weights, source_col: str) -> Column:
    """Translate a column of short source id arrays into target id arrays. An empty array yields an empty array."""

    def translate(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                ids
                for chunk in iter_chunks(sequences)
                for ids in greedy_decode(weights, chunk)
            ],
            pa.list_(pa.int32()),
        )

    return F.arrow_udf(translate, "array<int>")(source_col)
