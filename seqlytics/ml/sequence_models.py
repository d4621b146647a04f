"""Stacked LSTMs for classification and regression on sequences of feature vectors or token ids.

An entity's history may be too long for one task, so it is split into segments. During training, each segment is
weighted by its share of the entity's time steps. At inference, Spark averages the segment logits with the same weights.
Every time step therefore contributes, but the model only sees ordering within a segment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.arrays import array_sum
from seqlytics.ml import layers
from seqlytics.ml.classifiers import class_counts
from seqlytics.ml.local_sgd import EpochLosses, Schedule, Weights, iter_chunks, train
from seqlytics.operators.bounded import to_arrow_lists
from seqlytics.sources.workspace import materialize, release_materialized


def init_network_weights(
    input_dim: int, units: Sequence[int], outputs: int, tokens: int = 0, seed: int = 0
) -> Weights:
    """Initialise a network with one LSTM layer per entry of ``units`` and an all-zero output layer.

    Use one output for regression and several for classification. If ``tokens`` is set, it is the vocabulary size:
    each time step is a token id, mapped to a learned embedding of size ``input_dim``.
    """
    rng = np.random.default_rng(seed)
    weights = {"embedding": rng.normal(0, 0.1, (tokens, input_dim))} if tokens else {}
    for layer_idx, sizes in enumerate(zip([input_dim, *units], units)):
        weights[f"gates_{layer_idx}"] = layers.init_lstm_gates(rng, *sizes)
    return weights | {"output": np.zeros((2 * units[-1] + 1, outputs))}


def forward_pass(
    weights: Weights, sequences: pa.Array, dropout: layers.Dropout = layers.no_dropout
) -> layers.Layer:
    """Run the network on non-empty sequences and return its outputs and backward function.

    The outputs are computed from the top layer's final and mean-pooled hidden states.
    """
    (states, lengths), tape = layers.padded(sequences), []
    for name in list(weights)[:-1]:
        states, layer_backward = (
            layers.embedding if name == "embedding" else layers.lstm
        )(weights[name], states)
        dropout_mask = dropout(states.shape)
        states = states * dropout_mask
        tape.append((name, layer_backward, dropout_mask))
    steps = np.arange(1, states.shape[1] + 1)
    lengths = lengths[:, None]
    pooling = np.stack([steps == lengths, (steps <= lengths) / lengths], axis=1)
    outputs, output_backward = layers.dense(
        weights["output"], (pooling @ states).reshape(len(states), -1)
    )

    def backward(grad_outputs: np.ndarray) -> Weights:
        gradients = {}
        gradients["output"], grad_pooled = output_backward(grad_outputs)
        grad_states = pooling.mT @ grad_pooled.reshape(len(states), 2, -1)
        for name, layer_backward, dropout_mask in reversed(tape):
            gradients[name], grad_states = layer_backward(grad_states * dropout_mask)
        return gradients

    return outputs, backward


def sequence_loss(
    weights: Weights, rows: pa.RecordBatch, dropout: layers.Dropout
) -> tuple[float, Callable]:
    """Return the loss and gradient function for predicting ``label`` from ``sequence``, for ``local_sgd.train``."""
    outputs, backward = forward_pass(weights, rows["sequence"], dropout)
    loss_fn = layers.squared_error if outputs.shape[1] == 1 else layers.cross_entropy
    loss, grad_outputs = loss_fn(
        outputs, rows["label"].to_numpy(), rows["weight"].to_numpy()
    )
    return loss, lambda: backward(grad_outputs)


def predict_outputs(weights: Weights, sequence_col: str) -> Column:
    """Return the network outputs as an array column, given a column of non-empty sequences."""

    def predict_batch(sequences: pa.Array) -> pa.Array:
        # Batch sequences of similar length together to reduce padding.
        order = np.argsort(sequences.value_lengths().to_numpy(), kind="stable")
        outputs = np.vstack(
            [
                forward_pass(weights, chunk)[0]
                for chunk in iter_chunks(sequences.take(order))
            ]
        )
        return to_arrow_lists(outputs[np.argsort(order)])

    return F.arrow_udf(predict_batch, "array<double>")(sequence_col)


def fit_segment_classifier(
    segments: DataFrame,
    entities: DataFrame,
    key: str,
    weights: Weights,
    schedule: Schedule,
) -> tuple[Weights, list[EpochLosses]]:
    """Train a classifier on the 'train' split of ``entities``, with early stopping on the 'validation' split.

    ``entities`` must be materialized and have a ``split`` and a zero-based ``label``. Other splits are ignored.
    ``segments`` has the key, a ``segment_no`` and a ``sequence``. Sample weights give every class the same total
    weight in training, and likewise every entity within a class, regardless of its sequence length.
    """
    counts = class_counts(
        entities.filter("split = 'train'"), "label", weights["output"].shape[1]
    )
    class_weight = F.get(
        F.lit([sum(counts) / count if count else 0.0 for count in counts]), "label"
    )
    lengths = segments.groupBy(key).agg(F.sum(F.size("sequence")).alias("steps"))
    labelled = entities.filter(
        F.col("split").isin("train", "validation") & (class_weight > 0)
    ).join(lengths, key)
    labelled = materialize(
        labelled.select(
            key, "label", "split", (class_weight / F.col("steps")).alias("step_weight")
        )
    )
    examples = segments.join(labelled, key).selectExpr(
        key,
        "segment_no",
        "sequence",
        "label",
        "split = 'train' AS is_train",
        "step_weight * size(sequence) AS weight",
    )
    fitted = train(examples, [key, "segment_no"], sequence_loss, weights, schedule)
    release_materialized(labelled)
    return fitted


def classify_segments(
    segments: DataFrame, entities: DataFrame, key: str, weights: Weights
) -> DataFrame:
    """Add class ``probabilities`` to each entity. Entities without segments get a uniform distribution."""
    scored = segments.select(
        key,
        F.size("sequence").alias("steps"),
        predict_outputs(weights, "sequence").alias("own"),
    )
    classes = range(weights["output"].shape[1])
    # Sum the logits in fixed point (millionths) so the result does not depend on summation order.
    sums = (
        F.sum(F.rint(1e6 * F.get("own", i)).cast("decimal(20)") * F.col("steps"))
        for i in classes
    )
    mean_logits = F.array(
        *(total.cast("double") / F.sum("steps") / 1e6 for total in sums)
    )
    pooled = entities.join(
        scored.groupBy(key).agg(mean_logits.alias("_scores")), key, "left"
    )
    exp_logits = F.array(
        *(F.exp(F.get("_scores", i) - F.array_max("_scores")) for i in classes)
    )
    softmax = F.array(*(F.get("_odds", i) / array_sum("_odds") for i in classes))
    return pooled.withColumn("_odds", exp_logits).select(
        *entities.columns,
        F.when(F.isnull("_scores"), F.lit([1 / len(classes)] * len(classes)))
        .otherwise(softmax)
        .alias("probabilities"),
    )
