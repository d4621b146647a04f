"""An LSTM (Hochreiter and Schmidhuber, 1997) binary classifier for short multivariate sequences.

An epoch is one pass over all examples. Each record batch runs minibatch Adam from the same starting weights, and the
results are averaged, weighted by example count (local SGD; Stich, 2019). Examples are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.ml.layers import init_lstm_gates, lstm, sigmoid
from seqlytics.ml.local_sgd import EpochLosses
from seqlytics.operators.bounded import to_arrow_lists, to_numpy_matrix, sum_in_chunks

_MINIBATCH_SIZE = 32


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute the matrix product so that equal rows round identically, regardless of their position."""
    return np.vecdot(rows[:, None], np.ascontiguousarray(matrix.T))


def to_sequence_array(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of fixed-length nested lists to an array of shape (examples, steps, signals)."""
    steps = to_numpy_matrix(lists.flatten())
    return steps.reshape(len(lists), -1, steps.shape[1])


@dataclass(frozen=True)
class LSTMNetwork:
    """A single-layer LSTM classifier.

    ``weights`` holds the flattened matrix of the four gates (input, hidden state and bias), then the output layer.
    """

    signals: int
    units: int
    weights: np.ndarray

    @classmethod
    def drawn(cls, signals: int, units: int, seed: int = 0) -> LSTMNetwork:
        rng = np.random.default_rng(seed)
        gates = init_lstm_gates(rng, signals, units)
        return cls(
            signals,
            units,
            np.concatenate([gates.ravel(), rng.normal(0, units**-0.5, units), [0]]),
        )

    def _layers(self) -> tuple[np.ndarray, np.ndarray]:
        gates, output_weights = np.split(self.weights, [-self.units - 1])
        return gates.reshape(-1, 4 * self.units), output_weights

    def _read(self, sequences: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Run the forward pass and return the final hidden state with a bias term, and the backward function."""
        states, backward = lstm(self._layers()[0], sequences, _times)
        return np.hstack([states[:, -1], np.ones((len(sequences), 1))]), backward

    def margins(self, sequences: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1."""
        return np.vecdot(self._read(sequences)[0], self._layers()[1])

    def losses(self, sequences: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, (1 - 2 * labels) * self.margins(sequences))

    def gradients(
        self, sequences: np.ndarray, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and input gradients of the summed loss, or of the probability if ``labels`` is None."""
        output_weights, (final_state, backward) = self._layers()[1], self._read(
            sequences
        )
        probs = sigmoid(np.vecdot(final_state, output_weights))
        grad_margin = probs * (1 - probs) if labels is None else probs - labels
        grad_states = np.zeros((*sequences.shape[:2], self.units))
        grad_states[:, -1] = grad_margin[:, None] * output_weights[:-1]
        grad_gates, grad_inputs = backward(grad_states)
        return np.append(grad_gates, grad_margin @ final_state), grad_inputs

    def explain(self, sequence: str) -> Column:
        """Return a struct of the class 1 ``probability`` and its ``gradients`` per signal, averaged over time steps."""

        def explain_batch(lists: pa.Array) -> pa.Array:
            sequences = to_sequence_array(lists)
            fields = pa.array(sigmoid(self.margins(sequences))), to_arrow_lists(
                self.gradients(sequences)[1].mean(axis=1)
            )
            return pa.StructArray.from_arrays(fields, ["probability", "gradients"])

        return F.arrow_udf(
            explain_batch, "struct<probability: double, gradients: array<double>>"
        )(sequence)


def _run_local_epoch(
    network: LSTMNetwork,
    rate: float,
    decay: float,
    seed: list[int],
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Run one epoch of minibatch Adam on a record batch.

    Return the training and validation counts and summed losses from before the update, followed by the updated
    weights multiplied by the number of training examples.
    """
    sequences = to_sequence_array(batch["sequence"])
    labels = batch["label"].to_numpy()
    is_train = batch["is_train"].to_numpy(zero_copy_only=False)
    losses = network.losses(sequences, labels)
    train_indices = np.random.default_rng(seed).permutation(np.flatnonzero(is_train))
    first_moment = second_moment = 0
    for step, start in enumerate(
        range(0, len(train_indices), _MINIBATCH_SIZE), start=1
    ):
        rows = train_indices[start : start + _MINIBATCH_SIZE]
        gradient = (
            network.gradients(sequences[rows], labels[rows])[0] / _MINIBATCH_SIZE
            + decay * network.weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        network = replace(network, weights=network.weights - rate * update)
    stats = [
        len(train_indices),
        losses[is_train].sum(),
        len(labels) - len(train_indices),
        losses[~is_train].sum(),
    ]
    return np.append(stats, len(train_indices) * network.weights)


def train_network(
    examples: DataFrame,
    network: LSTMNetwork,
    max_epochs: int = 30,
    patience: int = 3,
    rate: float = 0.01,
    decay: float = 1e-3,
    seed: int = 0,
) -> tuple[LSTMNetwork, list[EpochLosses]]:
    """Train with early stopping and return the best network and the loss history.

    ``examples`` must be materialized, with ``sequence``, ``label`` and ``is_train`` columns. Rows where ``is_train`` is
    false form the validation set. Training stops after ``patience`` epochs without improvement in validation loss, or
    in training loss if there is no validation set.
    """
    best_network = network
    best_loss = np.inf
    best_epoch = 0
    history = []
    for epoch in range(max_epochs + 1):
        run_epoch = partial(_run_local_epoch, network, rate, decay, [seed, epoch])
        totals = sum_in_chunks(examples, run_epoch, (4 + len(network.weights),))
        (num_train, train_loss, num_val, val_loss), weight_sums = (
            totals[:4].tolist(),
            totals[4:],
        )
        history.append(
            EpochLosses(
                epoch, train_loss / num_train, val_loss / num_val if num_val else None
            )
        )
        if (monitored_loss := val_loss if num_val else train_loss) < best_loss:
            best_network = network
            best_loss = monitored_loss
            best_epoch = epoch
        elif epoch - best_epoch >= patience:
            break
        network = replace(network, weights=weight_sums / num_train)
    return best_network, history
