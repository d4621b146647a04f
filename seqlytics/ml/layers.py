"""Recurrent network layers that operate on minibatches of shape (batch, time step, feature).

Each layer returns its output and a backward function, which maps the output gradient to the gradients with respect to
the layer's arguments, in order. Short sequences are right-padded, so padding cannot affect valid time steps.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from seqlytics.operators.bounded import to_numpy_matrix

Layer = tuple[np.ndarray, Callable]

# Returns the multiplicative dropout mask for an array of the given shape during training.
Dropout = Callable[[tuple[int, ...]], np.ndarray | float]


def no_dropout(shape: tuple[int, ...]) -> float:
    return 1.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def padded(sequences: pa.Array, extra_steps: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad sequences of token ids or fixed-size feature vectors. Return the padded array and original lengths."""
    lengths = sequences.value_lengths().to_numpy()
    flat = sequences.flatten()
    values = to_numpy_matrix(flat) if pa.types.is_nested(flat.type) else flat.to_numpy()
    steps = np.zeros(
        (len(sequences), lengths.max() + extra_steps, *values.shape[1:]), values.dtype
    )
    steps[np.arange(steps.shape[1]) < lengths[:, None]] = values
    return steps, lengths


def embedding(table: np.ndarray, ids: np.ndarray) -> Layer:
    def backward(grad_rows: np.ndarray) -> tuple[np.ndarray, None]:
        grad_table = np.zeros_like(table)
        np.add.at(grad_table, ids, grad_rows)
        return grad_table, None

    return table[ids], backward


def dense(matrix: np.ndarray, inputs: np.ndarray) -> Layer:
    """Apply a fully connected layer along the last axis. The last row of ``matrix`` is the bias."""
    rows = inputs.reshape(-1, inputs.shape[-1])

    def backward(grad_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_rows = grad_outputs.reshape(len(rows), -1)
        return np.vstack([rows.T @ grad_rows, grad_rows.sum(axis=0)]), (
            grad_rows @ matrix[:-1].T
        ).reshape(inputs.shape)

    return (rows @ matrix[:-1] + matrix[-1]).reshape(*inputs.shape[:-1], -1), backward


def init_lstm_gates(
    rng: np.random.Generator, input_size: int, units: int
) -> np.ndarray:
    """Initialise the input, recurrent and bias weights of the four LSTM gates. The forget gate bias starts at 1."""
    gates = rng.normal(
        0, (input_size + units) ** -0.5, (input_size + units + 1, 4, units)
    )
    gates[-1] = [[0], [1], [0], [0]]
    return gates.reshape(-1, 4 * units)


def lstm_step(
    gates: np.ndarray,
    step_input: np.ndarray,
    state: np.ndarray,
    prev_cell: np.ndarray,
    times: Callable = np.matmul,
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Run one LSTM step and return the next hidden state, the next cell state and a cache for the backward pass."""
    inputs = np.hstack([step_input, state, np.ones((len(step_input), 1))])
    preactivations = (
        times(inputs, gates).reshape(len(step_input), 4, -1).swapaxes(0, 1).copy()
    )
    (input_gate, forget_gate, output_gate), candidate = sigmoid(
        preactivations[:3]
    ), np.tanh(preactivations[3])
    cell = forget_gate * prev_cell + input_gate * candidate
    tanh_cell = np.tanh(cell)
    return (
        output_gate * tanh_cell,
        cell,
        (inputs, input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell),
    )


def lstm(gates: np.ndarray, steps: np.ndarray, times: Callable = np.matmul) -> Layer:
    """Apply an LSTM (Hochreiter and Schmidhuber, 1997), outputting the hidden state at every time step."""
    state = cell = np.zeros((len(steps), gates.shape[1] // 4))
    states = np.empty((*steps.shape[:2], state.shape[1]))
    caches = []
    input_size = steps.shape[2]
    for t in range(steps.shape[1]):
        state, cell, cache = lstm_step(gates, steps[:, t], state, cell, times)
        states[:, t] = state
        caches.append(cache)

    def backward(grad_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_state = 0
        grad_cell = 0
        grad_gates = 0
        grad_steps = np.empty(steps.shape)
        for t in reversed(range(len(caches))):
            (
                inputs,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                prev_cell,
                tanh_cell,
            ) = caches[t]
            grad_state = grad_state + grad_states[:, t]
            grad_cell = grad_cell + grad_state * output_gate * (1 - tanh_cell**2)
            grad_gate_pairs = (
                (grad_cell * candidate, input_gate),
                (grad_cell * prev_cell, forget_gate),
                (grad_state * tanh_cell, output_gate),
            )
            grad_preactivations = np.hstack(
                [
                    *(grad * gate * (1 - gate) for grad, gate in grad_gate_pairs),
                    grad_cell * input_gate * (1 - candidate**2),
                ]
            )
            grad_inputs = times(grad_preactivations, gates.T)
            grad_steps[:, t], grad_state = (
                grad_inputs[:, :input_size],
                grad_inputs[:, input_size:-1],
            )
            grad_gates = grad_gates + inputs.T @ grad_preactivations
            grad_cell = grad_cell * forget_gate
        return grad_gates, grad_steps

    return states, backward


def attention(queries: np.ndarray, memory: np.ndarray, prior: np.ndarray) -> Layer:
    """Apply dot-product attention over ``memory``, adding ``prior`` to the scores before the softmax."""
    attn_weights = np.exp(log_softmax(queries @ memory.mT + prior))

    def backward(grad_context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grad_attn_weights = grad_context @ memory.mT
        grad_scores = attn_weights * (
            grad_attn_weights
            - (attn_weights * grad_attn_weights).sum(axis=-1, keepdims=True)
        )
        return (
            grad_scores @ memory,
            attn_weights.mT @ grad_context + grad_scores.mT @ queries,
        )

    return attn_weights @ memory, backward


def cross_entropy(
    scores: np.ndarray, classes: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of cross-entropy losses and its gradient with respect to ``scores``."""
    log_probs = log_softmax(scores)
    target_indices = (np.arange(len(scores)), classes)
    grad_scores = np.exp(log_probs)
    grad_scores[target_indices] -= 1
    return -weights @ log_probs[target_indices], weights[:, None] * grad_scores


def squared_error(
    outputs: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of squared errors and its gradient with respect to ``outputs`` (one output per row)."""
    errors = outputs[:, 0] - targets
    return weights @ errors**2, (2 * weights * errors)[:, None]
