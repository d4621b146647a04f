"""Distributed neural network training by averaging locally trained weights (local SGD; Stich, 2019).

Rows are hash-partitioned into blocks by key, so each block is a random sample whose size does not grow with the table
or with key skew. In each epoch, every block runs minibatch AdamW from the same weights. The weight deltas are summed
within tasks and then in chunks, and only their mean reaches the driver. Block assignment, row order and dropout depend
only on the keys and seed, so task retries and repartitioning affect only the floating-point rounding of that mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_hash
from seqlytics.ml.layers import Dropout, no_dropout
from seqlytics.operators.bounded import (
    collect_at_most,
    create_small_dataframe,
    sum_in_chunks,
)
from seqlytics.operators.parallelism import group_round_robin, shuffle_partition_count
from seqlytics.sources.files import read_parquet
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize, release_materialized

Weights = dict[str, np.ndarray]

# Maps model weights, a batch and dropout to the summed loss, weighted by the ``weight`` column, and a gradient function.
LossFunction = Callable[
    [Weights, pa.RecordBatch, Dropout], tuple[float, Callable[[], Weights]]
]

MAX_WEIGHT_ARRAYS = 100

_CHUNK_ROWS = 128
_WEIGHTS_SCHEMA = "place int, name string, shape array<int>, numbers array<double>"


class EpochLosses(NamedTuple):
    """Mean losses after ``number`` epochs. ``validation_loss`` is None if there are no validation examples."""

    number: int
    train_loss: float
    validation_loss: float | None


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters. Each epoch makes ``sweeps`` passes over every block of about ``block_rows`` rows.

    Training stops early after ``patience`` epochs without improvement in validation loss, or in training loss if there
    is no validation set.
    """

    max_epochs: int = 10
    patience: int = 2
    sweeps: int = 1
    rate: float = 0.01
    decay: float = 0.01
    dropout: float = 0.0
    minibatch: int = 32
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.patience, self.sweeps, self.minibatch, self.block_rows) < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(
                "patience, sweeps, minibatch and block_rows must be positive, and dropout below 1"
            )


def iter_chunks(rows: pa.Array | pa.RecordBatch, size: int = _CHUNK_ROWS) -> Iterator:
    """Yield slices of at most ``size`` rows to bound the network's memory usage."""
    return (rows.slice(start, size) for start in range(0, len(rows), size))


def _run_local_sgd(
    loss_fn: LossFunction,
    weights: Weights,
    rows: pa.RecordBatch,
    schedule: Schedule,
    rng: np.random.Generator,
) -> Weights:
    def dropout(shape: tuple[int, ...]) -> np.ndarray:
        return (rng.random(shape) >= schedule.dropout) / (1 - schedule.dropout)

    weights, exp_avg, exp_avg_sq = (
        dict(weights),
        dict.fromkeys(weights, 0),
        dict.fromkeys(weights, 0),
    )
    mean_batch_weight = schedule.minibatch * rows["weight"].to_numpy().mean()
    sweeps = (rows.take(rng.permutation(len(rows))) for _ in range(schedule.sweeps))
    minibatches = (
        minibatch
        for sweep in sweeps
        for minibatch in iter_chunks(sweep, schedule.minibatch)
    )
    for step, minibatch in enumerate(minibatches, start=1):
        _, compute_gradients = loss_fn(
            weights, minibatch, dropout if schedule.dropout else no_dropout
        )
        for name, gradient_sum in compute_gradients().items():
            gradient = gradient_sum / mean_batch_weight
            exp_avg[name], exp_avg_sq[name] = (
                0.9 * exp_avg[name] + 0.1 * gradient,
                0.99 * exp_avg_sq[name] + 0.01 * gradient**2,
            )
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
            )
            weights[name] = weights[name] - schedule.rate * (
                update + schedule.decay * weights[name]
            )
    return weights


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([array.ravel() for array in weights.values()])


def _run_epoch(
    blocks_df: DataFrame,
    num_tasks: int,
    loss_fn: LossFunction,
    weights: Weights,
    schedule: Schedule,
    epoch: int,
) -> np.ndarray:
    """Run one epoch and return its totals as a flat array.

    The array holds the total sample weight and pre-epoch loss of the training rows, the same for the validation rows,
    then the weighted sum of the model weight deltas.
    """

    def run_block(table: pa.Table) -> pa.Table:
        block = table.sort_by("draw").combine_chunks().to_batches()[0]
        is_train = block["is_train"].to_numpy(zero_copy_only=False)
        train_rows = block.filter(is_train)
        metrics = []
        updated_weights = weights
        for rows in train_rows, block.filter(~is_train):
            losses = (
                loss_fn(weights, chunk, no_dropout)[0] for chunk in iter_chunks(rows)
            )
            metrics += [rows["weight"].to_numpy().sum(), sum(losses)]
        if metrics[0] > 0 and epoch < schedule.max_epochs:
            rng = np.random.default_rng(
                [schedule.seed, epoch, block["block"][0].as_py()]
            )
            updated_weights = _run_local_sgd(
                loss_fn, weights, train_rows, schedule, rng
            )
        return pa.table(
            {
                "numbers": [
                    np.append(
                        metrics,
                        metrics[0]
                        * (
                            _flatten_weights(updated_weights)
                            - _flatten_weights(weights)
                        ),
                    ).tobytes()
                ]
            }
        )

    def sum_block_results(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(serialized.as_py()) for serialized in batch["numbers"])

    results_df = group_round_robin(blocks_df, "block", num_tasks).applyInArrow(
        run_block, "numbers binary"
    )
    return sum_in_chunks(
        results_df, sum_block_results, (4 + len(_flatten_weights(weights)),)
    )


def train(
    examples: DataFrame,
    key_cols: Sequence[str],
    loss_fn: LossFunction,
    weights: Weights,
    schedule: Schedule,
) -> tuple[Weights, list[EpochLosses]]:
    """Train on rows where ``is_train`` is true, validate on the rest, and return the best weights and the loss history.

    ``key_cols`` uniquely identify a row, and the ``weight`` column is its sample weight in both losses. If there are no
    training rows, the initial weights are returned unchanged.
    """
    hashed_df = materialize(
        examples.withColumn("draw", stable_hash(schedule.seed, *key_cols)).drop(
            *key_cols
        )
    )
    num_rows, num_train_rows = hashed_df.agg(
        F.count("*"), F.count_if(F.col("is_train") & (F.col("weight") > 0))
    ).first()
    num_blocks = max(1, -(-num_rows // schedule.block_rows))
    blocks_df = hashed_df.withColumn("block", F.pmod("draw", num_blocks))
    num_tasks = min(num_blocks, shuffle_partition_count(hashed_df.sparkSession))
    offsets = np.cumsum([array.size for array in weights.values()])

    best_weights = weights
    best_loss = np.inf
    best_epoch = 0
    history = []
    for epoch in range(schedule.max_epochs + 1 if num_train_rows else 0):
        totals = _run_epoch(blocks_df, num_tasks, loss_fn, weights, schedule, epoch)
        train_weight, train_loss, validation_weight, validation_loss = totals[
            :4
        ].tolist()
        history.append(
            EpochLosses(
                epoch,
                train_loss / train_weight,
                validation_loss / validation_weight if validation_weight else None,
            )
        )
        if (
            monitored_loss := validation_loss if validation_weight else train_loss
        ) < best_loss:
            best_weights = weights
            best_loss = monitored_loss
            best_epoch = epoch
        elif epoch - best_epoch >= schedule.patience:
            break
        deltas = dict(zip(weights, np.split(totals[4:] / train_weight, offsets)))
        weights = {
            name: array + deltas[name].reshape(array.shape)
            for name, array in weights.items()
        }
    release_materialized(hashed_df)
    return best_weights, history


def write_losses(out: Outputs, history: Sequence[EpochLosses]) -> None:
    """Write the learning curve as ``losses.csv``."""
    losses_df = create_small_dataframe(
        out.spark, history, "epoch int, train_loss double, validation_loss double"
    )
    out.csv("losses", losses_df.coalesce(1))


def write_weights(out: Outputs, weights: Weights) -> None:
    """Write the model weights to the ``weights`` table, one row per array."""
    rows = [
        (index, name, array.shape, array.ravel())
        for index, (name, array) in enumerate(weights.items())
    ]
    out.table("weights", create_small_dataframe(out.spark, rows, _WEIGHTS_SCHEMA))


def read_weights(out: Outputs) -> Weights:
    """Read the model weights saved by ``write_weights``."""
    weights_df = read_parquet(out.spark, out.path("weights"), _WEIGHTS_SCHEMA)
    rows = sorted(collect_at_most(weights_df, MAX_WEIGHT_ARRAYS, "arrays of weights"))
    return {name: np.reshape(values, shape) for _, name, shape, values in rows}
