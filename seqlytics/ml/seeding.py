"""Cluster initialisation by sampling candidate centres from the full dataset (k-means||; Bahmani et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_uniform
from seqlytics.operators.bounded import sum_over_batches
from seqlytics.operators.tiles import Measure

_CHUNK_ROWS = 1024


def _find_nearest_centres(
    cost: Measure, pdf: pd.DataFrame, centres: pd.DataFrame
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index and cost of each row's nearest centre, one chunk of rows at a time."""
    for start in range(0, len(pdf), _CHUNK_ROWS):
        costs = cost(pdf.iloc[start : start + _CHUNK_ROWS], centres)
        yield costs.argmin(axis=1), costs.min(axis=1)


def _min_cost_to_centres(
    items: DataFrame, cost: Measure, centres: pd.DataFrame
) -> Column:
    def compute_min_cost(pdf: pd.DataFrame) -> pd.Series:
        costs = np.concatenate(
            [costs for _, costs in _find_nearest_centres(cost, pdf, centres)]
        )
        return pd.Series(
            np.where(pdf["draw"].isin(centres["draw"]), 0, np.maximum(costs, 1e-100))
        )

    return F.pandas_udf(compute_min_cost, "double").asNondeterministic()(
        F.struct(*items.columns)
    )


def build_weighted_coreset(
    items: DataFrame,
    key: str,
    cost: Measure,
    per_pass: int,
    passes: int = 3,
    seed: int = 0,
) -> pd.DataFrame:
    """Sample a coreset of at most ``per_pass * passes`` rows from the materialized ``items``.

    Each sampled row's ``weight`` is the total weight of the items nearest to it. Every pass samples from all items, in
    proportion to their weight times their cost to the nearest centre sampled so far. Unlike plain random sampling,
    this finds distant clusters however small they are.
    """
    items = items.withColumn("draw", stable_uniform(seed, key))
    centres = None
    for pass_index in range(passes):
        sampling_weight = F.col("weight") * (
            1.0 if centres is None else _min_cost_to_centres(items, cost, centres)
        )
        exponential_key = F.try_divide(
            -F.log1p(-stable_uniform(seed, F.lit(pass_index), key)), "chance"
        )
        candidates = items.withColumn("chance", sampling_weight).where("chance > 0")
        sampled = (
            candidates.orderBy(exponential_key, key)
            .limit(per_pass)
            .toArrow()
            .to_pandas()
            .drop(columns="chance")
        )
        if centres is None or len(sampled):
            centres = pd.concat([centres, sampled], ignore_index=True)
        if len(sampled) < per_pass:
            break

    def sum_weights_by_centre(batch: pa.RecordBatch) -> np.ndarray:
        indices = np.concatenate(
            [
                indices
                for indices, _ in _find_nearest_centres(
                    cost, batch.to_pandas(), centres
                )
            ]
        )
        return np.bincount(indices, batch["weight"], len(centres))

    return centres.drop(columns="draw").assign(
        weight=sum_over_batches(items, sum_weights_by_centre, (len(centres),))
    )
