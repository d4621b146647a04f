"""Resample corpus sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns the same fractional number of copies to each of its documents. Rounding these independently
would give an error on the order of the square root of the source's size. Pivotal rounding instead transfers
fractional mass between two documents at a time until one has an integer count, which preserves each document's
expected copies and the total word count. Long documents are rounded first to keep the unrounded remainder small.

Eventually the remaining documents may be unable to offset a document's rounding error. That document is rounded in
the direction closer to the target, which biases its expected copies but limits the source's error to half its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_uniform
from seqlytics.llm.frames import no_broadcast, temp_column_name, stored
from seqlytics.llm.texts import WORD_PATTERN
from seqlytics.operators import ordered

WeightFn = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that assigns weights by source name. The key ``None`` matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(cycle: Sequence[float]) -> WeightFn:
    """Return a function that assigns weights round-robin to the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranges = ordered.split_by_range(
            sources_df.withColumn("unnamed", F.isnull("source")),
            [],
            ["unnamed", "source"],
        )
        weight = F.get(
            F.lit([float(weight) for weight in cycle]),
            F.pmod(F.col("place") - 1, len(cycle)).cast("int"),
        )
        return (
            ranges.add(place=ordered.row_number())
            .rows()
            .select(*sources_df.columns, weight.alias("weight"))
        )

    return add_weights


def compute_source_targets(
    sources_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed to the
    uncapped sources (water-filling).
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources_df.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def pivot(
    fractions: Sequence[float], masses: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of the fractions to 0 or 1, preserving their expected values and mass-weighted sum.

    Each fraction is paired in turn with the pending unrounded one, and a uniform random draw decides the direction
    of the mass transfer.
    """
    rounded, pending = list(fractions), None
    for current, draw in enumerate(draws):
        if pending is not None:
            pair_mass = (
                rounded[pending] * masses[pending] + rounded[current] * masses[current]
            )
            lower = max(0.0, pair_mass - masses[current])
            upper = min(pair_mass, masses[pending])
            pending_receives = (
                draw * (upper - lower) < rounded[pending] * masses[pending] - lower
            )
            receiver, donor = (
                (pending, current) if pending_receives else (current, pending)
            )
            rounded[receiver] = min(1.0, pair_mass / masses[receiver])
            rounded[donor] = max(0.0, pair_mass - masses[receiver]) / masses[donor]
        pending = next(
            (
                unit
                for unit in (current, pending)
                if unit is not None and 0 < rounded[unit] < 1
            ),
            None,
        )
    return rounded


def pivot_against_rest(
    fraction: float, masses: Sequence[int], draws: Sequence[float], is_root: bool
) -> list[float]:
    """Apply ``pivot`` between each unit and the aggregate of all later units.

    Units must share one fraction and be sorted by descending mass. Pairing a large unit with small ones individually
    would barely change its fraction, whereas their combined mass can offset its rounding error. If even that is not
    enough, the unit stays fractional, except at the root, where it is rounded and the later units absorb the residual.
    """
    rounded, remaining_mass = [], sum(masses)
    for mass, draw in zip(masses, draws):
        unit_fraction = fraction
        target_mass = fraction * remaining_mass
        remaining_mass = remaining_mass - mass
        if remaining_mass and 0 < fraction < 1:
            unit_fraction, fraction = pivot(
                [unit_fraction, fraction], [mass, remaining_mass], [draw, draw]
            )
            if is_root and 0 < unit_fraction < 1:
                unit_fraction = float(mass - target_mass < target_mass - remaining_mass)
                fraction = min(
                    1.0, max(0.0, (target_mass - unit_fraction * mass) / remaining_mass)
                )
        rounded.append(unit_fraction)
    return rounded


def _round_nodes(units_df: DataFrame, fan_in: int, seed: int, level: int) -> DataFrame:
    """Apply pivotal rounding within each tree node, largest unit first. Units in a leaf share the source's fraction."""

    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("mass", "descending"), ("key", "ascending")])
        draws = np.random.default_rng(
            [seed, level, node["key"][0].as_py() % 2**64]
        ).random(len(node))
        fractions = node["fraction"].to_pylist()
        masses = node["mass"].to_pylist()
        if level:
            rounded = pivot(fractions, masses, draws.tolist())
        else:
            is_root = node["source_units"][0].as_py() <= fan_in
            rounded = pivot_against_rest(fractions[0], masses, draws.tolist(), is_root)
        return node.set_column(
            node.column_names.index("fraction"),
            "fraction",
            pa.array(rounded, pa.float64()),
        )

    return units_df.groupBy("source", "node").applyInArrow(
        round_node, units_df.schema.toNullable()
    )


def _round_in_tree(
    units_df: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Round every ``fraction`` to 0 or 1 by per-source tree reduction. Each node passes its unrounded unit upward."""
    is_pending = F.expr("mass > 0 AND fraction > 0 AND fraction < 1")
    num_leaves = F.ceil(F.col("source_units") / fan_in)
    assigned_df = units_df.withColumn(
        "node", F.pmod(F.xxhash64("key", F.lit(seed)), num_leaves)
    )
    resolved_df = assigned_df.filter(~is_pending)
    level = 0
    while fan_in**level < max_source_units:
        rounded_df = stored(
            _round_nodes(assigned_df.filter(is_pending), fan_in, seed, level)
        )
        assigned_df = rounded_df.withColumn("node", F.expr(f"node DIV {fan_in}"))
        level = level + 1
        resolved_df = resolved_df.union(assigned_df.filter(~is_pending))
    # Round the unit left at the root to the nearest integer. Zero-mass units do not affect the totals, so they are
    # sampled independently.
    rounds_up = F.when(F.col("mass") > 0, 0.5).otherwise(
        stable_uniform(seed, "key")
    ) < F.col("fraction")
    return resolved_df.union(assigned_df.filter(is_pending)).withColumn(
        "fraction", rounds_up.cast("bigint")
    )


def _sampling_unit_key(id_col: str, source: str, text: str) -> Column:
    return F.xxhash64(id_col, F.isnull(source), source, text)


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFn,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 4096,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute the number of copies of each document so that the mix contains ``share`` of the corpus's word count.

    ``weight_fn`` adds a non-negative ``weight`` column to a DataFrame of sources; see ``weights_by_name``. The result
    has the id, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``copies`` from 0 to
    ``max_copies``, and ``taken``, the number of words one row contributes. It is deterministic for given rows and
    seed, regardless of row order or partitioning. A task rounds about ``fan_in`` documents at a time, regardless of
    source size.

    Null or empty texts have size 0 and are sampled at their source's rate; a source with no words gets no copies. A
    null source is treated as a separate source. Rows with the same id, source and text (null-safe) are deduplicated
    into one output row, with their count in ``n_rows``. Other columns are ignored. Empty input gives empty output.
    """
    if min(share, seed) < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "share and seed must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    size = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    keyed_df = documents.select(
        _sampling_unit_key(id_col, source, text), id_col, source, size
    ).toDF("key", "id", "source", "size")
    units_df = stored(
        keyed_df.groupBy(*keyed_df.columns).agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("mass")
        )
    )

    totals_df = units_df.groupBy("source").agg(
        F.sum("mass").alias("source_size"), F.count("*").alias("source_units")
    )
    sources_df = stored(weight_fn(totals_df))
    targets_df = compute_source_targets(
        sources_df, share, max_copies
    ).withColumnRenamed("source", "of_source")
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    joined_df = units_df.join(
        targets_df, F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source", "weight")

    max_source_units = sources_df.agg(F.max("source_units")).first()[0] or 0
    rounded_df = _round_in_tree(
        joined_df.withColumn("fraction", rate - F.floor(rate)),
        max_source_units,
        fan_in,
        seed,
    )
    copies = F.floor(rate) + F.col("fraction")
    return rounded_df.select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "n_rows",
        F.col("key").alias("unit_key"),
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row, with all its columns, by its number of ``copies`` in the output of ``plan_mix``."""
    key_col = temp_column_name()
    plan_id_col = temp_column_name()
    copies_col = temp_column_name()
    selected_df = (
        plan.filter("copies > 0")
        .select("unit_key", id_col, "copies")
        .toDF(key_col, plan_id_col, copies_col)
    )
    join_condition = (
        _sampling_unit_key(id_col, source, text) == F.col(key_col)
    ) & F.col(id_col).eqNullSafe(F.col(plan_id_col))
    replicated_df = documents.join(
        no_broadcast(selected_df), join_condition
    ).withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
    return replicated_df.drop(key_col, plan_id_col, copies_col)
