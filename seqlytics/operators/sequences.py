"""Statistics and exports for state sequences, stored in an ``array<string>`` column named ``states``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqlytics.operators.distributions import share_of_group
from seqlytics.operators.ranking import top_k


def states_to_wide_format(df: DataFrame, width: int, prefix: str) -> DataFrame:
    """Replace ``states`` with ``width`` numbered columns, for tools that expect wide format."""
    state_exprs = [
        f"get(states, {index}) AS {prefix}_{index + 1}" for index in range(width)
    ]
    return df.selectExpr("* EXCEPT (states)", *state_exprs)


def build_state_runs(
    changes: DataFrame, keys: Sequence[str], position_col: str, last_position: int
) -> DataFrame:
    """Forward-fill each ``state`` until it changes, returning runs from ``first_bin`` to ``last_bin``.

    The input has at most one row per group and position, so ``last_position`` bounds the window partition size.
    """
    window = Window.partitionBy(*keys).orderBy(position_col)
    is_same_state = F.lag("state").over(window).eqNullSafe(F.col("state"))
    run_starts = changes.withColumn("_continues", is_same_state).filter(
        ~F.col("_continues")
    )
    return run_starts.select(
        *keys,
        F.col(position_col).alias("first_bin"),
        (F.lead(position_col, 1, last_position + 1).over(window) - 1).alias("last_bin"),
        "state",
    )


def extract_transitions(df: DataFrame) -> DataFrame:
    """Return ``from_state``, ``to_state`` and the sequence's ``weight`` for each pair of consecutive states."""
    num_pairs = F.greatest(F.size("states") - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("states", 1, num_pairs).alias("from_state"),
        F.slice("states", 2, num_pairs).alias("to_state"),
    )
    return df.select(F.inline(pairs), "weight")


def transition_rates(transitions: DataFrame) -> DataFrame:
    """Return the total ``weight`` of each state pair and its share of all transitions out of ``from_state``."""
    counts = transitions.groupBy("from_state", "to_state").agg(
        F.sum("weight").alias("transitions")
    )
    return counts.withColumn("rate", share_of_group("transitions", "from_state"))


def most_frequent_sequences(df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return each group's ``k`` most frequent sequences as text, with their count and share of the group."""
    texts = df.select(group_col, F.array_join("states", ">").alias("sequence_text"))
    counts = texts.groupBy(group_col, "sequence_text").agg(
        F.count("*").alias("sequences")
    )
    group_sizes = counts.groupBy(group_col).agg(F.sum("sequences").alias("size"))
    ranked = top_k(counts, [group_col], [F.desc("sequences"), "sequence_text"], k).join(
        group_sizes, group_col
    )
    return ranked.select(
        group_col,
        "rank",
        "sequence_text",
        "sequences",
        (F.col("sequences") / F.col("size")).alias("share"),
    )


def position_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Compute count, share, entropy, modal state and time in state per group, 1-based position and state."""
    states = df.select(group_col, F.posexplode("states").alias("place", "state"))
    counts = states.groupBy(
        group_col, (F.col("place") + 1).alias("position"), "state"
    ).agg(F.count("*").alias("sequences"))
    position_window = Window.partitionBy(group_col, "position")
    group_size = F.sum(F.when(F.col("position") == 1, F.col("sequences"))).over(
        Window.partitionBy(group_col)
    )
    return counts.withColumn(
        "share", share_of_group("sequences", group_col, "position")
    ).withColumns(
        {
            "entropy": 0.0
            - F.sum(F.col("share") * F.log("share")).over(position_window),
            "is_modal": F.row_number().over(
                position_window.orderBy(F.desc("sequences"), "state")
            )
            == 1,
            "mean_positions": F.sum("sequences").over(
                Window.partitionBy(group_col, "state")
            )
            / group_size,
            "state_total": F.sum("sequences").over(Window.partitionBy("state")),
        }
    )
