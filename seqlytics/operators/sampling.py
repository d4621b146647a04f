"""Deterministic, exact-size random splits and samples that depend only on the ids and the seed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_hash
from seqlytics.functions.rules import first_match
from seqlytics.operators.bounded import collect_at_most, create_small_dataframe
from seqlytics.operators.ranking import top_k
from seqlytics.sources.workspace import materialize

_BUCKET_BITS = 14
_STRATUM_SIZE_COL = "size"

# Strata are class labels, so their cardinality is low.
MAX_SPLIT_BOUNDARIES = 10_000


def _find_hash_thresholds(hashes: DataFrame, quotas: Sequence[Column]) -> list[Row]:
    """Find the largest hash (``draw``) within the cumulative quota of each ``stratum`` and split (``part``).

    A histogram of the hashes' leading bits locates the bucket that contains each split boundary, so only
    that bucket is sorted.
    """
    bucketed = hashes.withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy("stratum")
    boundary_buckets = (
        bucketed.groupBy("stratum", "bucket")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn(_STRATUM_SIZE_COL, F.sum("count").over(stratum_window))
        .select("*", F.posexplode(F.array(*accumulate(quotas))).alias("part", "end"))
        .withColumn("wanted", F.col("end") - F.col("before"))
        .filter(F.col("wanted").between(1, F.col("count")))
        .select("stratum", "bucket", "part", "wanted")
    )
    boundary_rows = collect_at_most(
        boundary_buckets, MAX_SPLIT_BOUNDARIES, "strata and parts"
    )
    boundaries = create_small_dataframe(
        hashes.sparkSession, boundary_rows, boundary_buckets.schema.toDDL()
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "part").orderBy("draw")
    )
    ranked = bucketed.join(boundaries, ["stratum", "bucket"]).withColumn(
        "place", rank_in_bucket
    )
    return collect_at_most(
        ranked.filter(F.col("place") == F.col("wanted")),
        MAX_SPLIT_BOUNDARIES,
        "strata and parts",
    )


def _assign_splits(
    df: DataFrame,
    id_column: str,
    strata: Sequence[str],
    quotas: Mapping[str, Column],
    default: str,
    seed: int,
) -> Column:
    """Return each row's split, filling the quotas of each stratum in id hash order and using ``default`` after that.

    ``quotas`` maps each split to its row count, as an expression of the stratum size. The returned column only
    compares hashes against thresholds, so labelling the rows needs no shuffle.
    """
    stratum = F.xxhash64(F.lit(0), *strata)
    id_hash = stable_hash(seed, id_column)
    cutoffs = _find_hash_thresholds(
        df.select(stratum.alias("stratum"), id_hash.alias("draw")),
        list(quotas.values()),
    )

    def get_cutoff(split_idx: int) -> Column:
        entries = [
            value
            for row in cutoffs
            if row.part == split_idx
            for value in (row.stratum, row.draw)
        ]
        by_stratum = F.create_map(*(F.lit(value).cast("bigint") for value in entries))
        return F.try_element_at(by_stratum, stratum) if entries else F.lit(None)

    return first_match(
        (
            (id_hash <= get_cutoff(split_idx), name)
            for split_idx, name in enumerate(quotas)
        ),
        default,
    )


def stratified_split(
    df: DataFrame,
    id_column: str,
    strata: Sequence[str],
    holdout_fractions: Mapping[str, float],
    seed: int = 0,
) -> DataFrame:
    """Add a ``split`` column. Each holdout takes its fraction of the stratum's remaining rows; the rest is 'train'."""
    quotas, remaining = {}, F.col(_STRATUM_SIZE_COL)
    for name, fraction in holdout_fractions.items():
        quotas[name] = F.round(remaining * fraction).cast("bigint")
        remaining = remaining - quotas[name]
    return df.withColumn(
        "split", _assign_splits(df, id_column, strata, quotas, "train", seed)
    )


def split_labelled(
    df: DataFrame,
    id_column: str,
    label: str,
    holdout_fractions: Mapping[str, float],
    seed: int = 0,
) -> DataFrame:
    """Add a ``split`` column stratified by ``label``, assigning unlabelled rows to 'predict'."""
    split_df = stratified_split(df, id_column, [label], holdout_fractions, seed)
    return split_df.withColumn(
        "split", F.when(F.isnull(label), "predict").otherwise(F.col("split"))
    )


def group_split(
    df: DataFrame,
    entity_key: str,
    holdout_fractions: Mapping[str, float],
    seed: int = 0,
) -> DataFrame:
    """Add a ``split`` column assigned per entity, so that no entity appears in more than one split."""
    entities = stratified_split(
        df.select(entity_key).distinct(), entity_key, [], holdout_fractions, seed
    )
    return df.join(materialize(entities), entity_key)


def undersample(
    df: DataFrame, id_column: str, label: str, ratio: float, seed: int = 0
) -> DataFrame:
    """Keep all positives (label 1) and sample up to ``ratio`` times as many negatives (label 0)."""
    negatives, positives = (df.filter(F.col(label) == value) for value in (0, 1))
    negative_quota = F.least(_STRATUM_SIZE_COL, F.lit(int(ratio * positives.count())))
    split = _assign_splits(
        negatives, id_column, [], {"keep": negative_quota}, "drop", seed
    )
    return positives.union(negatives.filter(split == "keep"))


def sample_per_group(
    df: DataFrame, id_column: str, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, numbered by ``draw_no``."""
    return top_k(df, keys, [stable_hash(seed, id_column), id_column], size, "draw_no")


def balanced_sample(
    df: DataFrame,
    id_column: str,
    strata: Sequence[str],
    label: str,
    classes: Sequence,
    max_size: int,
    seed: int = 0,
) -> DataFrame:
    """Downsample every class in a stratum to the size of its minority class, capped at ``max_size`` rows."""
    sampled = sample_per_group(
        df.filter(F.col(label).isin(*classes)),
        id_column,
        [*strata, label],
        max_size,
        seed,
    )
    sizes = [
        F.count_if(F.col(label) == value).over(Window.partitionBy(*strata))
        for value in classes
    ]
    return (
        sampled.withColumn("_size", F.least(*sizes))
        .filter(F.col("draw_no") <= F.col("_size"))
        .select(*df.columns)
    )
