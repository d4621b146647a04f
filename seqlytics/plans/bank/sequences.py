"""Build ordered transaction sequences per customer, and padded tensors for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_ordered, take_last, pad_left
from seqlytics.functions.numeric import divide_half_even, integer_divide
from seqlytics.functions.times import SECONDS_PER_DAY
from seqlytics.operators.sampling import stratified_split
from seqlytics.operators.scaling import fit_z_scores
from seqlytics.operators.timeseries import sessionize
from seqlytics.plans.bank.features import (
    FEATURES_SCHEMA,
    get_actor_labels,
    read_features,
    with_scaled_amount,
)
from seqlytics.session import run_concurrently
from seqlytics.sources.files import read_json
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

STEP_COLUMNS = (
    "action_time",
    "amount_scaled",
    "cash_flow",
    "gap_days",
    "gap_scaled",
    "session_no",
)
TENSOR_CHANNELS = ("amount_scaled", "gap_scaled", "cash_flow")
HOLDOUT_FRACTIONS = {"test": 0.3, "validation": 0.25}

_STEPS_PER_SLICE = 10_000

RECORD_SCHEMA = """
    actor_id string, actor_label int, steps bigint, action_time array<bigint>, amount_scaled array<double>,
    cash_flow array<int>, gap_days array<double>, gap_scaled array<double>, session_no array<bigint>"""


def sessionize_transactions(features: DataFrame) -> DataFrame:
    """Add each transaction's step number, days since the customer's previous transaction and session number.

    A gap of more than one day starts a new session.
    """
    transactions = features.withColumn("tie", F.xxhash64(*features.columns))
    steps = sessionize(
        transactions,
        ["actor_id"],
        "action_time",
        ["amount", "cash_flow", "tie"],
        SECONDS_PER_DAY,
    )
    gap_days = divide_half_even(F.col("gap") * 10_000, SECONDS_PER_DAY) / 10_000
    labels = materialize(get_actor_labels(features))
    sessions = materialize(
        steps.join(labels, "actor_id").select(
            *features.columns,
            "step_no",
            "actor_label",
            gap_days.alias("gap_days"),
            "session_no",
        )
    )
    (gap_scaled,) = fit_z_scores(sessions, ["gap_days"])
    return sessions.withColumn("gap_scaled", gap_scaled)


def build_actor_records(steps: DataFrame) -> DataFrame:
    """Build one record per customer with an ordered array per feature.

    Long histories are sorted in parallel slices. Only concatenating the sorted slices runs in a single task.
    """
    slice_no = integer_divide("step_no", _STEPS_PER_SLICE).alias("slice_no")
    slices = steps.groupBy("actor_id", "actor_label", slice_no).agg(
        collect_ordered(F.struct(*STEP_COLUMNS), "step_no").alias("rows")
    )
    records = slices.groupBy("actor_id", "actor_label").agg(
        F.sum(F.size("rows")).alias("steps"),
        F.flatten(collect_ordered("rows", "slice_no")).alias("rows"),
    )
    return records.withColumns(
        {name: F.col("rows")[name] for name in STEP_COLUMNS}
    ).drop("rows")


def split_actors(actors: DataFrame, seed: int) -> DataFrame:
    """Split customers into train, validation and test sets, stratified by label."""
    return stratified_split(
        actors, "actor_id", ["actor_label"], HOLDOUT_FRACTIONS, seed
    )


def build_training_tensors(records: DataFrame, seed: int = 0) -> DataFrame:
    """Return each customer's split and latest steps, left-padded to the longest history of any flagged customer."""
    actors = materialize(records.select("actor_id", "actor_label", "steps"))
    max_flagged_steps = F.max(F.when(F.col("actor_label") > 0, F.col("steps")))
    sequence_length = (
        actors.agg(F.coalesce(max_flagged_steps, F.max("steps"))).first()[0] or 0
    )

    step_vectors = F.transform(
        take_last(F.arrays_zip(*TENSOR_CHANNELS), sequence_length),
        lambda step: F.array(*(step[name].cast("double") for name in TENSOR_CHANNELS)),
    )
    histories = records.select("actor_id", step_vectors.alias("history")).join(
        split_actors(actors, seed), "actor_id"
    )
    tensor = pad_left("history", sequence_length, F.lit([0.0] * len(TENSOR_CHANNELS)))
    return histories.select(
        "actor_id",
        "actor_label",
        F.size("history").alias("real_steps"),
        tensor.alias("tensor"),
        "split",
    )


def bank_actor_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_table: str = "features",
) -> DataFrame:
    """Write customer sequences as JSON, and overwrite the feature table with gap and session columns added.

    ``feature_table`` names a table that ``bank_transaction_features`` wrote to ``out_dir``. It is built if missing.
    """
    store = Outputs(spark, out_dir)
    features = store.resume(
        feature_table, FEATURES_SCHEMA, lambda: read_features(spark, data_dir)
    )
    steps = sessionize_transactions(with_scaled_amount(features))
    saved_steps, _ = run_concurrently(
        spark,
        lambda: store.table(feature_table, steps, replace=True),
        lambda: store.json("actor_sequences", build_actor_records(steps), replace=True),
    )
    return saved_steps.select(
        "actor_id", "step_no", "action_time", "actor_label", *STEP_COLUMNS[1:]
    )


def bank_training_tensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write padded tensors and labels partitioned by split. The source JSON records are written first if missing."""
    store = Outputs(spark, out_dir)
    if not store.has("actor_sequences.json"):
        features = with_scaled_amount(materialize(read_features(spark, data_dir)))
        store.json(
            "actor_sequences", build_actor_records(sessionize_transactions(features))
        )
    records = read_json(spark, store.path("actor_sequences.json"), RECORD_SCHEMA)
    return store.table(
        "tensors", build_training_tensors(records, seed), partition_by=["split"]
    )
