"""Four state-sequence encodings of parcel deliveries, and statistics over those sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.arrays import collect_map, densify
from seqlytics.functions.numeric import or_zero, divide_half_even, integer_divide
from seqlytics.functions.parsing import once, parse_time
from seqlytics.functions.times import SECONDS_PER_DAY, seconds_between
from seqlytics.operators import ordered, sequences
from seqlytics.plans.parcels.orders import lead_bucket, read_parcels
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

ORDERED = "ORDERED"
CONSIGN = "CONSIGN"
SIGNED = "SIGNED"

# Scan actions that carry no information about the parcel's location.
NON_LOCATION_ACTIONS = ("FAILURE", "TRADE_SUCCESS")
SCAN_COUNT_CAP = 4


def is_valid_scan() -> Column:
    """Return whether a scan has a non-null action and a parseable timestamp."""
    return F.isnotnull("step_action") & parse_time("step_time").isNotNull()


def extract_delivery_steps(scans: DataFrame) -> DataFrame:
    """Return the valid scans, deduplicated, with their timestamp parsed into ``step_at``."""
    parsed_scans = scans.withColumn("step_at", once(parse_time("step_time"))).drop(
        "step_time"
    )
    return parsed_scans.dropna(subset=["step_at", "step_action"]).distinct()


def _select_reviewed_orders(orders: DataFrame, *columns: Column) -> DataFrame:
    return (
        orders.filter(F.isnotnull("review_score"))
        .select("order_id", "review_score", *columns)
        .distinct()
    )


def build_reviewed_sequences(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Collect each reviewed order's actions in time order, flagged ``complete`` if they include CONSIGN and SIGNED.

    The collected array is the output itself. Scans are deduplicated first, so no group is larger than its array.
    """
    states = F.sort_array(F.collect_list(F.struct("step_at", "step_action")))[
        "step_action"
    ]
    order_states = (
        extract_delivery_steps(scans).groupBy("order_id").agg(states.alias("states"))
    )
    reviewed_orders = _select_reviewed_orders(orders).join(
        order_states, "order_id", "left"
    )
    is_complete = F.coalesce(
        F.array_contains("states", CONSIGN) & F.array_contains("states", SIGNED),
        F.lit(False),
    )
    return reviewed_orders.select(
        "order_id",
        "review_score",
        or_zero(F.array_size("states")).alias("step_count"),
        "states",
        is_complete.alias("complete"),
    )


def step_sequences(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Return only the complete step sequences of reviewed orders."""
    return build_reviewed_sequences(orders, scans).filter("complete").drop("complete")


def compute_step_transitions(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute transition rates for complete sequences without collecting an order's steps into a single task."""
    milestones = scans.filter(
        F.col("step_action").isin(CONSIGN, SIGNED) & is_valid_scan()
    ).groupBy("order_id")
    is_consigned, is_signed = (
        F.bool_or(F.col("step_action") == action) for action in (CONSIGN, SIGNED)
    )
    order_status = milestones.agg((is_consigned & is_signed).alias("complete"))
    eligible_ids = materialize(
        order_status.filter("complete")
        .join(_select_reviewed_orders(orders), "order_id")
        .select("order_id")
    )
    deduped = extract_delivery_steps(scans).select(
        "order_id", "step_at", "step_action", F.xxhash64("*").alias("tie")
    )
    steps = ordered.split_by_range(
        deduped.join(eligible_ids, "order_id"),
        ["order_id"],
        ["step_at", "step_action", "tie"],
    )
    transitions = (
        steps.add(from_state=ordered.lag("step_action"))
        .rows()
        .withColumnRenamed("step_action", "to_state")
    )
    return sequences.transition_rates(
        transitions.dropna().withColumn("weight", F.lit(1))
    )


def _filter_steps_in_span(
    orders: DataFrame, scans: DataFrame, *, consigned_only: bool
) -> DataFrame:
    """Keep each reviewed order's steps from payment to last SIGNED scan, adding ``elapsed`` and ``span`` in seconds."""
    action = F.col("step_action")
    milestones = (
        scans.filter(action.isin(CONSIGN, SIGNED))
        .groupBy("order_id")
        .agg(
            *(
                F.max(F.when(action == name, parse_time("step_time"))).alias(name)
                for name in (CONSIGN, SIGNED)
            )
        )
    )
    spans = (
        _select_reviewed_orders(orders, parse_time("pay_timestamp").alias("paid_at"))
        .join(milestones.dropna() if consigned_only else milestones, "order_id")
        .select(
            "order_id",
            "review_score",
            "paid_at",
            seconds_between("paid_at", SIGNED).alias("span"),
        )
    )
    # Join first so that deduplication and all per-order aggregations reuse the join's shuffle.
    steps = extract_delivery_steps(
        scans.join(materialize(spans.filter(F.col("span") > 0)), "order_id")
    )
    return steps.withColumn("elapsed", seconds_between("paid_at", "step_at")).filter(
        F.col("elapsed").between(0, F.col("span"))
    )


def _bin_index(bins: int) -> Column:
    """Return the step's zero-based equal-width bin within its span. The final SIGNED scan falls in the last bin."""
    return F.least(
        integer_divide(F.col("elapsed") * bins, F.col("span")), F.lit(bins - 1)
    ).cast("int")


def count_scans_per_bin(
    orders: DataFrame, scans: DataFrame, bins: int = 20
) -> DataFrame:
    """Count each delivery's ``scans`` in ``bins`` equal-width bins of its own duration, capped at four per bin."""
    delivery_keys = ["order_id", "review_score", "lead_days"]
    steps = _filter_steps_in_span(orders, scans, consigned_only=True).withColumn(
        "lead_days", integer_divide("span", SECONDS_PER_DAY).cast("int")
    )
    counts = steps.groupBy(*delivery_keys, _bin_index(bins).alias("bin")).agg(
        F.least(F.count("*"), F.lit(SCAN_COUNT_CAP)).alias("scans")
    )
    return (
        counts.groupBy(*delivery_keys)
        .agg(collect_map("bin", "scans").alias("scans"))
        .withColumn("scans", densify("scans", bins, F.lit(0)))
    )


def build_bin_count_sequences(
    orders: DataFrame, scans: DataFrame, bins: int = 20
) -> DataFrame:
    """Encode per-bin scan counts as states '0' to '3' and '4+', capturing scan patterns independent of duration."""
    states = F.transform(
        "scans",
        lambda count: F.when(count == SCAN_COUNT_CAP, f"{SCAN_COUNT_CAP}+").otherwise(
            count.cast("string")
        ),
    )
    return (
        count_scans_per_bin(orders, scans, bins)
        .withColumn("states", states)
        .drop("scans")
    )


def build_forward_filled_runs(
    orders: DataFrame, scans: DataFrame, bins: int = 1000
) -> DataFrame:
    """Run-length encode each delivery's state over positions 0 to ``bins``.

    The previous state is forward-filled into bins that are empty or end with a non-location scan.
    """
    delivery_keys = ["order_id", "review_score"]
    steps = _filter_steps_in_span(orders, scans, consigned_only=True)
    latest_per_bin = steps.groupBy(
        *delivery_keys, (_bin_index(bins) + 1).alias("bin")
    ).agg(F.max(F.struct("elapsed", "step_action"))["step_action"].alias("state"))
    # Every delivery has a row for its last bin, so use that row to also emit the initial state at position 0.
    initial_state = F.when(
        F.col("bin") == bins,
        F.struct(F.lit(0).alias("bin"), F.lit(ORDERED).alias("state")),
    )
    changes = latest_per_bin.select(
        *delivery_keys, F.inline(F.array(initial_state, F.struct("bin", "state")))
    ).filter(~F.col("state").isin(*NON_LOCATION_ACTIONS))
    return sequences.build_state_runs(changes, delivery_keys, "bin", bins)


def gap_sequences(
    orders: DataFrame, scans: DataFrame, resolution: int = 100
) -> DataFrame:
    """Build duration-weighted sequences: each state once, plus a repeat per ``1 / resolution`` of the span it lasts."""
    delivery_keys = ["order_id", "review_score", "span"]
    payment_event = F.struct(
        F.lit(0).cast("bigint").alias("elapsed"), F.lit(ORDERED).alias("step_action")
    )
    events = F.concat(
        F.array(payment_event),
        F.sort_array(F.collect_list(F.struct("elapsed", "step_action"))),
    )

    def repeat_state(event: Column, index: Column) -> Column:
        duration = or_zero(F.get("events", index + 1)["elapsed"] - event["elapsed"])
        repeats = divide_half_even(duration * resolution, F.col("span")).cast("int")
        return F.array_repeat(event["step_action"], 1 + repeats)

    deliveries = (
        _filter_steps_in_span(orders, scans, consigned_only=False)
        .groupBy(*delivery_keys)
        .agg(events.alias("events"))
    )
    return deliveries.select(
        "order_id",
        "review_score",
        F.flatten(F.transform("events", repeat_state)).alias("states"),
    )


def parcel_step_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the complete step sequences with one column per position, and a separate list of incomplete orders."""
    store = Outputs(spark, out_dir)
    reviewed = materialize(build_reviewed_sequences(*read_parcels(spark, data_dir)))
    complete = reviewed.filter("complete").drop("complete")
    max_steps = complete.agg(F.max("step_count")).first()[0] or 0
    run_concurrently(
        spark,
        lambda: store.csv(
            "step_sequences",
            sequences.states_to_wide_format(complete, max_steps, "step"),
        ),
        lambda: store.csv(
            "incomplete_orders",
            reviewed.filter(~F.col("complete")).select("order_id", "step_count"),
        ),
    )
    return complete


def parcel_bin_count_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, bins: int = 20
) -> DataFrame:
    """Write each delivery's per-bin scan counts as CSV, partitioned by lead time bucket."""
    bin_counts = materialize(
        build_bin_count_sequences(*read_parcels(spark, data_dir), bins)
    )
    wide = sequences.states_to_wide_format(bin_counts, bins, "bin").withColumn(
        "lead_bucket", lead_bucket("lead_days")
    )
    Outputs(spark, out_dir).csv(
        f"scans_in_{bins}_bins", wide, partition_by=["lead_bucket"]
    )
    return bin_counts


def parcel_carried_state_sequences(
    spark: SparkSession, data_dir: str, bins: int = 1000
) -> DataFrame:
    """Return each parcel's forward-filled state over the course of its delivery."""
    return build_forward_filled_runs(*read_parcels(spark, data_dir), bins)


def parcel_gap_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resolution: int = 100,
) -> DataFrame:
    """Write each order's duration-weighted state sequence and review score."""
    return Outputs(spark, out_dir).table(
        "gap_sequences", gap_sequences(*read_parcels(spark, data_dir), resolution)
    )


def parcel_frequent_routes(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the most frequent step sequences for each review score."""
    top_routes = sequences.most_frequent_sequences(
        step_sequences(*read_parcels(spark, data_dir)), "review_score", top
    )
    return top_routes.withColumnsRenamed(
        {"rank": "route_rank", "sequences": "order_count"}
    )


def state_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the transition rates between delivery steps."""
    return compute_step_transitions(*read_parcels(spark, data_dir))


def state_position_profile(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute statistics per review score and bin for state distribution and entropy plots."""
    profile = sequences.position_profile(
        build_bin_count_sequences(*read_parcels(spark, data_dir), bins), "review_score"
    )
    return profile.withColumnsRenamed(
        {
            "position": "bin_no",
            "sequences": "order_count",
            "mean_positions": "mean_bins",
        }
    )
