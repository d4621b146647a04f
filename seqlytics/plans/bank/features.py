"""Anti-money-laundering features per transaction and per customer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import flag, or_zero, coefficient_of_variation
from seqlytics.functions.rules import first_match, keyword_class, one_hot, range_label
from seqlytics.functions.times import SECONDS_PER_DAY, from_epoch, iso_weekday
from seqlytics.operators import ordered
from seqlytics.operators.distributions import share_of_group
from seqlytics.operators.scaling import fit_z_scores
from seqlytics.plans.bank import journey
from seqlytics.session import run_concurrently
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.workspace import materialize

UNKNOWN = "unknown"
OWN_BANK_CODE = "013"
BANKNOTE_DENOMINATION = 1000

# Keywords for the location and action classes, in match priority order.
LOCATION_CLASSES = ("branch", "mart", "mall", "metro", "hospital", "campus", UNKNOWN)
ACTION_CLASSES = (
    "bill",
    "transfer",
    "subscription",
    "withdrawal",
    "inquiry",
    "deposit",
)

COMPARED_FEATURES = (
    "is_weekend",
    "period_of_day",
    "location_class",
    "action_class",
    "cash_flow",
)

FEATURES_SCHEMA = """
    actor_id string, action_time bigint, risk_label int, amount double, is_cross_bank int, is_self_transfer int,
    is_exchange int, is_weekend int, period_of_day int, location_class string, action_class string, cash_flow int"""

Keywords = Sequence[str] | Mapping[str, Sequence[str]]


def filter_private_transactions(extract: DataFrame) -> DataFrame:
    """Filter to private-account transactions with a risk label from 0 to 2, and add a non-null ``amount``."""
    private_transactions = extract.filter(
        (F.col("customer_class_code") == "I") & F.col("risk_label").between(0, 2)
    )
    return private_transactions.withColumn("amount", or_zero("twd_amt"))


def clean_transactions(extract: DataFrame) -> DataFrame:
    """Keep private customers' self-initiated transactions, add ``is_online`` and fill null strings with 'unknown'."""
    self_initiated = filter_private_transactions(extract).filter(
        F.col("action_sponsor") == "self"
    )
    is_online = F.isnull("atm_location") & (F.col("event_name") != "atm_transaction")
    return self_initiated.withColumn("is_online", is_online).fillna(UNKNOWN)


def _is_self_transfer() -> Column:
    return (F.col("target_customer_id") == F.col("actor_id")) & (
        F.col("target_acct_nbr") != F.col("acct_nbr")
    )


def build_transaction_features(
    transactions: DataFrame,
    location_keywords: Keywords = LOCATION_CLASSES,
    action_keywords: Keywords = ACTION_CLASSES,
) -> DataFrame:
    """Derive flags, local time features, location and action classes and cash flow sign from cleaned transactions."""
    local_time = from_epoch("action_time", journey.UTC_OFFSET_HOURS)
    action_class = keyword_class(
        ["action_type", "txn_type_desc"], action_keywords, "other"
    )
    is_deposit = F.col("action_type").contains("deposit") | F.col(
        "txn_type_desc"
    ).contains("deposit")
    cash_flow = first_match(
        [
            ((action_class == "inquiry") & (F.col("amount") == 0), 0),
            ((F.col("amount") > 0) & ~is_deposit, -1),
        ],
        1,
    )
    return transactions.select(
        "actor_id",
        "action_time",
        "risk_label",
        "amount",
        flag(F.col("target_bank_code") != OWN_BANK_CODE).alias("is_cross_bank"),
        flag(_is_self_transfer()).alias("is_self_transfer"),
        flag(~F.col("txn_currency_code").isin("TWD", UNKNOWN)).alias("is_exchange"),
        flag(iso_weekday(local_time) >= 6).alias("is_weekend"),
        range_label(F.hour(local_time), {0: 3, 6: 0, 12: 1, 18: 2}, 3).alias(
            "period_of_day"
        ),
        F.when(F.col("is_online"), "online")
        .otherwise(keyword_class(["atm_location"], location_keywords, "other"))
        .alias("location_class"),
        action_class.alias("action_class"),
        cash_flow.alias("cash_flow"),
    )


def with_scaled_amount(features: DataFrame) -> DataFrame:
    """Insert the z-score of ``amount`` after that column. The input is scanned twice, so materialize it first."""
    (z_score,) = fit_z_scores(features, ["amount"])
    index = features.columns.index("amount") + 1
    return features.select(
        *features.columns[:index],
        z_score.alias("amount_scaled"),
        *features.columns[index:],
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions in ``data_dir`` and return their unscaled features."""
    return build_transaction_features(
        clean_transactions(journey.read_transactions(spark, data_dir))
    )


def get_actor_labels(features: DataFrame) -> DataFrame:
    """Return the highest risk label for each customer."""
    return features.groupBy("actor_id").agg(F.max("risk_label").alias("actor_label"))


def _amount_and_gap_aggregates() -> dict[str, Column]:
    """Return mean and coefficient of variation aggregates for amounts and time gaps.

    Both are aggregated over all rows and over non-zero-amount rows. Gaps are also aggregated over zero-amount rows.
    """
    amount = F.col("amount")
    gap = or_zero(F.col("action_time") - F.col("previous_time")) / SECONDS_PER_DAY
    values = {
        "amount": amount,
        "cash_amount": F.when(amount != 0, amount),
        "gap": gap,
        "cash_gap": F.when(amount != 0, gap),
        "zero_gap": F.when(amount == 0, gap),
    }
    aggregates = {}
    for name, value in values.items():
        aggregates |= {
            f"{name}_mean": F.avg(value),
            f"{name}_cv": coefficient_of_variation(value, sample=name != "amount"),
        }
    return aggregates


def _diversity_and_anomaly_aggregates() -> dict[str, Column]:
    """Return aggregates for the diversity of a customer's transactions and the frequency of anomalous ones."""

    def count_distinct_with_null(name: str) -> Column:
        return F.count_distinct(name) + F.max(flag(F.isnull(name)))

    amount = F.col("amount")
    sponsor = F.col("action_sponsor")
    is_own_bank = F.col("target_bank_code").eqNullSafe(OWN_BANK_CODE)
    return {
        "sponsor_product": F.count_if(sponsor == "self")
        * F.count_if(sponsor == "others"),
        "cross_bank_product": F.count_if(is_own_bank) * F.count_if(~is_own_bank),
        "currencies": count_distinct_with_null("txn_currency_code"),
        "locations": count_distinct_with_null("atm_location"),
        "targets": count_distinct_with_null("target_acct_nbr"),
        "accounts": count_distinct_with_null("acct_nbr"),
        "event_kinds": count_distinct_with_null("event_name"),
        "self_transfers": F.count_if(_is_self_transfer()),
        "small_ratio": F.avg(F.when(amount > 0, flag(amount < BANKNOTE_DENOMINATION))),
        "odd_ratio": F.avg(
            F.when(amount > 0, flag(amount % BANKNOTE_DENOMINATION != 0))
        ),
    }


def build_actor_features(extract: DataFrame) -> DataFrame:
    """Aggregate a materialized extract to one row per private customer. Undefined aggregates default to 0."""
    transactions = filter_private_transactions(extract).withColumn(
        "tie", F.xxhash64(*extract.columns)
    )
    unused_columns = [
        "behavior_yyyymm",
        "action_type",
        "twd_amt",
        "txn_type_desc",
        "customer_id",
        "start_ym",
    ]
    history = ordered.split_by_range(
        transactions.drop(*unused_columns),
        ["actor_id"],
        ["action_time", "amount", "tie"],
    )
    steps = history.add(previous_time=ordered.lag("action_time")).rows()
    aggregates = (
        {"actor_label": F.max("risk_label")}
        | _amount_and_gap_aggregates()
        | _diversity_and_anomaly_aggregates()
    )
    return steps.groupBy("actor_id").agg(
        *(or_zero(value).alias(name) for name, value in aggregates.items())
    )


def build_feature_matrix(features: DataFrame) -> DataFrame:
    """One-hot encode the categorical features, with night and the 'other' class as the reference levels."""
    levels_by_column = {
        "period_of_day": range(3),
        "location_class": ("online", *LOCATION_CLASSES),
        "action_class": ACTION_CLASSES,
    }
    indicators = {
        f"{name}_{level}": indicator
        for name, levels in levels_by_column.items()
        for level, indicator in zip(levels, one_hot(name, levels))
    }
    return features.withColumns(indicators).drop(*levels_by_column)


def compute_label_shares(features: DataFrame) -> DataFrame:
    """Compute the distribution of transactions over the levels of each categorical feature, per risk label."""
    levels = features.select(
        "risk_label", *(F.col(name).cast("string") for name in COMPARED_FEATURES)
    )
    grouped = levels.unpivot("risk_label", None, "feature", "feature_level").groupBy(
        "risk_label", "feature", "feature_level"
    )
    return grouped.agg(F.count("*").alias("transactions")).withColumn(
        "share", share_of_group("transactions", "risk_label", "feature")
    )


def bank_transaction_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = journey.FIRST_MONTH,
    last_month: str = journey.LAST_MONTH,
    label_month: str = journey.LABEL_MONTH,
    run_date: str | None = None,
    version: int = 1,
) -> DataFrame:
    """Write a backup of the cleaned rows, the feature table and the customer labels from the persisted extract.

    The extract is written first unless ``bank_journey_extract`` or an earlier run already wrote it to ``out_dir``.
    Output names include the months, the run date (today by default) and the version.
    """
    store = Outputs(spark, out_dir)
    months = (first_month, last_month, label_month)
    period = journey.format_period_name(*months)
    extract = store.resume_csv(
        f"journey_{period}",
        journey.EXTRACT_SCHEMA,
        lambda: journey.read_transactions(spark, data_dir, *months),
    )
    run_id = f"{period}_{run_date or date.today().isoformat()}_v{version}"
    features = build_transaction_features(
        store.table(f"cleaned_{run_id}", clean_transactions(extract))
    )
    saved_features, _ = run_concurrently(
        spark,
        lambda: store.table(f"features_{run_id}", with_scaled_amount(features)),
        lambda: store.csv(f"actors_{run_id}", get_actor_labels(features)),
    )
    return saved_features


def bank_actor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per private customer, for non-sequential models."""
    return build_actor_features(materialize(journey.read_transactions(spark, data_dir)))


def bank_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of transaction time, location and type between normal and flagged accounts."""
    return compute_label_shares(read_features(spark, data_dir))


def bank_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric feature row per transaction, for models that do not support categorical inputs."""
    return build_feature_matrix(
        with_scaled_amount(materialize(read_features(spark, data_dir)))
    )
