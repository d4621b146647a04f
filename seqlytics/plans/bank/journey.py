"""Extract cash transactions from the JSON journey log and join them to account holders and risk labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.parsing import parse_json_document, json_number, json_text
from seqlytics.sources.outputs import Outputs
from seqlytics.sources.tables import register_table
from seqlytics.sources.workspace import materialize_all

CASH_EVENTS = ("atm_transaction", "myatm_transaction", "mybank_transaction")
UTC_OFFSET_HOURS = 8

# The observation quarter, and the month whose risk labels are the prediction target.
FIRST_MONTH = "201910"
LAST_MONTH = "201912"
LABEL_MONTH = "202001"

# String fields of ``attrs``, keyed by parent JSON object.
ATTRIBUTE_FIELDS = {
    "action": ("txn_currency_code", "txn_type_desc"),
    "channel": ("atm_location", "loc_type_town"),
    "object": (
        "target_acct_nbr",
        "target_bank_code",
        "merchant_name",
        "merchant_flag",
        "consumption_category_desc",
    ),
}
_ATTRS_SCHEMA = ", ".join(
    f"{parent}: struct<{', '.join(f'{name}: variant' for name in ('twd_amt', *names))}>"
    for parent, names in ATTRIBUTE_FIELDS.items()
)

EXTRACT_SCHEMA = """
    actor_id string, event_name string, behavior_yyyymm string, action_sponsor string, action_time bigint,
    action_type string, acct_nbr string, twd_amt double, txn_currency_code string, txn_type_desc string,
    atm_location string, target_acct_nbr string, target_bank_code string, customer_id string,
    customer_class_code string, start_ym string, risk_label int, target_customer_id string"""


def parse_attributes(journey: DataFrame) -> DataFrame:
    """Parse ``twd_amt`` and the string fields of ``attrs`` into columns. Malformed JSON yields nulls."""
    string_columns = {
        name: json_text("_attrs", f"{parent}.{name}")
        for parent, names in ATTRIBUTE_FIELDS.items()
        for name in names
    }
    parsed = journey.withColumn("_attrs", parse_json_document("attrs", _ATTRS_SCHEMA))
    return parsed.withColumns(
        {"twd_amt": json_number("_attrs", "action.twd_amt"), **string_columns}
    ).drop("_attrs")


def extract_transactions(
    journey: DataFrame,
    accounts: DataFrame,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    label_month: str = LABEL_MONTH,
) -> DataFrame:
    """Return the distinct cash transactions in a month range, one row per pair of source and target account holders.

    Both inputs are deduplicated before the joins, so duplicate rows cannot cause join fan-out.
    """
    cash_events = journey.filter(
        F.col("event_name").isin(*CASH_EVENTS)
        & F.col("yyyymm").between(first_month, last_month)
    )
    transactions = parse_attributes(cash_events).select(
        "actor_id",
        "event_name",
        F.col("yyyymm").alias("behavior_yyyymm"),
        "action_sponsor",
        "action_time",
        "action_type",
        F.col("object_id").alias("acct_nbr"),
        "twd_amt",
        "txn_currency_code",
        "txn_type_desc",
        "atm_location",
        "target_acct_nbr",
        "target_bank_code",
    )
    snapshot = accounts.filter(F.col("yyyymm") == label_month)
    source_holders, target_holders = materialize_all(
        snapshot.select(
            "acct_nbr", "customer_id", "customer_class_code", "start_ym", "risk_label"
        ).distinct(),
        snapshot.select("acct_nbr", "customer_id")
        .distinct()
        .toDF("target_acct_nbr", "target_customer_id"),
    )
    return (
        transactions.distinct()
        .join(source_holders, "acct_nbr")
        .join(target_holders, "target_acct_nbr", "left")
        .select(
            *transactions.columns, *source_holders.columns[1:], "target_customer_id"
        )
    )


def read_transactions(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    label_month: str = LABEL_MONTH,
) -> DataFrame:
    """Register the journey and account tables from ``data_dir`` in the catalog and extract their transactions."""
    journey, accounts = (
        spark.table(register_table(spark, data_dir, name))
        for name in ("bank_journey", "bank_accounts")
    )
    return extract_transactions(journey, accounts, first_month, last_month, label_month)


def format_period_name(first_month: str, last_month: str, label_month: str) -> str:
    """Format the part of an output name that identifies the observation period and label month."""
    return f"{first_month}_{last_month}_labels_{label_month}"


def bank_journey_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    label_month: str = LABEL_MONTH,
) -> DataFrame:
    """Write the labelled transactions to a CSV output named after the period, and return the written data."""
    extract = read_transactions(spark, data_dir, first_month, last_month, label_month)
    return Outputs(spark, out_dir).export(
        f"journey_{format_period_name(first_month, last_month, label_month)}", extract
    )
