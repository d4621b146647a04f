"""Publish bank transactions and accounts as persistent catalog tables, and build monthly statements from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.numeric import or_zero
from seqlytics.operators.bounded import create_small_dataframe
from seqlytics.plans.bank.journey import CASH_EVENTS, parse_attributes
from seqlytics.session import run_concurrently
from seqlytics.sources.catalog import BUCKETS, publish_table, read_published
from seqlytics.sources.tables import read_table

TRANSACTIONS_TABLE = "bank_transactions"
ACCOUNTS_TABLE = "bank_account_snapshots"


def extract_ledger_transactions(journey: DataFrame) -> DataFrame:
    """Return the distinct cash transactions for all months, with the amount pre-parsed for downstream readers."""
    deduplicated = journey.filter(F.col("event_name").isin(*CASH_EVENTS)).distinct()
    return parse_attributes(deduplicated).select(*journey.columns, "twd_amt")


def build_monthly_statements(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return transaction count, actor count, amount and latest holder details per known account and active month.

    Both sides are aggregated before the join, so joint accounts and multiple snapshots cause no fan-out. Every
    grouping key starts with the account, so the plan has no exchange when both tables are bucketed by account with
    the same bucket count. Each task then reads a whole bucket. If the data is heavily skewed towards one account,
    disable ``spark.sql.sources.bucketing.enabled`` so that the same query partially aggregates that account across
    all tasks before the shuffle.
    """
    actor_totals = transactions.groupBy(
        F.col("object_id").alias("acct_nbr"), "yyyymm", "actor_id"
    ).agg(F.count("*").alias("transactions"), F.sum(or_zero("twd_amt")).alias("amount"))
    monthly_totals = actor_totals.groupBy("acct_nbr", "yyyymm").agg(
        F.sum("transactions").alias("transactions"),
        F.count("actor_id").alias("actors"),
        F.sum("amount").alias("amount"),
    )
    snapshots = accounts.groupBy("acct_nbr", "yyyymm").agg(
        F.count_distinct("customer_id").alias("holders"),
        F.max("risk_label").alias("risk_label"),
    )
    latest = snapshots.groupBy("acct_nbr").agg(
        F.max_by(F.struct("holders", "risk_label"), "yyyymm").alias("latest")
    )
    return monthly_totals.join(latest.hint("merge"), "acct_nbr").select(
        *monthly_totals.columns, "latest.*"
    )


def bank_publish_tables(
    spark: SparkSession,
    data_dir: str,
    transactions_table: str = TRANSACTIONS_TABLE,
    accounts_table: str = ACCOUNTS_TABLE,
    table_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Publish deduplicated transactions and account snapshots bucketed by account, overwriting existing tables.

    Choose ``buckets`` so that each holds a few hundred megabytes of transactions. Returns each table's name,
    bucketing key and bucket count.
    """
    transactions = extract_ledger_transactions(
        read_table(spark, data_dir, "bank_journey")
    )
    accounts = read_table(spark, data_dir, "bank_accounts").distinct()
    run_concurrently(
        spark,
        lambda: publish_table(
            transactions, transactions_table, "object_id", buckets, table_dir
        ),
        lambda: publish_table(accounts, accounts_table, "acct_nbr", buckets, table_dir),
    )
    published = [
        (transactions_table, "object_id", buckets),
        (accounts_table, "acct_nbr", buckets),
    ]
    return create_small_dataframe(
        spark, published, "table_name string, key string, buckets int"
    )


def bank_account_statements(
    spark: SparkSession,
    transactions_table: str = TRANSACTIONS_TABLE,
    accounts_table: str = ACCOUNTS_TABLE,
    table_dir: str | None = None,
) -> DataFrame:
    """Build the monthly statements from the published transaction and account tables, looked up by name."""
    tables = (
        read_published(spark, name, table_dir)
        for name in (transactions_table, accounts_table)
    )
    return build_monthly_statements(*tables)


def bank_catalog_statements(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Publish the bank tables under their default names, then build the monthly statements from the catalog."""
    bank_publish_tables(spark, data_dir, table_dir=table_dir, buckets=buckets)
    return bank_account_statements(spark)
