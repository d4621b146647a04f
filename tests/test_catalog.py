"""Tests for publishing catalog tables and reading them from a downstream job."""

import json

import pytest
from pyspark.sql import functions as F

from seqlytics.plans.bank import ledger
from seqlytics.sources.catalog import publish_table, read_published
from tests.support import write_tables, rows

TABLE_NAMES = {
    "transactions_table": "worked_transactions",
    "accounts_table": "worked_accounts",
}
EXPECTED_STATEMENTS = [
    ("007", "201910", 3, 2, 15.5, 2, 2),
    ("007", "201911", 1, 1, 0.0, 2, 2),
    ("7", "201910", 1, 1, 1.0, 1, None),
]


def test_account_statements_read_tables_by_name_without_shuffle(spark, tmp_path):
    def make_txn(account, actor, amount, month="201910", event="atm_transaction"):
        attrs = json.dumps({"action": {"twd_amt": amount}})
        return {
            "object_id": account,
            "actor_id": actor,
            "attrs": attrs,
            "yyyymm": month,
            "event_name": event,
        }

    journey = [
        *[make_txn("007", "a", 10)] * 2,
        make_txn("007", "a", "5.5"),
        make_txn("007", "b", "junk"),
        make_txn("7", "c", 1),
    ]
    journey += [
        make_txn("007", "a", None, "201911"),
        make_txn("007", "a", 99, event="card_purchase"),
    ]
    journey += [make_txn("unknown", "a", 1), make_txn(None, "a", 1)]
    snapshots = [
        ("007", "x", "201912", 3),
        *[("007", "a", "202001", 0)] * 2,
        ("007", "b", "202001", 2),
    ]
    snapshots += [("7", "c", "201912", None), ("idle", "d", "202001", 0)]
    accounts = [
        dict(zip(("acct_nbr", "customer_id", "yyyymm", "risk_label"), row))
        for row in snapshots
    ]
    input_dir = write_tables(
        spark, tmp_path, bank_journey=journey, bank_accounts=accounts
    )

    def assert_statements(session) -> None:
        statements = ledger.bank_account_statements(session, **TABLE_NAMES)
        assert rows(statements) == EXPECTED_STATEMENTS
        assert (
            "Exchange" not in statements._jdf.queryExecution().executedPlan().toString()
        )

    for _ in range(2):
        ledger.bank_publish_tables(spark, input_dir, buckets=4, **TABLE_NAMES)
        assert_statements(spark.newSession())
    assert {
        table.name for table in spark.catalog.listTables(pattern="worked_*")
    } == set(TABLE_NAMES.values())

    # Simulate a new application without a metastore, which starts with an empty catalog.
    for name in TABLE_NAMES.values():
        spark.sql(f"DROP TABLE {name}")
    assert_statements(spark)


def test_previous_version_survives_failed_publish_and_stays_visible_to_open_readers(
    spark, tmp_path
):
    def publish(df):
        publish_table(df, "numbers", "id", 2, str(tmp_path))

    publish(spark.range(3))
    previous_df = read_published(spark, "numbers", str(tmp_path))
    with pytest.raises(Exception, match="made up for the test"):
        publish(
            spark.range(3).withColumn(
                "more", F.raise_error("failure made up for the test").cast("int")
            )
        )
    assert spark.table("numbers").count() == 3
    publish(spark.range(5))
    assert (previous_df.count(), spark.table("numbers").count()) == (3, 5)


def test_rejects_invalid_table_name(spark):
    with pytest.raises(ValueError, match="not of the form"):
        read_published(spark, "../other")
