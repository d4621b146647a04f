"""Tests that physical plans prune unused columns and avoid unnecessary shuffles and expensive operators."""

import re

import pytest
from seqlytics.plans.bank.journey import read_transactions
from seqlytics.plans.dialysis.ingest import readings
from seqlytics.plans.mail.balance import mail_undersample
from seqlytics.plans.parcels.orders import parcel_balanced_sample
from seqlytics.plans.shop.behaviour import category_repurchase_gap
from seqlytics.sources.tables import read_table
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(build_df, *args) -> str:
        build_df(spark, data_dir("sf0.001"), *args).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


def test_unused_columns_and_channels_are_pruned(plan_of):
    assert "item_det_info" not in plan_of(parcel_balanced_sample)
    assert "conductivity" not in plan_of(
        lambda spark, input_dir: readings(
            read_table(spark, input_dir, "dialysis_records")
        )
    )


def test_undersampling_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(mail_undersample)
