"""Classify transactions with an ordered list of analyst-defined rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqlytics.functions.rules import any_of, first_match
from seqlytics.operators.bounded import collect_at_most
from seqlytics.plans.bank.features import clean_transactions
from seqlytics.plans.bank.journey import read_transactions

MAX_RULES = 1000
RULES_SCHEMA = """
    rule_no int, action_class string, required array<string>, alternatives array<string>, forbidden array<string>,
    exactly string, amount_above double, amount_up_to double"""


class Rule(NamedTuple):
    """A rule that assigns a class when the text and amount meet all its conditions. Keywords are case-sensitive."""

    rule_no: int
    action_class: str
    required: Sequence[str] | None = None
    alternatives: Sequence[str] | None = None
    forbidden: Sequence[str] | None = None
    exactly: str | None = None
    amount_above: float | None = None
    amount_up_to: float | None = None

    def holds(self, text: Column, amount: Column) -> Column:
        conditions = [
            *map(text.contains, self.required or ()),
            ~any_of(map(text.contains, self.forbidden or ())),
        ]
        if self.alternatives:
            conditions.append(any_of(map(text.contains, self.alternatives)))
        if self.exactly is not None:
            conditions.append(text == self.exactly)
        if self.amount_above is not None:
            conditions.append(amount > self.amount_above)
        if self.amount_up_to is not None:
            conditions.append(amount <= self.amount_up_to)
        return reduce(and_, conditions)


DEFAULT_RULES = (
    Rule(1, "bill_payment", alternatives=["utility", "card bill"], amount_above=0),
    Rule(2, "savings_transfer", ["transfer", "deposit"], amount_above=0),
    Rule(
        3, "personal_transfer", alternatives=["interbank", "own bank"], amount_above=0
    ),
    Rule(4, "subscription", ["subscription"]),
    Rule(5, "foreign_withdrawal", ["withdrawal", "foreign"], amount_above=0),
    Rule(6, "local_withdrawal", ["withdrawal"], amount_above=0),
    Rule(7, "cash_deposit", ["deposit", "cash"]),
    Rule(8, "online_purchase", alternatives=["online", "auction"]),
    Rule(9, "other_inquiry", ["inquiry"], forbidden=["deposit", "card"]),
    Rule(10, "deposit_inquiry", ["inquiry", "deposit"]),
    Rule(11, "unknown_paid", exactly="unknown unknown", amount_above=0),
    Rule(12, "pin_change", exactly="PINCHG unknown"),
)


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """Read rules from a JSON Lines file whose keys match the fields of ``Rule``."""
    rules = spark.read.json(path, RULES_SCHEMA, mode="FAILFAST").orderBy("rule_no")
    return [Rule(*row) for row in collect_at_most(rules, MAX_RULES, "rules")]


def classify_transactions(
    transactions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each cleaned transaction with its ``action_text`` and the number and class of the first matching rule."""
    with_text = transactions.withColumn(
        "action_text", F.concat_ws(" ", "action_type", "txn_type_desc")
    )

    def build_outcome(rule_no: int | None, action_class: str) -> Column:
        return F.struct(
            F.lit(rule_no).cast("int").alias("rule_no"),
            F.lit(action_class).alias("action_class"),
        )

    cases = [
        (rule.holds(F.col("action_text"), F.col("amount")), build_outcome(*rule[:2]))
        for rule in rules
    ]
    classified = with_text.withColumn(
        "outcome",
        first_match([*cases, (F.lit(True), build_outcome(None, "unclassified"))]),
    )
    return classified.select(
        "actor_id", "action_time", "risk_label", "action_text", "amount", "outcome.*"
    )


def bank_rule_classes(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Classify private customers' self-initiated transactions using ``rules_file``, or the default rules if unset."""
    rules = read_rules(spark, rules_file) if rules_file else DEFAULT_RULES
    return classify_transactions(
        clean_transactions(read_transactions(spark, data_dir)), rules
    )
