"""One current risk score per customer: that of the latest transaction, with measures over all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.decisions import DEFAULT_PROFILE, risk_decision
from riskspark.operators.features import (FEATURE_COLUMNS, MEASURE_COLUMNS, log_transform, measure_aggregates,
                                          temporal_features)
from riskspark.operators.scoring import risk_probability
from riskspark.session import new_work_path
from riskspark.sources.transaction_store import TransactionStore

# What the features need of the transaction itself.
OWN_COLUMNS = ["TransactionStartTime", "Amount", "Value", "PricingStrategy", "FraudResult"]


def latest_features(txns: DataFrame) -> DataFrame:
    """``CustomerId, TransactionId`` and the 15 model features of each customer's latest transaction.

    The latest has the greatest time, a missing time counting as earliest;
    ties go to the greatest TransactionId.  Rows without a customer are left
    out.  All of it is one aggregate per customer, so it works alike on a
    table and on a stream, and a customer with many rows is summed up by many
    tasks.
    """
    latest = F.max(F.struct(F.unix_micros("TransactionStartTime").alias("at"), "TransactionId", *OWN_COLUMNS))
    state = txns.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        *measure_aggregates(F.col("Amount"), F.col("Value")), latest.alias("latest"))
    rows = state.select("CustomerId", *MEASURE_COLUMNS, "latest.TransactionId", *[f"latest.{c}" for c in OWN_COLUMNS])
    rows = rows.withColumn("std_transaction_amount", F.coalesce("std_transaction_amount", F.lit(0.0)))
    return log_transform(temporal_features(rows)).select("CustomerId", "TransactionId", *FEATURE_COLUMNS)


def decision_changes(store: TransactionStore, lines: DataFrame, probability: Column,
                     profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Merge ``lines`` into ``store`` and list the customers whose risk band differs afterwards.

    Only customers with a changed transaction are scored again, before and
    after.  A customer who is in one of the two tables only is listed with
    nulls for the other.  Merging the same lines once more lists nobody.
    """
    spark = store.spark
    touched_path, before_path = new_work_path(spark, "touched"), new_work_path(spark, "scores-before")
    store.changed_customers(lines).write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)

    def scores(when: str) -> DataFrame:
        rows = latest_features(store.read().join(touched, "CustomerId", "left_semi")).withColumn("p", probability)
        return rows.select("CustomerId", risk_probability("p").alias(f"probability_{when}"),
                           risk_decision("p", profile)["risk_band"].alias(f"band_{when}"))

    # Written before the merge replaces what it is read from.
    scores("before").write.parquet(before_path)
    store.merge(lines)
    both = spark.read.parquet(before_path).join(scores("after"), "CustomerId", "full")
    return both.where(~F.col("band_before").eqNullSafe(F.col("band_after")))
