"""Jobs that keep periods apart: merged drops, earlier measures, encoders fitted on the past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import segmentation as seg
from riskspark.operators.drift import feature_drift
from riskspark.operators.features import (FEATURE_COLUMNS, TEXT_COLUMNS, log_transform, temporal_features,
                                          transaction_features)
from riskspark.operators.model_matrix import ModelMatrix, ScorecardMatrix
from riskspark.operators.point_in_time import with_earlier_measures
from riskspark.session import new_work_path
from riskspark.sources.csv_drops import classify_lines, valid_rows
from riskspark.sources.tables import read_table, transactions
from riskspark.sources.transaction_store import TransactionStore

# Where the period that encoders learn from ends and the one they are applied to begins.
NEW_PERIOD = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def periods(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Transactions before ``NEW_PERIOD``, and those from then on; rows without a time are in neither."""
    txns, at = transactions(spark, base_dir), F.unix_micros("TransactionStartTime")
    start = int(NEW_PERIOD.timestamp()) * 1_000_000
    return txns.where(at < start), txns.where(at >= start)


def merge_transaction_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log brought up to date with the landed CSV drops."""
    store = TransactionStore.create(transactions(spark, base_dir), new_work_path(spark, "transactions"))
    lines = read_table(spark, base_dir, "csv_drops").select("drop_file", "line_no", "line")
    store.merge(valid_rows(classify_lines(lines)))
    return store.read()


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model features of each transaction as they were known when it began."""
    rows = with_earlier_measures(transactions(spark, base_dir))
    return log_transform(temporal_features(rows)).select("TransactionId", *TEXT_COLUMNS, *FEATURE_COLUMNS)


POINT_IN_TIME_FEATURES_SQL = """
WITH m AS (
  SELECT *, epoch_us(TransactionStartTime) AS us,
         CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL AS placed FROM txn_log
), e AS (
  SELECT *, count(Amount) OVER w AS n, sum(Amount) OVER w AS amounts, avg(Amount) OVER w AS mean,
         stddev_samp(Amount) OVER w AS spread, sum(Value) OVER w AS total, avg(Value) OVER w AS average
  FROM m WINDOW w AS (PARTITION BY placed, CustomerId ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT TransactionId, ProviderId, ProductId, ProductCategory, ChannelId, Amount,
       ln(1 + greatest(Value, 0)) AS Value, PricingStrategy, FraudResult,
       CAST(extract(hour FROM TransactionStartTime) AS INTEGER) AS txn_hour,
       CAST(extract(day FROM TransactionStartTime) AS INTEGER) AS txn_day,
       CAST(extract(month FROM TransactionStartTime) AS INTEGER) AS txn_month,
       CAST(extract(year FROM TransactionStartTime) AS INTEGER) AS txn_year,
       CAST(extract(isodow FROM TransactionStartTime) - 1 AS INTEGER) AS txn_day_of_week,
       CASE WHEN placed THEN ln(1 + greatest(coalesce(amounts, 0), 0)) END AS total_transaction_amount,
       CASE WHEN placed AND mean IS NOT NULL THEN ln(1 + greatest(mean, 0)) END AS avg_transaction_amount,
       CASE WHEN placed THEN n END AS transaction_count,
       CASE WHEN placed THEN coalesce(spread, 0) ELSE 0 END AS std_transaction_amount,
       CASE WHEN placed THEN ln(1 + greatest(coalesce(total, 0), 0)) END AS total_value,
       CASE WHEN placed AND average IS NOT NULL THEN ln(1 + greatest(average, 0)) END AS avg_value
FROM e
"""


def model_matrix_new_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the new period by what was learned on the earlier one, saved and loaded in between."""
    earlier, new = periods(spark, base_dir)
    path = new_work_path(spark, "model-matrix")
    ModelMatrix.fit(earlier).save(path)
    return ModelMatrix.load(spark, path).transform(new)


def scorecard_matrix_new_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the new period by the evidence that the earlier one gives on its customers' risk label."""
    earlier, new = periods(spark, base_dir)
    labels = seg.label_customers(seg.standin_clusters(seg.compute_rfm(earlier))).select("CustomerId", "is_high_risk")
    path = new_work_path(spark, "scorecard-matrix")
    ScorecardMatrix.fit(earlier.join(labels, "CustomerId"), "is_high_risk").save(path)
    return ScorecardMatrix.load(spark, path).transform(new)


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature has moved from the earlier period to the new one."""
    earlier, new = (transaction_features(txns) for txns in periods(spark, base_dir))
    return feature_drift(earlier, new, FEATURE_COLUMNS, TEXT_COLUMNS)
