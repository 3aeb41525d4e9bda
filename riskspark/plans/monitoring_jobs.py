"""Jobs that follow customers, labels and scores over time."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import evaluation as ev
from riskspark.operators import models as mdl
from riskspark.operators import segmentation as seg
from riskspark.operators.calibration import Calibration
from riskspark.operators.customer_scores import decision_changes, latest_features
from riskspark.operators.daily_summaries import DailySummaries
from riskspark.operators.explanations import explained
from riskspark.operators.features import FEATURE_COLUMNS
from riskspark.plans.training_jobs import (DEFAULT_PARAMS, LABEL, SCORE_BATCH_FIXED_MODEL_SQL, build_labelled_dataset,
                                           fitting_rows, reference_probability)
from riskspark.session import new_work_path
from riskspark.sources.csv_drops import ingest_lines
from riskspark.sources.tables import read_table, stream_source, transactions
from riskspark.sources.transaction_store import TransactionStore
from riskspark.streaming import transaction_streams

log = logging.getLogger(__name__)
# Months whose first day customers are labelled on, and what they did in them is then known.
OUTCOME_MONTHS = [dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]


# ---- current scores ----------------------------------------------------------

def customer_score_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's current score, from the transaction log read as a stream."""
    work = new_work_path(spark, "customer-score-stream")
    source, file_glob = stream_source(spark, base_dir, "txn_log")
    return transaction_streams.customer_score_stream(
        spark, source, os.path.join(work, "out"), os.path.join(work, "checkpoint"), reference_probability(), file_glob)


CUSTOMER_SCORES_SQL = f"""
WITH latest AS (
  SELECT CustomerId, TransactionId FROM txn_log WHERE CustomerId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerId
                             ORDER BY TransactionStartTime DESC NULLS LAST, TransactionId DESC) = 1
)
SELECT DISTINCT CustomerId, TransactionId, risk_probability, risk_label
FROM latest JOIN ({SCORE_BATCH_FIXED_MODEL_SQL}) USING (TransactionId)
"""


def decision_changes_after_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose loan decision changes once the landed drops are merged; bad lines go to a quarantine."""
    store = TransactionStore.create(transactions(spark, base_dir), new_work_path(spark, "transactions"))
    lines = read_table(spark, base_dir, "csv_drops").select("drop_file", "line_no", "line")
    accepted = new_work_path(spark, "ingested")
    ingest_lines(lines, output_path=accepted, quarantine_path=new_work_path(spark, "quarantine"))
    return decision_changes(store, spark.read.parquet(accepted), reference_probability())


def explain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why the default boosted trees give each labelled-table row its risk."""
    table = build_labelled_dataset(spark, base_dir)
    rows = fitting_rows(table.where(F.col(LABEL).isNotNull()))
    model = mdl.fit_family("boosted_trees", rows, DEFAULT_PARAMS["boosted_trees"], label=LABEL)
    rows.unpersist()
    return explained(model, table, ["TransactionId"])


def calibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout scores with the probability that outcomes bear out; the calibration is saved for later scores."""
    scores = read_table(spark, base_dir, "holdout_scores")
    path = new_work_path(spark, "calibration")
    Calibration.fit(scores).save(path)
    return Calibration.load(spark, path).transform(scores.select("score_id", "model_name", "p"))


# ---- customers over time -------------------------------------------------------

def trailing_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity over the last 1, 7 and 30 days for every day, merged from stored daily summaries."""
    summaries = DailySummaries(spark, new_work_path(spark, "daily-summaries"))
    summaries.add(transactions(spark, base_dir), "log")
    return summaries.trailing()


def around_month(txns: DataFrame, month: dt.date) -> tuple[DataFrame, DataFrame]:
    """Transactions before the first of ``month``, and what each customer did in it.

    The second has ``CustomerId, next_transactions, next_value``; rows without a time are in neither.
    """
    def micros(day: dt.date) -> int:
        return int(dt.datetime(day.year, day.month, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    at, end = F.unix_micros("TransactionStartTime"), micros(month + dt.timedelta(days=31))
    within = txns.where((at >= micros(month)) & (at < end) & F.col("CustomerId").isNotNull())
    return txns.where(at < micros(month)), within.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("next_transactions"), F.coalesce(F.sum("Value"), F.lit(0.0)).alias("next_value"))


def proxy_label_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label customers as of past months and set beside it what they did in the month that followed.

    Logs the share of customers who returned per label, and how many changed
    their label from one month to the next.
    """
    txns, path = transactions(spark, base_dir), new_work_path(spark, "label-backtest")
    for month in OUTCOME_MONTHS:
        past, outcome = around_month(txns, month)
        labels = seg.label_customers(seg.rfm_kmeans(seg.compute_rfm(past)).persist())
        labels.join(outcome, "CustomerId", "left").select(
            F.lit(month).alias("cutoff"), "CustomerId", "Recency", "Frequency", "Monetary", LABEL,
            F.coalesce("next_transactions", F.lit(0)).alias("next_transactions"),
            F.coalesce("next_value", F.lit(0.0)).alias("next_value")).write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    for r in returned_share(table).collect():
        log.info("%s label %d: %.1f%% of %d customers returned", r["cutoff"], r[LABEL], 100 * r["returned"], r["customers"])
    for r in label_changes(table).collect():
        log.info("%s: %d of %d customers changed label", r["cutoff"], r["changed"], r["customers"])
    return table


def returned_share(backtest: DataFrame) -> DataFrame:
    """Per cut-off and label: customers, and the share with a transaction in the month that followed."""
    return backtest.groupBy("cutoff", LABEL).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("next_transactions") > 0).cast("double")).alias("returned")).orderBy("cutoff", LABEL)


def label_changes(backtest: DataFrame) -> DataFrame:
    """Per cut-off but the first: customers labelled a month before too, and how many have another label now."""
    before = backtest.select("CustomerId", F.add_months("cutoff", 1).alias("cutoff"), F.col(LABEL).alias("before"))
    return backtest.join(before, ["CustomerId", "cutoff"]).groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(LABEL) != F.col("before")).alias("changed")).orderBy("cutoff")


def lapse_samples(txns: DataFrame) -> DataFrame:
    """Customers known by May ('fit') and by June ('test'), their features then, and whether they stayed away after."""
    samples = []
    for name, month in zip(("fit", "test"), OUTCOME_MONTHS[1:]):
        past, outcome = around_month(txns, month)
        samples.append(latest_features(past).join(outcome, "CustomerId", "left").select(
            F.lit(name).alias("sample"), "CustomerId", *FEATURE_COLUMNS,
            F.col("next_transactions").isNull().cast("int").alias("lapsed")))
    return samples[0].union(samples[1])


def lapse_model_out_of_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit who stays away next month on one month's outcome, save the model and test it a month later."""
    path = new_work_path(spark, "lapse-samples")
    lapse_samples(transactions(spark, base_dir)).write.parquet(path)
    samples = spark.read.parquet(path)
    table = samples.groupBy("sample").agg(F.count(F.lit(1)).alias("customers"), F.sum("lapsed").alias("lapsed"))
    fit = samples.where("sample = 'fit'")
    if fit.select("lapsed").distinct().count() < 2:
        return table.withColumn("roc_auc", F.lit(None).cast("double"))
    pipeline, _ = mdl.logistic_pipeline(label="lapsed", C=1.0, penalty="l2", tol=1e-10)
    fitted = pipeline.fit(fitting_rows(fit))
    fitted.write().save(new_work_path(spark, "lapse-model"))
    scored = mdl.class_one_probability(fitted, samples).select(
        F.col("sample").alias("model_name"), F.col("lapsed").alias("label"), "p")
    areas = ev.roc_auc_exact(scored).select(F.col("model_name").alias("sample"), "roc_auc")
    return table.join(areas, "sample", "left").select("sample", "customers", "lapsed", "roc_auc")
