"""Live per-customer and per-day aggregates over a stream of transactions.

Transactions arrive as Parquet files.  Aggregates are stateful streaming
group-bys in update mode; each micro-batch writes the keys it changed, and
the current table is the latest row per key.  Customer state has no
watermark (every customer is kept), and neither has daily volume, so rows
count however late they arrive.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.calendar import utc_date
from riskspark.functions.numeric import floor_days
from riskspark.operators.customer_scores import latest_features
from riskspark.operators.features import fit_customer_measures
from riskspark.operators.scoring import label_scores
from riskspark.operators.segmentation import _micros
from riskspark.session import new_work_path
from riskspark.sources.tables import TXN_SCHEMA, normalize_transactions, stream_source
from riskspark.streaming.sinks import BATCH_SIZE, batch_writer, latest_per_key, read_batches, run_available

RFM_STREAM_SNAPSHOT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def transaction_stream(spark: SparkSession, source: str, batch_size: int = BATCH_SIZE,
                       file_glob: str | None = None) -> DataFrame:
    """Transactions from Parquet files in folder ``source`` as they appear.

    ``file_glob`` limits the files picked up (for example one table's file
    in a folder holding several tables).  ``batch_size`` bounds the bytes of
    the files in a micro-batch: each batch opens and saves the whole state, so
    their number must not follow the number of files.
    """
    reader = spark.readStream.schema(TXN_SCHEMA).option("maxBytesPerTrigger", batch_size)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return normalize_transactions(reader.parquet(source))


def _run_keyed(stream: DataFrame, keys: list[str], out: str, checkpoint: str) -> None:
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_writer(out))
    run_available(writer, checkpoint)


def customer_aggregates_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                               file_glob: str | None = None) -> DataFrame:
    """Keep the six customer measures current; returns the table after the stream catches up."""
    measures = fit_customer_measures(transaction_stream(spark, source, file_glob=file_glob))
    _run_keyed(measures, ["CustomerId"], out, checkpoint)
    rows = read_batches(spark, out, measures.schema)
    return latest_per_key(rows, ["CustomerId"])


def rfm_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
               file_glob: str | None = None, snapshot: dt.datetime = RFM_STREAM_SNAPSHOT) -> DataFrame:
    """Keep recency, frequency and monetary value current against a fixed snapshot."""
    tx = transaction_stream(spark, source, file_glob=file_glob)
    amount = F.col("Amount")
    state = (tx.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
             .agg(F.max(F.unix_micros("TransactionStartTime")).alias("last_us"),
                  F.count("TransactionStartTime").alias("Frequency"),
                  F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("Monetary")))
    _run_keyed(state, ["CustomerId"], out, checkpoint)
    rows = latest_per_key(read_batches(spark, out, state.schema), ["CustomerId"])
    return rows.select("CustomerId",
                       floor_days(F.lit(_micros(snapshot)) - F.col("last_us")).alias("Recency"),
                       F.col("Frequency").cast("long"), F.col("Monetary").cast("double"))


def daily_volume_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                        file_glob: str | None = None) -> DataFrame:
    """Rows, fraud rows and total value per UTC day, whenever its rows arrive.

    The state is one row per day, so no day is ever closed.
    """
    tx = transaction_stream(spark, source, file_glob=file_glob).where(F.col("TransactionStartTime").isNotNull())
    daily = (tx.groupBy(utc_date("TransactionStartTime").alias("txn_date"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("FraudResult") == 1).alias("fraud_rows"),
                  F.sum("Value").alias("total_value")))
    _run_keyed(daily, ["txn_date"], out, checkpoint)
    return latest_per_key(read_batches(spark, out, daily.schema), ["txn_date"]).select(
        "txn_date", F.col("rows").cast("long"), F.col("fraud_rows").cast("long"),
        F.coalesce("total_value", F.lit(0.0)).alias("total_value"))


def customer_score_stream(spark: SparkSession, source: str, out: str, checkpoint: str, probability: Column,
                          file_glob: str | None = None) -> DataFrame:
    """Keep every customer's risk score current while transactions arrive in any order.

    Each batch writes new scores of the customers it touched.  A late row
    changes a customer's measures, and is scored itself only if no later one
    is known.
    """
    tx = transaction_stream(spark, source, file_glob=file_glob)
    scores = label_scores(latest_features(tx).withColumn("p", probability), keep=["CustomerId", "TransactionId"])
    _run_keyed(scores, ["CustomerId"], out, checkpoint)
    return latest_per_key(read_batches(spark, out, scores.schema), ["CustomerId"])


def _run_on_table(job, spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    work = new_work_path(spark, name)
    source, file_glob = stream_source(spark, base_dir, "txn_log")
    return job(spark, source, os.path.join(work, "out"), os.path.join(work, "checkpoint"), file_glob=file_glob)


def customer_aggregates_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction log read as a stream, into live customer measures."""
    return _run_on_table(customer_aggregates_stream, spark, base_dir, "customer-measures-stream")


def rfm_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(rfm_stream, spark, base_dir, "rfm-stream")


def daily_volume_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _run_on_table(daily_volume_stream, spark, base_dir, "daily-volume-stream")


# The tables each stream must converge to, stated in SQL over ``txn_log``.
RFM_STREAM_SQL = """
SELECT CustomerId,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - max(epoch_us(TransactionStartTime)))
                  / 86400000000.0) AS BIGINT) AS Recency,
       count(TransactionStartTime) AS Frequency,
       CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0.0) AS DOUBLE) AS Monetary
FROM txn_log WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""
DAILY_VOLUME_STREAM_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(TransactionStartTime) / 86400000000.0) AS INTEGER) AS txn_date,
       count(*) AS rows, count(*) FILTER (WHERE FraudResult = 1) AS fraud_rows,
       coalesce(sum(Value), 0.0) AS total_value
FROM txn_log WHERE TransactionStartTime IS NOT NULL GROUP BY 1
"""
