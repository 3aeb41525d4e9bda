"""Stored summaries of each day's transactions that can be merged into any longer period."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.calendar import utc_date

# Sketch sizes: distinct customers within about 0.8%, ranks within about 0.3% (standard errors).
# A day takes at most some 35 KB, however many rows it has.
LOG_CUSTOMER_SLOTS, VALUE_SLOTS = 14, 1000


@dataclass
class DailySummaries:
    """Folder of one summary per delivery and UTC day: rows, a customer sketch and a value sketch."""
    spark: SparkSession
    path: str

    def add(self, txns: DataFrame, delivery: str) -> None:
        """Summarise new transactions, late ones included, without reading earlier ones.

        Adding the same ``delivery`` again replaces it, so a failed run is
        simply repeated.  Rows without a time belong to no day.
        """
        days = txns.where(F.col("TransactionStartTime").isNotNull()).groupBy(
            utc_date("TransactionStartTime").alias("txn_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("CustomerId", F.lit(LOG_CUSTOMER_SLOTS)).alias("customers"),
            F.kll_sketch_agg_double("Value", F.lit(VALUE_SLOTS)).alias("values"))
        days.write.mode("overwrite").parquet(os.path.join(self.path, f"delivery={delivery}"))

    def trailing(self, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
        """Rows, distinct customers, median and 95th percentile of values over the days up to each date.

        One row per date with transactions and per length in days.  Rows are
        exact, the rest is approximate; a window without values has null ones.
        """
        days = self.spark.read.parquet(self.path).drop("delivery")
        # A day counts in the windows that end on it or up to ``length - 1`` days later.
        ends = F.explode(F.array(*[F.struct(F.lit(n).alias("days"), F.lit(later).alias("later"))
                                   for n in lengths for later in range(n)]))
        spread = days.select("*", ends.alias("end")).select(
            F.date_add("txn_date", F.col("end.later")).alias("txn_date"), "end.days", "rows", "customers", "values")
        merged = spread.join(days.select("txn_date").distinct(), "txn_date", "left_semi").groupBy(
            "txn_date", "days").agg(F.sum("rows").alias("rows"), F.hll_union_agg("customers").alias("customers"),
                                    F.kll_merge_agg_double("values").alias("values"))
        quantile = lambda q: F.when(F.kll_sketch_get_n_double("values") > 0,
                                    F.kll_sketch_get_quantile_double("values", F.lit(q)))
        return merged.select("txn_date", "days", "rows", F.hll_sketch_estimate("customers").alias("customers"),
                             quantile(0.5).alias("median_value"), quantile(0.95).alias("p95_value"))
