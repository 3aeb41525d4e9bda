"""Exploratory profile of the transaction log, one job per profile table.

Every job takes a folder holding ``txn_log.parquet`` and returns the table
behind one view of the profile.  The ``*_SQL`` constants state the same
results in plain SQL over a ``txn_log`` view, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import profiling
from riskspark.sources.tables import transactions

# Shared SQL fragments: UTC calendar parts of the event time.
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us(TransactionStartTime) / 86400000000.0) AS INTEGER))"
_UTC_HOUR = "CAST(((epoch_us(TransactionStartTime) // 3600000000) % 24 + 24) % 24 AS INTEGER)"


def column_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_overview(transactions(spark, base_dir))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.date_range(transactions(spark, base_dir))


DATE_RANGE_SQL = """
SELECT min(TransactionStartTime) AS first_time, max(TransactionStartTime) AS last_time,
       CAST(floor((epoch_us(max(TransactionStartTime)) - epoch_us(min(TransactionStartTime)))
                  / 86400000000.0) AS BIGINT) AS span_days
FROM txn_log
"""


def entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.entity_counts(transactions(spark, base_dir))


ENTITY_COUNTS_SQL = """
SELECT count(DISTINCT CustomerId) AS customers, count(DISTINCT AccountId) AS accounts,
       count(DISTINCT ProductId) AS products, count(DISTINCT ProductCategory) AS categories,
       count(DISTINCT ChannelId) AS channels, count(DISTINCT ProviderId) AS providers,
       count(*) AS rows, avg(CAST(FraudResult AS DOUBLE)) AS fraud_rate
FROM txn_log
"""


def describe_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_all(transactions(spark, base_dir))


def numeric_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.numeric_moments(transactions(spark, base_dir))


NUMERIC_MOMENTS_SQL = """
WITH s AS (
  SELECT 'Amount' AS column_name, Amount AS x FROM txn_log WHERE Amount IS NOT NULL AND NOT isnan(Amount)
  UNION ALL
  SELECT 'Value', Value FROM txn_log WHERE Value IS NOT NULL AND NOT isnan(Value)
), m AS (
  SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
         quantile_cont(x, 0.75) AS p75, max(x) AS max, var_pop(x) AS m2,
         skewness(x) AS sk, kurtosis(x) AS ku
  FROM s GROUP BY column_name
)
SELECT column_name, n, mean, std, min, p25, p50, p75, max,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE sk END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE ku END AS kurtosis
FROM m
"""


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histograms(transactions(spark, base_dir))


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.density_curve(transactions(spark, base_dir))


def debit_credit_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.debit_credit_split(transactions(spark, base_dir))


DEBIT_CREDIT_SPLIT_SQL = """
WITH t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE Amount > 0) AS debit,
         count(*) FILTER (WHERE Amount < 0) AS credit, count(*) FILTER (WHERE Amount = 0) AS zero
  FROM txn_log
)
SELECT 'debit' AS kind, debit AS rows, debit / total AS share FROM t
UNION ALL SELECT 'credit', credit, credit / total FROM t
UNION ALL SELECT 'zero', zero, zero / total FROM t
"""


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.daily_volume(transactions(spark, base_dir))


DAILY_VOLUME_SQL = f"""
SELECT {_UTC_DATE} AS txn_date, count(*) AS rows
FROM txn_log WHERE TransactionStartTime IS NOT NULL GROUP BY 1
"""


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_counts(transactions(spark, base_dir))


CATEGORY_COUNTS_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'ProductCategory' AS column_name, ProductCategory AS value FROM txn_log
  UNION ALL SELECT 'ChannelId', ChannelId FROM txn_log
  UNION ALL SELECT 'ProviderId', ProviderId FROM txn_log
  UNION ALL SELECT 'PricingStrategy', CAST(PricingStrategy AS VARCHAR) FROM txn_log
) WHERE value IS NOT NULL GROUP BY 1, 2
"""


def fraud_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.fraud_by_category(transactions(spark, base_dir))


FRAUD_BY_CATEGORY_SQL = """
SELECT ProductCategory, avg(CAST(FraudResult AS DOUBLE)) AS fraud_rate,
       CAST(sum(FraudResult) AS BIGINT) AS fraud_count, count(FraudResult) AS total
FROM txn_log WHERE ProductCategory IS NOT NULL GROUP BY 1
"""


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.hourly_volume(transactions(spark, base_dir))


HOURLY_VOLUME_SQL = f"""
SELECT {_UTC_HOUR} AS hour, count(*) AS rows
FROM txn_log WHERE TransactionStartTime IS NOT NULL GROUP BY 1
"""


def weekday_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.weekday_volume(transactions(spark, base_dir))


WEEKDAY_VOLUME_SQL = f"""
WITH c AS (
  SELECT CAST(isodow({_UTC_DATE}) - 1 AS INTEGER) AS d, count(*) AS n
  FROM txn_log WHERE TransactionStartTime IS NOT NULL GROUP BY 1
), days AS (
  SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                        (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) AS t(day_index, day_name)
)
SELECT CAST(day_index AS INTEGER) AS day_index, day_name, n AS rows
FROM days LEFT JOIN c ON c.d = days.day_index
"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation_matrix(transactions(spark, base_dir))


def _correlation_sql() -> str:
    names = profiling.CORRELATION_VARIABLES
    exprs = {
        "Amount": "CAST(Amount AS DOUBLE)", "Value": "CAST(Value AS DOUBLE)",
        "PricingStrategy": "CAST(PricingStrategy AS DOUBLE)",
        "FraudResult": "CAST(FraudResult AS DOUBLE)",
        "hour": f"CAST({_UTC_HOUR} AS DOUBLE)",
        "day_of_week": f"CAST(isodow({_UTC_DATE}) - 1 AS DOUBLE)",
        "month": f"CAST(month({_UTC_DATE}) AS DOUBLE)",
        "is_debit": "CASE WHEN Amount > 0 THEN 1.0 ELSE 0.0 END",
    }
    cols = ", ".join(f"{e} AS {n}" for n, e in exprs.items())
    pairs = []
    for a in names:
        for b in names:
            pairs.append(
                f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN regr_count({a}, {b}) >= 2 "
                f"AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN "
                f"least(1.0, greatest(-1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * "
                f"regr_syy({a}, {b})))) END AS corr FROM d")
    return f"WITH d AS (SELECT {cols} FROM txn_log)\n" + "\nUNION ALL ".join(pairs)


CORRELATION_MATRIX_SQL = _correlation_sql()


def category_channel_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.category_channel_pivot(transactions(spark, base_dir))


CATEGORY_CHANNEL_PIVOT_SQL = """
SELECT ProductCategory, ChannelId, avg(Value) AS mean_value FROM txn_log
WHERE ProductCategory IS NOT NULL AND ChannelId IS NOT NULL GROUP BY 1, 2
"""


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_values(transactions(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.box_stats(transactions(spark, base_dir))


BOX_STATS_SQL = """
WITH s AS (
  SELECT 'amount' AS series, Amount AS x FROM txn_log WHERE Amount IS NOT NULL
  UNION ALL SELECT 'value', Value FROM txn_log WHERE Value IS NOT NULL
  UNION ALL SELECT 'txns_per_customer', CAST(count(*) AS DOUBLE) FROM txn_log
            WHERE CustomerId IS NOT NULL GROUP BY CustomerId
), q AS (
  SELECT series, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM s GROUP BY series
), w AS (
  SELECT q.series, q1, median, q3,
         min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q JOIN s USING (series) GROUP BY q.series, q1, median, q3
)
SELECT w.series, q1, median, q3, lower_whisker, upper_whisker,
       count(*) FILTER (WHERE x < lower_whisker OR x > upper_whisker) AS outliers
FROM w JOIN s USING (series) GROUP BY ALL
"""


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.iqr_outliers(transactions(spark, base_dir))


IQR_OUTLIERS_SQL = """
WITH q AS (
  SELECT 'Amount' AS column_name, quantile_cont(Amount, 0.25) AS q1, quantile_cont(Amount, 0.75) AS q3 FROM txn_log
  UNION ALL SELECT 'Value', quantile_cont(Value, 0.25), quantile_cont(Value, 0.75) FROM txn_log
), f AS (
  SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
         q3 + 1.5 * (q3 - q1) AS upper_fence FROM q
)
SELECT f.*, CASE column_name
         WHEN 'Amount' THEN (SELECT count(*) FROM txn_log WHERE Amount < lower_fence OR Amount > upper_fence)
         ELSE (SELECT count(*) FROM txn_log WHERE Value < lower_fence OR Value > upper_fence) END AS outliers,
       CASE column_name
         WHEN 'Amount' THEN (SELECT count(*) FROM txn_log WHERE Amount < lower_fence OR Amount > upper_fence)
         ELSE (SELECT count(*) FROM txn_log WHERE Value < lower_fence OR Value > upper_fence) END
         / (SELECT count(*) FROM txn_log) AS share
FROM f
"""


def fraud_by_value_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.fraud_by_value_decile(transactions(spark, base_dir))


FRAUD_BY_VALUE_DECILE_SQL = """
WITH e AS (
  SELECT list_sort(list_distinct(quantile_cont(Value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM txn_log
), b AS (
  SELECT greatest(len(list_filter(edges, lambda e: e < Value)), 1) - 1 AS bin, edges,
         CAST(FraudResult AS DOUBLE) AS f
  FROM txn_log, e WHERE Value IS NOT NULL AND len(edges) >= 2
)
SELECT CAST(bin AS INTEGER) AS bin, any_value(edges[bin + 1]) AS lower, any_value(edges[bin + 2]) AS upper,
       count(*) AS rows, avg(f) * 100.0 AS fraud_percent
FROM b GROUP BY bin
"""


def customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.customer_activity(transactions(spark, base_dir))


CUSTOMER_ACTIVITY_SQL = """
WITH k AS (SELECT count(*) AS k FROM txn_log WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT count(*) AS customers, avg(k) AS mean, stddev_samp(k) AS std, min(k) AS min,
       quantile_cont(k, 0.25) AS p25, quantile_cont(k, 0.5) AS p50, quantile_cont(k, 0.75) AS p75,
       max(k) AS max, count(*) FILTER (WHERE k = 1) AS one_txn_customers,
       count(*) FILTER (WHERE k = 1) / count(*) AS one_txn_share
FROM k
"""


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(transactions(spark, base_dir))


def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_quantiles(transactions(spark, base_dir))


# Every profile table, in the order a reader goes through them.
PROFILE_TABLES = {
    "column_overview": profiling.column_overview,
    "date_range": profiling.date_range,
    "entity_counts": profiling.entity_counts,
    "describe_all": profiling.describe_all,
    "numeric_moments": profiling.numeric_moments,
    "histograms": profiling.histograms,
    "density_curve": profiling.density_curve,
    "debit_credit_split": profiling.debit_credit_split,
    "daily_volume": profiling.daily_volume,
    "category_counts": profiling.category_counts,
    "fraud_by_category": profiling.fraud_by_category,
    "hourly_volume": profiling.hourly_volume,
    "weekday_volume": profiling.weekday_volume,
    "correlation_matrix": profiling.correlation_matrix,
    "category_channel_pivot": profiling.category_channel_pivot,
    "missing_values": profiling.missing_values,
    "box_stats": profiling.box_stats,
    "iqr_outliers": profiling.iqr_outliers,
    "fraud_by_value_decile": profiling.fraud_by_value_decile,
    "customer_activity": profiling.customer_activity,
}


def write_profile_report(df, out_dir: str) -> list[tuple[str, int, str]]:
    """Write every profile table of ``df`` as Parquet under ``out_dir``.

    The transaction table is cached once and shared by all profile jobs.
    Returns (table, rows, path) per table written.
    """
    import os

    df = df.persist()
    written = []
    for name, build in PROFILE_TABLES.items():
        path = os.path.join(out_dir, name)
        table = build(df)
        table.coalesce(1).write.mode("overwrite").parquet(path)
        written.append((name, df.sparkSession.read.parquet(path).count(), path))
    df.unpersist()
    return written


def eda_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole profile, write each table, and list what was written."""
    from riskspark.session import new_work_path

    written = write_profile_report(transactions(spark, base_dir), new_work_path(spark, "eda-report"))
    # One row per profile table written (20 rows).
    return spark.createDataFrame(written, "table_name string, rows long, path string")
