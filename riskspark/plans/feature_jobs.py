"""Feature and encoding jobs over the transaction log.

Each job fits its state on the table it reads (unless stated otherwise) and
applies it to every row, repeated rows included.  ``*_SQL`` constants state
the same results in SQL over a ``txn_log`` view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.calendar import utc_date
from riskspark.operators import encoding as enc
from riskspark.operators import features as feat
from riskspark.plans.segments import RISK_LABELS_SQL, standin_risk_labels
from riskspark.session import staged
from riskspark.sources.tables import transactions

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us(TransactionStartTime) / 86400000000.0) AS INTEGER))"
_CALENDAR_SQL = f"""
CAST(((epoch_us(TransactionStartTime) // 3600000000) % 24 + 24) % 24 AS INTEGER) AS txn_hour,
CAST(day({_UTC_DATE}) AS INTEGER) AS txn_day, CAST(month({_UTC_DATE}) AS INTEGER) AS txn_month,
CAST(year({_UTC_DATE}) AS INTEGER) AS txn_year, CAST(isodow({_UTC_DATE}) - 1 AS INTEGER) AS txn_day_of_week
"""
_MEASURES_SQL = """
SELECT CustomerId, coalesce(sum(Amount), 0.0) AS total_transaction_amount,
       avg(Amount) AS avg_transaction_amount, count(Amount) AS transaction_count,
       stddev_samp(Amount) AS std_transaction_amount, coalesce(sum(Value), 0.0) AS total_value,
       avg(Value) AS avg_value
FROM {source} WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""


def _log(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE ln(1 + greatest({c}, 0.0)) END"


def temporal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir)
    return feat.temporal_features(df, keep=["TransactionId", "CustomerId", "TransactionStartTime"])


TEMPORAL_FEATURES_SQL = f"SELECT TransactionId, CustomerId, {_CALENDAR_SQL} FROM txn_log"


def customer_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.fit_customer_measures(transactions(spark, base_dir))


CUSTOMER_AGGREGATES_SQL = _MEASURES_SQL.format(source="txn_log")


def customer_measures_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer measures of each calendar month (UTC), to see how customers change over time."""
    dated = transactions(spark, base_dir).where(F.col("TransactionStartTime").isNotNull())
    monthly = dated.withColumn("month", F.trunc(utc_date("TransactionStartTime"), "month"))
    return feat.fit_customer_measures(monthly, per=("month",))


CUSTOMER_MEASURES_BY_PERIOD_SQL = """
SELECT CustomerId, CAST(date_trunc('month', TransactionStartTime AT TIME ZONE 'UTC') AS DATE) AS month,
       coalesce(sum(Amount), 0.0) AS total_transaction_amount, avg(Amount) AS avg_transaction_amount,
       count(Amount) AS transaction_count, stddev_samp(Amount) AS std_transaction_amount,
       coalesce(sum(Value), 0.0) AS total_value, avg(Value) AS avg_value
FROM txn_log WHERE CustomerId IS NOT NULL AND TransactionStartTime IS NOT NULL
GROUP BY ALL
"""

SPLIT_TIME = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def join_customer_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures fitted on rows before 2024-05-01 UTC, attached to rows from then on."""
    df = transactions(spark, base_dir)
    t = F.col("TransactionStartTime")
    cut = F.lit(SPLIT_TIME)
    measures = feat.CustomerMeasures.fit(df.where(t < cut))
    later = df.where(t >= cut).select("TransactionId", "CustomerId")
    return measures.transform(later).select("TransactionId", "CustomerId", *feat.MEASURE_COLUMNS)


JOIN_CUSTOMER_AGGREGATES_SQL = f"""
WITH m AS ({_MEASURES_SQL.format(source="(SELECT * FROM txn_log WHERE TransactionStartTime < TIMESTAMPTZ '2024-05-01 00:00:00+00')")})
SELECT a.TransactionId, a.CustomerId, m.total_transaction_amount, m.avg_transaction_amount,
       m.transaction_count, coalesce(m.std_transaction_amount, 0.0) AS std_transaction_amount,
       m.total_value, m.avg_value
FROM (SELECT * FROM txn_log WHERE TransactionStartTime >= TIMESTAMPTZ '2024-05-01 00:00:00+00') a
LEFT JOIN m ON a.CustomerId = m.CustomerId
"""


def log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir)
    measures = feat.fit_customer_measures(df)
    joined = df.select("TransactionId", "CustomerId", "Amount", "Value").join(
        measures, "CustomerId", "left")
    return feat.log_transform(joined).select(
        "TransactionId", "Amount", "Value", "total_value", "avg_value",
        "total_transaction_amount", "avg_transaction_amount")


LOG_TRANSFORM_SQL = f"""
WITH m AS ({CUSTOMER_AGGREGATES_SQL})
SELECT t.TransactionId, t.Amount, {_log('t.Value')} AS Value, {_log('m.total_value')} AS total_value,
       {_log('m.avg_value')} AS avg_value, {_log('m.total_transaction_amount')} AS total_transaction_amount,
       {_log('m.avg_transaction_amount')} AS avg_transaction_amount
FROM txn_log t LEFT JOIN m ON t.CustomerId = m.CustomerId
"""


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical / numeric / other role of each column; reads only the schema."""
    df = transactions(spark, base_dir)
    roles = feat.column_roles(df)
    # The roles are a property of the table's schema: one row per column.
    return spark.createDataFrame(roles, "column_name string, position int, role string")


def transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.transaction_features(transactions(spark, base_dir))


TRANSACTION_FEATURES_SQL = f"""
WITH m AS ({CUSTOMER_AGGREGATES_SQL})
SELECT t.TransactionId, t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId, t.Amount,
       {_log('t.Value')} AS Value, t.PricingStrategy, t.FraudResult, {_CALENDAR_SQL},
       {_log('m.total_transaction_amount')} AS total_transaction_amount,
       {_log('m.avg_transaction_amount')} AS avg_transaction_amount, m.transaction_count,
       coalesce(m.std_transaction_amount, 0.0) AS std_transaction_amount,
       {_log('m.total_value')} AS total_value, {_log('m.avg_value')} AS avg_value
FROM txn_log t LEFT JOIN m ON t.CustomerId = m.CustomerId
"""


def woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.woe_table(transactions(spark, base_dir))


def _woe_stats_sql(source: str, target: str) -> str:
    feats = [("ProductCategory", "ProductCategory"), ("ChannelId", "ChannelId"),
             ("ProviderId", "ProviderId"), ("PricingStrategy", "CAST(PricingStrategy AS VARCHAR)")]
    stacked = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, {e} AS category, {target} AS y FROM {source}" for f, e in feats)
    return f"""
WITH s AS ({stacked}),
g AS (SELECT feature, category, count(*) AS n, count(*) FILTER (WHERE y = 1) AS events,
             count(*) FILTER (WHERE y = 0) AS non_events FROM s WHERE y IS NOT NULL GROUP BY ALL),
w AS (SELECT *, (events + 0.5) / (sum(events) OVER (PARTITION BY feature) + 0.5) AS de,
                (non_events + 0.5) / (sum(non_events) OVER (PARTITION BY feature) + 0.5) AS dg FROM g),
x AS (SELECT *, CASE WHEN n >= 5 THEN ln(de / dg) ELSE 0.0 END AS woe FROM w WHERE category IS NOT NULL)
"""


WOE_TABLE_SQL = _woe_stats_sql("txn_log", "FraudResult") + \
    "SELECT feature, category, n, events, non_events, round_even(woe, 4) AS woe FROM x"


def _iv_sql(source: str, target: str) -> str:
    return _woe_stats_sql(source, target) + """
, f AS (SELECT * FROM (VALUES ('ProductCategory'), ('ChannelId'), ('ProviderId'), ('PricingStrategy')) t(feature)),
i AS (SELECT f.feature, round_even(coalesce(sum((de - dg) * woe) FILTER (WHERE n >= 5), 0.0), 4) AS iv
      FROM f LEFT JOIN x ON f.feature = x.feature GROUP BY f.feature)
SELECT feature, iv, CASE WHEN iv < 0.02 THEN 'Useless' WHEN iv < 0.1 THEN 'Weak' WHEN iv < 0.3 THEN 'Medium'
                         WHEN iv < 0.5 THEN 'Strong' ELSE 'Suspicious' END AS strength FROM i
"""


def iv_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return enc.iv_report(transactions(spark, base_dir))


IV_REPORT_SQL = _iv_sql("txn_log", "FraudResult")


def woe_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir)
    model = enc.WoEModel.fit(df)
    return model.transform(df.select("TransactionId", *enc.WOE_FEATURES)).select(
        "TransactionId", *[f"{f}_woe" for f in enc.WOE_FEATURES])


def _woe_encode_sql() -> str:
    body = _woe_stats_sql("txn_log", "FraudResult")
    joins, cols = [], []
    for i, (f, e) in enumerate([("ProductCategory", "t.ProductCategory"), ("ChannelId", "t.ChannelId"),
                                ("ProviderId", "t.ProviderId"),
                                ("PricingStrategy", "CAST(t.PricingStrategy AS VARCHAR)")]):
        joins.append(f"LEFT JOIN x x{i} ON x{i}.feature = '{f}' AND x{i}.category = {e}")
        cols.append(f"coalesce(round_even(x{i}.woe, 4), 0.0) AS {f}_woe")
    return body + f"SELECT t.TransactionId, {', '.join(cols)} FROM txn_log t " + " ".join(joins)


WOE_ENCODE_SQL = _woe_encode_sql()

IMPUTE_COLUMNS = ["Amount", "Value", "PricingStrategy", "FraudResult", "CountryCode"]


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir)
    return enc.impute_median(df, IMPUTE_COLUMNS, keep=["TransactionId"])


IMPUTE_MEDIAN_SQL = "SELECT TransactionId, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM txn_log)) AS {c}"
    for c in IMPUTE_COLUMNS) + " FROM txn_log"

SCALE_COLUMNS = ["Amount", "Value", "PricingStrategy", "FraudResult"]


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir).select("TransactionId", *SCALE_COLUMNS)
    return enc.standard_scale(df, SCALE_COLUMNS)


STANDARD_SCALE_SQL = "SELECT TransactionId, " + ", ".join(
    f"(CAST({c} AS DOUBLE) - (SELECT avg(CAST({c} AS DOUBLE)) FROM txn_log)) / "
    f"(SELECT CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop(CAST({c} AS DOUBLE)) END FROM txn_log) AS {c}"
    for c in SCALE_COLUMNS) + " FROM txn_log"

MODE_COLUMNS = ["ProductCategory", "ChannelId", "ProviderId", "ProductId"]


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir).select("TransactionId", *MODE_COLUMNS)
    return enc.impute_mode(df, MODE_COLUMNS)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM txn_log WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE \"binary\" LIMIT 1)")


IMPUTE_MODE_SQL = "SELECT TransactionId, " + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in MODE_COLUMNS) + " FROM txn_log"

ONE_HOT_COLUMNS = ["ProductCategory", "ChannelId"]


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    df = transactions(spark, base_dir)
    cats = enc.fit_categories(df, ONE_HOT_COLUMNS)
    return df.select("TransactionId", *[enc.one_hot_array(c, cats[c]).alias(f"{c}_onehot")
                                        for c in ONE_HOT_COLUMNS])


ONE_HOT_SQL = "SELECT TransactionId, " + ", ".join(
    f"(SELECT list(CASE WHEN t.{c} = v THEN 1 ELSE 0 END ORDER BY v COLLATE \"binary\") "
    f"FROM (SELECT DISTINCT {c} AS v FROM txn_log WHERE {c} IS NOT NULL)) AS {c}_onehot"
    for c in ONE_HOT_COLUMNS) + " FROM txn_log t"

MATRIX_NUMERIC = ["Amount", "Value", "PricingStrategy", "FraudResult"]
MATRIX_CATEGORICAL = ["ProductCategory", "ChannelId", "ProviderId"]


def preprocessing_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median-imputed, standardised numbers then mode-imputed one-hot categories."""
    df = transactions(spark, base_dir).select(
        "TransactionId", *MATRIX_NUMERIC, *MATRIX_CATEGORICAL)
    filled = enc.impute_median(df, MATRIX_NUMERIC, keep=["TransactionId", *MATRIX_CATEGORICAL])
    filled = enc.impute_mode(filled, MATRIX_CATEGORICAL)
    scaled = enc.standard_scale(filled, [c for c in MATRIX_NUMERIC if c in filled.columns])
    cats = enc.fit_categories(filled, MATRIX_CATEGORICAL)
    parts = [F.array(*[F.col(c).cast("double") for c in MATRIX_NUMERIC if c in scaled.columns])]
    parts += [enc.one_hot_array(c, cats[c]).cast("array<double>") for c in MATRIX_CATEGORICAL]
    return scaled.select("TransactionId", F.concat(*parts).alias("features"))


def woe_scorecard_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE-encoded categories and money columns, median-imputed and standardised."""
    df = transactions(spark, base_dir)
    woe = enc.WoEModel.fit(df)
    encoded = staged(woe.transform(df.select("TransactionId", "Amount", "Value", *enc.WOE_FEATURES)), "encoded")
    woe.table.unpersist()
    cols = ["Amount", "Value", *[f"{f}_woe" for f in enc.WOE_FEATURES]]
    filled = enc.impute_median(encoded, cols, keep=["TransactionId"])
    return enc.standard_scale(filled, cols)


def iv_report_proxy_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """IV of the four categorical features against the customer's proxy label."""
    df = transactions(spark, base_dir)
    labels = standin_risk_labels(spark, base_dir).select("CustomerId", "is_high_risk")
    rows = df.join(labels, "CustomerId", "inner")
    return enc.iv_report(rows, target="is_high_risk")


IV_REPORT_PROXY_LABEL_SQL = _iv_sql(
    f"(SELECT t.*, l.is_high_risk FROM txn_log t JOIN ({RISK_LABELS_SQL}) l ON t.CustomerId = l.CustomerId)",
    "is_high_risk")
