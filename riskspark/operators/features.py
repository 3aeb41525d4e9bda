"""Transaction features: calendar parts, fitted customer measures, logs.

The customer measures are learned once (``fit_customer_measures``) and then
attached to any batch (``attach_customer_measures``), so a later batch gets
the values learned at fit time rather than its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.calendar import calendar_parts
from riskspark.functions.numeric import log1p_clipped
from riskspark.operators.joins import spread_lookup_join
from riskspark.session import staged
from riskspark.sources.tables import IDENTIFIER_COLUMNS

CALENDAR_COLUMNS = ["txn_hour", "txn_day", "txn_month", "txn_year", "txn_day_of_week"]
MEASURE_COLUMNS = ["total_transaction_amount", "avg_transaction_amount",
                   "transaction_count", "std_transaction_amount",
                   "total_value", "avg_value"]
# Money columns that are replaced by ln(1 + max(x, 0)).
LOGGED_COLUMNS = ["Value", "total_value", "avg_value",
                  "total_transaction_amount", "avg_transaction_amount"]
# Text columns kept beside the features, and the 15 model features in the
# order the scoring service expects them.
TEXT_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId"]
FEATURE_COLUMNS = ["Amount", "Value", "PricingStrategy", "FraudResult",
                   "txn_hour", "txn_day", "txn_month", "txn_year", "txn_day_of_week",
                   "total_transaction_amount", "avg_transaction_amount",
                   "transaction_count", "std_transaction_amount",
                   "total_value", "avg_value"]
INTEGER_FEATURES = ["PricingStrategy", "FraudResult", "txn_hour", "txn_day",
                    "txn_month", "txn_year", "txn_day_of_week", "transaction_count"]


def temporal_features(df: DataFrame, time_col: str = "TransactionStartTime",
                      keep: list[str] | None = None) -> DataFrame:
    """Add UTC hour, day, month, year and weekday (Monday 0); drop the time.

    ``keep`` limits the other columns carried through (all by default).
    """
    others = [c for c in (keep if keep is not None else df.columns) if c != time_col]
    return df.select(*others, *calendar_parts(time_col))


def measure_aggregates(amount: Column, value: Column) -> list[Column]:
    """The six customer measures, as aggregates of a customer's rows."""
    return [F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_transaction_amount"),
            F.avg(amount).alias("avg_transaction_amount"),
            F.count(amount).alias("transaction_count"),
            F.stddev_samp(amount).alias("std_transaction_amount"),
            F.coalesce(F.sum(value), F.lit(0.0)).alias("total_value"),
            F.avg(value).alias("avg_value")]


def fit_customer_measures(df: DataFrame, customer_col: str = "CustomerId",
                          amount_col: str = "Amount", value_col: str = "Value",
                          per: tuple[str, ...] = ()) -> DataFrame:
    """Per customer: sum, mean, count and sample std of amounts; sum and mean of values.

    ``per`` names further columns to group by, such as a month.

    Rows without a customer are left out.  A sum over no values is 0, a mean
    over none is null, the std is null below two values.  One shuffle, with
    map-side partial aggregation, so a customer holding a large share of the
    rows costs no more than any other.
    """
    return (df.where(F.col(customer_col).isNotNull())
            .groupBy(customer_col, *per)
            .agg(*measure_aggregates(F.col(amount_col), F.col(value_col))))


@dataclass
class CustomerMeasures:
    """Customer measures learned on one batch, applicable to any other."""

    table: DataFrame
    rows: int
    customer_col: str = "CustomerId"

    @classmethod
    def fit(cls, df: DataFrame, customer_col: str = "CustomerId",
            amount_col: str = "Amount", value_col: str = "Value") -> "CustomerMeasures":
        table = fit_customer_measures(df, customer_col, amount_col, value_col)
        # Materialise the fitted state once: later batches reuse it and its
        # size decides how it is joined.
        table = staged(table, "customer-measures") if _has_checkpoint_dir(df) else table.cache()
        return cls(table=table, rows=table.count(), customer_col=customer_col)

    def transform(self, df: DataFrame) -> DataFrame:
        return attach_customer_measures(df, self.table, self.customer_col, self.rows)

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, customer_col: str = "CustomerId"):
        table = spark.read.parquet(path)
        return cls(table=table, rows=table.count(), customer_col=customer_col)


def _has_checkpoint_dir(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext.getCheckpointDir() is not None


def attach_customer_measures(df: DataFrame, measures: DataFrame,
                             customer_col: str = "CustomerId",
                             measure_rows: int | None = None) -> DataFrame:
    """Left-join fitted measures; only the std is filled (with 0).

    An unseen or null customer keeps null in the other five measures.
    """
    joined = spread_lookup_join(df, measures, customer_col, "transaction_count")
    return joined.withColumn(
        "std_transaction_amount",
        F.coalesce(F.col("std_transaction_amount"), F.lit(0.0)))


def drop_identifiers(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop whichever identifier, currency and country columns exist.

    ``keep`` names identifiers to retain as row keys (for example
    TransactionId for splitting).
    """
    keep = set(keep or [])
    return df.drop(*[c for c in IDENTIFIER_COLUMNS if c in df.columns and c not in keep])


def log_transform(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace each listed column (if present) by ln(1 + max(x, 0)), keeping nulls."""
    cols = [c for c in (cols or LOGGED_COLUMNS) if c in df.columns]
    return df.withColumns({c: log1p_clipped(c) for c in cols})


def column_roles(df: DataFrame) -> list[tuple[str, int, str]]:
    """(column, 0-based position, role) with role categorical, numeric or other."""
    out = []
    for pos, field in enumerate(df.schema.fields):
        if isinstance(field.dataType, T.StringType):
            role = "categorical"
        elif isinstance(field.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "other"
        out.append((field.name, pos, role))
    return out


def categorical_columns(df: DataFrame) -> list[str]:
    return [n for n, _, r in column_roles(df) if r == "categorical"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [n for n, _, r in column_roles(df) if r == "numeric"]


def transaction_features(df: DataFrame, measures: CustomerMeasures | None = None,
                         keep_keys: tuple[str, ...] = ("TransactionId",)) -> DataFrame:
    """The 15 model features plus four text columns for each transaction.

    Calendar parts, then the fitted customer measures (fitted on ``df`` when
    none are given), identifiers dropped except ``keep_keys``, and money
    columns logged last so the measures see raw values.
    """
    if measures is None:
        measures = CustomerMeasures.fit(df)
    with_time = temporal_features(df)
    with_measures = measures.transform(with_time)
    logged = log_transform(with_measures)
    return logged.select(*keep_keys, *TEXT_COLUMNS, *FEATURE_COLUMNS)
