"""Reading the transaction log and the other input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 16 columns of a transaction record, in source order, and their types.
TXN_FIELDS = [
    ("TransactionId", T.StringType()),
    ("BatchId", T.StringType()),
    ("AccountId", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("CustomerId", T.StringType()),
    ("CurrencyCode", T.StringType()),
    ("CountryCode", T.LongType()),
    ("ProviderId", T.StringType()),
    ("ProductId", T.StringType()),
    ("ProductCategory", T.StringType()),
    ("ChannelId", T.StringType()),
    ("Amount", T.DoubleType()),
    ("Value", T.DoubleType()),
    ("TransactionStartTime", T.TimestampType()),
    ("PricingStrategy", T.LongType()),
    ("FraudResult", T.LongType()),
]
TXN_COLUMNS = [name for name, _ in TXN_FIELDS]
TXN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TXN_FIELDS])

# Identifier, currency and country columns that carry no signal for a model.
IDENTIFIER_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId",
                      "CustomerId", "CountryCode", "CurrencyCode"]


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def nan_to_null(col: Column) -> Column:
    """Treat a floating-point NaN as a missing value."""
    return F.when(~F.isnan(col), col)


def normalize_transactions(df: DataFrame) -> DataFrame:
    """Give a transaction frame the canonical types.

    Time zone free timestamps are read as UTC instants, and NaN money values
    become null, so every later aggregate treats them as missing.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        col = F.col(name)
        dtype = fields[name]
        if name == "TransactionStartTime" and isinstance(dtype, T.TimestampNTZType):
            # A zone-less wall clock is read as UTC, whatever the session zone.
            col = F.to_timestamp(F.concat(
                F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")))
        elif name == "TransactionStartTime" and isinstance(dtype, T.StringType):
            col = F.try_to_timestamp(col)
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col.cast("double"))
        out.append(col.alias(name))
    return df.select(*out)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet transaction table; missing paths raise FileNotFoundError."""
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"transaction table not found: {path}")
    return normalize_transactions(spark.read.parquet(path))


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``txn_log`` table under ``base_dir``."""
    return read_transactions(spark, table_path(base_dir, "txn_log"))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


path_exists = _path_exists


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a file stream finds a table.

    A table is one Parquet file or a folder of part files; a missing one raises
    FileNotFoundError.
    """
    path = table_path(base_dir, name)
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"table not found: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return base_dir, os.path.basename(path)
