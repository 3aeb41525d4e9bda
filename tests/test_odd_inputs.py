"""Inputs that are rare in practice: part files, long fields, trailing text, columns without values."""

import time

import pytest
from pyspark.sql import functions as F

from riskspark.operators import profiling
from riskspark.operators.segmentation import compute_rfm
from riskspark.plans import profile_reports
from riskspark.sources.tables import TXN_SCHEMA, transactions
from riskspark.streaming import transaction_streams as ts


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    month = F.coalesce(F.month("TransactionStartTime"), F.lit(3))
    for part in (month == 3, month == 4, month > 4):
        transactions(spark, small_dir).where(part).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "txn_log.parquet"))
    rows = lambda df: sorted(map(tuple, df.select("txn_date", "rows").collect()))
    assert rows(ts.daily_volume_stream_job(spark, str(tmp_path))) == rows(
        profile_reports.daily_volume(spark, small_dir).toDF("txn_date", "rows"))
    with pytest.raises(FileNotFoundError):
        ts.daily_volume_stream_job(spark, str(tmp_path / "nowhere"))


def test_recency_does_not_depend_on_the_local_clock(spark, small_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert compute_rfm(transactions(spark, small_dir)).agg(F.min("Recency")).first()[0] == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_columns_without_values_keep_their_row(spark):
    one = spark.createDataFrame([(f"T{i}", 5.0) for i in range(4)], "TransactionId string, Value double")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA if f.name not in one.columns]
    df = one.select("*", *empty)
    described = {r["column_name"]: r for r in profiling.describe_all(df).collect()}
    assert len(described) == len(TXN_SCHEMA) and described["ProductId"]["count"] == 0
    assert described["TransactionId"]["unique"] == 4 and described["Value"]["p50"] == 5.0
    moments = {r["column_name"]: r for r in profiling.numeric_moments(df).collect()}
    assert moments["Amount"]["n"] == 0 and moments["Value"]["skewness"] == 0.0
    assert {r["column_name"]: r["outliers"] for r in profiling.iqr_outliers(df).collect()} == {"Amount": 0, "Value": 0}
    assert len(profiling.box_stats(df).collect()) == 3
    curves = profiling.density_curve(df).groupBy("series").agg(F.count("*").alias("n"), F.count("density").alias("known"))
    assert {tuple(r) for r in curves.collect()} == {(name, 200, 0) for name in profiling.HISTOGRAM_BINS}
