import numpy as np
import pytest
from pyspark.sql import functions as F
from riskspark.operators.features import FEATURE_COLUMNS
from riskspark.plans import training_jobs as tj
from riskspark.sources.tables import transactions
from tests.oracle import assert_same_rows, duckdb_rows


def test_balanced_weights_sql(spark, sf_dir):
    assert_same_rows(tj.balanced_weights(spark, sf_dir), duckdb_rows(sf_dir, tj.BALANCED_WEIGHTS_SQL))


def test_missing_model_path_fails(spark):
    with pytest.raises(ValueError):
        tj.load_model(spark, "")
    with pytest.raises(RuntimeError):
        tj.load_model(spark, "/nonexistent/model")


def test_training_table_checks(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tj.load_training_table(spark, str(tmp_path / "missing"))
    path = str(tmp_path / "no_target")
    spark.createDataFrame([("T1", 1.0)], "TransactionId string, Amount double").write.parquet(path)
    with pytest.raises(ValueError, match="is_high_risk"):
        tj.load_training_table(spark, path)


def test_labelled_dataset_has_a_row_per_transaction(spark, small_dir):
    txns = transactions(spark, small_dir)
    out = tj.build_labelled_dataset(spark, small_dir).join(
        txns.select("TransactionId", "CustomerId").distinct(), "TransactionId").persist()
    assert out.count() == txns.count()
    assert len(out.columns) == 22
    assert out.where("CustomerId IS NULL AND is_high_risk IS NOT NULL").isEmpty()
    assert out.groupBy("CustomerId").agg(F.count_distinct("is_high_risk").alias("n")).where("n > 1").isEmpty()
    assert {r.is_high_risk for r in out.select("is_high_risk").distinct().collect()} >= {0, 1}


def test_fitting_rows_are_dealt_into_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(tj, "ROWS_PER_FIT_PARTITION", 100)
    rows = tj.fitting_rows(spark.range(0, 1000, 1, 2))
    sizes = rows.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    rows.unpersist()
    assert sizes.sum() == 1000 and sizes.max() <= 110
