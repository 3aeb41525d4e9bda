import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskspark.plans import feature_jobs
from riskspark.sources.tables import transactions
from riskspark.streaming import transaction_streams as ts
from tests.oracle import assert_same_rows, duckdb_rows
GOOD = ("T1,B1,A1,S1,C1,UGX,256,P1,X1,airtime,Ch1,1000,1000.0,2018-11-15T02:18:49Z,2,0")


STREAM_CASES = [
    ("customer_aggregates_stream", ts.customer_aggregates_stream_job, feature_jobs.CUSTOMER_AGGREGATES_SQL),
    ("rfm_stream", ts.rfm_stream_job, ts.RFM_STREAM_SQL),
    ("daily_volume_stream", ts.daily_volume_stream_job, ts.DAILY_VOLUME_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_sql(spark, data_root, name, job, sql):
    base = f"{data_root}/odd"
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-7)


def test_stream_survives_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    tx = transactions(spark, sf_dir)
    # Files arrive newest first.
    ordered = tx.orderBy(F.desc("TransactionStartTime")).coalesce(1).withColumn("_pos", F.monotonically_increasing_id()).persist()
    n = ordered.count()
    parts = [ordered.where((F.col("_pos") >= i * n // 3) & (F.col("_pos") < (i + 1) * n // 3)).drop("_pos")
             for i in range(3)]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # First run sees two files; the second run, after a "restart", sees a third.
    parts[0].coalesce(1).write.parquet(os.path.join(landing, "a"))
    parts[1].coalesce(1).write.parquet(os.path.join(landing, "b"))
    src = os.path.join(work, "src")
    os.makedirs(src)
    for sub in ("a", "b"):
        for f in os.listdir(os.path.join(landing, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(landing, sub, f), os.path.join(src, f"{sub}-{f}"))
    ts.daily_volume_stream(spark, src, out, ckpt)
    parts[2].coalesce(1).write.parquet(os.path.join(landing, "c"))
    for f in os.listdir(os.path.join(landing, "c")):
        if f.endswith(".parquet"):
            os.link(os.path.join(landing, "c", f), os.path.join(src, f"c-{f}"))
    got = ts.daily_volume_stream(spark, src, out, ckpt)
    expected = (tx.where(F.col("TransactionStartTime").isNotNull())
                .groupBy(F.to_date("TransactionStartTime").alias("txn_date")).count())
    diff = got.join(expected, "txn_date", "full").where(
        F.col("rows").isNull() | F.col("count").isNull() | (F.col("rows") != F.col("count")))
    assert diff.count() == 0


@pytest.mark.parametrize("stream", [ts.customer_aggregates_stream, ts.rfm_stream, ts.daily_volume_stream])
def test_small_files_share_a_batch(spark, small_dir, tmp_path, stream):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    transactions(spark, small_dir).repartition(5).write.parquet(source)
    assert stream(spark, source, out, str(tmp_path / "checkpoint")).count() > 0
    assert [name for name in os.listdir(out) if name.startswith("batch=")] == ["batch=0"]
