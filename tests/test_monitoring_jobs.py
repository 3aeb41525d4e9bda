import datetime as dt
import math
import os
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskspark.operators.calibration import Calibration
from riskspark.operators.daily_summaries import DailySummaries
from riskspark.operators.explanations import explained
from riskspark.plans import monitoring_jobs as mj
from riskspark.plans.training_jobs import reference_probability
from riskspark.session import new_work_path
from riskspark.sources.tables import  transactions
from riskspark.streaming.transaction_streams import customer_score_stream
from tests.oracle import assert_same_rows, duckdb_rows


def test_streamed_scores_do_not_depend_on_order_or_restarts(spark, small_dir, tmp_path):
    txns = transactions(spark, small_dir)
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    latest_first = ["TransactionStartTime >= '2024-05-15'", "TransactionStartTime < '2024-04-10'",
                    "TransactionStartTime IS NULL OR TransactionStartTime BETWEEN '2024-04-10' AND '2024-05-14T23:59:59.999999'"]
    for part in latest_first:
        # Each part arrives after the query has stopped, and it goes on from its checkpoint.
        txns.where(part).coalesce(1).write.mode("append").parquet(source)
        scores = customer_score_stream(spark, source, out, checkpoint, reference_probability())
    assert_same_rows(scores, duckdb_rows(small_dir, mj.CUSTOMER_SCORES_SQL), abs_tol=1.01e-4)


def test_calibration_is_the_nearest_rising_function(spark):
    rng = np.random.default_rng(3)
    rows = [(i, model, float(p), int(rng.random() < p ** 2)) for model in ("a", "b", None)
            for i, p in enumerate(rng.integers(0, 40, 150) / 40)]
    rows += [(900, "a", float("nan"), 1), (901, "a", None, 0), (902, "b", 0.5, None), (903, "c", -2.0, 1)]
    scores = spark.createDataFrame(rows, "score_id long, model_name string, p double, label long")

    def calibrated(df):
        path = new_work_path(spark, "calibration")
        Calibration.fit(df).save(path)
        return {(r["score_id"], r["model_name"]): r["calibrated_p"]
                for r in Calibration.load(spark, path).transform(df).collect()}
    found = calibrated(scores)
    assert len(found) == len(rows)
    for i, model, p, _ in rows:
        if p is None or math.isnan(p):
            assert found[i, model] is None
            continue
        known = [(q, y) for _, m, q, y in rows if m == model and y is not None and q is not None and not math.isnan(q)]
        levels = sorted({q for q, _ in known})
        mean = lambda low, high: np.mean([y for q, y in known if low <= q <= high])
        want = max(min(mean(a, b) for b in levels if b >= p) for a in levels if a <= p)
        assert found[i, model] == pytest.approx(want, abs=1e-12)
    assert calibrated(scores.withColumn("p", F.col("p") * 7 - 3)) == found


def test_daily_summaries_merge_into_windows(spark, small_dir):
    txns = transactions(spark, small_dir)
    summaries = DailySummaries(spark, new_work_path(spark, "summaries"))
    late = F.crc32(F.col("TransactionId")) % 5 == 0
    summaries.add(txns.where(~late), "first")
    for _ in range(2):  # A repeated delivery counts once.
        summaries.add(txns.where(late), "late")
    rows = txns.where("TransactionStartTime IS NOT NULL").select(
        F.to_date("TransactionStartTime").alias("day"), "CustomerId", "Value").toPandas()
    found = summaries.trailing().collect()
    assert {(r["txn_date"], r["days"]) for r in found} == {(d, n) for d in set(rows["day"]) for n in (1, 7, 30)}
    for r in found:
        within = rows[(rows["day"] <= r["txn_date"]) & (rows["day"] > r["txn_date"] - dt.timedelta(days=r["days"]))]
        assert r["rows"] == len(within)
        customers = within["CustomerId"].nunique()
        assert abs(r["customers"] - customers) <= max(1, 0.05 * customers)
        for name, share in (("median_value", 0.5), ("p95_value", 0.95)):
            low, high = (within["Value"] < r[name]).sum() + 1, (within["Value"] <= r[name]).sum()
            assert low <= high and low - 0.01 * len(within) - 1 <= share * len(within) <= high + 0.01 * len(within) + 1


def test_explanations_are_shapley_values(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 6, (400, 4)).astype(float)
    x[:, 3] = 1.0
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(0, 2, 400) > 9).astype(int)
    names = ["a", "b", "c", "same"]
    rows = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(id=range(400), label=y)).persist()
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             GBTClassifier(maxIter=6, maxDepth=3, seed=1)]).fit(rows)
    found = {r["id"]: r for r in explained(model, rows, ["id"]).collect()}
    odds = {r["id"]: 2 * r["rawPrediction"][1] for r in model.transform(rows).collect()}
    assert found[0]["base_value"] == pytest.approx(np.mean(list(odds.values())))
    for i, r in found.items():
        assert r["base_value"] + sum(r["contributions"]) == pytest.approx(odds[i])
        assert r["risk_probability"] == pytest.approx(1 / (1 + math.exp(-odds[i])))
        assert r["contributions"][3] == 0
        order = sorted((j for j in range(4) if r["contributions"][j] > 0), key=lambda j: (-r["contributions"][j], j))
        assert r["reasons"] == [names[j] for j in order]

    path = new_work_path(spark, "trees")
    model.stages[-1].write().save(path)
    nodes = {(r["treeID"], r["nodeData"]["id"]): r["nodeData"]
             for r in spark.read.parquet(os.path.join(path, "data")).collect()}

    def expected(row, known, tree, node_id=0):
        node = nodes[tree, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        left, right = node["leftChild"], node["rightChild"]
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        if feature in known:
            return expected(row, known, tree, left if row[feature] <= cut else right)
        return sum(nodes[tree, child]["rawCount"] * expected(row, known, tree, child) for child in (left, right)) / node["rawCount"]

    value = lambda row, known: 2 * sum(w * expected(row, known, t) for t, w in enumerate(model.stages[-1].treeWeights))
    for i in (0, 7, 99):
        want = np.zeros(4)
        for order in permutations(range(4)):
            for k, j in enumerate(order):
                want[j] += (value(x[i], order[:k + 1]) - value(x[i], order[:k])) / 24
        assert found[i]["contributions"] == pytest.approx(list(want), abs=1e-9)


def test_past_labels_meet_what_customers_did_next(spark, small_dir):
    table = mj.proxy_label_backtest(spark, small_dir).toPandas()
    rows = transactions(spark, small_dir).where("TransactionStartTime IS NOT NULL AND CustomerId IS NOT NULL").select(
        "CustomerId", F.to_date("TransactionStartTime").alias("day"), "Value").toPandas()
    assert sorted(set(table["cutoff"])) == mj.OUTCOME_MONTHS
    for cutoff, part in table.groupby("cutoff"):
        assert set(part["CustomerId"]) == set(rows[rows["day"] < cutoff]["CustomerId"]) and part["CustomerId"].is_unique
        assert set(part["is_high_risk"]) == {0, 1}
        month = rows[rows["day"].map(lambda d: (d.year, d.month) == (cutoff.year, cutoff.month))].groupby("CustomerId")["Value"]
        counts, sums = month.size(), month.sum()
        assert list(part["next_transactions"]) == [counts.get(c, 0) for c in part["CustomerId"]]
        assert list(part["next_value"]) == pytest.approx([sums.get(c, 0.0) for c in part["CustomerId"]])


def test_lapse_model_is_tested_on_a_later_month(spark, small_dir):
    found = {r["sample"]: r for r in mj.lapse_model_out_of_time(spark, small_dir).collect()}
    rows = transactions(spark, small_dir).where("TransactionStartTime IS NOT NULL AND CustomerId IS NOT NULL").select(
        "CustomerId", F.to_date("TransactionStartTime").alias("day")).toPandas()
    for sample, month in (("fit", 5), ("test", 6)):
        known = set(rows[rows["day"] < dt.date(2024, month, 1)]["CustomerId"])
        active = set(rows[rows["day"].map(lambda d: d.month == month)]["CustomerId"])
        assert (found[sample]["customers"], found[sample]["lapsed"]) == (len(known), len(known - active))
        assert 0.5 < found[sample]["roc_auc"] <= 1
    earlier = mj.lapse_samples(transactions(spark, small_dir).where("TransactionStartTime < '2024-06-01'")).where("sample = 'fit'")
    later = mj.lapse_samples(transactions(spark, small_dir)).where("sample = 'fit'")
    close = lambda df: df.select("CustomerId", "lapsed", "txn_day", F.round("total_value", 6))
    assert close(earlier).exceptAll(close(later)).isEmpty()
