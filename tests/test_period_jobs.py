import math
from collections import Counter
from statistics import mean, median, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators import encoding as enc
from riskspark.operators import segmentation as seg
from riskspark.operators.features import FEATURE_COLUMNS, TEXT_COLUMNS, CustomerMeasures, transaction_features
from riskspark.operators.model_matrix import ModelMatrix
from riskspark.operators.point_in_time import with_earlier_measures
from riskspark.plans import period_jobs as pj
from riskspark.plans import training_jobs as tj
from riskspark.session import new_work_path
from riskspark.sources.tables import  transactions
from riskspark.sources.transaction_store import TransactionStore
from tests.oracle import assert_same_rows, duckdb_rows


def test_earlier_measures_equal_sql(spark, small_dir):
    assert_same_rows(pj.point_in_time_features(spark, small_dir), duckdb_rows(small_dir, pj.POINT_IN_TIME_FEATURES_SQL),
                     rel=1e-7, abs_tol=1e-6)


def test_later_rows_change_nothing(spark, small_dir):
    rows = transactions(spark, small_dir)
    day = F.col("TransactionStartTime") < "2024-04-10"
    wanted = with_earlier_measures(rows.where(day))
    found = with_earlier_measures(rows).where(day)
    assert wanted.count() > 100
    columns = ["TransactionId", "transaction_count", "std_transaction_amount", "avg_value"]
    close = lambda df: df.select(*[F.round(c, 6).alias(c) if c[0] in "sa" else F.col(c) for c in columns])
    assert close(wanted).exceptAll(close(found)).isEmpty() and close(found).exceptAll(close(wanted)).isEmpty()


def test_a_merge_rewrites_only_the_parts_it_touches(spark, small_dir):
    store = TransactionStore.create(transactions(spark, small_dir), new_work_path(spark, "store"))
    files = lambda: set(store.spark.read.parquet(store.path).inputFiles())
    before = files()
    line = transactions(spark, small_dir).limit(1).withColumns({"drop_file": F.lit("a.csv"), "line_no": F.lit(2)})
    store.merge(line)
    assert len(before - files()) == 1
    store.merge(line.limit(0))
    assert store.read().where("origin = 'correction'").count() == 1


def test_matrix_of_a_new_period(spark, small_dir):
    earlier, new = pj.periods(spark, small_dir)
    found = {r["TransactionId"]: r["features"] for r in pj.model_matrix_new_period(spark, small_dir).collect()}
    measures = CustomerMeasures.fit(earlier)
    fit_rows = transaction_features(earlier, measures).collect()
    numbers = {}
    for c in FEATURE_COLUMNS:
        middle = median(r[c] for r in fit_rows if r[c] is not None)
        filled = [middle if r[c] is None else r[c] for r in fit_rows]
        numbers[c] = middle, mean(filled), pstdev(filled) or 1.0
    counts = {c: [r[c] for r in fit_rows if r[c] is not None] for c in TEXT_COLUMNS}
    modes = {c: min(set(v), key=lambda x: (-v.count(x), x)) for c, v in counts.items()}
    assert len(found) == new.select("TransactionId").distinct().count() > 100
    for r in transaction_features(new, measures).collect()[:300]:
        want = [((numbers[c][0] if r[c] is None else r[c]) - numbers[c][1]) / numbers[c][2] for c in FEATURE_COLUMNS]
        want += [float(v == (r[c] or modes[c])) for c in TEXT_COLUMNS for v in sorted(set(counts[c]))]
        assert found[r["TransactionId"]] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_matrix_ignores_columns_without_values(spark, small_dir):
    txns = transactions(spark, small_dir).withColumns({"ChannelId": F.lit(None).cast("string"),
                                                       "PricingStrategy": F.lit(None).cast("long")})
    fitted = ModelMatrix.fit(txns)
    assert "ChannelId" not in fitted.categories and "PricingStrategy" not in fitted.numbers
    features = fitted.transform(txns).first()["features"]
    assert len(features) == 14 + sum(len(v) for _, v in fitted.categories.values())
    assert not any(map(math.isnan, features))


def test_drift_equals_a_plain_count(spark, small_dir):
    found = {r["feature"]: r for r in pj.feature_drift_report(spark, small_dir).collect()}
    earlier, later = (transaction_features(t).toPandas() for t in pj.periods(spark, small_dir))
    assert set(found) == {*FEATURE_COLUMNS, *TEXT_COLUMNS}
    for c in [*FEATURE_COLUMNS, *TEXT_COLUMNS]:
        if c in FEATURE_COLUMNS:
            edges = sorted({round(v, 6) for v in earlier[c].astype(float).quantile([i / 10 for i in range(1, 10)])})
            group = lambda x: None if math.isnan(x) else sum(e < round(x, 6) for e in edges)
            sides = [[group(x) for x in side[c].astype(float)] for side in (earlier, later)]
        else:
            sides = [list(side[c]) for side in (earlier, later)]
        counts = [Counter(side) for side in sides]
        share = lambda side, g: (counts[side][g] + 0.5) / (len(sides[side]) + 0.5)
        groups = set(counts[0]) | set(counts[1])
        drift = sum((share(1, g) - share(0, g)) * math.log(share(1, g) / share(0, g)) for g in groups)
        assert found[c]["groups"] == len(groups) and found[c]["drift"] == pytest.approx(drift, rel=1e-6)


def test_drift_leaves_no_rows_cached(spark, small_dir):
    spark.catalog.clearCache()
    pj.feature_drift_report(spark, small_dir).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_scorecard_matrix_of_a_new_period(spark, small_dir):
    earlier, new = pj.periods(spark, small_dir)
    rows = pj.scorecard_matrix_new_period(spark, small_dir).toPandas()
    assert len(rows) == new.count() and not rows.isna().any().any()
    labels = seg.label_customers(seg.standin_clusters(seg.compute_rfm(earlier)))
    fit_rows = earlier.join(labels.select("CustomerId", "is_high_risk"), "CustomerId")
    woe = {(r["feature"], r["category"]): r["woe"] for r in enc.woe_table(fit_rows, target="is_high_risk").collect()}
    values = [woe.get(("ChannelId", r["ChannelId"]), 0.0) for r in fit_rows.collect()]
    channel = {r["TransactionId"]: r["ChannelId"] for r in new.collect()}
    want = [(woe.get(("ChannelId", channel[i]), 0.0) - mean(values)) / pstdev(values) for i in rows["TransactionId"]]
    assert list(rows["ChannelId_woe"]) == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_scores_of_a_given_model_equal_sql(spark, small_dir):
    assert_same_rows(tj.score_batch_fixed_model(spark, small_dir),
                     duckdb_rows(small_dir, tj.SCORE_BATCH_FIXED_MODEL_SQL), abs_tol=1.01e-4)


def test_scorecard_adds_up_to_the_optimal_fit(spark, small_dir):
    card = {(r["feature"], r["category"]): r for r in tj.woe_scorecard_model(spark, small_dir).collect()}
    rows = tj.standin_rows(spark, small_dir).join(transactions(spark, small_dir).select(
        "TransactionId", *enc.WOE_FEATURES).dropDuplicates(["TransactionId"]), "TransactionId").dropna().toPandas()
    odds = sum((rows[f].map(lambda v, f=f: card[f, str(int(v)) if f == "PricingStrategy" else v]["log_odds"])
                for f in enc.WOE_FEATURES), card["intercept", ""]["log_odds"])
    p, y = 1 / (1 + np.exp(-odds)), rows["is_high_risk"]
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    # At the optimum the weighted errors cancel out; the rows with missing categories are few.
    assert abs((weight * (p - y)).mean()) < 0.01
