import math

import pytest
from pyspark.sql import functions as F

from riskspark.operators import encoding as enc
from riskspark.operators import features as feat
from riskspark.plans import feature_jobs as fj
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("temporal_features", fj.temporal_features, fj.TEMPORAL_FEATURES_SQL),
    ("customer_aggregates", fj.customer_aggregates, fj.CUSTOMER_AGGREGATES_SQL),
    ("customer_measures_by_period", fj.customer_measures_by_period, fj.CUSTOMER_MEASURES_BY_PERIOD_SQL),
    ("join_customer_aggregates", fj.join_customer_aggregates, fj.JOIN_CUSTOMER_AGGREGATES_SQL),
    ("log_transform", fj.log_transform, fj.LOG_TRANSFORM_SQL),
    ("transaction_features", fj.transaction_features, fj.TRANSACTION_FEATURES_SQL),
    ("woe_table", fj.woe_table, fj.WOE_TABLE_SQL),
    ("iv_report", fj.iv_report, fj.IV_REPORT_SQL),
    ("woe_encode", fj.woe_encode, fj.WOE_ENCODE_SQL),
    ("impute_median", fj.impute_median, fj.IMPUTE_MEDIAN_SQL),
    ("standard_scale", fj.standard_scale, fj.STANDARD_SCALE_SQL),
    ("impute_mode", fj.impute_mode, fj.IMPUTE_MODE_SQL),
    ("one_hot", fj.one_hot, fj.ONE_HOT_SQL),
    ("iv_report_proxy_label", fj.iv_report_proxy_label, fj.IV_REPORT_PROXY_LABEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), duckdb_rows(base, sql), rel=1e-7)


def test_woe_worked_example(spark):
    # 20 rows: a (6 events, 2 non-events), b (1, 7), c rare (2, 0), null (1, 1).
    rows = ([("a", 1)] * 6 + [("a", 0)] * 2 + [("b", 1)] + [("b", 0)] * 7
            + [("c", 1)] * 2 + [(None, 1), (None, 0)])
    df = spark.createDataFrame(rows, "cat string, y long")
    woe = {r.category: r.woe for r in enc.woe_table(df, ["cat"], "y").collect()}
    assert woe == {"a": 0.9555, "b": -1.6094, "c": 0.0}
    iv = enc.iv_report(df, ["cat"], "y").collect()[0]
    assert (iv.iv, iv.strength) == (1.2837, "Suspicious")


def test_woe_unseen_category_is_zero(spark):
    fit = spark.createDataFrame([("a", 1)] * 5 + [("a", 0)] * 5, "cat string, y long")
    model = enc.WoEModel.fit(fit, ["cat"], "y")
    other = spark.createDataFrame([("zzz",), (None,)], "cat string")
    assert [r.cat_woe for r in model.transform(other).collect()] == [0.0, 0.0]


def test_column_roles_follow_schema(spark, sf_dir):
    roles = {r.column_name: (r.position, r.role) for r in fj.column_roles(spark, sf_dir).collect()}
    assert roles["TransactionId"] == (0, "categorical")
    assert roles["CountryCode"] == (6, "numeric")
    assert roles["TransactionStartTime"] == (13, "other")
    assert len(roles) == 16


def test_preprocessing_matrix_shape_and_scaling(spark, sf_dir):
    df = fj.preprocessing_matrix(spark, sf_dir).persist()
    widths = {r.w for r in df.select(F.size("features").alias("w")).distinct().collect()}
    assert len(widths) == 1
    stats = df.select(*[F.col("features")[i].alias(f"f{i}") for i in range(4)]).agg(
        *[F.avg(f"f{i}").alias(f"m{i}") for i in range(4)],
        *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(4)]).first()
    for i in range(4):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert math.isclose(stats[f"s{i}"], 1.0, rel_tol=1e-9) or stats[f"s{i}"] == 0.0
    one_hots = df.select(F.slice("features", 5, 1000).alias("h")).collect()
    assert all(sum(r.h) == 3 for r in one_hots)


def test_woe_scorecard_matrix_is_standardised(spark, sf_dir):
    df = fj.woe_scorecard_matrix(spark, sf_dir)
    cols = [c for c in df.columns if c != "TransactionId"]
    assert cols == ["Amount", "Value", "ProductCategory_woe", "ChannelId_woe",
                    "ProviderId_woe", "PricingStrategy_woe"]
    stats = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    assert all(abs(stats[c]) < 1e-9 for c in cols)
    assert df.where(F.greatest(*[F.col(c).isNull() for c in cols])).count() == 0


def test_woe_scorecard_matrix_leaves_no_rows_cached(spark, sf_dir):
    spark.catalog.clearCache()
    fj.woe_scorecard_matrix(spark, sf_dir).collect()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_customer_measures_fixture(spark):
    rows = [("C1", 1000.0, 1000.0), ("C1", -20.0, 20.0), ("C2", 500.0, 500.0), ("C2", 300.0, 300.0),
            (None, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "CustomerId string, Amount double, Value double")
    got = {r.CustomerId: r for r in feat.fit_customer_measures(df).collect()}
    assert set(got) == {"C1", "C2"}
    assert got["C1"].total_transaction_amount == 980.0
    assert math.isclose(got["C1"].std_transaction_amount, 721.248917, rel_tol=1e-8)
    assert got["C2"].total_value == 800.0
