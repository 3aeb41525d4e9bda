"""Profile tables that SQL states badly, against pandas and numpy on all rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.operators import profiling
from riskspark.operators.quantiles import bucket_of, moments, value_counts
from riskspark.plans import evaluation_jobs, profile_reports
from riskspark.sources.tables import TXN_SCHEMA, transactions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(folder):
    return pd.read_parquet(f"{folder}/txn_log.parquet")[[f.name for f in TXN_SCHEMA]]


@pytest.fixture(scope="module")
def series(rows):
    amount, value = rows["Amount"].dropna(), rows["Value"].dropna()
    return {"amount": amount, "value": value, "log_amount": np.log1p(amount[amount > 0]), "log_value": np.log1p(value),
            "txns_per_customer": rows["CustomerId"].value_counts().astype(float)}


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_column_overview(spark, folder, rows):
    found = by(profile_reports.column_overview(spark, folder), "column_name")
    assert {c: (r["non_null"], r["distinct_values"], r["row_count"], r["column_count"]) for c, r in found.items()} == {
        c: (rows[c].count(), rows[c].nunique(), len(rows), len(rows.columns)) for c in rows.columns}


def test_column_overview_tells_the_repeated_hour_apart(spark):
    """Two instants that clocks show alike on the night summer time ends are two values."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([(1730611800,), (1730615400,)], "at long").select(F.timestamp_seconds("at").alias("at"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert profiling.column_overview(times).first()["distinct_values"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_missing_values(spark, folder, rows):
    nulls = rows.isna().sum()
    found = [(r["column_name"], r["nulls"]) for r in profile_reports.missing_values(spark, folder).collect()]
    assert dict(found) == nulls[nulls > 0].to_dict()
    assert [n for _, n in found] == sorted(nulls[nulls > 0], reverse=True)


def test_histograms(spark, folder, series):
    found = by(profile_reports.histograms(spark, folder), "series", "bin")
    assert len(found) == sum(profiling.HISTOGRAM_BINS.values())
    for name, bins in profiling.HISTOGRAM_BINS.items():
        counts, edges = np.histogram(series[name], bins)
        got = [found[name, i] for i in range(bins)]
        assert np.allclose([r["lower"] for r in got] + [got[-1]["upper"]], edges)
        # A logarithm may differ in its last digit and change sides of an edge.
        assert np.abs(np.cumsum(counts) - np.cumsum([r["rows"] for r in got])).max() <= (2 if "log" in name else 0)


def test_density_curve(spark, folder, series):
    found = by(profile_reports.density_curve(spark, folder), "series", "point")
    for name, values in series.items():
        x, counts = np.unique(values, return_counts=True)
        width = values.std() * len(values) ** -0.2
        grid = np.linspace(x[0], x[-1], 200)
        want = [(counts * np.exp(-0.5 * ((at - x) / width) ** 2)).sum() / (len(values) * width * np.sqrt(2 * np.pi))
                for at in grid]
        assert np.allclose([found[name, i]["density"] for i in range(200)], want, rtol=1e-6, atol=1e-12)


def test_describe_all(spark, folder, rows):
    found = by(profile_reports.describe_all(spark, folder), "column_name")
    for name in rows.select_dtypes("number"):
        want = rows[name].describe()
        assert np.allclose([found[name][k] for k in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")], want)
    for name in rows.select_dtypes(exclude=["number", "datetime", "datetimetz"]):
        counts = rows[name].value_counts()
        top = min(counts[counts == counts.max()].index)
        assert tuple(found[name][k] for k in ("count", "unique", "top", "freq")) == (
            rows[name].count(), len(counts), top, counts.max())


def test_approximate_counts_and_quantiles(spark, folder, rows):
    for name, r in by(profile_reports.approx_distinct_counts(spark, folder), "column_name").items():
        assert abs(r["approx_distinct"] - rows[name].nunique()) <= 0.05 * rows[name].nunique()
    for (name, q), r in by(profile_reports.approx_quantiles(spark, folder), "column_name", "q").items():
        values = rows[name].dropna()
        assert (values < r["value"]).mean() - 0.001 <= q <= (values <= r["value"]).mean() + 0.001


def test_moments_keep_small_spreads_of_large_values(spark):
    values = {"large": [1e9, 1e9 + 1, 1e9 + 2, 1e9 + 9], "same": [0.1] * 3, "one": [5.0]}
    frame = spark.createDataFrame([(k, x) for k, v in values.items() for x in v], "series string, x double")
    found = by(moments(value_counts(frame)), "series")
    large = pd.Series(values["large"])
    assert np.allclose([found["large"]["mean"], found["large"]["std"]], [large.mean(), large.std()], rtol=1e-12)
    assert (found["same"]["mean"], found["same"]["std"], found["same"]["g1"]) == (0.1, 0.0, None)
    assert (found["one"]["n"], found["one"]["std"]) == (1, None)


def test_an_empty_table_has_no_activity(spark):
    row = profiling.customer_activity(spark.createDataFrame([], TXN_SCHEMA)).first()
    assert (row["customers"], row["mean"], row["one_txn_customers"], row["one_txn_share"]) == (0, None, 0, None)


def test_profiles_leave_nothing_cached(spark, small_dir):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    for job in (profile_reports.describe_all, profile_reports.histograms, profile_reports.box_stats,
                profile_reports.customer_activity, evaluation_jobs.roc_auc):
        job(spark, small_dir).collect()
    assert cached() == before


@pytest.mark.parametrize("size", [0, 1, 3, 255])
def test_bucket_is_the_number_of_bounds_below(spark, size):
    bounds = [float(i) for i in range(size)]
    values = [-1.0, 0.0, 0.5, 1.0, 2.0, 127.5, 254.0, 300.0]
    rows = spark.createDataFrame([(x, bounds) for x in values], "x double, bounds array<double>")
    found = dict(rows.select("x", bucket_of(F.col("x"), F.col("bounds"))).collect())
    assert found == {x: sum(b < x for b in bounds) for x in values}
