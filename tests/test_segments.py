import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskspark.operators import segmentation as seg
from riskspark.plans import segments
from riskspark.sources.tables import transactions
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("rfm", segments.rfm, segments.RFM_SQL),
    ("rfm_fixed_snapshot", segments.rfm_fixed_snapshot, segments.RFM_FIXED_SNAPSHOT_SQL),
    ("cluster_risk_profile", segments.cluster_risk_profile, segments.CLUSTER_RISK_PROFILE_SQL),
    ("risk_labels", segments.risk_labels, segments.RISK_LABELS_SQL),
    ("label_distribution", segments.label_distribution, segments.LABEL_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), duckdb_rows(base, sql))


def _fixture_transactions(spark):
    rows = [
        ("T1", "C1", 1000.0, "2018-11-15T02:18:49Z"),
        ("T2", "C1", -20.0, "2018-11-15T10:19:08Z"),
        ("T3", "C2", 500.0, "2018-11-16T08:00:00Z"),
        ("T4", "C2", 300.0, "2018-11-17T15:30:00Z"),
    ]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, t string")
    return df.withColumn("TransactionStartTime", F.to_timestamp("t")).drop("t")


def test_rfm_default_and_explicit_snapshots(spark):
    df = _fixture_transactions(spark)
    got = {r.CustomerId: (r.Recency, r.Frequency, r.Monetary) for r in seg.compute_rfm(df).collect()}
    assert got == {"C1": (3, 2, 1000.0), "C2": (1, 2, 800.0)}
    dec = {r.CustomerId: r.Recency for r in seg.compute_rfm(df, snapshot="2018-12-01").collect()}
    assert dec == {"C1": 15, "C2": 13}
    early = {r.CustomerId: r.Recency for r in seg.compute_rfm(df, snapshot="2018-11-17").collect()}
    assert early == {"C1": 1, "C2": -1}


def test_kmeans_finds_known_optimum(spark):
    rows = [("C1", 1, 50, 50000.0), ("C2", 2, 40, 40000.0), ("C3", 100, 2, 500.0),
            ("C4", 150, 1, 200.0), ("C5", 200, 1, 100.0), ("C6", 3, 45, 48000.0)]
    rfm = spark.createDataFrame(rows, "CustomerId string, Recency long, Frequency long, Monetary double")
    clustered = seg.rfm_kmeans(rfm, runs=10)
    groups = {}
    for r in clustered.collect():
        groups.setdefault(r.cluster, set()).add(r.CustomerId)
    assert sorted(map(sorted, groups.values())) == [["C1", "C2", "C6"], ["C3"], ["C4", "C5"]]
    labelled = {r.CustomerId: r.is_high_risk for r in seg.label_customers(clustered).collect()}
    assert labelled["C4"] == labelled["C5"] == 1
    assert sum(labelled.values()) == 2


def test_shared_kmeans_passes_reach_the_cost_of_separate_fits(spark, sf_dir):
    rfm = seg.compute_rfm(transactions(spark, sf_dir)).dropna()
    scaled = [f"{c}_z" for c in seg.RFM_COLUMNS]
    rows = VectorAssembler(inputCols=scaled, outputCol="features").transform(
        seg.standardize_columns(rfm, seg.RFM_COLUMNS)).persist()
    separate = min(KMeans(k=3, seed=s, maxIter=300).fit(rows).summary.trainingCost for s in range(4))
    x = rows.join(seg.rfm_kmeans(rfm).select("CustomerId", "cluster"), "CustomerId").toPandas()
    means = x.groupby("cluster")[scaled].mean()
    distances = ((x[scaled].to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    own = distances[range(len(x)), means.index.get_indexer(x["cluster"])]
    assert (own <= distances.min(axis=1) + 1e-9).all()
    assert own.sum() <= separate * 1.001


def test_kmeans_of_few_or_no_customers(spark):
    schema = "CustomerId string, Recency long, Frequency long, Monetary double"
    same = spark.createDataFrame([("C1", 1, 1, 1.0), ("C2", 1, 1, 1.0), ("C3", None, 1, 1.0)], schema)
    assert [(r["CustomerId"], r["cluster"]) for r in seg.rfm_kmeans(same).orderBy("CustomerId").collect()] == [("C1", 0), ("C2", 0)]
    assert seg.rfm_kmeans(same.limit(0)).isEmpty()
