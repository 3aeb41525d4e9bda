"""Customer segmentation jobs over the transaction log.

``rfm`` and ``rfm_fixed_snapshot`` measure customers; ``rfm_kmeans`` and
``customer_risk_labels`` derive the proxy label.  ``cluster_risk_profile``,
``risk_labels`` and ``label_distribution`` run the labelling steps on
fixed rule-based clusters, so their results can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import segmentation as seg
from riskspark.sources.tables import transactions

FIXED_SNAPSHOT = "2024-06-01"


def rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.compute_rfm(transactions(spark, base_dir))


def _rfm_sql(snapshot_us: str) -> str:
    return f"""
WITH c AS (
  SELECT CustomerId, max(epoch_us(TransactionStartTime)) AS last_us,
         count(TransactionStartTime) AS Frequency,
         coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0.0) AS Monetary
  FROM txn_log WHERE CustomerId IS NOT NULL GROUP BY CustomerId
)
SELECT CustomerId, CAST(floor(({snapshot_us} - last_us) / 86400000000.0) AS BIGINT) AS Recency,
       Frequency, CAST(Monetary AS DOUBLE) AS Monetary
FROM c
"""


RFM_SQL = _rfm_sql("(SELECT max(epoch_us(TransactionStartTime)) + 86400000000 FROM txn_log)")
RFM_FIXED_SNAPSHOT_SQL = _rfm_sql("epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00')")


def rfm_fixed_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.compute_rfm(transactions(spark, base_dir), snapshot=FIXED_SNAPSHOT)


def _standin(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.standin_clusters(seg.compute_rfm(transactions(spark, base_dir)))


_STANDIN_SQL = RFM_SQL.strip() + ""
STANDIN_CLUSTERS_SQL = f"""
WITH r AS ({RFM_SQL})
SELECT *, CAST(CASE WHEN Recency > 30 THEN 2 WHEN Frequency >= 11 THEN 0 ELSE 1 END AS INTEGER) AS cluster
FROM r WHERE Recency IS NOT NULL
"""

_PROFILE_SQL_BODY = f"""
WITH k AS ({STANDIN_CLUSTERS_SQL}),
m AS (
  SELECT cluster, avg(CAST(Recency AS DOUBLE)) AS mean_recency,
         avg(CAST(Frequency AS DOUBLE)) AS mean_frequency, avg(Monetary) AS mean_monetary
  FROM k GROUP BY cluster
),
p AS (
  SELECT cluster, mean_recency, mean_frequency, mean_monetary,
    (mean_recency - min(mean_recency) OVER ()) / (max(mean_recency) OVER () - min(mean_recency) OVER () + 1e-9) AS recency_scaled,
    (mean_frequency - min(mean_frequency) OVER ()) / (max(mean_frequency) OVER () - min(mean_frequency) OVER () + 1e-9) AS frequency_scaled,
    (mean_monetary - min(mean_monetary) OVER ()) / (max(mean_monetary) OVER () - min(mean_monetary) OVER () + 1e-9) AS monetary_scaled
  FROM m
),
s AS (SELECT *, recency_scaled - frequency_scaled - monetary_scaled AS risk_score FROM p),
top AS (SELECT cluster FROM s ORDER BY risk_score DESC, cluster LIMIT 1),
lab AS (
  SELECT k.CustomerId, k.cluster, CAST(CASE WHEN k.cluster = (SELECT cluster FROM top) THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
  FROM k
)
"""

CLUSTER_RISK_PROFILE_SQL = _PROFILE_SQL_BODY + "SELECT * FROM s"
RISK_LABELS_SQL = _PROFILE_SQL_BODY + "SELECT * FROM lab"
LABEL_DISTRIBUTION_SQL = _PROFILE_SQL_BODY + """
, d AS (SELECT is_high_risk, count(*) AS customers FROM lab GROUP BY is_high_risk)
SELECT is_high_risk, customers, customers / sum(customers) OVER () AS share,
       coalesce(sum(customers) FILTER (WHERE is_high_risk = 1) OVER (), 0) / sum(customers) OVER () < 0.10
       OR coalesce(sum(customers) FILTER (WHERE is_high_risk = 1) OVER (), 0) / sum(customers) OVER () > 0.60
       AS share_warning
FROM d
"""


def cluster_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.cluster_risk_profile(_standin(spark, base_dir))


def standin_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: stand-in cluster and label (CustomerId, cluster, is_high_risk)."""
    return seg.label_customers(_standin(spark, base_dir)).select(
        "CustomerId", "cluster", "is_high_risk")


def risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return standin_risk_labels(spark, base_dir)


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    dist = seg.label_distribution(standin_risk_labels(spark, base_dir))
    return dist


def rfm_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return seg.rfm_kmeans(seg.compute_rfm(transactions(spark, base_dir)))


def customer_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    clustered = seg.rfm_kmeans(seg.compute_rfm(transactions(spark, base_dir)))
    clustered = clustered.persist()
    labelled = seg.label_customers(clustered)
    seg.warn_on_label_share(seg.label_distribution(labelled))
    return labelled.select("CustomerId", "Recency", "Frequency", "Monetary", "cluster",
                           "is_high_risk")
