"""RFM segmentation and the proxy credit-risk label.

Customers are described by recency, frequency and monetary value, grouped
with K-Means, and the least engaged group (high recency, low frequency and
spend) is labelled high risk.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.numeric import floor_days
from riskspark.operators.shared_kmeans import best_centres, nearest
from riskspark.session import new_work_path

log = logging.getLogger(__name__)

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]


def default_snapshot(df: DataFrame, time_col: str = "TransactionStartTime") -> dt.datetime | None:
    """Latest event time of the whole table plus one day (a single scalar)."""
    # As a number: a collected timestamp would depend on this machine's time zone.
    last = df.agg(F.max(F.unix_micros(time_col)).alias("m")).first()["m"]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return None if last is None else epoch + dt.timedelta(days=1, microseconds=last)


def snapshot_at_midnight(day: str | dt.date) -> dt.datetime:
    """An explicit snapshot date means 00:00 UTC of that day."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def compute_rfm(df: DataFrame, customer_col: str = "CustomerId",
                time_col: str = "TransactionStartTime", amount_col: str = "Amount",
                snapshot: dt.datetime | str | None = None) -> DataFrame:
    """Recency (whole days to the snapshot), frequency and monetary value per customer.

    One conditional aggregate per customer.  The default snapshot is the
    table's latest time plus 24 hours; a date string means midnight UTC and
    filters nothing, so recency may be negative.
    """
    if snapshot is None:
        snap = default_snapshot(df, time_col)
    elif isinstance(snapshot, str):
        snap = snapshot_at_midnight(snapshot)
    else:
        snap = snapshot
    snap_us = F.lit(_micros(snap) if snap is not None else None).cast("long")
    amount = F.col(amount_col)
    agg = (df.where(F.col(customer_col).isNotNull())
           .groupBy(customer_col)
           .agg(F.max(F.unix_micros(F.col(time_col))).alias("_last"),
                F.count(time_col).alias("Frequency"),
                F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("Monetary")))
    return agg.select(customer_col, floor_days(snap_us - F.col("_last")).alias("Recency"),
                      F.col("Frequency").cast("long"), F.col("Monetary").cast("double"))


def standin_clusters(rfm: DataFrame, recency_days: int = 30, min_frequency: int = 11) -> DataFrame:
    """A fixed rule in place of K-Means, for checking the labelling steps.

    Cluster 2 when recency exceeds ``recency_days``, else 0 when frequency
    is at least ``min_frequency``, else 1.  Customers without a recency are
    left out.
    """
    return (rfm.where(F.col("Recency").isNotNull())
            .withColumn("cluster", F.when(F.col("Recency") > recency_days, 2)
                        .when(F.col("Frequency") >= min_frequency, 0)
                        .otherwise(1).cast("int")))


def cluster_risk_profile(clustered: DataFrame) -> DataFrame:
    """Mean raw R, F, M per cluster, min-max scaled across clusters, and the risk score.

    The per-cluster table has one row per cluster, so the scaling window is
    over a handful of rows.
    """
    means = clustered.groupBy("cluster").agg(
        F.avg(F.col("Recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("Frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("Monetary").cast("double")).alias("mean_monetary"))
    every = Window.partitionBy()

    def scaled(c):
        lo, hi = F.min(c).over(every), F.max(c).over(every)
        return (F.col(c) - lo) / (hi - lo + F.lit(1e-9))

    prof = means.select("cluster", "mean_recency", "mean_frequency", "mean_monetary",
                        scaled("mean_recency").alias("recency_scaled"),
                        scaled("mean_frequency").alias("frequency_scaled"),
                        scaled("mean_monetary").alias("monetary_scaled"))
    return prof.withColumn("risk_score", F.col("recency_scaled") - F.col("frequency_scaled")
                           - F.col("monetary_scaled")).orderBy("cluster")


def high_risk_cluster(profile: DataFrame) -> DataFrame:
    """The one cluster with the highest risk score; a tie goes to the lowest id."""
    return profile.orderBy(F.desc("risk_score"), "cluster").limit(1).select("cluster")


def label_customers(clustered: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Add ``is_high_risk``: 1 in the highest-scoring cluster, else 0."""
    profile = profile if profile is not None else cluster_risk_profile(clustered)
    top = high_risk_cluster(profile).withColumn("_hit", F.lit(1))
    # The cluster table has at most k rows, so it is broadcast.
    return (clustered.join(F.broadcast(top), "cluster", "left")
            .withColumn("is_high_risk", F.coalesce("_hit", F.lit(0)).cast("int"))
            .drop("_hit"))


def label_distribution(labelled: DataFrame, low: float = 0.10, high: float = 0.60,
                       label_col: str = "is_high_risk") -> DataFrame:
    """Customers and share per label, flagging a high-risk share outside [low, high]."""
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("customers"))
    every = Window.partitionBy()
    total = F.sum("customers").over(every)
    high_share = F.coalesce(F.sum(F.when(F.col(label_col) == 1, F.col("customers"))).over(every),
                            F.lit(0)) / total
    out = counts.select(F.col(label_col).cast("int").alias(label_col),
                        F.col("customers").cast("long"),
                        (F.col("customers") / total).alias("share"),
                        ((high_share < low) | (high_share > high)).alias("share_warning"))
    return out.orderBy(label_col)


def warn_on_label_share(distribution: DataFrame, label_col: str = "is_high_risk") -> None:
    """Log the label counts, and a warning when the high-risk share is out of range."""
    rows = distribution.collect()
    for r in rows:
        log.info("label %s: %d customers (%.4f)", r[label_col], r["customers"], r["share"])
    if rows and rows[0]["share_warning"]:
        log.warning("high-risk share of customers is outside 10%%-60%%: %s",
                    {r[label_col]: r["share"] for r in rows})


def standardize_columns(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / population std per column; divisor 1 for a constant column."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        s = 1.0 if not s else s
        out = out.withColumn(f"{c}{suffix}", (F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return out


def rfm_kmeans(rfm: DataFrame, k: int = 3, runs: int = 10, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Best of ``runs`` seeded K-Means fits on standardised R, F, M.

    All runs share their passes over the customers; the one with the lowest
    within-cluster sum of squares is kept.  Customers with a missing measure
    are left out.
    """
    path, scaled = new_work_path(rfm.sparkSession, "customers"), [f"{c}_z" for c in RFM_COLUMNS]
    # Measured once and read back, as every later step needs the customers again.
    rfm.dropna(subset=RFM_COLUMNS).select("CustomerId", *RFM_COLUMNS).write.parquet(path)
    rows = standardize_columns(rfm.sparkSession.read.parquet(path), RFM_COLUMNS)
    cached = rows.select("CustomerId", *scaled).persist()
    centres = best_centres(cached, "CustomerId", scaled, k, [seed + i for i in range(runs)], max_iter)
    cached.unpersist()
    cluster = nearest(scaled, centres) if len(centres) else F.lit(0)
    return rows.select("CustomerId", *RFM_COLUMNS, cluster.alias("cluster"))
