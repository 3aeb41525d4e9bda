"""Evaluation, labelling and decision jobs over model holdout scores.

They read ``holdout_scores`` (model_name, TransactionId, label, p) under a
folder.  ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.decisions import RISK_PROFILES, risk_decision_sql
from riskspark.functions.decisions import risk_decision as decide
from riskspark.operators import evaluation as ev
from riskspark.operators import scoring as sc
from riskspark.sources.tables import read_table, transactions


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdout_scores")


_USABLE = "SELECT * FROM holdout_scores WHERE p IS NOT NULL AND NOT isnan(p)"
_COUNTS = f"""
WITH c AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1 AND p > 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND p > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND p <= 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND p <= 0.5) AS tn
  FROM ({_USABLE}) GROUP BY model_name
)
"""


def _z(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_metrics(holdout_scores(spark, base_dir))


CLASSIFICATION_METRICS_SQL = _COUNTS + f"""
SELECT model_name, round_even({_z('tp + tn', 'tp + fp + fn + tn')}, 4) AS accuracy,
       round_even({_z('tp', 'tp + fp')}, 4) AS precision, round_even({_z('tp', 'tp + fn')}, 4) AS recall,
       round_even({_z('2 * tp', '2 * tp + fp + fn')}, 4) AS f1
FROM c
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc_exact(holdout_scores(spark, base_dir))


ROC_AUC_SQL = f"""
WITH u AS ({_USABLE}),
pairs AS (
  SELECT a.model_name, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM u a JOIN u b ON a.model_name = b.model_name AND a.label = 1 AND b.label = 0
  GROUP BY a.model_name
),
n AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM u GROUP BY model_name)
SELECT n.model_name, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS roc_auc
FROM n LEFT JOIN pairs USING (model_name)
"""


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc_binned(holdout_scores(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(holdout_scores(spark, base_dir))


CONFUSION_MATRIX_SQL = _COUNTS + """
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS rows FROM c
UNION ALL SELECT model_name, 0, 1, fp FROM c
UNION ALL SELECT model_name, 1, 0, fn FROM c
UNION ALL SELECT model_name, 1, 1, tp FROM c
"""


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_report(holdout_scores(spark, base_dir))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = holdout_scores(spark, base_dir)
    metrics = ev.classification_metrics(scores)
    auc = ev.roc_auc_exact(scores).select("model_name", sc.round_half_even("roc_auc", 4).alias("roc_auc"))
    return ev.model_comparison(metrics.join(auc, "model_name"))


def label_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.label_scores(holdout_scores(spark, base_dir), keep=["score_id", "model_name"])


LABEL_SCORES_SQL = """
SELECT score_id, model_name,
       CASE WHEN p IS NULL OR isnan(p) THEN NULL ELSE round_even(p, 4) END AS risk_probability,
       CASE WHEN p IS NULL OR isnan(p) THEN NULL WHEN p >= 0.5 THEN 'high_risk' ELSE 'low_risk' END AS risk_label
FROM holdout_scores
"""


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = sc.label_scores(holdout_scores(spark, base_dir), keep=["model_name"])
    return sc.score_summary(labelled, ["model_name"])


SCORE_SUMMARY_SQL = f"SELECT model_name, risk_label, count(*) AS rows FROM ({LABEL_SCORES_SQL}) GROUP BY ALL"


def risk_decision(spark: SparkSession, base_dir: str, profile: str = "moderate") -> DataFrame:
    scores = holdout_scores(spark, base_dir).select("score_id", "p")
    return sc.with_decision(scores, "p", profile)


RISK_DECISION_SQL = f"SELECT score_id, p, {risk_decision_sql('p', 'moderate')} FROM holdout_scores"


def decisions_of_all_profiles(scores: DataFrame) -> DataFrame:
    """One row per score and risk profile, in one scan of the scores."""
    decisions = F.explode(F.array(*[decide("p", name) for name in RISK_PROFILES]))
    return scores.withColumn("decided", decisions).select(*scores.columns, "decided.*")


def risk_decision_all_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return decisions_of_all_profiles(holdout_scores(spark, base_dir).select("score_id", "p"))


RISK_DECISION_ALL_PROFILES_SQL = "\nUNION ALL ".join(
    f"SELECT score_id, p, {risk_decision_sql('p', name)} FROM holdout_scores" for name in RISK_PROFILES)


def policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit that each risk profile would have granted on scores with known outcomes.

    The amount requested is the transaction's Value, 0 where the log lacks it.
    Re-delivered transactions are copies and count once.
    """
    amounts = transactions(spark, base_dir).groupBy("TransactionId").agg(F.max("Value").alias("requested"))
    scores = (holdout_scores(spark, base_dir).select("model_name", "TransactionId", "label", "p")
              .join(amounts, "TransactionId", "left").fillna(0.0, ["requested"]))
    granted = F.col("credit_limit_pct") * F.col("requested")
    high_risk = F.col("label") == 1
    return (decisions_of_all_profiles(scores).groupBy("model_name", "profile_used", "risk_band")
            .agg(F.count(F.lit(1)).alias("scores"), F.count_if(high_risk).alias("high_risk_scores"),
                 F.sum("requested").alias("requested"), F.sum(granted).alias("granted"),
                 F.sum(F.when(high_risk, granted).otherwise(0.0)).alias("granted_high_risk")))


POLICY_BACKTEST_SQL = f"""
WITH decided AS ({RISK_DECISION_ALL_PROFILES_SQL}),
amounts AS (SELECT DISTINCT TransactionId, Value FROM txn_log)
SELECT s.model_name, d.profile_used, d.risk_band, count(*) AS scores,
       count(*) FILTER (s.label = 1) AS high_risk_scores, sum(coalesce(a.Value, 0.0)) AS requested,
       sum(d.credit_limit_pct * coalesce(a.Value, 0.0)) AS granted,
       coalesce(sum(d.credit_limit_pct * coalesce(a.Value, 0.0)) FILTER (s.label = 1), 0.0) AS granted_high_risk
FROM holdout_scores s JOIN decided d USING (score_id) LEFT JOIN amounts a ON a.TransactionId = s.TransactionId
GROUP BY ALL
"""
