"""Labelled data, splits, model fitting, tuning, selection and scoring jobs.

``build_labelled_dataset`` derives the proxy label by RFM clustering and
attaches it to every transaction's features.  ``train_and_select`` tunes
both model families on it, evaluates them on a stratified holdout, saves
both fitted pipelines under the session's working folder and names the
winner; scoring jobs load the saved winner, or tune the logistic model alone
where there is none.  Jobs that check the relational steps around a fit
(split, weights, the logistic fit, tuning) use fixed rule-based customer
clusters, so their inputs are reproducible.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import evaluation as ev
from riskspark.operators import features as feat
from riskspark.operators import models as mdl
from riskspark.operators import scoring as sc
from riskspark.operators import segmentation as seg
from riskspark.operators import splitting as spl
from riskspark.operators.encoding import WOE_FEATURES, WoEModel, fit_scaling
from riskspark.operators.logistic_search import coefficients
from riskspark.plans.feature_jobs import TRANSACTION_FEATURES_SQL
from riskspark.plans.segments import RISK_LABELS_SQL, standin_risk_labels
from riskspark.session import new_work_path, staged, work_dir
from riskspark.sources.csv_drops import ingest_lines
from riskspark.sources.tables import path_exists, read_table, transactions

log = logging.getLogger(__name__)
LABEL = "is_high_risk"


# ---- labelled transactions -------------------------------------------------

def build_labelled_dataset_frame(txns: DataFrame, output_path: str | None = None,
                                 runs: int = 10, keys: tuple[str, ...] = ("TransactionId",)) -> DataFrame:
    """Per-transaction features with the customer's K-Means proxy label.

    RFM and clustering run on the raw rows before identifiers are dropped.
    ``keys`` are carried along.  Writes Parquet when ``output_path`` is given; logs label counts and warns
    when the high-risk share of customers is outside 10-60%.
    """
    clustered = seg.rfm_kmeans(seg.compute_rfm(txns), runs=runs).persist()
    labels = seg.label_customers(clustered)
    seg.warn_on_label_share(seg.label_distribution(labels))
    # The label joins the customer table, so transactions meet customers only once.
    customers = feat.CustomerMeasures.fit(txns)
    customers.table = staged(customers.table.join(
        labels.select("CustomerId", F.col(LABEL).cast("int").alias(LABEL)), "CustomerId", "left"), "labelled-customers")
    out = feat.transaction_features(txns, customers, keep_keys=(*keys, LABEL)).select(
        *keys, *feat.TEXT_COLUMNS, *feat.FEATURE_COLUMNS, LABEL)
    if output_path:
        out.write.mode("overwrite").parquet(output_path)
        clustered.unpersist()
        return out.sparkSession.read.parquet(output_path)
    return out


def build_labelled_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_labelled_dataset_frame(transactions(spark, base_dir),
                                        output_path=new_work_path(spark, "processed"))


def labelled_dataset_from_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """From landed CSV drop lines alone to the labelled table; rejected lines go to a quarantine."""
    lines = read_table(spark, base_dir, "csv_drops").select("drop_file", "line_no", "line")
    accepted = new_work_path(spark, "ingested")
    ingest_lines(lines, output_path=accepted, quarantine_path=new_work_path(spark, "quarantine"))
    return build_labelled_dataset_frame(spark.read.parquet(accepted), output_path=new_work_path(spark, "processed"),
                                        keys=("drop_file", "line_no", "TransactionId"))


def load_training_table(spark: SparkSession, path: str, key: str = "TransactionId") -> DataFrame:
    """Processed table → row key, numeric features in table order, label.

    Fails with FileNotFoundError on a missing path and ValueError naming the
    target when it is absent; logs the positive share of the label.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"processed table not found: {path}")
    df = spark.read.parquet(path)
    if LABEL not in df.columns:
        raise ValueError(f"processed table has no target column {LABEL!r}")
    keep = [f.name for f in df.schema.fields
            if f.name == key or (f.dataType.typeName() != "string" and f.name != LABEL)]
    out = df.select(*keep, LABEL)
    share = out.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    log.info("positive share of %s: %s", LABEL, share)
    return out


def training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_work_path(spark, "processed")
    build_labelled_dataset_frame(transactions(spark, base_dir), output_path=path)
    return load_training_table(spark, path)


# Rows of a cached partition during a fit: some 15 MB, and a pass takes about a second at most.
ROWS_PER_FIT_PARTITION = 100_000
DEFAULT_PARAMS = {"logistic": {"C": 1.0, "penalty": "l2"},
                  "boosted_trees": {"trees": 100, "max_depth": 3, "learning_rate": 0.1, "subsample": 1.0}}


# ---- rows labelled by fixed clusters ----------------------------------------

def standin_rows(spark: SparkSession, base_dir: str, with_features: bool = False) -> DataFrame:
    """Transactions of labelled customers, one row per TransactionId."""
    txns = transactions(spark, base_dir)
    labels = standin_risk_labels(spark, base_dir).select("CustomerId", F.col(LABEL).cast("int").alias(LABEL))
    if with_features:
        # The label joins the customer table, so transactions meet customers only once.
        customers = feat.CustomerMeasures.fit(txns)
        customers.table = staged(customers.table.join(labels, "CustomerId", "left"), "labelled-customers")
        return numeric_rows(feat.transaction_features(txns, customers, keep_keys=("TransactionId", LABEL)))
    base = txns.select("TransactionId", "CustomerId").where(F.col("CustomerId").isNotNull())
    return base.dropDuplicates(["TransactionId"]).join(labels, "CustomerId")


def numeric_rows(features: DataFrame) -> DataFrame:
    """Key, numeric features and label, one row per labelled TransactionId."""
    return features.select("TransactionId", *feat.FEATURE_COLUMNS, LABEL).where(F.col(LABEL).isNotNull()).dropDuplicates(
        ["TransactionId"])


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = standin_rows(spark, base_dir)
    return spl.stratified_split(rows).select("TransactionId", LABEL, "split", "fold")


def balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return spl.balanced_weights(standin_rows(spark, base_dir))


BALANCED_WEIGHTS_SQL = """
WITH rows AS (
  SELECT DISTINCT t.TransactionId, CAST(l.is_high_risk AS INTEGER) AS is_high_risk
  FROM txn_log t JOIN (__LABELS__) l ON t.CustomerId = l.CustomerId
), c AS (SELECT is_high_risk, count(*) AS rows FROM rows GROUP BY is_high_risk)
SELECT is_high_risk, rows, sum(rows) OVER () / (2.0 * rows) AS weight FROM c
"""


def logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic fit (C = 1) on standardised features."""
    rows = fitting_rows(standin_rows(spark, base_dir, with_features=True))
    pipe, _ = mdl.logistic_pipeline(label=LABEL, C=1.0, penalty="l2", tol=1e-10)
    fitted = pipe.fit(rows)
    lr = fitted.stages[-1]
    coefs = [(name, float(v)) for name, v in zip(feat.FEATURE_COLUMNS, lr.coefficients.toArray())]
    coefs.append(("intercept", float(lr.intercept)))
    # One row per model coefficient (16 rows).
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def boosted_trees_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit boosted trees (100 trees, depth 3, rate 0.1) and report training quality."""
    rows = fitting_rows(standin_rows(spark, base_dir, with_features=True))
    params = DEFAULT_PARAMS["boosted_trees"]
    model = mdl.fit_family("boosted_trees", rows, params, label=LABEL)
    scored = mdl.class_one_probability(model, rows).select(F.lit("boosted_trees").alias("model_name"),
                                                           F.col(LABEL).alias("label"), "p")
    auc = ev.roc_auc_exact(scored).select("model_name", "positives", "negatives",
                                          F.col("roc_auc").alias("train_roc_auc"))
    return auc.select("model_name", F.lit(json.dumps(params)).alias("params"),
                      (F.col("positives") + F.col("negatives")).alias("train_rows"), "train_roc_auc")


def _tuning_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = staged(standin_rows(spark, base_dir, with_features=True), "labelled-rows")
    return spl.stratified_split(rows).where(F.col("split") == "train").transform(fitting_rows)


def tune_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _tuning_rows(spark, base_dir)
    points = mdl.grid_points("logistic", rows, label=LABEL)
    rows.unpersist()
    return spark.createDataFrame(
        [(float(p["C"]), p["penalty"], p["mean_roc_auc"], p["is_best"]) for p in points],
        "C double, penalty string, mean_roc_auc double, is_best boolean")


def tune_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _tuning_rows(spark, base_dir)
    points = mdl.grid_points("boosted_trees", rows, label=LABEL)
    rows.unpersist()
    return spark.createDataFrame(
        [(int(p["trees"]), int(p["max_depth"]), float(p["learning_rate"]), float(p["subsample"]),
          p["mean_roc_auc"], p["is_best"]) for p in points],
        "trees int, max_depth int, learning_rate double, subsample double, "
        "mean_roc_auc double, is_best boolean")


# ---- train, compare, save ----------------------------------------------------

def model_store(spark: SparkSession, base_dir: str) -> str:
    """Folder of the models trained on the data under ``base_dir``."""
    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), "models", digest)


def holdout_split(processed: DataFrame) -> DataFrame:
    """One row per labelled transaction, dealt into training folds and the holdout."""
    return spl.stratified_split(staged(numeric_rows(processed), "labelled-rows"))


def split_parts(processed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows, cached for many passes, and holdout rows.

    Read back from files, so that none of the passes plans the split again.
    """
    split = staged(holdout_split(processed), "split")
    return dealt_rows(split.where(F.col("split") == "train")), split.where(F.col("split") == "test")


def train_and_select_frame(processed: DataFrame, store: str) -> tuple[DataFrame, str, str]:
    """Tune, evaluate on the holdout, save both pipelines; returns (metrics, winner, path)."""
    spark = processed.sparkSession
    if LABEL not in processed.columns:
        raise ValueError(f"processed table has no target column {LABEL!r}")
    train, test = split_parts(processed)
    results, scored = [], None
    # The families do not depend on each other, and their passes leave most of the cluster idle.
    with ThreadPoolExecutor(len(ev.TRAINING_ORDER)) as pool:
        tuned = list(pool.map(lambda family: mdl.grid_search(family, train, label=LABEL), ev.TRAINING_ORDER))
    for family, (points, best) in zip(ev.TRAINING_ORDER, tuned):
        chosen = next(p for p in points if p["is_best"])
        best.write().overwrite().save(os.path.join(store, family))
        part = mdl.class_one_probability(best, test).select(
            F.lit(family).alias("model_name"), F.col(LABEL).alias("label"), "p")
        scored = part if scored is None else scored.unionByName(part)
        results.append((family, chosen["mean_roc_auc"], mdl.params_text(chosen)))
        if family == "boosted_trees":
            importances = feature_importance_frame(best)
            importances.coalesce(1).write.mode("overwrite").option("header", True).csv(
                os.path.join(store, "feature_importance"))
    train.unpersist()
    scored = scored.persist()
    metrics = ev.classification_metrics(scored)
    auc = ev.roc_auc_exact(scored).select("model_name", sc.round_half_even("roc_auc", 4).alias("roc_auc"))
    extra = spark.createDataFrame(results, "model_name string, cv_roc_auc double, best_params string")
    table = ev.model_comparison(metrics.join(auc, "model_name").join(extra, "model_name")).select(
        "model_name", "accuracy", "precision", "recall", "f1", "roc_auc", "cv_roc_auc",
        "best_params", "is_winner").persist()
    winner = table.where("is_winner").first()["model_name"]
    path = os.path.join(store, winner)
    spark.createDataFrame([(winner, path)], "winner string, path string").coalesce(1).write.mode(
        "overwrite").json(os.path.join(store, "winner"))
    log.info("winner: %s at %s", winner, path)
    return table, winner, path


def train_and_select(spark: SparkSession, base_dir: str) -> DataFrame:
    processed = build_labelled_dataset(spark, base_dir)
    table, _, _ = train_and_select_frame(processed, model_store(spark, base_dir))
    return table


def saved_model(spark: SparkSession, base_dir: str, family: str | None = None) -> PipelineModel:
    """Load a saved pipeline for ``base_dir``: the winner of a training run by default.

    Where no training run has named a winner, the logistic model is tuned as
    in such a run and saved.  A ``family`` asked for by name that is not saved
    is fitted once with its default parameters on rows labelled by fixed clusters.
    """
    store = model_store(spark, base_dir)
    marker = os.path.join(store, "winner")
    if family is None and not path_exists(spark, marker):
        return tuned_logistic(spark, base_dir)
    family = family or spark.read.json(marker).first()["winner"]
    path = os.path.join(store, family)
    if not path_exists(spark, path):
        rows = fitting_rows(standin_rows(spark, base_dir, with_features=True))
        mdl.fit_family(family, rows, DEFAULT_PARAMS[family], label=LABEL).write().overwrite().save(path)
        rows.unpersist()
    return load_model(spark, path)


def tuned_logistic(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The logistic model that a training run would choose, without waiting for the trees.

    Searched for once and saved in a folder of its own beside the models of training runs.
    """
    path = os.path.join(model_store(spark, base_dir), "tuned_logistic")
    if not path_exists(spark, path):
        train, _ = split_parts(build_labelled_dataset(spark, base_dir))
        points, best = mdl.grid_search("logistic", train, label=LABEL)
        log.info("tuned logistic model: %s", mdl.params_text(next(p for p in points if p["is_best"])))
        best.write().overwrite().save(path)
        train.unpersist()
    return load_model(spark, path)


def fitting_rows(rows: DataFrame) -> DataFrame:
    """Cache rows for the many passes of a fit, in partitions whose size does not grow with the table."""
    return dealt_rows(staged(rows, "fitting-rows"))


def dealt_rows(rows: DataFrame) -> DataFrame:
    """Cache rows that are read from files in partitions of ``ROWS_PER_FIT_PARTITION``."""
    rows = rows.repartition(1 + rows.count() // ROWS_PER_FIT_PARTITION).persist()
    rows.count()
    return rows


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    if not path:
        raise ValueError("model path is empty")
    try:
        return PipelineModel.load(path)
    except Exception as err:
        raise RuntimeError(f"could not load model from {path}: {err}") from err


def feature_importance_frame(model: PipelineModel) -> DataFrame:
    trees = model.stages[-1]
    names = model.stages[-2].getInputCols()
    vals = trees.featureImportances.toArray()
    rows = sorted(zip(names, [float(v) for v in vals]), key=lambda r: (-r[1], r[0]))
    session = SparkSession.getActiveSession()
    # One row per model feature (15 rows).
    return session.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                   "feature string, importance double, rank int")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    model = saved_model(spark, base_dir, family="boosted_trees")
    table = feature_importance_frame(model)
    for r in table.limit(10).collect():
        log.info("importance %2d %-28s %.4f", r["rank"], r["feature"], r["importance"])
    return table


# ---- scoring -------------------------------------------------------------------

def score_frame(model: PipelineModel, features: DataFrame, keep: list[str]) -> DataFrame:
    """risk_probability (4 decimals) and risk_label of every input row."""
    if features is None or not features.columns:
        raise ValueError("input to score is empty")
    try:
        scored = mdl.class_one_probability(model, features)
    except Exception as err:
        raise RuntimeError(f"model could not be applied: {err}") from err
    return sc.label_scores(scored, "p", keep=keep + ["p"])


def score_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    txns = transactions(spark, base_dir)
    if txns.isEmpty():
        raise ValueError("input to score is empty")
    model = saved_model(spark, base_dir)
    scored = score_frame(model, feat.transaction_features(txns), ["TransactionId"])
    for r in sc.score_summary(scored, []).collect():
        log.info("%s: %d rows", r["risk_label"], r["rows"])
    return scored.select("TransactionId", "risk_probability", "risk_label")


# A logistic model that is given, not fitted: coefficient and value for a missing feature.
REFERENCE_INTERCEPT = 1.0
REFERENCE_COEFFICIENTS = {
    "Amount": (-0.00001, 1000), "Value": (0.1, 7.5), "PricingStrategy": (0.2, 2), "FraudResult": (1.5, 0),
    "txn_hour": (-0.02, 13), "txn_day": (0.01, 16), "txn_month": (-0.3, 5), "txn_year": (0.0005, 2024),
    "txn_day_of_week": (0.05, 3), "total_transaction_amount": (-0.1, 10), "avg_transaction_amount": (0.05, 7),
    "transaction_count": (-0.0001, 12), "std_transaction_amount": (0.00001, 3000), "total_value": (-0.4, 11),
    "avg_value": (0.3, 8)}


def reference_probability() -> Column:
    return sc.logistic_probability(REFERENCE_COEFFICIENTS, REFERENCE_INTERCEPT)


def score_batch_fixed_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every transaction with given coefficients, so that each probability can be checked by hand."""
    txns = transactions(spark, base_dir)
    if txns.isEmpty():
        raise ValueError("input to score is empty")
    scored = sc.label_scores(feat.transaction_features(txns).withColumn("p", reference_probability()), "p",
                             keep=["TransactionId"])
    for r in sc.score_summary(scored, []).collect():
        log.info("%s: %d rows", r["risk_label"], r["rows"])
    return scored


SCORE_BATCH_FIXED_MODEL_SQL = f"""
WITH s AS (
  SELECT TransactionId, 1 / (1 + exp(-({REFERENCE_INTERCEPT} + {" + ".join(
      f"({a}) * coalesce({name}, {fill})" for name, (a, fill) in REFERENCE_COEFFICIENTS.items())}))) AS p
  FROM ({TRANSACTION_FEATURES_SQL})
)
SELECT TransactionId, round_even(p, 4) AS risk_probability,
       CASE WHEN p >= 0.5 THEN 'high_risk' ELSE 'low_risk' END AS risk_label
FROM s
"""


def woe_scorecard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each category adds to the log-odds of high risk, by a logistic fit on weights of evidence.

    The table is also written, as it is both the encoder and the model.
    """
    rows = standin_rows(spark, base_dir)
    rows = rows.join(transactions(spark, base_dir).select("TransactionId", *WOE_FEATURES).dropDuplicates(
        ["TransactionId"]), "TransactionId").persist()
    model = WoEModel.fit(rows, target=LABEL)
    encoded = model.transform(rows.select(LABEL, *WOE_FEATURES))
    columns = [f"{f}_woe" for f in WOE_FEATURES]
    scaling = fit_scaling(encoded, columns)
    weights = {r[LABEL]: r["weight"] for r in spl.balanced_weights(rows).collect()}
    intercept, *found = coefficients(
        encoded, [(F.col(c) - scaling[c][0]) / scaling[c][1] for c in columns], LABEL, weights, 1.0, "l2", 1e-12)
    # One row per feature: broadcast.
    fitted = spark.createDataFrame([(f, float(b), *map(float, scaling[c])) for f, c, b in zip(WOE_FEATURES, columns, found)],
                                   "feature string, b double, mean double, s double")
    table = model.table.join(F.broadcast(fitted), "feature").select(
        "feature", "category", "woe", (F.col("b") * (F.col("woe") - F.col("mean")) / F.col("s")).alias("log_odds"))
    path = new_work_path(spark, "scorecard")
    table.union(spark.createDataFrame([("intercept", "", 0.0, float(intercept))], table.schema)).write.parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


def loan_offer_batch(spark: SparkSession, base_dir: str, profile: str = "moderate") -> DataFrame:
    model = saved_model(spark, base_dir)
    features = feat.transaction_features(transactions(spark, base_dir))
    scored = score_frame(model, features, ["TransactionId"])
    return sc.with_decision(scored, "p", profile).drop("p")


def score_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score_requests table read as a stream and scored by the saved winner."""
    from riskspark.sources.tables import stream_source
    from riskspark.streaming.request_stream import run_request_stream

    model = saved_model(spark, base_dir)
    work = new_work_path(spark, "request-stream")
    source, file_glob = stream_source(spark, base_dir, "score_requests")
    return run_request_stream(
        spark, model, source, os.path.join(work, "responses"), os.path.join(work, "rejected"),
        os.path.join(work, "checkpoint"), file_glob=file_glob)


BALANCED_WEIGHTS_SQL = BALANCED_WEIGHTS_SQL.replace("__LABELS__", RISK_LABELS_SQL)
