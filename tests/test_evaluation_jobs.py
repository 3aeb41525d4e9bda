import math

import pyarrow as pa
import pytest
from riskspark.plans import evaluation_jobs as ej
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("classification_metrics", ej.classification_metrics, ej.CLASSIFICATION_METRICS_SQL),
    ("roc_auc", ej.roc_auc, ej.ROC_AUC_SQL),
    ("confusion_matrix", ej.confusion_matrix, ej.CONFUSION_MATRIX_SQL),
    ("label_scores", ej.label_scores, ej.LABEL_SCORES_SQL),
    ("score_summary", ej.score_summary, ej.SCORE_SUMMARY_SQL),
    ("risk_decision", ej.risk_decision, ej.RISK_DECISION_SQL),
    ("risk_decision_all_profiles", ej.risk_decision_all_profiles, ej.RISK_DECISION_ALL_PROFILES_SQL),
    ("policy_backtest", ej.policy_backtest, ej.POLICY_BACKTEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), duckdb_rows(base, sql))


def test_binned_auc_close_to_exact(spark, sf_dir):
    exact = {r.model_name: r.roc_auc for r in ej.roc_auc(spark, sf_dir).collect()}
    approx = {r.model_name: r.roc_auc for r in ej.approx_roc_auc(spark, sf_dir).collect()}
    for m, v in exact.items():
        assert abs(approx[m] - v) <= 0.01 * v


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, label long, p double")


def test_report_matches_counts(spark, sf_dir):
    rep = {(r.model_name, r.entry): r for r in ej.classification_report(spark, sf_dir).collect()}
    cm = {(r.model_name, r.actual, r.predicted): r.rows for r in ej.confusion_matrix(spark, sf_dir).collect()}
    for model in {k[0] for k in rep}:
        tp, fp, fn, tn = (cm[(model, 1, 1)], cm[(model, 0, 1)], cm[(model, 1, 0)], cm[(model, 0, 0)])
        one = rep[(model, "1")]
        assert one.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert one.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
        assert one.support == tp + fn
        acc = rep[(model, "accuracy")]
        assert acc.precision is None and acc.f1 == pytest.approx((tp + tn) / (tp + fp + fn + tn))
        macro = rep[(model, "macro avg")]
        assert macro.f1 == pytest.approx((one.f1 + rep[(model, "0")].f1) / 2)


def test_model_comparison_single_winner(spark, sf_dir):
    rows = ej.model_comparison(spark, sf_dir).collect()
    assert sum(r.is_winner for r in rows) == 1
    assert [r.model_name for r in rows] == ["logistic", "boosted_trees"]
