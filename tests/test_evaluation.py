"""Evaluation against brute force: pair-counting AUC, per-class reports, published figures."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimlens.operators import evaluation as ev


def _preds(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for model, levels in (("boosted", 10_000), ("tree", 12)):
        label = (rng.random(n) < 0.2).astype(int)
        p = np.clip(rng.normal(0.25 + 0.35 * label, 0.2), 0, 1)
        p = np.round(p * levels) / levels  # ties, few distinct values for the tree
        rows += [(i, model, int(y), float(s)) for i, (y, s) in enumerate(zip(label, p))]
    rows.append((10_000, "one_class", 1, 0.5))
    pdf = pd.DataFrame(rows, columns=["id", "model", "label", "probability"])
    return pdf, spark.createDataFrame(pdf).repartition(5)


def _brute_auc(g):
    pos = g[g.label == 1].probability.to_numpy()
    neg = g[g.label == 0].probability.to_numpy()
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_as_half(spark):
    pdf, df = _preds(spark)
    got = {r.model: r.auc for r in ev.roc_auc(df).collect()}
    for model, g in pdf.groupby("model"):
        want = _brute_auc(g)
        assert (got[model] is None) if want is None else got[model] == pytest.approx(want, abs=1e-12)


def test_roc_area_equals_auc(spark):
    pdf, df = _preds(spark)
    roc = ev.roc_curve(df).where(F.col("model") == "tree").orderBy("position").toPandas()
    area = np.trapezoid(roc.tpr, roc.fpr)
    assert area == pytest.approx(_brute_auc(pdf[pdf.model == "tree"]), abs=1e-12)
    assert roc.iloc[0].threshold is None or np.isnan(roc.iloc[0].threshold)
    assert roc.iloc[-1].fpr == 1.0 and roc.iloc[-1].tpr == 1.0


def test_classification_report_matches_counting(spark):
    pdf, df = _preds(spark)
    rep = ev.classification_report(df).where((F.col("model") == "boosted") & (F.col("cut") == "default"))
    got = {r.row: r for r in rep.collect()}
    g = pdf[pdf.model == "boosted"]
    pred = (g.probability >= 0.4).astype(int)
    for c in (0, 1):
        tp = ((pred == c) & (g.label == c)).sum()
        prec = tp / (pred == c).sum()
        rec = tp / (g.label == c).sum()
        f1 = 2 * prec * rec / (prec + rec)
        assert got[str(c)].precision == pytest.approx(prec)
        assert got[str(c)].recall == pytest.approx(rec)
        assert got[str(c)].f1 == pytest.approx(f1)
        assert got[str(c)].support == (g.label == c).sum()
    assert got["accuracy"].f1 == pytest.approx((pred == g.label).mean())
    assert got["macro avg"].f1 == pytest.approx((got["0"].f1 + got["1"].f1) / 2)


def test_published_confusion_matrices_give_published_rates(spark):
    # Confusion counts of two held-out evaluations and the rates they imply.
    cm = spark.createDataFrame([("boosted", 173, 893, 96, 38), ("tree", 137, 961, 28, 74)],
                               "model string, tp long, tn long, fp long, fn long")
    out = {r.model: r for r in cm.select(
        "model", ev.pct_half_up("tp + tn", "tp + tn + fp + fn").alias("accuracy"),
        ev.pct_half_up("tp", "tp + fn").alias("recall"), ev.pct_half_up("tn", "tn + fn").alias("precision_0"),
        ev.pct_half_up("2 * tp", "2 * tp + fp + fn").alias("f1"), ev.pct_half_up("fn", "fn + tp").alias("fnr"),
        ev.pct_half_up("fp", "fp + tn").alias("fpr")).collect()}
    assert (out["boosted"].accuracy, out["boosted"].recall, out["boosted"].precision_0, out["boosted"].f1) == \
        (88.83, 81.99, 95.92, 72.08)
    assert (out["boosted"].fnr, out["boosted"].fpr) == (18.01, 9.71)
    assert (out["tree"].accuracy, out["tree"].recall, out["tree"].precision_0, out["tree"].f1) == \
        (91.5, 64.93, 92.85, 72.87)
    assert (out["tree"].fnr, out["tree"].fpr) == (35.07, 2.83)


def test_best_threshold_prefers_lowest_on_ties(spark):
    df = spark.createDataFrame([("m", 0.2, 0.5, 0.5, 0.5), ("m", 0.3, 0.5, 0.5, 0.5), ("m", 0.45, 0.4, 0.4, 0.4)],
                               "model string, threshold double, precision double, recall double, f1 double")
    r = ev.best_threshold(df).first()
    assert (r.threshold, r.best_f1, r.default_f1) == (0.2, 0.5, 0.4)


def test_best_cut_uses_the_best_f1_threshold(spark):
    pdf, df = _preds(spark)
    best = {r.model: r.threshold for r in ev.best_threshold(ev.pr_curve(df)).collect()}
    rows = ev.classification_report(df).where(F.col("cut") == "best").collect()
    assert rows and all(r.threshold == best[r.model] for r in rows)
    defaults = ev.classification_report(df).where(F.col("cut") == "default").collect()
    assert all(r.threshold == 0.4 for r in defaults)
    assert {r.row for r in defaults} == {"0", "1", "accuracy", "macro avg", "weighted avg"}
