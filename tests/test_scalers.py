"""Scalers against NumPy: robust, standard, min-max exactly; power by likelihood; quantile within tolerance."""

import math

import numpy as np
import pytest

from claimlens.operators import datasets as ds
from claimlens.operators.scalers import FeatureScaler, yeo_johnson
from claimlens.sources.tables import Tables

COLS = ["log_amount", "gap_days", "gap_ratio"]


def _data(spark, base):
    frame = ds.model_frame(Tables(spark, base).training_claims)
    return frame, frame.select("exp_id", *COLS).toPandas().set_index("exp_id")


def _fit(frame, method):
    model = FeatureScaler(inputCols=COLS, outputCols=[f"{c}_s" for c in COLS], method=method).fit(frame)
    return model, model.transform(frame).select("exp_id", *[f"{c}_s" for c in COLS]).toPandas().set_index("exp_id")


def test_robust_standard_minmax(spark, sf_small):
    frame, pdf = _data(spark, sf_small)
    for method in ("robust", "standard", "minmax"):
        _, out = _fit(frame, method)
        for c in COLS:
            x = pdf[c].to_numpy(float)
            if method == "robust":
                q1, med, q3 = np.percentile(x, [25, 50, 75])
                want = (x - med) / ((q3 - q1) or 1.0)
            elif method == "standard":
                want = (x - x.mean()) / (x.std() or 1.0)
            else:
                want = (x - x.min()) / ((x.max() - x.min()) or 1.0)
            assert np.allclose(out.loc[pdf.index, f"{c}_s"].to_numpy(float), want, atol=1e-9), (method, c)


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x, lam):
    return -len(x) / 2 * math.log(np.var(_yj(x, lam))) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_power_exponent_maximizes_likelihood(spark, sf_small):
    frame, pdf = _data(spark, sf_small)
    model, out = _fit(frame, "power")
    lambdas = model.constants()["lambdas"]
    for c, lam in zip(COLS, lambdas):
        x = pdf[c].to_numpy(float)
        best = _loglik(x, lam)
        for d in (1e-4, -1e-4, 1e-2, -1e-2):
            assert _loglik(x, lam + d) <= best + 1e-9
        psi = _yj(x, lam)
        assert np.allclose(out.loc[pdf.index, f"{c}_s"].to_numpy(float), (psi - psi.mean()) / psi.std(), atol=1e-6)


def test_quantile_normal_tracks_the_empirical_cdf(spark, sf_small):
    frame, pdf = _data(spark, sf_small)
    _, out = _fit(frame, "quantile")
    for c in COLS:
        x = pdf[c].to_numpy(float)
        below = np.array([(x < v).sum() + 0.5 * (x == v).sum() for v in x]) / len(x)
        target = np.clip(below, 1e-7, 1 - 1e-7)
        z = out.loc[pdf.index, f"{c}_s"].to_numpy(float)
        cdf = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in z])
        assert np.max(np.abs(cdf - target)) <= 0.01


def test_yeo_johnson_expression_matches_numpy(spark):
    x = np.array([-3.0, -0.5, 0.0, 0.7, 12.0])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    for lam in (-1.5, 0.0, 0.5, 2.0, 3.0):
        got = np.array([r[0] for r in df.select(yeo_johnson(df.x, lam)).collect()])
        assert np.allclose(got, _yj(x, lam)), lam


def test_unknown_method_is_rejected(spark, sf_small):
    frame, _ = _data(spark, sf_small)
    with pytest.raises(ValueError):
        FeatureScaler(inputCols=COLS, outputCols=COLS, method="log").fit(frame)
