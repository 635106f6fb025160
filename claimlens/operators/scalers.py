"""Scaling of the numeric model features, as Spark ML stages.

``FeatureScaler`` is an Estimator usable inside a ``Pipeline``; its fitted
``FeatureScalerModel`` stores the fitted constants as a JSON parameter, so a
pipeline with its scaler saves and loads as one object.  Fitting runs a few
aggregations over the fit set (only the constants reach the driver);
transforming is a column expression per feature, except the quantile method,
which interpolates over at most ~1,000 landmarks per feature in an
Arrow-batched pandas UDF.

Methods: none, robust ((x - median) / IQR), standard ((x - mean) / population
deviation), minmax ((x - min) / range), power (Yeo-Johnson with a
maximum-likelihood exponent, then standardized) and quantile (empirical CDF
mapped to a standard normal).  Zero spreads divide by 1.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.normal import norm_ppf
from claimlens.plans.quantiles import exact_quantiles
from claimlens.plans.ranking import with_running_sums

METHODS = ["none", "robust", "standard", "minmax", "power", "quantile"]
LANDMARKS = 1000
CDF_CLIP = 1e-7


class _ScalerParams(HasInputCols, HasOutputCols):
    method = Param(Params._dummy(), "method", "scaling method", typeConverter=TypeConverters.toString)

    def getMethod(self) -> str:
        return self.getOrDefault(self.method)


class FeatureScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits per-feature scaling constants on the rows it is given."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, method="robust"):
        super().__init__()
        self._setDefault(method="robust")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        cols = self.getInputCols()
        method = self.getMethod()
        if method not in METHODS:
            raise ValueError(f"unknown scaling method {method!r}")
        state = FIT[method](dataset, cols)
        return FeatureScalerModel(inputCols=cols, outputCols=self.getOutputCols(), method=method,
                                  state=json.dumps(state))


class FeatureScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted constants as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, method="robust", state="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def constants(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        method = self.getMethod()
        st = self.constants()
        outs = {}
        for i, (src, dst) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            x = F.col(src).cast("double")
            outs[dst] = APPLY[method](x, st, i)
        return dataset.withColumns(outs)


# ---------------------------------------------------------------- fitting


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature index, value) rows of the non-null fit values."""
    arr = F.array(*[F.struct(F.lit(i).alias("_f"), F.col(c).cast("double").alias("_x")) for i, c in enumerate(cols)])
    return df.select(F.inline(arr)).where(F.col("_x").isNotNull() & ~F.isnan("_x"))


def _fit_none(df: DataFrame, cols: list[str]) -> dict:
    return {}


def _fit_robust(df: DataFrame, cols: list[str]) -> dict:
    q = {r["_f"]: r for r in exact_quantiles(_long(df, cols), ["_f"], "_x", [0.25, 0.5, 0.75]).collect()}
    centers, scales = [], []
    for i in range(len(cols)):
        r = q.get(i)
        med = r["q_1"] if r else 0.0
        iqr = (r["q_2"] - r["q_0"]) if r else 0.0
        centers.append(med)
        scales.append(iqr if iqr != 0 else 1.0)
    return {"centers": centers, "scales": scales}


def _fit_standard(df: DataFrame, cols: list[str]) -> dict:
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    centers = [row[f"m{i}"] or 0.0 for i in range(len(cols))]
    scales = [(row[f"s{i}"] or 0.0) or 1.0 for i in range(len(cols))]
    return {"centers": centers, "scales": scales}


def _fit_minmax(df: DataFrame, cols: list[str]) -> dict:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    centers, scales = [], []
    for i in range(len(cols)):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        lo = 0.0 if lo is None else lo
        rng = 0.0 if hi is None else hi - lo
        centers.append(lo)
        scales.append(rng if rng != 0 else 1.0)
    return {"centers": centers, "scales": scales}


def yeo_johnson(x: Column, lam: float) -> Column:
    """The Yeo-Johnson transform psi(x, lambda) as a column expression."""
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    if abs(lam - 2) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(F.lit(1.0) - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _fit_power(df: DataFrame, cols: list[str], lo: float = -4.0, hi: float = 4.0, points: int = 33,
               tol: float = 5e-5) -> dict:
    """Maximum-likelihood exponent per feature by successively finer grids, each grid
    evaluated for all features in one aggregation; then the mean and deviation of psi."""
    k = len(cols)
    xs = [F.col(c).cast("double") for c in cols]
    base = df.agg(*[F.count(x).alias(f"m{i}") for i, x in enumerate(xs)],
                  *[F.sum(F.signum(x) * F.log1p(F.abs(x))).alias(f"t{i}") for i, x in enumerate(xs)]).first()
    grids = [np.linspace(lo, hi, points) for _ in range(k)]
    best = [0.0] * k
    step = (hi - lo) / (points - 1)
    while True:
        aggs = [F.var_pop(yeo_johnson(xs[i], float(lam))).alias(f"v{i}_{j}")
                for i in range(k) for j, lam in enumerate(grids[i])]
        row = df.agg(*aggs).first()
        for i in range(k):
            m, t = base[f"m{i}"], base[f"t{i}"] or 0.0
            scores = []
            for j, lam in enumerate(grids[i]):
                v = row[f"v{i}_{j}"]
                ll = -np.inf if not v or v <= 0 else -m / 2.0 * np.log(v) + (lam - 1) * t
                scores.append(ll)
            best[i] = float(grids[i][int(np.argmax(scores))])
        if step < tol:
            break
        grids = [np.linspace(b - step, b + step, 21) for b in best]
        step = step / 10.0
    stats = df.agg(*[F.avg(yeo_johnson(xs[i], best[i])).alias(f"mu{i}") for i in range(k)],
                   *[F.stddev_pop(yeo_johnson(xs[i], best[i])).alias(f"sd{i}") for i in range(k)]).first()
    return {"lambdas": best, "centers": [stats[f"mu{i}"] or 0.0 for i in range(k)],
            "scales": [(stats[f"sd{i}"] or 0.0) or 1.0 for i in range(k)]}


def _fit_quantile(df: DataFrame, cols: list[str], landmarks: int = LANDMARKS) -> dict:
    """Landmarks (value, mid-rank CDF) per feature: the values where the CDF crosses a
    1/landmarks step, so every value with at least that share of the rows is one."""
    counts = _long(df, cols).groupBy("_f", "_x").agg(F.count(F.lit(1)).alias("_cnt"))
    run = with_running_sums(counts, ["_f"], [F.col("_x").asc()], ["_cnt"])
    sizes = counts.groupBy("_f").agg(F.sum("_cnt").alias("_m"), F.count(F.lit(1)).alias("_d"))
    j = run.join(F.broadcast(sizes), "_f")
    before = F.floor((F.col("cum__cnt") - F.col("_cnt")) * landmarks / F.col("_m"))
    after = F.floor(F.col("cum__cnt") * landmarks / F.col("_m"))
    keep = (before != after) | (F.col("_seq") == 1) | (F.col("_seq") == F.col("_d"))
    marks = j.where(keep).select("_f", "_x", ((F.col("cum__cnt") - F.lit(0.5) * F.col("_cnt")) / F.col("_m"))
                                 .alias("_F")).orderBy("_f", "_x").collect()
    out = [[[], []] for _ in cols]
    for r in marks:
        out[r["_f"]][0].append(r["_x"])
        out[r["_f"]][1].append(r["_F"])
    return {"landmarks": out}


FIT = {"none": _fit_none, "robust": _fit_robust, "standard": _fit_standard, "minmax": _fit_minmax,
       "power": _fit_power, "quantile": _fit_quantile}

# ---------------------------------------------------------------- applying


def _apply_none(x: Column, st: dict, i: int) -> Column:
    return x


def _apply_affine(x: Column, st: dict, i: int) -> Column:
    return (x - F.lit(st["centers"][i])) / F.lit(st["scales"][i])


def _apply_power(x: Column, st: dict, i: int) -> Column:
    return (yeo_johnson(x, st["lambdas"][i]) - F.lit(st["centers"][i])) / F.lit(st["scales"][i])


def _apply_quantile(x: Column, st: dict, i: int) -> Column:
    import claimlens.functions.normal as normal_module
    from claimlens.session import ship_by_value

    ship_by_value(normal_module)
    xs, fs = (np.asarray(a, dtype=float) for a in st["landmarks"][i])

    @F.pandas_udf("double")
    def to_normal(v: pd.Series) -> pd.Series:
        arr = v.to_numpy(dtype=float, na_value=np.nan)
        if len(xs) == 0:
            return pd.Series(np.full(len(arr), np.nan))
        cdf = np.interp(arr, xs, fs, left=0.0, right=1.0)
        cdf = np.clip(cdf, CDF_CLIP, 1 - CDF_CLIP)
        out = norm_ppf(cdf)
        out[np.isnan(arr)] = np.nan
        return pd.Series(out)

    return F.when(x.isNotNull(), to_normal(x))


APPLY = {"none": _apply_none, "robust": _apply_affine, "standard": _apply_affine, "minmax": _apply_affine,
         "power": _apply_power, "quantile": _apply_quantile}


def scale_features(frame: DataFrame, method: str, fit_rows: DataFrame | None = None,
                   cols: list[str] | None = None) -> DataFrame:
    """exp_id and the scaled features (suffix _s), fitted on ``fit_rows`` (default: all rows)."""
    cols = cols or ["log_amount", "gap_days", "gap_ratio"]
    outs = [f"{c}_s" for c in cols]
    model = FeatureScaler(inputCols=cols, outputCols=outs, method=method).fit(fit_rows if fit_rows is not None
                                                                              else frame)
    return model.transform(frame).select("exp_id", *outs)


_FEATURES_SQL = """(SELECT exp_id, CASE WHEN amount > -1 THEN ln(1 + CAST(amount AS DOUBLE)) END AS log_amount,
  CAST(gap_days AS DOUBLE) AS gap_days, gap_days / 60.0 AS gap_ratio FROM training_claims)"""


def _affine_sql(center: str, scale: str) -> str:
    parts = []
    for c in ["log_amount", "gap_days", "gap_ratio"]:
        cen, sca = center.format(c=c), scale.format(c=c)
        parts.append(f"(t.{c} - ({cen})) / (CASE WHEN ({sca}) = 0 OR ({sca}) IS NULL THEN 1 ELSE ({sca}) END) "
                     f"AS {c}_s")
    return f"SELECT t.exp_id, {', '.join(parts)} FROM {_FEATURES_SQL} t"


SCALE_STANDARD_SQL = _affine_sql("(SELECT avg({c}) FROM " + _FEATURES_SQL + ")",
                                 "(SELECT stddev_pop({c}) FROM " + _FEATURES_SQL + ")")
SCALE_MINMAX_SQL = _affine_sql("(SELECT min({c}) FROM " + _FEATURES_SQL + ")",
                               "(SELECT max({c}) - min({c}) FROM " + _FEATURES_SQL + ")")
SCALE_ROBUST_SQL = _affine_sql("(SELECT quantile_cont({c}, 0.5) FROM " + _FEATURES_SQL + ")",
                               "(SELECT quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) FROM "
                               + _FEATURES_SQL + ")")
