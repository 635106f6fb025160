"""Distributed ranking, running totals and exact quantiles against plain NumPy/pandas,
with a hot group holding a third of the rows and several partitions."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from claimlens.plans.quantiles import exact_quantiles
from claimlens.plans.ranking import with_position, with_running_sums


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.34, 0, rng.integers(1, 40, n))  # key 0 holds about a third
    vals = rng.integers(0, 50, n).astype(float)  # many ties
    pdf = pd.DataFrame({"id": np.arange(n), "k": keys, "v": vals, "w": rng.integers(0, 5, n)})
    return pdf, spark.createDataFrame(pdf).repartition(7)


def test_positions_are_a_total_order(spark):
    pdf, df = _frame(spark)
    got = with_position(df, [F.col("v").desc(), F.col("id")]).toPandas().sort_values("position")
    want = pdf.sort_values(["v", "id"], ascending=[False, True])
    assert got["id"].tolist() == want["id"].tolist()
    assert got["position"].tolist() == list(range(1, len(pdf) + 1))


def test_running_sums_per_group(spark):
    pdf, df = _frame(spark)
    got = with_running_sums(df, ["k"], [F.col("v"), F.col("id")], ["w"]).toPandas().set_index("id")
    want = pdf.sort_values(["k", "v", "id"])
    want["cum"] = want.groupby("k")["w"].cumsum()
    want["seq"] = want.groupby("k").cumcount() + 1
    want = want.set_index("id")
    assert (got.loc[want.index, "cum_w"].to_numpy() == want["cum"].to_numpy()).all()
    assert (got.loc[want.index, "_seq"].to_numpy() == want["seq"].to_numpy()).all()


def test_exact_quantiles_interpolate_like_numpy(spark):
    pdf, df = _frame(spark)
    got = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75, 0.99]).toPandas().set_index("k")
    for k, g in pdf.groupby("k"):
        want = np.percentile(g["v"], [25, 50, 75, 99])
        assert np.allclose(got.loc[k, ["q_0", "q_1", "q_2", "q_3"]].to_numpy(dtype=float), want)
        assert got.loc[k, "n"] == len(g)
