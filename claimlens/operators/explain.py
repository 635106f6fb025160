"""Explaining the boosted model: exact path-dependent TreeSHAP (Lundberg, Erion
and Lee, 2018) over the fitted MLlib trees.

The tree structure is read from the saved model (its ``data`` and
``treesMetadata`` folders) and broadcast to the executors once; its size is
bounded by the model settings (rounds x 2^(depth+1) nodes), not by the data.  The rows to
explain stay distributed: ``mapInPandas`` runs the algorithm over each Arrow
batch, vectorised across the rows of the batch, so one pass over the tree
nodes explains thousands of rows at once.  What a leaf can contribute is worked
out beforehand for every set of features that may lead a row away from it.

MLlib's boosted probability is sigmoid(2 x sum of weighted tree outputs), so
each tree's values are scaled by 2 x its weight to explain the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Nodes of every tree of a saved boosted pipeline, with the tree's weight."""
    data = spark.read.parquet(f"{model_path}/stages/*GBTClassifier*/data")
    meta = spark.read.parquet(f"{model_path}/stages/*GBTClassifier*/treesMetadata").select(
        F.col("_1").alias("tree"), F.col("_3").alias("weight"))
    nodes = data.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.col("nodeData.prediction").alias("value"),
        F.try_element_at("nodeData.impurityStats", F.lit(1)).alias("cover"),
        F.col("nodeData.gain").alias("gain"))
    return nodes.join(meta, "tree")


def load_trees(spark: SparkSession, model_path: str) -> list[dict]:
    """Per tree: node arrays indexed by node id, and the tree's log-odds scale."""
    pdf = read_tree_nodes(spark, model_path).toPandas()
    trees = []
    for tree_id, g in pdf.groupby("tree"):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        arr = {k: np.zeros(size, dtype=float) for k in ("threshold", "value", "cover")}
        for k in ("left", "right", "feature"):
            arr[k] = np.full(size, -1, dtype=int)
        ids = g["id"].to_numpy(dtype=int)
        for k in ("left", "right", "feature"):
            arr[k][ids] = g[k].to_numpy(dtype=int)
        arr["threshold"][ids] = g["threshold"].fillna(0.0).to_numpy(dtype=float)
        arr["value"][ids] = g["value"].to_numpy(dtype=float)
        arr["cover"][ids] = g["cover"].to_numpy(dtype=float)
        arr["scale"] = 2.0 * float(g["weight"].iloc[0])
        trees.append(arr)
    return trees


def expected_value(tree: dict) -> float:
    """Cover-weighted mean of the leaf values (the tree's value with no feature known)."""
    leaves = tree["left"] < 0
    cover = tree["cover"][leaves]
    return float((cover * tree["value"][leaves]).sum() / cover.sum())


def leaf_tables(tree: dict) -> tuple[dict[int, list[int]], dict[int, np.ndarray]]:
    """Per leaf, the features tested on its path and the contribution of each for every set of failed features.

    A leaf adds to a row's Shapley values by which of its path's features (at most the tree's depth) lead the row to it. All
    sets are worked out here once, so that explaining a row takes one look-up per leaf. Bit j of a set means that feature j fails."""
    left, right, feature, cover = tree["left"], tree["right"], tree["feature"], tree["cover"]
    leaves, paths, shares = [], {}, {}
    stack = [(0, [], [])]
    while stack:
        node, feats, kept = stack.pop()
        if left[node] < 0:
            leaves.append(node)
            paths[node], shares[node] = feats, kept
            continue
        d = int(feature[node])
        feats = feats if d in feats else feats + [d]
        for child in (int(left[node]), int(right[node])):
            z = kept + [1.0] * (len(feats) - len(kept))
            z[feats.index(d)] *= cover[child] / cover[node]
            stack.append((child, feats, z))
    width = max(len(f) for f in paths.values())
    # A leaf with a shorter path gets features that always lead to it; such features change no other's value.
    z = np.ones((len(leaves), width))
    for row, leaf in enumerate(leaves):
        z[row, :len(shares[leaf])] = shares[leaf]
    sets = np.arange(2 ** width)
    fits = [(1 - (sets >> j & 1)).astype(float)[None, :] for j in range(width)]
    scaled = tree["value"][leaves][:, None] * tree["scale"]
    table = np.zeros((len(leaves), width, len(sets)))
    for i in range(width):
        by_size = [np.ones((len(leaves), len(sets)))]  # summed products over the coalitions of each size without feature i
        for j in range(width):
            if j != i:
                without = [c * z[:, j, None] for c in by_size] + [0.0]
                by_size = [w + (by_size[k - 1] * fits[j] if k else 0.0) for k, w in enumerate(without)]
        weights = [factorial(k) * factorial(width - 1 - k) / factorial(width) for k in range(width)]
        table[:, i] = sum(w * c for w, c in zip(weights, by_size)) * (fits[i] - z[:, i, None]) * scaled
    return paths, dict(zip(leaves, table))


def tree_shap(tree: dict, x: np.ndarray, phi: np.ndarray, tables: tuple | None = None) -> None:
    """Add one tree's path-dependent Shapley values (log-odds scale) for every row of ``x`` to ``phi``.

    ``tables`` are the tree's ``leaf_tables``, if they are at hand."""
    paths, contributions = tables or leaf_tables(tree)
    left, right, feature, threshold = tree["left"], tree["right"], tree["feature"], tree["threshold"]
    stack = [(0, [], np.zeros(len(x), dtype=np.intp))]
    while stack:
        node, feats, failed = stack.pop()
        if left[node] < 0:
            for d, table in zip(paths[node], contributions[node]):
                phi[:, d] += table[failed]
            continue
        d = int(feature[node])
        feats = feats if d in feats else feats + [d]
        bit = 1 << feats.index(d)
        goes_left = x[:, d] <= threshold[node]
        stack.append((int(left[node]), feats, failed | ~goes_left * bit))
        stack.append((int(right[node]), feats, failed | goes_left * bit))


SHAP_SCHEMA = T.StructType([
    T.StructField("exp_id", T.LongType()), T.StructField("feature", T.StringType()),
    T.StructField("contribution", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
])


def shap_values(rows: DataFrame, trees: list[dict], vector_cols: list[str], names: list[str]) -> DataFrame:
    """One row per (row, feature): its additive contribution to the log-odds, with the base value.

    ``rows`` holds ``exp_id`` and the model's transformed inputs ``vector_cols`` (in vector order)."""
    import sys

    from claimlens.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    base = float(sum(t["scale"] * expected_value(t) for t in trees))
    k = len(names)
    shipped = rows.sparkSession.sparkContext.broadcast(trees)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model_trees = [(t, leaf_tables(t)) for t in shipped.value]
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.asfortranarray(pdf[vector_cols].to_numpy(dtype=float))
            phi = np.zeros(x.shape, dtype=float, order="F")
            for t, tables in model_trees:
                tree_shap(t, x, phi, tables)
            yield pd.DataFrame({
                "exp_id": np.repeat(pdf["exp_id"].to_numpy(dtype=np.int64), k),
                "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                "contribution": phi.reshape(-1),
                "base_value": np.full(len(pdf) * k, base),
            })

    return rows.select("exp_id", *vector_cols).mapInPandas(explain, SHAP_SCHEMA)


def shap_importance(values: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature (4 decimals, half up), ranked."""
    from pyspark.sql import Window

    imp = values.groupBy("feature").agg(F.round(F.avg(F.abs("contribution")), 4).alias("importance"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("position"))
