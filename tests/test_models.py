"""Model mechanics (few rounds) and the quality floor (the real settings)."""

from itertools import combinations
from math import factorial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from claimlens.functions.signals import MODEL_FEATURES
from claimlens.operators import evaluation as ev, explain, models
from claimlens.plans import training


def _auc(scored):
    preds = scored.select(F.lit("m").alias("model"), "label", "probability")
    return ev.roc_auc(preds).first().auc


def test_pipeline_round_trip_is_bit_exact(spark, sf_small):
    model, path = training.fitted_model(spark, sf_small, "boosted", rounds=10)
    rows = training.test_rows(spark, sf_small)
    a = models.probability_of_risk(model, rows).select("exp_id", "probability_1").toPandas().set_index("exp_id")
    b = models.probability_of_risk(PipelineModel.load(path), rows).select("exp_id", "probability_1").toPandas() \
        .set_index("exp_id")
    assert (a.loc[b.index, "probability_1"].to_numpy() == b["probability_1"].to_numpy()).all()
    assert a["probability_1"].between(0, 1).all()


def test_shap_values_add_up_to_the_log_odds(spark, sf_small):
    model, path = training.fitted_model(spark, sf_small, "boosted", rounds=10)
    rows = training.test_rows(spark, sf_small)
    prep = PipelineModel(stages=model.stages[:2]).transform(rows)
    trees = explain.load_trees(spark, path)
    vals = explain.shap_values(prep, trees, models.VECTOR_INPUTS, MODEL_FEATURES).toPandas()
    sums = vals.groupby("exp_id").agg(total=("contribution", "sum"), base=("base_value", "first"))
    p = models.probability_of_risk(model, rows).select("exp_id", "probability_1").toPandas().set_index("exp_id")
    logit = np.log(p.probability_1 / (1 - p.probability_1))
    assert np.allclose((sums.total + sums.base).to_numpy(), logit.loc[sums.index].to_numpy(), atol=1e-6)
    used = {int(f) for t in trees for f in t["feature"][t["left"] >= 0]}
    for i, name in enumerate(MODEL_FEATURES):
        if i not in used:
            assert (vals[vals.feature == name].contribution == 0).all()


def test_large_tables_are_fitted_on_distinct_rows(spark, tmp_path):
    import os

    from tests.conftest import data_root

    # Compared where the held-out set is large enough (4,000 rows).
    frame = training.split_frame(spark, os.path.join(data_root(), "sf0.1"))
    train, test = frame.where("split = 'train'"), frame.where("split = 'test'")
    model = models.fit_risk_model(train, rounds=10, distinct_from=1000)
    assert models.AMOUNT_RANGE in model.stages[-2].getInputCols()
    by_rows = models.fit_risk_model(train, rounds=10)
    assert abs(_auc(models.score_frame(model, test)) - _auc(models.score_frame(by_rows, test))) < 0.03
    model.write().save(f"{tmp_path}/model")
    prepared = PipelineModel(stages=model.stages[:-2]).transform(test)
    values = explain.shap_values(prepared, explain.load_trees(spark, f"{tmp_path}/model"), model.stages[-2].getInputCols(), MODEL_FEATURES)
    sums = values.groupBy("exp_id").agg((F.sum("contribution") + F.first("base_value")).alias("margin"))
    apart = sums.join(models.score_frame(model, test), "exp_id").select(F.abs(F.col("margin") - F.log(F.col("probability") / (1 - F.col("probability")))))
    assert apart.agg(F.max(apart.columns[0])).first()[0] < 1e-6


def test_leaf_tables_give_the_shapley_values_of_all_coalitions():
    # Feature 0 is tested twice on the way to the leaves 5 and 6.
    tree = {"left": np.array([1, 3, -1, -1, 5, -1, -1]), "right": np.array([2, 4, -1, -1, 6, -1, -1]), "feature": np.array([0, 1, -1, -1, 0, -1, -1]),
            "threshold": np.array([5.0, 2, 0, 0, 3, 0, 0]), "value": np.array([0.0, 0, 4, -1, 0, 2, 7]), "cover": np.array([100.0, 60, 40, 20, 40, 10, 30]), "scale": 0.5}

    def expected(row, known, node=0):
        if tree["left"][node] < 0:
            return tree["value"][node] * tree["scale"]
        d, children = tree["feature"][node], (tree["left"][node], tree["right"][node])
        if d in known:
            return expected(row, known, children[int(row[d] > tree["threshold"][node])])
        return sum(expected(row, known, c) * tree["cover"][c] for c in children) / tree["cover"][node]

    rows = np.array([[a, b, 0.0] for a in (1.0, 4, 6) for b in (1.0, 3)])
    found, wanted = np.zeros(rows.shape), np.zeros(rows.shape)
    explain.tree_shap(tree, rows, found, explain.leaf_tables(tree))
    for r, row in enumerate(rows):
        for i in range(3):
            for size in range(3):
                for known in combinations({0, 1, 2} - {i}, size):
                    weight = factorial(size) * factorial(2 - size) / factorial(3)
                    wanted[r, i] += weight * (expected(row, {*known, i}) - expected(row, set(known)))
    assert np.allclose(found, wanted, atol=1e-12)


def test_tree_gives_few_distinct_probabilities(spark):
    import os

    from tests.conftest import data_root

    # The floor is checked where the held-out set is large enough to measure it (4,000 rows).
    scored = training.train_and_score(spark, os.path.join(data_root(), "sf0.1"), "tree")
    assert scored.select("probability").distinct().count() <= 64
    assert _auc(scored) >= 0.80


def test_boosted_model_meets_the_quality_floor(spark):
    import os

    from tests.conftest import data_root

    # Measured where the held-out set is large enough (4,000 rows).
    scored = training.train_and_score(spark, os.path.join(data_root(), "sf0.1"), "boosted")
    assert _auc(scored) >= 0.85
    flagged = scored.where("flagged").count()
    assert flagged == scored.where(F.col("probability") >= 0.4).count()
