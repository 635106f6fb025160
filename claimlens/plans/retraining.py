"""Retraining the risk model on what managers decided, and replacing the saved one only if the new one is better."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import signals
from claimlens.functions.labels import APPROVED, REIMBURSED, REJECTED
from claimlens.operators import evaluation as ev, models
from claimlens.plans.materialize import cut_lineage

TRAINING_SHARE = 0.8


def decided_claims(reports: DataFrame) -> DataFrame:
    """Model features of every decided claim, as known at submission, with label 1 for rejected ones."""
    label = F.when(F.col("status").isin(REJECTED, "Rejected"), 1).when(F.col("status").isin(APPROVED, "Approved", REIMBURSED), 0)
    known = reports.withColumn("label", label).where("label is not null").withColumns(signals.submit_signals())
    features = known.withColumns(signals.derived_features())
    return features.select("report_id", "submission_date", "label", *[F.col(c).cast("double").alias(c) for c in signals.MODEL_FEATURES])


def with_test_set(decided: DataFrame, share: float = TRAINING_SHARE) -> DataFrame:
    """Mark with ``is_test`` the claims after the first day by which ``share`` of all were submitted; undated ones are not among them."""
    days = decided.groupBy("submission_date").agg(F.count("*").alias("n"))  # one row a day, so one window holds them
    everything = Window.partitionBy(F.lit(1))
    so_far = F.sum(F.when(F.col("submission_date").isNotNull(), F.col("n")).otherwise(0)).over(everything.orderBy("submission_date"))
    cut = days.select("submission_date", so_far.alias("so_far"), F.sum("n").over(everything).alias("all")).where(
        (F.col("so_far") >= share * F.col("all")) & F.col("submission_date").isNotNull()).agg(F.min("submission_date")).first()[0]
    return decided.withColumn("is_test", F.coalesce(F.col("submission_date") > F.lit(cut), F.lit(False)))


def retrain_from_decisions(spark: SparkSession, reports: DataFrame, model_path: str, out_dir: str, rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    """Fit a new boosted model on the earlier decisions and compare it with the saved one on the later ones.

    Under ``out_dir`` it writes ``model`` (the new pipeline with its scaler) and ``in_use``, a table with the path of the model to
    use from now on: the new one only if its AUC is higher."""
    claims = cut_lineage(with_test_set(decided_claims(reports)))
    train, test = claims.where("not is_test"), claims.where("is_test")
    new = models.fit_risk_model(train, "boosted", rounds=rounds)
    new.write().save(f"{out_dir}/model")

    scored = None
    for name, model in (("saved", PipelineModel.load(model_path)), ("retrained", new)):
        part = models.probability_of_risk(model, test).select(F.lit(name).alias("model"), "label", F.col("probability_1").alias("probability"))
        scored = part if scored is None else scored.unionByName(part)
    auc = {r.model: r.auc for r in ev.roc_auc(cut_lineage(scored)).collect()}
    better = auc.get("retrained") is not None and (auc.get("saved") is None or auc["retrained"] > auc["saved"])
    spark.range(1).select(F.lit(f"{out_dir}/model" if better else model_path).alias("path")).write.parquet(f"{out_dir}/in_use")
    n = claims.agg(F.count_if("is_test"), F.count_if(F.col("is_test") & (F.col("label") == 1)), F.count_if(~F.col("is_test"))).first()
    rows = [("saved", None, n[0], n[1], auc.get("saved"), not better), ("retrained", n[2], n[0], n[1], auc.get("retrained"), better)]
    return spark.createDataFrame(rows, "model string, fitted_claims long, test_claims long, test_rejected long, auc double, in_use boolean")
