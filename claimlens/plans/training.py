"""The training job: split, weight, fit, evaluate, cross-validate and publish.

Fitted models are saved, scaler and classifier together, under the shared
checkpoint folder, keyed by the content of the training table and the settings,
so all jobs and sessions that need the same model (scores, explanations,
importance, round trips) fit it once, and a changed table gets a new model.  Independent fits (folds, scaler variants, the two
model kinds) run concurrently from a thread pool: each MLlib fit is a chain
of small Spark jobs, and concurrent chains share the cluster.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.signals import MODEL_FEATURES
from claimlens.operators import datasets as ds
from claimlens.operators import evaluation as ev
from claimlens.operators import models
from claimlens.operators.scalers import METHODS
from claimlens.plans.materialize import cut_lineage
from claimlens.session import ensure_checkpoint_dir, work_path
from claimlens.sources.snapshots import path_has_rows
from claimlens.sources.tables import Tables

_LOCK = threading.Lock()
_FRAMES: dict[tuple, DataFrame] = {}
_MODELS: dict[tuple, tuple[PipelineModel, str]] = {}


def content_key(table: DataFrame) -> str:
    """A checksum of a table's rows, whatever their order."""
    total = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return "-".join(str(v) for v in table.agg(F.count("*"), total).first())


def split_frame(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Model features, label, split and fold of every training claim (written once for a table's content)."""
    claims = Tables(spark, base_dir).training_claims
    key = (content_key(claims), seed)
    with _LOCK:
        if key in _FRAMES:
            return _FRAMES[key]
    frame = ds.model_frame(claims)
    split = ds.stratified_split(claims, seed=seed).select("exp_id", "split")
    folds = ds.stratified_folds(claims, seed=seed).select("exp_id", "fold")
    out = cut_lineage(frame.join(split, "exp_id").join(folds, "exp_id"))
    with _LOCK:
        _FRAMES[key] = out
    return out


def _saved_model(spark: SparkSession, folder: str) -> str | None:
    """The path of a model saved completely under ``folder``, if there is one."""
    if not path_has_rows(spark, f"{folder}/*/ready"):
        return None
    return spark.read.parquet(f"{folder}/*/ready").agg(F.min("path")).first()[0]


def fitted_model(spark: SparkSession, base_dir: str, kind: str = "boosted", scaler: str = "robust",
                 rounds: int = models.BOOSTED_ROUNDS, seed: int = ds.DEFAULT_SEED,
                 train_filter: str = "split = 'train'") -> tuple[PipelineModel, str]:
    """The fitted pipeline for these settings and the folder it is saved in.

    A model that any session has saved for the same training rows and settings is loaded from the shared
    ``spark.checkpoint.dir``; only where there is none is one fitted and saved."""
    key = (content_key(Tables(spark, base_dir).training_claims), kind, scaler, rounds, seed, train_filter)
    with _LOCK:
        if key in _MODELS:
            return _MODELS[key]
    ensure_checkpoint_dir(spark)
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/models/{kind}-{hashlib.sha256(repr(key).encode()).hexdigest()[:24]}"
    path = _saved_model(spark, folder)
    if path:
        model = PipelineModel.load(path)
    else:
        model = models.fit_risk_model(split_frame(spark, base_dir, seed).where(train_filter), kind, scaler, rounds, seed)
        attempt = f"{folder}/{uuid.uuid4().hex}"
        path = f"{attempt}/model"
        model.write().save(path)
        spark.range(1).select(F.lit(path).alias("path")).write.parquet(f"{attempt}/ready")
    with _LOCK:
        _MODELS[key] = (model, path)
    return model, path


def test_rows(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    return split_frame(spark, base_dir, seed).where("split = 'test'")


def train_and_score(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Fit on the train split and score the held-out rows."""
    model, _ = fitted_model(spark, base_dir, kind)
    return models.score_frame(model, test_rows(spark, base_dir))


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score held-out rows with the boosted pipeline in memory and after reloading it from disk."""
    model, path = fitted_model(spark, base_dir, "boosted")
    reloaded = PipelineModel.load(path)
    rows = test_rows(spark, base_dir)
    before = models.probability_of_risk(model, rows).select("exp_id", F.col("probability_1").alias("probability_before"))
    after = models.probability_of_risk(reloaded, rows).select("exp_id", F.col("probability_1").alias("probability_after"))
    return before.join(after, "exp_id")


def _auc_and_recall(scored: DataFrame, threshold: float) -> tuple[float | None, float]:
    preds = scored.select(F.lit("m").alias("model"), "label", F.col("probability_1").alias("probability"))
    auc = ev.roc_auc(preds).first()["auc"]
    cm = ev.confusion_matrix(preds, threshold).first()
    recall = cm["tp"] / (cm["tp"] + cm["fn"]) if (cm["tp"] + cm["fn"]) else 0.0
    return auc, recall


def cross_validate(spark: SparkSession, base_dir: str, k: int = ds.FOLDS, threshold: float = 0.5,
                   rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    """Fit the whole boosted pipeline on k-1 folds and score the held-out fold, for every fold
    (fits run concurrently); AUC and recall per fold, then their mean and population spread."""
    frame = split_frame(spark, base_dir)

    def one(fold: int):
        model, _ = fitted_model(spark, base_dir, "boosted", rounds=rounds, train_filter=f"fold <> {fold}")
        held = frame.where(F.col("fold") == fold)
        auc, recall = _auc_and_recall(models.probability_of_risk(model, held), threshold)
        return fold, held.count(), auc, recall

    with ThreadPoolExecutor(max_workers=k) as pool:
        results = list(pool.map(one, range(k)))
    rows = [(str(f), n, auc, rec) for f, n, auc, rec in results]
    aucs = [r[2] for r in rows if r[2] is not None]
    recs = [r[3] for r in rows]

    def mean(xs):
        return sum(xs) / len(xs) if xs else None

    def std(xs):
        m = mean(xs)
        return (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5 if xs else None

    rows += [("mean", None, mean(aucs), mean(recs)), ("std", None, std(aucs), std(recs))]
    schema = T.StructType([T.StructField("fold", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("auc", T.DoubleType()), T.StructField("recall", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def scaler_benchmark(spark: SparkSession, base_dir: str, threshold: float = models.DECISION_THRESHOLD,
                     rounds: int = models.BOOSTED_ROUNDS) -> DataFrame:
    """The boosted model under every scaling option (fits run concurrently): held-out AUC and recall."""
    test = test_rows(spark, base_dir)

    def one(method: str):
        model, _ = fitted_model(spark, base_dir, "boosted", scaler=method, rounds=rounds)
        auc, recall = _auc_and_recall(models.probability_of_risk(model, test), threshold)
        return method, auc, recall

    with ThreadPoolExecutor(max_workers=len(METHODS)) as pool:
        rows = list(pool.map(one, METHODS))
    schema = T.StructType([T.StructField("scaler", T.StringType()), T.StructField("auc", T.DoubleType()),
                           T.StructField("recall", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def gain_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total split gain per feature of the boosted model (gain x node weight, summed over
    trees), normalized to sum to 1, with a level from the 0.7 and 0.4 quantiles."""
    from claimlens.operators.explain import read_tree_nodes

    _, path = fitted_model(spark, base_dir, "boosted")
    nodes = read_tree_nodes(spark, path)
    internal = nodes.where(F.col("left") >= 0)
    per = internal.groupBy("feature").agg(F.sum(F.col("gain") * F.col("cover")).alias("g"))
    names = spark.createDataFrame(list(enumerate(MODEL_FEATURES)), "feature int, name string")
    full = names.join(per, "feature", "left").select("name", F.coalesce("g", F.lit(0.0)).alias("g"))
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("g").over(everything)
    imp = full.select(F.col("name").alias("feature"),
                      F.when(total > 0, F.col("g") / total).otherwise(F.lit(0.0)).alias("importance"))
    return with_importance_level(imp)


def with_importance_level(imp: DataFrame) -> DataFrame:
    """Level by the linearly interpolated 0.7 and 0.4 quantiles of the importances
    (a window over one row per feature)."""
    everything = Window.partitionBy(F.lit(1))
    q7 = F.percentile("importance", 0.7).over(everything)
    q4 = F.percentile("importance", 0.4).over(everything)
    level = F.when(F.col("importance") >= q7, "high").when(F.col("importance") >= q4, "medium").otherwise("low")
    return imp.select("feature", "importance", level.alias("level"))


def transformed_test_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str], str]:
    """Held-out rows with the boosted pipeline's transformed inputs, these columns in vector order, and the model's folder."""
    model, path = fitted_model(spark, base_dir, "boosted")
    *preparation, assembler, _ = model.stages
    return PipelineModel(stages=preparation).transform(test_rows(spark, base_dir)), assembler.getInputCols(), path


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    from claimlens.operators import explain

    rows, inputs, path = transformed_test_rows(spark, base_dir)
    trees = explain.load_trees(spark, path)
    return explain.shap_values(rows, trees, inputs, MODEL_FEATURES)


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    from claimlens.operators import explain

    return explain.shap_importance(shap_values(spark, base_dir))


def train_and_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training job end to end: profile the claims, split and weight, fit both models and
    cross-validate (all fits concurrently), score the held-out rows, explain, and publish the
    models and one metrics document.  Returns the document as read back."""
    from claimlens.operators import explain, profile
    from claimlens.plans.publish import _attach, metrics_row, write_metrics_document

    out = out_dir or work_path(spark, "published")
    claims = Tables(spark, base_dir).training_claims
    prof = profile.dataset_profile(claims)
    test = test_rows(spark, base_dir)
    with ThreadPoolExecutor(max_workers=3) as pool:
        folds = pool.submit(cross_validate, spark, base_dir)
        fitted = dict(zip(["boosted", "tree"], pool.map(lambda k: fitted_model(spark, base_dir, k),
                                                         ["boosted", "tree"])))
        cv = folds.result()
    preds = None
    for kind, (model, path) in fitted.items():
        model.write().save(f"{out}/models/{kind}")
        s = models.score_frame(model, test).select(F.col("exp_id").alias("id"), F.lit(kind).alias("model"),
                                                   "label", "probability")
        preds = s if preds is None else preds.unionByName(s)
    preds = cut_lineage(preds)
    cv_summary = cv.where(F.col("fold").isin("mean", "std")).agg(
        F.max(F.when(F.col("fold") == "mean", F.col("auc"))).alias("cv_auc_mean"),
        F.max(F.when(F.col("fold") == "std", F.col("auc"))).alias("cv_auc_std"),
        F.max(F.when(F.col("fold") == "mean", F.col("recall"))).alias("cv_recall_mean"),
        F.max(F.when(F.col("fold") == "std", F.col("recall"))).alias("cv_recall_std"))
    shap = explain.shap_importance(shap_values(spark, base_dir)).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "importance"))).alias("shap_importance"))
    doc = metrics_row(preds, claims)
    doc = _attach(_attach(_attach(doc, cv_summary.select(F.struct("*").alias("cv_summary"))), shap),
                  prof.select(F.struct("*").alias("dataset_profile")))
    return write_metrics_document(doc, f"{out}/metrics")
