"""Publishing results: the metrics document, the dashboard tables and the training job.

The metrics document is one row of nested structs and maps, written as one
JSON document and read back with an explicit schema, as the dashboard does.
Its per-model parts are aggregates over the held-out predictions, so only
one small row per model is ever collected into the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import budgets, evaluation as ev, profile, trends
from claimlens.session import work_path


def metrics_row(predictions: DataFrame, training_claims: DataFrame | None = None,
                threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """One row: per-model metrics with their confusion matrix, business impact and
    best threshold, plus the class balance of the training claims."""
    metrics = ev.binary_metrics(predictions, threshold)
    cm = ev.confusion_matrix(predictions, threshold)
    impact = ev.business_impact(predictions, threshold)
    best = ev.best_threshold(ev.pr_curve(predictions))
    per_model = (metrics.join(cm, "model").join(impact.select("model", "audit_share", "standard_share"), "model")
                 .join(best.select("model", F.col("threshold").alias("optimal_threshold"), "best_f1",
                                   "default_f1"), "model"))
    entry = F.struct(
        "accuracy", "recall", "precision_0", "precision_1", "f1", "auc", "total", "flagged", "cleared", "fnr", "fpr",
        F.struct("tp", "tn", "fp", "fn").alias("confusion_matrix"),
        F.struct("audit_share", "standard_share").alias("business_impact"),
        F.struct("optimal_threshold", "best_f1", "default_f1").alias("threshold_tuning"))
    doc = per_model.agg(F.map_from_entries(F.collect_list(F.struct("model", entry))).alias("models"))
    doc = doc.withColumn("decision_threshold", F.lit(threshold))
    if training_claims is not None:
        dist = profile.class_distribution(training_claims)
        balance = dist.agg(F.map_from_entries(F.collect_list(
            F.struct(F.col("label").cast("string"), F.struct("claims", "pct")))).alias("class_balance"))
        doc = _attach(doc, balance)
    return doc


def _attach(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put the columns of two one-row frames side by side (a join on a constant key)."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")


def write_metrics_document(doc: DataFrame, path: str) -> DataFrame:
    """Write the one-row document as a single JSON file and read it back with its schema."""
    doc.coalesce(1).write.mode("errorifexists").json(path)
    return doc.sparkSession.read.schema(doc.schema).json(path)


def refresh_dashboard(spark: SparkSession, reports: DataFrame, departments: DataFrame, out_dir: str) -> DataFrame:
    """Recompute and write the dashboard tables as a new version (earlier versions are kept
    and never touched); return each table's name, folder and row count."""
    import datetime as dt
    import uuid

    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    summary = budgets.dept_spend_summary(reports, departments)
    tables = {
        "dept_spend_summary": summary,
        "budget_utilization": budgets.budget_utilization(summary),
        "status_breakdown": trends.status_breakdown(reports),
        "weekly_trend": trends.weekly_trend(reports),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def default_metrics_path(spark: SparkSession) -> str:
    return work_path(spark, "metrics-document")
