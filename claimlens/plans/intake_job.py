"""Claim intake as a restartable job writing to a state folder.

Layout under ``state_dir`` (all Parquet, partitioned by ``run_id``):

* ``claims/``     accepted claims in the stored-claims layout (the appended rows)
* ``quarantine/`` rejected forms with their error codes
* ``commits/``    one row per finished run: its id and the highest report id issued

A run writes its claims and quarantine first, each into a fresh attempt folder,
and its commit row last; readers only trust committed attempts (the latest one
per run), so a run that died half-way is ignored and its forms are taken again
by the next run.  Nothing already written is ever deleted or overwritten.  Keys already stored or
quarantined by a committed run are never taken again, and new report ids
start above both the stored claims and every id ever issued, so a rerun over
the same feed appends nothing and a deleted claim's id is never reused.
Streaming intake runs the same step per micro-batch with the batch id as the
run id; a replayed batch writes a new attempt whose commit supersedes the
earlier one, so the batch's claims are counted once.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.labels import PENDING
from claimlens.operators import intake
from claimlens.operators.scoring import score_claims, stored_score
from claimlens.plans.ranking import with_position
from claimlens.sources.snapshots import write_snapshot
from claimlens.sources.tables import REPORTS

INTAKE_OUTPUT = ["submission_key", "report_id", "gap_days", "is_weekend", "is_round", "is_affidavit", "raw_score",
                 "risk_score", "triage", "status"]
_RUN = [T.StructField("run_id", T.StringType()), T.StructField("attempt", T.StringType())]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("submission_key", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("errors", T.ArrayType(T.StringType()))] + _RUN)
COMMIT_SCHEMA = T.StructType([T.StructField("high_water", T.LongType()),
                              T.StructField("committed_at", T.TimestampType())] + _RUN)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _claims_schema() -> T.StructType:
    return T.StructType(REPORTS.fields + [T.StructField("submission_key", T.StringType()),
                                          T.StructField("raw_score", T.DoubleType())] + _RUN)


def committed(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per committed run: its latest committed attempt and the highest id it issued."""
    commits = _read(spark, f"{state_dir}/commits", COMMIT_SCHEMA)
    return commits.groupBy("run_id").agg(F.max_by("attempt", "committed_at").alias("attempt"),
                                         F.max_by("high_water", "committed_at").alias("high_water"))


def _committed_rows(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    runs = committed(spark, state_dir).select("run_id", "attempt")
    return _read(spark, f"{state_dir}/{name}", schema).join(runs, ["run_id", "attempt"], "left_semi")


def committed_claims(spark: SparkSession, state_dir: str) -> DataFrame:
    return _committed_rows(spark, state_dir, "claims", _claims_schema())


def committed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return _committed_rows(spark, state_dir, "quarantine", QUARANTINE_SCHEMA)


def processed_keys(spark: SparkSession, state_dir: str, before_run: str | None = None) -> DataFrame:
    claims = committed_claims(spark, state_dir)
    quarantined = committed_quarantine(spark, state_dir)
    keys = claims.select("submission_key", "run_id").unionByName(quarantined.select("submission_key", "run_id"))
    if before_run is not None:
        keys = keys.where(F.col("run_id") != before_run)
    return keys.select("submission_key")


def high_water(spark: SparkSession, state_dir: str, reports: DataFrame, before_run: str | None = None) -> int:
    commits = committed(spark, state_dir)
    if before_run is not None:
        commits = commits.where(F.col("run_id") != before_run)
    issued = commits.agg(F.max("high_water")).first()[0]
    stored = reports.agg(F.max("report_id")).first()[0]
    return max(v for v in (issued, stored, 0) if v is not None)


def intake_step(spark: SparkSession, forms: DataFrame, departments: DataFrame, categories: DataFrame,
                reports: DataFrame, model: PipelineModel, state_dir: str, run_id: str | None = None, all_new: bool = False) -> str:
    """Take new forms (earliest arrival per key), quarantine invalid ones, score and
    store valid ones with new ids, then commit the run.  Returns the run id.

    With ``all_new`` the caller vouches that no earlier run took any of the keys, and they aren't looked up."""
    run_id = run_id or uuid.uuid4().hex
    attempt = uuid.uuid4().hex
    folder = f"run_id={run_id}/attempt={attempt}"
    fresh = intake.earliest_forms(forms)
    if not all_new:
        fresh = fresh.join(processed_keys(spark, state_dir, run_id), "submission_key", "left_anti")
    checked = intake.with_errors(intake.clean_forms(fresh), departments, categories)
    from claimlens.plans.materialize import cut_lineage

    checked = cut_lineage(checked)
    (checked.where(~F.col("is_valid")).select("submission_key", "received_at", "errors")
     .write.mode("errorifexists").parquet(f"{state_dir}/quarantine/{folder}"))
    valid = checked.where("is_valid")
    base = high_water(spark, state_dir, reports, run_id)
    numbered = with_position(valid, [F.col("submission_key")], "_n")
    scored = score_claims(numbered.withColumns(
        {"gap_days": F.datediff("submission_date", "purchase_date"),
         "is_weekend": F.dayofweek("purchase_date").isin(1, 7),
         "is_round": (F.col("amount") % 500) == 0,
         "is_affidavit": ~F.col("has_receipt")}), model)
    rows = scored.select(
        (F.lit(base) + F.col("_n")).cast("long").alias("report_id"), "title", "dept_id", "category_id", "amount",
        "purchase_date", "submission_date", "gap_days", "is_affidavit", "has_receipt", "is_weekend", "is_round",
        "seller", "payment_method", "description", stored_score("final_score").alias("risk_score"), "triage",
        F.lit(PENDING).alias("status"), F.lit(None).cast("string").alias("reviewed_by"),
        F.lit(None).cast("date").alias("review_date"), F.lit(None).cast("string").alias("manager_name"),
        F.lit(None).cast("date").alias("decision_date"), F.lit(None).cast("string").alias("rejection_reason"),
        F.lit(None).cast("string").alias("reimbursed_by"), F.lit(None).cast("date").alias("reimbursed_date"),
        "submitted_by", F.col("received_at").alias("created_at"), "submission_key", "raw_score")
    rows.write.mode("errorifexists").parquet(f"{state_dir}/claims/{folder}")
    written = spark.read.parquet(f"{state_dir}/claims/{folder}")
    top = written.agg(F.max("report_id")).first()[0]
    commit = spark.createDataFrame([(top if top is not None else base,)], "high_water long").withColumn(
        "committed_at", F.current_timestamp())
    commit.write.mode("errorifexists").parquet(f"{state_dir}/commits/{folder}")
    return run_id


def publish_reports(spark: SparkSession, reports: DataFrame, state_dir: str, path: str) -> DataFrame:
    """Write stored claims and every accepted claim as a new ``reports`` snapshot; claims that ``reports`` already
    holds are not added again."""
    accepted = committed_claims(spark, state_dir).select(*REPORTS.fieldNames())
    new = accepted.join(reports.select("report_id"), "report_id", "left_anti")
    return write_snapshot(reports.unionByName(new), path, REPORTS)


def intake_result(spark: SparkSession, state_dir: str, run_id: str | None = None) -> DataFrame:
    """The accepted claims of one committed run (or of all runs), in the intake report's columns."""
    claims = committed_claims(spark, state_dir)
    if run_id is not None:
        claims = claims.where(F.col("run_id") == run_id)
    return claims.select(*INTAKE_OUTPUT)
