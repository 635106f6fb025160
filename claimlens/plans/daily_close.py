"""The daily close: one run over the action log and the submission feed that ends in a new claim table.

The state folder remembers which actions and which accepted claims earlier closes have put into a claim table. It is
written last, in one go, so a close that died half-way is simply done again, and a repeated close changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import lifecycle as lc, reports as rep
from claimlens.plans import intake_job
from claimlens.plans.publish import refresh_dashboard
from claimlens.session import unique_name
from claimlens.sources.snapshots import path_has_rows, write_snapshot
from claimlens.sources.tables import REPORTS, Tables

CLOSED_SCHEMA = "action_id long, run_id string"


def daily_close(spark: SparkSession, t: Tables, model: PipelineModel, state_dir: str, out_dir: str) -> DataFrame:
    """Apply new actions, take in new submissions and publish; returns claims and amounts per department and status.

    Under ``out_dir`` a run writes ``reports.parquet`` (the new claim table), ``refused_actions``, ``manager_queue``, ``finance_queue`` and
    ``dashboard``; quarantined submissions are in the intake state."""
    closed = f"{state_dir}/closed"
    done = spark.read.schema(CLOSED_SCHEMA).parquet(f"{closed}/*") if path_has_rows(spark, f"{closed}/*") else \
        spark.createDataFrame([], CLOSED_SCHEMA)
    new_actions = t.actions.join(done.select("action_id"), "action_id", "left_anti")
    changed, decisions = lc.apply_action_log(t.reports, new_actions, t.patches)
    decisions.where("not accepted").select(*lc.REPLAY_COLUMNS).write.parquet(f"{out_dir}/refused_actions")

    # New ids lie above those of stored claims and of claims that only the log knows.
    known_ids = t.reports.select("report_id").unionByName(t.actions.select("report_id"))
    intake_job.intake_step(spark, t.submissions, t.departments, t.categories, known_ids, model, state_dir)
    accepted = intake_job.committed_claims(spark, state_dir).join(done.select("run_id"), "run_id", "left_anti")
    first_new = accepted.agg(F.min("report_id")).first()[0]
    claims = write_snapshot(changed.unionByName(accepted.select(*REPORTS.fieldNames())), f"{out_dir}/reports.parquet", REPORTS)

    view = rep.enriched_reports(claims, t.departments, t.categories, t.staff)
    rep.manager_queue(view).write.parquet(f"{out_dir}/manager_queue")
    rep.finance_queue(view).write.parquet(f"{out_dir}/finance_queue")
    refresh_dashboard(spark, claims, t.departments, f"{out_dir}/dashboard")
    handled = new_actions.select("action_id", F.lit(None).cast("string").alias("run_id")).distinct().unionByName(
        accepted.select(F.lit(None).cast("long").alias("action_id"), "run_id").distinct())
    handled.write.parquet(f"{closed}/{unique_name('close')}")
    return claims.groupBy("dept_id", "status").agg(
        F.count("*").alias("claims"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("report_id") >= first_new).alias("new_claims") if first_new is not None else F.lit(0).cast("long").alias("new_claims"))
