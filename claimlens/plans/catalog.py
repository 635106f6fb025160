"""Named, parameterised jobs over a folder of stored tables.

Each function takes ``(spark, base_dir)`` plus the job's parameters (with
their documented defaults), reads the tables it needs with explicit schemas,
and returns the lazy result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.signals import utc_date
from claimlens.operators import budgets, drift, insights, intake, lifecycle as lc, monitoring, payments, receipts
from claimlens.operators import reports as rep, scoring, trends, upkeep
from claimlens.operators import datasets as ds, evaluation as ev, profile as prof, scalers as sc
from claimlens.plans import daily_close as close, intake_job, publish, retraining, training
from claimlens.plans.materialize import cut_lineage
from claimlens.session import work_path
from claimlens.sources.snapshots import write_snapshot
from claimlens.sources.tables import REPORTS, Tables, stream_path

DEFAULT_VIEWER = 1


def _enriched(t: Tables) -> DataFrame:
    return rep.enriched_reports(t.reports, t.departments, t.categories, t.staff)


def enriched_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(Tables(spark, base_dir))


def visible_reports(spark: SparkSession, base_dir: str, viewer: int = DEFAULT_VIEWER) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.visible_reports(_enriched(t), t.staff, viewer)


def filter_reports(spark: SparkSession, base_dir: str, status: str = "All", triage: str = "All",
                   department: str = "All") -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.filter_reports(_enriched(t), t.departments, status, triage, department)


def default_worklist(spark: SparkSession, base_dir: str, role: str = "Manager") -> DataFrame:
    return rep.default_worklist(_enriched(Tables(spark, base_dir)), role)


def report_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.report_listing(_enriched(Tables(spark, base_dir)))


def decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rep.decode_labels(t.reports, t.departments, t.categories)


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.facet_values(_enriched(Tables(spark, base_dir)))


def recent_reports(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    return rep.recent_reports(_enriched(Tables(spark, base_dir)), k)


def manager_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.manager_queue(_enriched(Tables(spark, base_dir)))


def finance_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.finance_queue(_enriched(Tables(spark, base_dir)))


def dept_open_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budgets.dept_open_spend(t.reports, t.departments)


def dept_spend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budgets.dept_spend_summary(t.reports, t.departments)


def budget_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return budgets.budget_utilization(dept_spend_summary(spark, base_dir))


def claim_budget_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budgets.claim_budget_usage(t.reports, t.departments)


def approval_budget_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budgets.approval_budget_alert(t.reports, t.departments)


def weekly_trend(spark: SparkSession, base_dir: str, as_of: dt.date = trends.DEFAULT_AS_OF) -> DataFrame:
    return trends.weekly_trend(Tables(spark, base_dir).reports, as_of)


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.status_breakdown(Tables(spark, base_dir).reports)


def status_kpis(spark: SparkSession, base_dir: str, viewer: int = DEFAULT_VIEWER, status: str = "All",
                triage: str = "All", department: str = "All") -> DataFrame:
    t = Tables(spark, base_dir)
    scoped = rep.visible_reports(_enriched(t), t.staff, viewer)
    cond = rep.filter_condition(t.departments, status, triage, department)
    return trends.status_kpis(scoped, cond)


# ------------------------------------------------------------------ intake


def normalize_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.normalize_claims(intake.distinct_forms(Tables(spark, base_dir).submissions))


def validate_claims(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every distinct form and write the invalid ones with their errors to quarantine."""
    t = Tables(spark, base_dir)
    checked = cut_lineage(intake.with_errors(intake.clean_forms(intake.distinct_forms(t.submissions)), t.departments,
                                             t.categories))
    target = quarantine_path or work_path(spark, "quarantine")
    intake.quarantine(checked).write.mode("errorifexists").parquet(target)
    return checked.select("submission_key", "received_at", "is_valid", "errors")


def duplicate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.duplicate_submissions(Tables(spark, base_dir).submissions)


def claim_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.claim_features(intake.distinct_forms(Tables(spark, base_dir).submissions))


def policy_score(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return intake.policy_score(t.submissions, t.departments, t.categories)


def intake_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return intake.intake_error_summary(intake.validate_claims(intake.distinct_forms(t.submissions), t.departments,
                                                              t.categories))


# ------------------------------------------------------------------ stored-claim insights


def risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.risk_factors(Tables(spark, base_dir).reports)


def recommended_action(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.recommended_action(Tables(spark, base_dir).reports)


def explain_stored_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.explain_stored_score(Tables(spark, base_dir).reports)


def lifecycle_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.lifecycle_timeline(Tables(spark, base_dir).reports)


def manager_priority_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return insights.manager_priority_list(t.reports, t.departments, t.categories)


def rule_hit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.rule_hit_summary(Tables(spark, base_dir).reports)


def submitter_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.submitter_risk_summary(Tables(spark, base_dir).reports)


def decision_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.decision_turnaround(Tables(spark, base_dir).reports)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_amount_quantiles(Tables(spark, base_dir).reports)


def approx_distinct_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approx_distinct_sellers(Tables(spark, base_dir).reports)


# ------------------------------------------------------------------ upkeep


def migrate_legacy_reports(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge legacy and current claims into a new snapshot and return the stored copy."""
    t = Tables(spark, base_dir)
    merged = upkeep.migrate_legacy_reports(t.legacy_reports, t.reports)
    return write_snapshot(merged, target or work_path(spark, "reports-migrated"), REPORTS)


def seed_dimensions(spark: SparkSession, base_dir: str, departments_path: str | None = None,
                    categories_path: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return upkeep.seed_dimensions(spark, t.departments, t.categories,
                                  departments_path or work_path(spark, "departments"),
                                  categories_path or work_path(spark, "categories"))


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upkeep.check_constraints(t.reports, t.staff, t.departments, t.categories)


def patch_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upkeep.patch_claims(t.reports, t.patches)


def export_reports_csv(spark: SparkSession, base_dir: str, path: str | None = None, status: str = "All",
                       triage: str = "All", department: str = "All") -> DataFrame:
    filtered = filter_reports(spark, base_dir, status, triage, department)
    return upkeep.export_reports_csv(filtered, path or work_path(spark, "export-csv"))


# ------------------------------------------------------------------ evaluation of scored claims


def predict_flags(spark: SparkSession, base_dir: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    return ev.predict_flags(Tables(spark, base_dir).predictions, threshold)


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    return ev.confusion_matrix(Tables(spark, base_dir).predictions, threshold)


def binary_metrics(spark: SparkSession, base_dir: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    return ev.binary_metrics(Tables(spark, base_dir).predictions, threshold)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.classification_report(Tables(spark, base_dir).predictions)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_curve(Tables(spark, base_dir).predictions)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(Tables(spark, base_dir).predictions)


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.pr_curve(Tables(spark, base_dir).predictions)


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_threshold(ev.pr_curve(Tables(spark, base_dir).predictions))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.compare_models(ev.binary_metrics(Tables(spark, base_dir).predictions))


def business_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.business_impact(Tables(spark, base_dir).predictions)


# ------------------------------------------------------------------ training data and profiles


def training_feature_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Derive the training table, write its 13 columns as CSV (header, no index), make sure that the file reads back
    as the same rows, and return the rows with exp_id to identify them."""
    path = path or work_path(spark, "training-table")
    table = ds.training_feature_table(Tables(spark, base_dir).training_claims)
    write_training_csv(table, path)
    if training.content_key(read_training_csv(spark, path)) != training.content_key(table.select(*ds.TRAINING_TABLE_COLUMNS)):
        raise ValueError(f"{path} doesn't read back as the rows written")
    return table


def write_training_csv(table: DataFrame, path: str) -> None:
    table.select(*ds.TRAINING_TABLE_COLUMNS).write.option("header", "true").mode("errorifexists").csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("dept_id", T.IntegerType()), T.StructField("category_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()), T.StructField("is_round", T.IntegerType()),
        T.StructField("is_affidavit", T.IntegerType()), T.StructField("gap_days", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()), T.StructField("label", T.IntegerType()),
        T.StructField("log_amount", T.DoubleType()), T.StructField("gap_ratio", T.DoubleType()),
        T.StructField("high_amount_no_receipt", T.IntegerType()), T.StructField("amount_tier", T.IntegerType()),
        T.StructField("same_day_no_receipt", T.IntegerType()),
    ])
    return spark.read.schema(schema).option("header", "true").csv(path)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.dataset_profile(Tables(spark, base_dir).training_claims)


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.class_distribution(Tables(spark, base_dir).training_claims)


def amount_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.amount_by_class(Tables(spark, base_dir).training_claims)


def flag_anomaly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.flag_anomaly_rates(Tables(spark, base_dir).training_claims)


def label_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.label_correlations(ds.model_frame(Tables(spark, base_dir).training_claims))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.box_stats(Tables(spark, base_dir).training_claims)


def weak_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ds.weak_labels(Tables(spark, base_dir).training_claims)


def noisy_labels(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    return ds.noisy_labels(Tables(spark, base_dir).training_claims, seed)


def stratified_split(spark: SparkSession, base_dir: str, test_fraction: float = ds.TEST_FRACTION,
                     seed: int = ds.DEFAULT_SEED) -> DataFrame:
    return ds.stratified_split(Tables(spark, base_dir).training_claims, test_fraction, seed)


def class_weights(spark: SparkSession, base_dir: str, split: str | None = None) -> DataFrame:
    claims = Tables(spark, base_dir).training_claims
    if split is not None:
        parts = ds.stratified_split(claims).where(F.col("split") == split).select("exp_id")
        claims = claims.join(parts, "exp_id", "left_semi")
    return ds.class_weights(claims)


def stratified_folds(spark: SparkSession, base_dir: str, k: int = ds.FOLDS, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    return ds.stratified_folds(Tables(spark, base_dir).training_claims, k, seed)


def _scaled(spark: SparkSession, base_dir: str, method: str) -> DataFrame:
    frame = ds.model_frame(Tables(spark, base_dir).training_claims)
    return sc.scale_features(frame, method)


def scale_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "robust")


def scale_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "standard")


def scale_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "minmax")


def scale_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "power")


def scale_quantile_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scaled(spark, base_dir, "quantile")


# ------------------------------------------------------------------ models


def train_boosted(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.train_and_score(spark, base_dir, "boosted")


def train_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.train_and_score(spark, base_dir, "tree")


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.model_roundtrip(spark, base_dir)


def gain_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.gain_importance(spark, base_dir)


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.cross_validate(spark, base_dir)


def scaler_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.scaler_benchmark(spark, base_dir)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.shap_values(spark, base_dir)


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.shap_importance(spark, base_dir)


# ------------------------------------------------------------------ lifecycle


def replay_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lc.replay_actions(t.reports, t.actions, t.patches).select(*lc.REPLAY_COLUMNS)


def apply_action_log(spark: SparkSession, base_dir: str, snapshot_path: str | None = None,
                     log_path: str | None = None) -> DataFrame:
    """Replay the action log, write the new claim snapshot and the decided action log,
    and return the lifecycle columns of the stored snapshot."""
    t = Tables(spark, base_dir)
    snapshot, decisions = lc.apply_action_log(t.reports, t.actions, t.patches)
    decisions.select(*lc.REPLAY_COLUMNS, "state_before").write.mode("errorifexists").parquet(
        log_path or work_path(spark, "action-log"))
    stored = write_snapshot(snapshot, snapshot_path or work_path(spark, "reports-snapshot"), REPORTS)
    return stored.select("report_id", "status", *LIFECYCLE_OUTPUT)


LIFECYCLE_OUTPUT = ["manager_name", "decision_date", "rejection_reason", "reimbursed_by", "reimbursed_date"]


# ------------------------------------------------------------------ scoring with the fitted model


def risk_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> PipelineModel:
    """The saved model in ``model_path``, by default the boosted model trained on this folder's training claims."""
    return PipelineModel.load(model_path) if model_path else training.fitted_model(spark, base_dir, "boosted")[0]


def score_submissions(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    valid = intake.valid_earliest_forms(t.submissions, t.departments, t.categories).where("is_valid")
    return scoring.score_submissions(valid, risk_model(spark, base_dir, model_path))


def claim_intake(spark: SparkSession, base_dir: str, state_dir: str | None = None, model_path: str | None = None,
                 snapshot_path: str | None = None) -> DataFrame:
    """Run intake over the whole feed into a state folder, publish the stored and accepted claims as a new
    ``reports`` snapshot, and return the claims it appended."""
    t = Tables(spark, base_dir)
    state = state_dir or work_path(spark, "intake-state")
    run = intake_job.intake_step(spark, t.submissions, t.departments, t.categories, t.reports,
                                 risk_model(spark, base_dir, model_path), state)
    intake_job.publish_reports(spark, t.reports, state, snapshot_path or f"{state}/snapshots/{run}/reports.parquet")
    return intake_job.intake_result(spark, state, run)


def rescore_pending_claims(spark: SparkSession, base_dir: str, model_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Score claims still awaiting a manager with the model that a training run saved in ``model_path``, write the new ``reports`` snapshot, and show whose
    triage changes."""
    reports = Tables(spark, base_dir).reports
    scored = cut_lineage(scoring.rescore_pending_claims(reports, risk_model(spark, base_dir, model_path)))
    new = scored.select("report_id", F.col("risk_score").alias("_score"), F.col("triage").alias("_triage"))
    snapshot = reports.join(new, "report_id", "left").withColumns(
        {"risk_score": F.coalesce("_score", "risk_score"), "triage": F.coalesce("_triage", "triage")}).select(*reports.columns)
    write_snapshot(snapshot, snapshot_path or work_path(spark, "reports-rescored"), REPORTS)
    return scored


def daily_close(spark: SparkSession, base_dir: str, model_path: str, state_dir: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Apply logged actions, take in submissions scored with the model saved in ``model_path``, and publish a new claim
    table with its queues and dashboard."""
    return close.daily_close(spark, Tables(spark, base_dir), risk_model(spark, base_dir, model_path),
                             state_dir or work_path(spark, "close-state"), out_dir or work_path(spark, "close"))


def retrain_from_decisions(spark: SparkSession, base_dir: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the risk model on managers' decisions and put it to use if it beats the one saved in ``model_path``."""
    return retraining.retrain_from_decisions(spark, Tables(spark, base_dir).reports, model_path, out_dir or work_path(spark, "retrained"))


def edit_and_rescore(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Claims with accepted edits (not deleted): patched, signals re-derived from the edit date, re-scored."""
    t = Tables(spark, base_dir)
    accepted = cut_lineage(lc.replay_actions(t.reports, t.actions, t.patches).where("accepted"))
    edits = accepted.where(F.col("action") == "edit")
    last_edit = edits.groupBy("report_id").agg(utc_date(F.max("ts")).alias("edit_date"))
    deleted = accepted.where(F.col("action") == "delete").select("report_id")
    edit_patches = t.patches.dropDuplicates(["action_id"]).join(edits.select("action_id", "ts"), "action_id")
    patched = upkeep.patch_claims(t.reports, edit_patches)
    rows = (patched.join(last_edit, "report_id").join(deleted, "report_id", "left_anti"))
    return scoring.edit_and_rescore(rows, risk_model(spark, base_dir, model_path))


# ------------------------------------------------------------------ streams


def stream_weekly_trend(spark: SparkSession, base_dir: str, lateness: str = "1000 days") -> DataFrame:
    """Run the weekly-trend stream over the stored claims file(s) and return the current table."""
    from claimlens.streaming import trend_stream

    out = work_path(spark, "trend-stream")
    trend_stream.run_weekly_trend_stream(spark, stream_path(base_dir, "reports"), f"{out}/checkpoint", f"{out}/weeks", lateness)
    return trend_stream.current_weekly_trend(spark, f"{out}/weeks")


def stream_claim_intake(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Run intake as a stream over the submission feed and return every stored claim."""
    from claimlens.streaming import intake_stream

    t = Tables(spark, base_dir)
    out = work_path(spark, "intake-stream")
    intake_stream.run_intake_stream(spark, stream_path(base_dir, "submissions"), t.departments, t.categories, t.reports,
                                    risk_model(spark, base_dir, model_path), f"{out}/state", f"{out}/checkpoint")
    return intake_stream.stored_claims(spark, f"{out}/state")


def stream_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the lifecycle stream over the action log and return the current claim states."""
    from claimlens.streaming import lifecycle_stream

    t = Tables(spark, base_dir)
    out = work_path(spark, "lifecycle-stream")
    lifecycle_stream.run_lifecycle_stream(spark, stream_path(base_dir, "actions"), t.reports, t.patches, f"{out}/state",
                                          f"{out}/checkpoint")
    current = lifecycle_stream.current_claims(spark, t.reports, f"{out}/state")
    return current.select("report_id", "status", *LIFECYCLE_OUTPUT)


# ------------------------------------------------------------------ publishing


def metrics_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate the held-out predictions, write one nested JSON document and read it back."""
    t = Tables(spark, base_dir)
    doc = publish.metrics_row(t.predictions, t.training_claims)
    return publish.write_metrics_document(doc, publish.default_metrics_path(spark))


def refresh_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return publish.refresh_dashboard(spark, t.reports, t.departments, out_dir or work_path(spark, "dashboard"))


def train_and_publish_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return training.train_and_publish(spark, base_dir)


def approver_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.approver_workload(Tables(spark, base_dir).reports)


def rule_hit_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.rule_hit_trend(Tables(spark, base_dir).reports)


def reports_by_id(spark: SparkSession, base_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The claim view's rows for a list of report ids, by default every claim that the action log names."""
    t = Tables(spark, base_dir)
    return upkeep.reports_by_id(_enriched(t), t.actions if ids is None else ids)


def set_review_status(spark: SparkSession, base_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Set status, reviewer and review date from the action log without lifecycle checks, and write the new
    ``reports`` snapshot."""
    t = Tables(spark, base_dir)
    changed = upkeep.set_review_status(t.reports, upkeep.status_updates(t.actions))
    stored = write_snapshot(changed, snapshot_path or work_path(spark, "reports-reviewed"), REPORTS)
    return stored.select("report_id", "status", "reviewed_by", "review_date")


def seller_concentration(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return monitoring.seller_concentration(Tables(spark, base_dir).reports, k)


def late_submission_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.late_submission_profile(Tables(spark, base_dir).reports)


def daily_meals_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.daily_meals_limit(Tables(spark, base_dir).reports)


def double_billed_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monitoring.double_billed_claims(upkeep.migrate_legacy_reports(t.legacy_reports, t.reports))


def review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.review_backlog(Tables(spark, base_dir).reports)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return drift.feature_drift(t.reports, t.training_claims)


def budget_crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budgets.budget_crossings(t.reports, t.departments)


def forged_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return receipts.forged_receipts(t.receipts, t.reports)


def receipt_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return receipts.receipt_mismatches(t.reports, t.receipts)


def policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ev.policy_backtest(t.predictions, t.training_claims)


def payment_run(spark: SparkSession, base_dir: str, officer: str = "Finance Officer", paid_on: dt.date | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Pay approved claims that need no further check: write the new claim table and the held claims with their reason,
    and return the payout of each submitter."""
    t = Tables(spark, base_dir)
    out = out_dir or work_path(spark, "payment-run")
    decisions = cut_lineage(payments.payment_decisions(t.reports, t.staff))
    decisions.where("hold_reason is not null").write.mode("errorifexists").parquet(f"{out}/held_claims")
    write_snapshot(payments.with_payments(t.reports, decisions, officer, paid_on or dt.date.today()), f"{out}/reports.parquet", REPORTS)
    return payments.payouts(decisions)
