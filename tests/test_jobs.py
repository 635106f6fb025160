"""Whole jobs: scoring with a given model, snapshots that later jobs read, and tables stored as folders."""

import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from claimlens.operators import explain, reports as rep, trends
from claimlens.plans import catalog, retraining, training
from claimlens.sources.tables import REPORTS, Tables
from tests.oracle import assert_same, duck


class FixedModel:
    """Stands in for a fitted model: the same probability for every claim."""

    def __init__(self, probability: float):
        self.probability = probability

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.probability))


@pytest.fixture
def fixed_model(monkeypatch):
    monkeypatch.setattr(catalog, "risk_model", lambda *args: FixedModel(0.5))


def test_scores_follow_from_model_and_policy(spark, sf_small, fixed_model):
    scored = {r.submission_key: r for r in catalog.score_submissions(spark, sf_small).collect()}
    by_policy = {r.submission_key: r for r in catalog.policy_score(spark, sf_small).collect()}
    assert scored.keys() == by_policy.keys() and scored
    for key, r in scored.items():
        assert r.raw_score == 50 and r.points == by_policy[key].points + 30
        assert r.final_score == min(50 + r.points, 100) and r.triage == "AUDIT FLAG"


def test_edited_claims_are_scored_from_their_edit_date(spark, sf_mid, fixed_model):
    t = Tables(spark, sf_mid)
    decided = catalog.replay_actions(spark, sf_mid).where("accepted").join(t.actions.select("action_id", "ts").distinct(), "action_id").toPandas()
    edits = decided[decided.action == "edit"].groupby("report_id").ts.max()
    gone = set(decided[decided.action == "delete"].report_id)
    rows = {r.report_id: r for r in catalog.edit_and_rescore(spark, sf_mid).collect()}
    assert set(rows) == set(edits.index) - gone and rows
    claims = {r.report_id: r for r in catalog.patch_claims(spark, sf_mid).collect()}
    last_only = [i for i in rows if (decided[decided.action == "edit"].report_id == i).sum() == 1]
    for i in last_only[:200]:
        day = edits[i].date()
        assert rows[i].is_weekend == (day.weekday() >= 5) and rows[i].raw_score == 50
        assert rows[i].is_affidavit == (not claims[i].has_receipt) or claims[i].has_receipt is None


def test_accepted_claims_reach_the_manager_queue(spark, sf_small, fixed_model):
    path = os.path.join(tempfile.mkdtemp(prefix="intake-"), "reports.parquet")
    new = {r.report_id for r in catalog.claim_intake(spark, sf_small, snapshot_path=path).collect()}
    t = Tables(spark, sf_small)
    stored = spark.read.schema(REPORTS).parquet(path)
    assert stored.count() == t.reports.count() + len(new)
    queue = rep.manager_queue(rep.enriched_reports(stored, t.departments, t.categories, t.staff))
    assert new <= {r.report_id for r in queue.collect()} and new


def test_a_repeated_close_changes_nothing(spark, sf_small, fixed_model, tmp_path):
    def close(base, name):
        rows = catalog.daily_close(spark, base, "fixed", f"{tmp_path}/state", f"{tmp_path}/{name}").collect()
        return {(r.dept_id, r.status): (r.claims, r.total_amount) for r in rows}, sum(r.new_claims for r in rows)

    first, new = close(sf_small, "first")
    accepted = catalog.claim_intake(spark, sf_small).count()
    stored = catalog.apply_action_log(spark, sf_small).count()
    assert new == accepted > 0 and sum(n for n, _ in first.values()) == stored + accepted
    for name in os.listdir(sf_small):  # the second close starts from the new claim table
        if name != "reports.parquet":
            os.symlink(f"{sf_small}/{name}", f"{tmp_path}/first/{name}")
    assert close(f"{tmp_path}/first", "second") == (first, 0)
    assert os.path.isdir(f"{tmp_path}/second/manager_queue") and os.path.isdir(f"{tmp_path}/second/dashboard/weekly_trend")


def test_rescoring_changes_only_waiting_claims(spark, sf_small, fixed_model):
    path = os.path.join(tempfile.mkdtemp(prefix="rescore-"), "reports.parquet")
    rows = {r.report_id: r for r in catalog.rescore_pending_claims(spark, sf_small, "fixed", snapshot_path=path).collect()}
    before = {r.report_id: r for r in Tables(spark, sf_small).reports.collect()}
    assert set(rows) == {i for i, r in before.items() if r.status in ("Pending Manager Review", "Pending", "Pending Review")}
    for r in spark.read.parquet(path).collect():
        assert (r.risk_score, r.triage) == ((rows[r.report_id].risk_score, rows[r.report_id].triage) if r.report_id in rows else
                                            (before[r.report_id].risk_score, before[r.report_id].triage))
    assert all(r.triage_changed == (r.triage != r.old_triage) for r in rows.values())


def test_a_model_is_saved_for_the_content_of_its_table(spark, sf_small):
    model, path = training.fitted_model(spark, sf_small, "tree")
    training._MODELS.clear()
    assert training.fitted_model(spark, sf_small, "tree")[1] == path
    claims = Tables(spark, sf_small).training_claims
    assert training.content_key(claims) == training.content_key(claims.repartition(3)) != training.content_key(claims.limit(5))
    scored = catalog.score_submissions(spark, sf_small, model_path=path)
    assert scored.where("raw_score not between 0 and 100").isEmpty() and not scored.isEmpty()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The small tables with those that are streamed stored as folders of several part files."""
    from tests.conftest import data_root

    source, out = os.path.join(data_root(), "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(source):
        if name.split(".")[0] in ("reports", "submissions", "actions"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{out}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{out}/{name}")
    return out


@pytest.mark.parametrize("as_folders", [False, True])
def test_streams_read_whole_tables(spark, sf_small, folders, fixed_model, as_folders):
    base = folders if as_folders else sf_small
    assert_same(catalog.stream_weekly_trend(spark, base), duck(sf_small, trends.WEEKLY_TREND_ALL_SQL), float_tol=1e-6)
    assert sorted(map(str, catalog.stream_lifecycle(spark, base).collect())) == sorted(map(str, catalog.apply_action_log(spark, sf_small).collect()))
    columns = ["submission_key", "risk_score", "triage"]
    assert sorted(catalog.stream_claim_intake(spark, base).select(columns).collect()) == sorted(
        catalog.claim_intake(spark, sf_small).select(columns).collect())


@pytest.mark.parametrize("status, triage, department", [
    ("Reimbursed", "All", "All"), ("All", "AUDIT FLAG", "All"), ("Pending Manager Review", "LOW RISK", None)])
def test_filters(spark, sf_mid, status, triage, department):
    department = department or Tables(spark, sf_mid).departments.where("dept_id = 102").first().dept_name
    got = catalog.filter_reports(spark, sf_mid, status, triage, department)
    assert_same(got, duck(sf_mid, rep.filter_reports_sql(status, triage, department)))
    kpis = catalog.status_kpis(spark, sf_mid, viewer=1, status=status, triage=triage, department=department).first()
    everything = catalog.status_kpis(spark, sf_mid, viewer=1).first()
    assert kpis.pending_count == everything.pending_count


@pytest.mark.parametrize("role", ["Manager", "Finance Officer", "Employee"])
def test_worklists(spark, sf_mid, role):
    assert_same(catalog.default_worklist(spark, sf_mid, role), duck(sf_mid, rep.default_worklist_sql(role)))


def test_newest_claims_only(spark, sf_mid):
    newest = catalog.recent_reports(spark, sf_mid, k=25).collect()
    everything = {r.report_id: r.position for r in catalog.recent_reports(spark, sf_mid).collect()}
    assert sorted(r.position for r in newest) == list(range(1, 26))
    assert all(everything[r.report_id] == r.position for r in newest)


def test_cross_validation_and_scaler_benchmark(spark, sf_small):
    rows = {r.fold: r for r in training.cross_validate(spark, sf_small, k=2, rounds=2).collect()}
    assert rows["mean"].auc == pytest.approx((rows["0"].auc + rows["1"].auc) / 2)
    assert rows["std"].recall == pytest.approx(abs(rows["0"].recall - rows["1"].recall) / 2)
    bench = training.scaler_benchmark(spark, sf_small, rounds=2).collect()
    assert {r.scaler for r in bench} == set(training.METHODS) and all(0 <= r.auc <= 1 for r in bench)


def test_importances(spark, sf_small, monkeypatch):
    monkeypatch.setattr(training, "fitted_model", partial(training.fitted_model, rounds=3))
    gains = catalog.gain_importance(spark, sf_small).collect()
    assert sum(r.importance for r in gains) == pytest.approx(1) and {r.level for r in gains} >= {"high", "low"}
    values = spark.createDataFrame([(1, "a", 0.5), (2, "a", -0.1), (1, "b", 0.4), (2, "b", 0.4)], "exp_id long, feature string, contribution double")
    assert [tuple(r) for r in explain.shap_importance(values).orderBy("position").collect()] == [("b", 0.4, 1), ("a", 0.3, 2)]


def test_a_second_payment_run_pays_nothing(spark, sf_small, tmp_path):
    first = catalog.payment_run(spark, sf_small, " Ada ", dt.date(2025, 3, 1), f"{tmp_path}/first").collect()
    assert sum(r.paid_claims for r in first) > 0 and sum(r.held_claims for r in first) == spark.read.parquet(f"{tmp_path}/first/held_claims").count()
    paid = spark.read.parquet(f"{tmp_path}/first/reports.parquet").where("reimbursed_by = 'Ada' and reimbursed_date = '2025-03-01'")
    assert paid.count() == sum(r.paid_claims for r in first)
    os.symlink(f"{sf_small}/staff.parquet", f"{tmp_path}/first/staff.parquet")
    second = catalog.payment_run(spark, f"{tmp_path}/first", out_dir=f"{tmp_path}/second").collect()
    assert [r.paid_claims for r in second] == [0] * len(second)
    assert sorted((r.held_claims, r.held_amount) for r in second) == sorted((r.held_claims, r.held_amount) for r in first if r.held_claims)


def test_a_retrained_model_is_used_only_if_it_is_better(spark, sf_small, tmp_path):
    _, saved = training.fitted_model(spark, sf_small, "boosted", rounds=2)
    rows = {r.model: r for r in retraining.retrain_from_decisions(spark, Tables(spark, sf_small).reports, saved, str(tmp_path), rounds=2).collect()}
    better = rows["retrained"].auc > rows["saved"].auc
    assert (rows["retrained"].in_use, rows["saved"].in_use) == (better, not better)
    assert spark.read.parquet(f"{tmp_path}/in_use").first().path == (f"{tmp_path}/model" if better else saved)
    tested, fitted = rows["saved"].test_claims, rows["retrained"].fitted_claims
    assert 0 < tested <= 0.2 * (tested + fitted) and rows["saved"].fitted_claims is None
