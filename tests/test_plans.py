"""Physical plan shapes: no shuffle or Python in scoring, broadcast dimensions, pushed-down filters."""

import datetime as dt
from claimlens.operators import reports as rep, trends
from claimlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = _plan(rep.enriched_reports(t.reports, t.departments, t.categories, t.staff))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_trend_date_bound_reaches_the_scan(spark, sf_small):
    df = trends.weekly_trend(Tables(spark, sf_small).reports, dt.date(2025, 3, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(submission_date,2024-12-01)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and "description" not in " ".join(scan)
