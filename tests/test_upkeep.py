"""Dimension seeding touches only absent or empty targets; dashboard refreshes add versions."""

import os
import tempfile
from claimlens.plans import publish
from claimlens.sources.tables import  Tables


def test_dashboard_refresh_adds_a_version_each_time(spark, sf_small):
    t = Tables(spark, sf_small)
    out = os.path.join(tempfile.mkdtemp(prefix="dashboard-test-"), "dash")
    first = {r.table: r for r in publish.refresh_dashboard(spark, t.reports, t.departments, out).collect()}
    second = {r.table: r for r in publish.refresh_dashboard(spark, t.reports, t.departments, out).collect()}
    for name in first:
        assert first[name].path != second[name].path
        assert first[name].rows == second[name].rows
        assert spark.read.parquet(first[name].path).count() == first[name].rows
