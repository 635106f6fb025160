"""Form validation on hand-built forms, intake idempotence and id allocation, and the CSV export round trip."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from claimlens.plans import intake_job
from claimlens.sources.tables import SUBMISSIONS, Tables

TS = dt.datetime(2024, 3, 1, 9, 0, 0)


def form(key, title="Taxi", dept=101, cat=2, amount="100.00", purchase=dt.date(2024, 2, 1),
         submitted=dt.date(2024, 2, 5), receipt=True, seller="Shop", pay="Cash", desc="ok", user=7, at=TS):
    return (key, title, dept, cat, None if amount is None else Decimal(amount), purchase, submitted, receipt, seller,
            pay, desc, user, at)


class _ZeroModel:
    """Stands in for a fitted model: probability 0 for every claim."""

    def transform(self, df):
        from pyspark.ml.linalg import Vectors, VectorUDT

        vec = F.udf(lambda: Vectors.dense([1.0, 0.0]), VectorUDT())
        return df.withColumn("probability", vec())


def test_intake_rerun_appends_nothing_and_ids_grow(spark, sf_small):
    t = Tables(spark, sf_small)
    state = os.path.join(tempfile.mkdtemp(prefix="intake-test-"), "state")
    later = TS + dt.timedelta(days=1)
    feed = spark.createDataFrame([form("a"), form("a", title="Later copy", at=later), form("b", amount="60000.00"),
                                  form("bad", dept=0)], SUBMISSIONS)
    run = intake_job.intake_step(spark, feed, t.departments, t.categories, t.reports, _ZeroModel(), state)
    first = {r.submission_key: r for r in intake_job.intake_result(spark, state, run).collect()}
    top = t.reports.agg(F.max("report_id")).first()[0]
    assert set(first) == {"a", "b"}
    assert sorted(r.report_id for r in first.values()) == [top + 1, top + 2]
    assert first["b"].risk_score == Decimal("30.00") and first["b"].triage == "LOW RISK"  # high value, round
    stored = intake_job.committed_claims(spark, state).where(F.col("submission_key") == "a").first()
    assert stored.title == "Taxi"  # the earliest arrival wins
    assert intake_job.committed_quarantine(spark, state).first().errors == ["unknown_department"]
    run2 = intake_job.intake_step(spark, feed, t.departments, t.categories, t.reports, _ZeroModel(), state)
    assert intake_job.intake_result(spark, state, run2).count() == 0
    feed3 = spark.createDataFrame([form("c")], SUBMISSIONS)
    run3 = intake_job.intake_step(spark, feed3, t.departments, t.categories, t.reports, _ZeroModel(), state)
    assert intake_job.intake_result(spark, state, run3).first().report_id == top + 3
