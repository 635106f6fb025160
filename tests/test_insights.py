"""Risk-factor codes, approximate aggregates within their error bounds, importance levels,
the training-table CSV round trip and the metrics document round trip."""

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from claimlens.operators import insights
from claimlens.plans import catalog, publish
from claimlens.plans.training import with_importance_level
from claimlens.sources.tables import Tables
from tests.oracle import duck


def test_risk_factor_codes_match_reference_sql(spark, odd_dir):
    got = {r.report_id: list(r.factors) for r in insights.risk_factors(Tables(spark, odd_dir).reports).collect()}
    want = duck(odd_dir, insights.RISK_FACTORS_CODES_SQL)
    for r in want.itertuples():
        assert got[r.report_id] == list(r.factors)


def test_risk_factor_messages_quote_the_amount(spark, sf_small):
    rows = insights.risk_factors(Tables(spark, sf_small).reports).where(
        F.array_contains("factors", "high_value")).limit(5).collect()
    for r in rows:
        assert len(r.factors) == len(r.messages)
        assert "₱" in r.messages[r.factors.index("high_value")]


def test_approximate_quantiles_stay_within_rank_bounds(spark, sf_mid):
    reports = Tables(spark, sf_mid).reports
    got = insights.approx_amount_quantiles(reports).toPandas()
    pdf = reports.select("dept_id", "category_id", "amount").toPandas()
    for r in got.itertuples():
        g = pdf[(pdf.dept_id == r.dept_id) & (pdf.category_id == r.category_id)].amount.sort_values().tolist()
        assert r.n == len(g)
        slack = math.ceil(0.01 * len(g))
        prev = None
        for p, q in zip([0.25, 0.5, 0.75, 0.95, 0.99], [r.q25, r.q50, r.q75, r.q95, r.q99]):
            assert q in g
            ranks = [i + 1 for i, v in enumerate(g) if v == q]
            assert min(abs(k - math.ceil(p * len(g))) for k in ranks) <= slack
            assert prev is None or q >= prev
            prev = q


def test_approximate_distinct_sellers_within_five_percent(spark, sf_mid):
    from claimlens.functions.text import blank_to_null

    reports = Tables(spark, sf_mid).reports
    got = insights.approx_distinct_sellers(reports)
    exact = reports.groupBy("dept_id", F.trunc("submission_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.lower(blank_to_null("seller"))).alias("exact"))
    rows = got.join(exact, ["dept_id", "month"]).collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r.claims == r.n
        assert abs(r.sellers - r.exact) <= 0.05 * r.exact, r


def test_importance_levels_use_interpolated_quantiles(spark):
    vals = [0.30, 0.20, 0.15, 0.10, 0.08, 0.07, 0.05, 0.03, 0.02, 0.0, 0.0]
    df = spark.createDataFrame([(f"f{i}", v) for i, v in enumerate(vals)], "feature string, importance double")
    got = {r.feature: r.level for r in with_importance_level(df).collect()}
    srt = sorted(vals)
    q7, q4 = np.percentile(srt, 70), np.percentile(srt, 40)
    for i, v in enumerate(vals):
        assert got[f"f{i}"] == ("high" if v >= q7 else "medium" if v >= q4 else "low")


def test_training_table_csv_reads_back(spark, sf_small):
    path = os.path.join(tempfile.mkdtemp(prefix="train-csv-"), "table")
    table = catalog.training_feature_table(spark, sf_small, path)
    back = catalog.read_training_csv(spark, path)
    cols = back.columns
    assert len(cols) == 13
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.select(*cols).collect()))


def test_metrics_document_reads_back_as_written(spark, sf_small):
    t = Tables(spark, sf_small)
    doc = publish.metrics_row(t.predictions, t.training_claims)
    path = os.path.join(tempfile.mkdtemp(prefix="metrics-"), "doc")
    back = publish.write_metrics_document(doc, path)
    assert back.collect() == doc.collect()
    assert len([f for f in os.listdir(path) if f.endswith(".json")]) == 1
