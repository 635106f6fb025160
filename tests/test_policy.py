"""Policy points, capping and triage on hand-built claims at every threshold."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.functions import policy
from claimlens.functions.signals import amount_tier, submit_signals

WEEKDAY = dt.date(2024, 1, 10)  # a Wednesday
SATURDAY = dt.date(2024, 1, 13)
SUNDAY = dt.date(2024, 1, 14)


def claim(amount="1250.00", category=4, gap=3, receipt=True, purchase=WEEKDAY, raw=0.0):
    return (Decimal(amount), category, purchase, purchase + dt.timedelta(days=gap), receipt, float(raw))


SCHEMA = "amount decimal(18,2), category_id int, purchase_date date, submission_date date, " \
         "has_receipt boolean, raw double"

CASES = [
    (claim(), 0, "LOW RISK"),
    (claim(gap=1), 0, "LOW RISK"),
    (claim(gap=60), 0, "LOW RISK"),
    (claim(gap=-1), 25, "LOW RISK"),
    (claim(gap=0), 25, "LOW RISK"),
    (claim(gap=61), 15, "LOW RISK"),
    (claim(receipt=False), 15, "LOW RISK"),
    (claim(purchase=SATURDAY), 20, "LOW RISK"),
    (claim(purchase=SUNDAY), 20, "LOW RISK"),
    (claim(amount="5000.00", category=1), 15, "LOW RISK"),
    (claim(amount="5000.01", category=1), 20, "LOW RISK"),
    (claim(amount="49999.99"), 0, "LOW RISK"),
    (claim(amount="50000.00"), 30, "LOW RISK"),
    (claim(amount="99999.99"), 15, "LOW RISK"),
    (claim(amount="100000.00"), 40, "STANDARD REVIEW"),
    (claim(raw=39.99), 39.99, "LOW RISK"),
    (claim(raw=30, receipt=False), 45, "STANDARD REVIEW"),
    (claim(raw=40), 70, "AUDIT FLAG"),
    (claim(raw=55), 85, "AUDIT FLAG"),
    (claim(raw=40, category=1, amount="100000.00", gap=0, purchase=SATURDAY, receipt=False), 100, "AUDIT FLAG"),
    # the three presets of the claim form: low, medium and high risk
    (claim(amount="1250.00", category=1, gap=3), 0, "LOW RISK"),
    (claim(amount="3000.00", category=4, gap=8, receipt=False), 30, "LOW RISK"),
    (claim(amount="25000.00", category=1, gap=0, receipt=False), 75, "AUDIT FLAG"),
]


@pytest.mark.parametrize("row,score,level", CASES)
def test_final_score_and_triage(spark, row, score, level):
    df = spark.createDataFrame([row], SCHEMA).withColumns(submit_signals())
    rules = policy.policy_rules()
    out = df.withColumns(policy.score_with_model(F.col("raw"), rules)).first()
    assert out["final_score"] == pytest.approx(score)
    assert out["triage"] == level
    assert out["final_score"] >= row[-1]


def test_null_raw_score_gives_null_score(spark):
    df = spark.createDataFrame([claim()], SCHEMA).withColumn("raw", F.lit(None).cast("double"))
    out = df.withColumns(submit_signals()).withColumns(
        policy.score_with_model(F.col("raw"), policy.policy_rules())).first()
    assert out["final_score"] is None and out["triage"] is None


def test_fired_rules_keep_policy_order(spark):
    row = claim(raw=40, category=1, amount="100000.00", gap=0, purchase=SATURDAY, receipt=False)
    df = spark.createDataFrame([row], SCHEMA).withColumns(submit_signals())
    out = df.withColumns(policy.score_with_model(F.col("raw"), policy.policy_rules())).first()
    assert out["fired_rules"] == ["no_receipt", "same_day", "weekend", "meals_limit", "round_amount", "high_value",
                                  "model_bridge"]
    assert out["points"] == 150


def test_amount_tiers_have_inclusive_lower_edges(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["999.99", "1000", "5000", "50000", "100000"]],
                               "amount decimal(18,2)")
    assert [r[0] for r in df.select(amount_tier("amount")).collect()] == [0, 1, 2, 3, 4]


def test_scores_stay_between_raw_and_100(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows = []

    @settings(max_examples=200, deadline=None)
    @given(st.decimals(min_value=-1000, max_value=300000, places=2), st.integers(1, 9), st.integers(-30, 120),
           st.booleans(), st.integers(0, 6), st.floats(0, 100))
    def collect(amount, category, gap, receipt, weekday, raw):
        purchase = dt.date(2024, 1, 8) + dt.timedelta(days=weekday)
        rows.append((amount, category, purchase, purchase + dt.timedelta(days=gap), receipt, raw))

    collect()
    df = spark.createDataFrame(rows, SCHEMA).withColumns(submit_signals())
    out = df.withColumns(policy.score_with_model(F.col("raw"), policy.policy_rules())).collect()
    for r in out:
        assert r.raw <= r.final_score <= 100
        assert r.final_score == min(r.raw + r.points, 100)
        if r.raw >= 40:
            assert r.triage == "AUDIT FLAG"
        want = "AUDIT FLAG" if r.final_score >= 70 else "STANDARD REVIEW" if r.final_score >= 40 else "LOW RISK"
        assert r.triage == want
