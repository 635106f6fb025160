"""The finance officer's payment run: which approved claims are paid, what each submitter gets, and the claim table after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.labels import APPROVED, REIMBURSED
from claimlens.functions.text import strip_edges
from claimlens.operators.insights import RECOMMENDED_ACTION_SQL, recommended_action
from claimlens.plans.joins import STAFF_MAX_ROWS, bounded_broadcast


def payment_decisions(reports: DataFrame, staff: DataFrame) -> DataFrame:
    """Every approved claim with ``hold_reason``, null if it can be paid, and its submitter's name."""
    approved = reports.where(F.col("status") == APPROVED)
    action = recommended_action(approved).select("report_id", "finance_action")
    users = bounded_broadcast(staff.select(F.col("user_id").alias("submitted_by"), "full_name", F.lit(True).alias("_known")), STAFF_MAX_ROWS)
    reason = F.when(F.col("_known").isNull(), "unknown_submitter").when(F.col("finance_action") != "standard_queue", F.col("finance_action"))
    return approved.select("report_id", "submitted_by", "amount").join(action, "report_id").join(users, "submitted_by", "left").select(
        "report_id", "submitted_by", "full_name", "amount", reason.alias("hold_reason"))


def payouts(decisions: DataFrame) -> DataFrame:
    """What each submitter is paid, and what is held."""
    paid = F.col("hold_reason").isNull()

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    return decisions.groupBy("submitted_by").agg(
        F.max("full_name").alias("full_name"), F.count_if(paid).alias("paid_claims"), total(paid).alias("payout"),
        F.count_if(~paid).alias("held_claims"), total(~paid).alias("held_amount"))


PAYMENT_RUN_SQL = f"""
WITH a AS ({RECOMMENDED_ACTION_SQL}),
d AS (SELECT r.submitted_by, s.full_name, r.amount, s.user_id IS NOT NULL AND a.finance_action = 'standard_queue' AS paid
      FROM reports r JOIN a USING (report_id) LEFT JOIN staff s ON r.submitted_by = s.user_id WHERE r.status = '{APPROVED}')
SELECT submitted_by, MAX(full_name) AS full_name, COUNT(*) FILTER (WHERE paid) AS paid_claims,
       CAST(COALESCE(SUM(amount) FILTER (WHERE paid), 0) AS DECIMAL(28,2)) AS payout, COUNT(*) FILTER (WHERE NOT paid) AS held_claims,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT paid), 0) AS DECIMAL(28,2)) AS held_amount
FROM d GROUP BY submitted_by
"""


def with_payments(reports: DataFrame, decisions: DataFrame, officer: str, paid_on: dt.date) -> DataFrame:
    """The claim table after a payment run: paid claims are reimbursed, everything else stays."""
    paid = decisions.where("hold_reason is null").select("report_id", F.lit(True).alias("_paid"))
    new = {"status": F.lit(REIMBURSED), "reimbursed_by": strip_edges(F.lit(officer)), "reimbursed_date": F.lit(paid_on)}
    return reports.join(paid, "report_id", "left").withColumns(
        {name: F.when(F.col("_paid"), value).otherwise(F.col(name)) for name, value in new.items()}).select(*reports.columns)
