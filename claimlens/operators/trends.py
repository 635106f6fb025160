"""Dashboard aggregates over stored claims: weekly trend, status mix, headline KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.labels import APPROVED, PENDING, REIMBURSED, REJECTED

DEFAULT_AS_OF = dt.date(2025, 3, 1)
TREND_DAYS = 90
AUDIT_SPELLINGS = ["AUDIT FLAG", "Audit Flag"]
STANDARD_SPELLINGS = ["STANDARD REVIEW", "Standard Review"]


def week_of(day) -> Column:
    """Week label: the first Monday on or after the day, minus 7 days, so weeks
    run Tuesday to Monday and carry the previous Monday's date."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_trunc("week", F.date_sub(d, 1)).cast("date")


def weekly_aggregates(rows: DataFrame) -> DataFrame:
    """The per-week trend columns over already-selected claims."""
    return rows.groupBy(week_of("submission_date").alias("week")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(F.coalesce(F.col("risk_score"), F.lit(0)).cast("double")).alias("avg_score"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("triage").isin(AUDIT_SPELLINGS)).alias("audit_count"),
        F.count_if(F.col("triage").isin(STANDARD_SPELLINGS)).alias("standard_count"),
    )


def weekly_trend(reports: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Weekly submission trend of claims submitted on or after as_of - 90 days.

    The date bound is a plain predicate on submission_date, so it reaches the
    Parquet scan (and prunes partitions when the table is partitioned by it)."""
    since = as_of - dt.timedelta(days=TREND_DAYS)
    recent = reports.where(F.col("submission_date") >= F.lit(since))
    return weekly_aggregates(recent)


def weekly_trend_sql(as_of: dt.date = DEFAULT_AS_OF) -> str:
    since = as_of - dt.timedelta(days=TREND_DAYS)
    return f"""
SELECT CAST(date_trunc('week', submission_date - INTERVAL 1 DAY) AS DATE) AS week,
       COUNT(*) AS claims, CAST(AVG(COALESCE(risk_score, 0)) AS DOUBLE) AS avg_score,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       COUNT(*) FILTER (WHERE triage IN ('AUDIT FLAG', 'Audit Flag')) AS audit_count,
       COUNT(*) FILTER (WHERE triage IN ('STANDARD REVIEW', 'Standard Review')) AS standard_count
FROM reports WHERE submission_date >= DATE '{since.isoformat()}'
GROUP BY 1
"""


def status_breakdown(reports: DataFrame) -> DataFrame:
    """Claims per exact status and their share of all claims (1 decimal, half up)."""
    counts = reports.groupBy("status").agg(F.count(F.lit(1)).alias("claims"))
    total = F.sum("claims").over(Window.partitionBy(F.lit(1)))
    pct = F.round(F.col("claims").cast("decimal(38,0)") * F.lit(100) / total, 1).cast("double")
    return counts.select("status", "claims", pct.alias("pct"))


STATUS_BREAKDOWN_SQL = """
SELECT status, COUNT(*) AS claims,
       CAST(round(CAST(COUNT(*) AS DECIMAL(38,0)) * 100 / SUM(COUNT(*)) OVER (), 1) AS DOUBLE) AS pct
FROM reports GROUP BY status
"""


def status_kpis(scoped: DataFrame, filter_condition: Column) -> DataFrame:
    """Headline counts over the viewer's whole scope plus the filtered amount, in one pass."""
    return scoped.agg(
        F.count_if(F.col("status") == PENDING).alias("pending_count"),
        F.count_if(F.col("status") == APPROVED).alias("approved_count"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_count"),
        F.count_if(F.col("status") == REIMBURSED).alias("reimbursed_count"),
        F.coalesce(F.sum(F.when(filter_condition, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("filtered_amount"),
    )


def status_kpis_sql(viewer: int) -> str:
    from claimlens.operators.reports import visible_reports_sql

    return f"""
SELECT COUNT(*) FILTER (WHERE status = 'Pending Manager Review') AS pending_count,
       COUNT(*) FILTER (WHERE status = 'Approved by Manager') AS approved_count,
       COUNT(*) FILTER (WHERE status = 'Rejected by Manager') AS rejected_count,
       COUNT(*) FILTER (WHERE status = 'Reimbursed') AS reimbursed_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS filtered_amount
FROM ({visible_reports_sql(viewer)}) v
"""


WEEKLY_TREND_ALL_SQL = """
SELECT CAST(date_trunc('week', submission_date - INTERVAL 1 DAY) AS DATE) AS week,
       COUNT(*) AS claims, CAST(AVG(COALESCE(risk_score, 0)) AS DOUBLE) AS avg_score,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       COUNT(*) FILTER (WHERE triage IN ('AUDIT FLAG', 'Audit Flag')) AS audit_count,
       COUNT(*) FILTER (WHERE triage IN ('STANDARD REVIEW', 'Standard Review')) AS standard_count
FROM reports GROUP BY 1
"""
