"""Department spend and budget use.

Spend is aggregated per department first (partial aggregation on the map
side, so only one row per department and task is shuffled) and only then
joined to the department table; per-claim views join that tiny per-department
result back with a size-checked broadcast, so the claim table is never
shuffled.

Two meanings of spend are kept apart on purpose:
* open spend: pending or approved claims not yet reimbursed (legacy
  'Pending Review' and 'Approved' included);
* current spend: every claim not rejected by a manager (reimbursed and legacy
  'Rejected' claims included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.labels import APPROVED, PENDING, REJECTED
from claimlens.plans.joins import bounded_broadcast

OPEN_STATUSES = ["Pending Review", PENDING, APPROVED, "Approved"]
WARNING_AT = 70
CRITICAL_AT = 90
MONEY_SUM = "decimal(28,2)"


def dept_open_spend(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Open spend of every department in the department table (0 when none)."""
    spend = (
        reports.where(F.col("status").isin(OPEN_STATUSES))
        .groupBy("dept_id")
        .agg(F.sum("amount").alias("open_spend"))
    )
    return departments.select("dept_id").join(spend, "dept_id", "left").select(
        "dept_id", F.coalesce("open_spend", F.lit(0)).cast(MONEY_SUM).alias("open_spend")
    )


DEPT_OPEN_SPEND_SQL = """
SELECT d.dept_id, CAST(COALESCE(SUM(r.amount), 0) AS DECIMAL(28,2)) AS open_spend
FROM departments d LEFT JOIN reports r ON r.dept_id = d.dept_id
  AND r.status IN ('Pending Review', 'Pending Manager Review', 'Approved by Manager', 'Approved')
GROUP BY d.dept_id
"""


def dept_spend_summary(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Current spend, claim count and mean score per department, empty departments included."""
    agg = (
        reports.where(F.col("status") != REJECTED)
        .groupBy("dept_id")
        .agg(
            F.sum("amount").alias("current_spend"),
            F.count(F.lit(1)).alias("claim_count"),
            F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
        )
    )
    return departments.join(agg, "dept_id", "left").select(
        "dept_id", "dept_name", "budget",
        F.coalesce("current_spend", F.lit(0)).cast(MONEY_SUM).alias("current_spend"),
        F.coalesce("claim_count", F.lit(0)).cast("bigint").alias("claim_count"),
        F.coalesce("avg_risk_score", F.lit(0.0)).alias("avg_risk_score"),
    )


DEPT_SPEND_SUMMARY_SQL = """
SELECT d.dept_id, d.dept_name, d.budget,
       CAST(COALESCE(SUM(r.amount), 0) AS DECIMAL(28,2)) AS current_spend,
       COUNT(r.report_id) AS claim_count,
       COALESCE(CAST(AVG(r.risk_score) AS DOUBLE), 0.0) AS avg_risk_score
FROM departments d LEFT JOIN reports r ON r.dept_id = d.dept_id AND r.status <> 'Rejected by Manager'
GROUP BY d.dept_id, d.dept_name, d.budget
"""


def band(pct: Column, low: str = "ok") -> Column:
    return F.when(pct.isNull(), F.lit(None).cast("string")).when(pct >= CRITICAL_AT, "critical").when(
        pct >= WARNING_AT, "warning").otherwise(low)


def budget_utilization(summary: DataFrame) -> DataFrame:
    """Dashboard utilization: 100 x current spend / budget to 1 decimal (half up),
    uncapped; a zero budget counts as 1; bands on the rounded value."""
    budget = F.when(F.col("budget") == 0, F.lit(1).cast("decimal(18,2)")).otherwise(F.col("budget"))
    pct = F.round(F.col("current_spend") * F.lit(100) / budget, 1).cast("double")
    return summary.select("dept_id", pct.alias("utilization_pct")).select(
        "dept_id", "utilization_pct", band(F.col("utilization_pct")).alias("band"))


BUDGET_UTILIZATION_SQL = f"""
WITH s AS ({DEPT_SPEND_SUMMARY_SQL}),
u AS (SELECT dept_id, CAST(round(current_spend * 100 / CASE WHEN budget = 0 THEN 1 ELSE budget END, 1) AS DOUBLE)
             AS utilization_pct FROM s)
SELECT dept_id, utilization_pct,
       CASE WHEN utilization_pct IS NULL THEN NULL WHEN utilization_pct >= 90 THEN 'critical'
            WHEN utilization_pct >= 70 THEN 'warning' ELSE 'ok' END AS band
FROM u
"""


def budget_lookup(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: open spend and budget (tiny; broadcast behind a size check)."""
    open_spend = dept_open_spend(reports, departments)
    return bounded_broadcast(open_spend.join(departments.select("dept_id", "budget"), "dept_id"))


def _pct(numerator: Column) -> Column:
    """100 x numerator / budget as a double; 0 for a zero, negative, null or unknown budget."""
    b = F.col("budget").cast("double")
    return F.when(b > 0, F.lit(100.0) * numerator.cast("double") / b).otherwise(F.lit(0.0))


def claim_budget_usage(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Per claim: its department's open-spend share of budget, capped at 100, with a band."""
    lookup = budget_lookup(reports, departments)
    usage = F.least(_pct(F.col("open_spend")), F.lit(100.0))
    return (
        reports.select("report_id", "dept_id")
        .join(lookup, "dept_id", "left")
        .select("report_id", usage.alias("usage_pct"))
        .select("report_id", "usage_pct", band(F.col("usage_pct")).alias("band"))
    )


CLAIM_BUDGET_USAGE_SQL = f"""
WITH o AS ({DEPT_OPEN_SPEND_SQL}),
u AS (
  SELECT r.report_id,
         CASE WHEN d.budget > 0 THEN least(100.0 * CAST(o.open_spend AS DOUBLE) / CAST(d.budget AS DOUBLE), 100.0)
              ELSE 0.0 END AS usage_pct
  FROM reports r LEFT JOIN o ON r.dept_id = o.dept_id LEFT JOIN departments d ON r.dept_id = d.dept_id)
SELECT report_id, usage_pct,
       CASE WHEN usage_pct >= 90 THEN 'critical' WHEN usage_pct >= 70 THEN 'warning' ELSE 'ok' END AS band
FROM u
"""


def budget_alert() -> Column:
    """The alert on a department's current budget use, for rows joined with ``budget_lookup``."""
    return band(_pct(F.col("open_spend")), low="none")


def approval_budget_alert(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Per pending claim: current and projected (if approved) budget use and the alert.

    The pending claim is already inside open spend; the projection adds it once
    more, as the approval screen shows it.  The alert follows current use."""
    lookup = budget_lookup(reports, departments)
    pending = reports.where(F.col("status") == PENDING).select("report_id", "dept_id", "amount")
    return pending.join(lookup, "dept_id", "left").select(
        "report_id",
        _pct(F.col("open_spend")).alias("current_pct"),
        _pct(F.col("open_spend") + F.col("amount")).alias("projected_pct"),
        budget_alert().alias("alert"),
    )


APPROVAL_BUDGET_ALERT_SQL = f"""
WITH o AS ({DEPT_OPEN_SPEND_SQL}),
a AS (
  SELECT r.report_id,
         CASE WHEN d.budget > 0 THEN 100.0 * CAST(o.open_spend AS DOUBLE) / CAST(d.budget AS DOUBLE) ELSE 0.0 END
           AS current_pct,
         CASE WHEN d.budget > 0 THEN 100.0 * CAST(o.open_spend + r.amount AS DOUBLE) / CAST(d.budget AS DOUBLE)
              ELSE 0.0 END AS projected_pct
  FROM reports r LEFT JOIN o ON r.dept_id = o.dept_id LEFT JOIN departments d ON r.dept_id = d.dept_id
  WHERE r.status = 'Pending Manager Review')
SELECT report_id, current_pct, projected_pct,
       CASE WHEN current_pct >= 90 THEN 'critical' WHEN current_pct >= 70 THEN 'warning' ELSE 'none' END AS alert
FROM a
"""


def budget_crossings(reports: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department and year, the first days on which the spend so far reached the warning level, the critical level and the
    whole budget.  Claims without a submission date belong to no year."""
    spent = reports.where(~F.col("status").eqNullSafe(REJECTED) & F.col("submission_date").isNotNull())
    daily = spent.groupBy("dept_id", F.year("submission_date").alias("year"), "submission_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("_day"))
    so_far = F.sum("_day").over(Window.partitionBy("dept_id", "year").orderBy("submission_date"))
    running = daily.withColumn("_so_far", so_far).join(bounded_broadcast(departments.select("dept_id", "budget")), "dept_id")
    budget = F.when(F.col("budget") == 0, 1).otherwise(F.col("budget"))

    def first_at(percent: int) -> Column:
        return F.min(F.when(F.col("_so_far") * 100 >= budget * percent, F.col("submission_date")))

    return running.groupBy("dept_id", "year").agg(
        F.first("budget").alias("budget"), F.sum("_day").cast("decimal(28,2)").alias("spend"), first_at(WARNING_AT).alias("warning_on"),
        first_at(CRITICAL_AT).alias("critical_on"), first_at(100).alias("exhausted_on"))


BUDGET_CROSSINGS_SQL = f"""
WITH d AS (SELECT dept_id, CAST(year(submission_date) AS INTEGER) AS year, submission_date AS day, COALESCE(SUM(amount), 0) AS amount
           FROM reports WHERE status IS DISTINCT FROM '{REJECTED}' AND submission_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, SUM(amount) OVER (PARTITION BY dept_id, year ORDER BY day) AS so_far FROM d),
b AS (SELECT r.*, budget, CASE WHEN budget = 0 THEN 1 ELSE budget END AS base FROM r JOIN departments USING (dept_id))
SELECT dept_id, year, budget, CAST(SUM(amount) AS DECIMAL(28,2)) AS spend, MIN(day) FILTER (WHERE so_far * 100 >= base * 70) AS warning_on,
       MIN(day) FILTER (WHERE so_far * 100 >= base * 90) AS critical_on, MIN(day) FILTER (WHERE so_far >= base) AS exhausted_on
FROM b GROUP BY dept_id, year, budget
"""
