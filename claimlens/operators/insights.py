"""Explanations and monitoring over stored claims.

Explanations re-run the policy on stored values; monitoring aggregates are
single group-bys whose partial step collapses hot keys (a bulk-import
account, a dominant seller) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import policy
from claimlens.functions.labels import APPROVED, PENDING, REJECTED
from claimlens.functions.signals import LATE_AFTER_DAYS, is_weekend_day
from claimlens.functions.text import blank_to_null, strip_edges
from claimlens.operators.budgets import budget_alert, budget_lookup
from claimlens.plans.joins import bounded_broadcast
from claimlens.plans.ranking import with_position

REJECTED_SPELLINGS = [REJECTED, "Rejected"]
APPROVED_SPELLINGS = [APPROVED, "Approved"]


def stored_rules() -> list[policy.Rule]:
    """Policy rules read from stored values (weekend from the purchase date)."""
    return policy.policy_rules(gap="gap_days", is_affidavit="is_affidavit", purchase_date="purchase_date",
                               category_id="category_id", amount="amount", is_round="is_round")


def explain_stored_score(reports: DataFrame) -> DataFrame:
    """Fired rules and points on stored values, the model score they imply, and
    the triage the stored score maps to (null scores read as 0)."""
    rules = stored_rules()
    pts = policy.rule_points(rules)
    score = F.coalesce(F.col("risk_score"), F.lit(0).cast("decimal(5,2)"))
    return reports.select(
        "report_id",
        policy.fired_rules(rules).alias("fired_rules"),
        pts.alias("points"),
        F.greatest(score - pts, F.lit(0)).cast("double").alias("implied_raw_score"),
        policy.triage(score).alias("stored_triage"),
    )


_STORED_RULES_SQL = """
list_filter([CASE WHEN is_affidavit THEN 'no_receipt' END, CASE WHEN gap_days < 0 THEN 'future' END,
             CASE WHEN gap_days = 0 THEN 'same_day' END, CASE WHEN gap_days > 60 THEN 'late' END,
             CASE WHEN isodow(purchase_date) >= 6 THEN 'weekend' END,
             CASE WHEN category_id = 1 AND amount > 5000 THEN 'meals_limit' END,
             CASE WHEN is_round THEN 'round_amount' END,
             CASE WHEN amount >= 50000 THEN 'high_value' END], lambda x: x IS NOT NULL)"""
_STORED_POINTS_SQL = """CAST((CASE WHEN is_affidavit THEN 15 ELSE 0 END) + (CASE WHEN gap_days <= 0 THEN 25 ELSE 0 END)
   + (CASE WHEN gap_days > 60 THEN 15 ELSE 0 END) + (CASE WHEN isodow(purchase_date) >= 6 THEN 20 ELSE 0 END)
   + (CASE WHEN category_id = 1 AND amount > 5000 THEN 20 ELSE 0 END) + (CASE WHEN is_round THEN 15 ELSE 0 END)
   + (CASE WHEN amount >= 100000 THEN 25 WHEN amount >= 50000 THEN 15 ELSE 0 END) AS INTEGER)"""

EXPLAIN_STORED_SCORE_SQL = f"""
SELECT report_id, {_STORED_RULES_SQL} AS fired_rules, {_STORED_POINTS_SQL} AS points,
       CAST(greatest(COALESCE(risk_score, 0) - {_STORED_POINTS_SQL}, 0) AS DOUBLE) AS implied_raw_score,
       CASE WHEN COALESCE(risk_score, 0) >= 70 THEN 'AUDIT FLAG' WHEN COALESCE(risk_score, 0) >= 40
            THEN 'STANDARD REVIEW' ELSE 'LOW RISK' END AS stored_triage
FROM reports
"""


def _money(col: str) -> Column:
    return F.format_number(F.col(col).cast("double"), 2)


def risk_factors(reports: DataFrame) -> DataFrame:
    """Active risk signals of each stored claim as codes with readable messages,
    in explanation order: timing, weekend, receipt, meals, round, value."""
    gap = F.col("gap_days")
    amount = F.col("amount")
    factors = [
        ("future", gap < 0, F.format_string("Purchase date is %d day(s) after the submission date.", -gap)),
        ("same_day", gap == 0, F.lit("Submitted on the day of purchase.")),
        ("late", gap > LATE_AFTER_DAYS,
         F.format_string("Submitted %d days after purchase, beyond the %d-day window.", gap,
                         F.lit(LATE_AFTER_DAYS))),
        ("weekend", is_weekend_day("purchase_date"), F.lit("Purchase made on a weekend.")),
        ("no_receipt", F.col("is_affidavit"), F.lit("No receipt; a sworn affidavit was filed instead.")),
        ("meals_limit", (F.col("category_id") == policy.MEALS_CATEGORY_ID) & (amount > policy.MEALS_LIMIT),
         F.concat(F.lit("Meals claim of ₱"), _money("amount"), F.lit(" exceeds the ₱5,000.00 per-claim limit."))),
        ("round_amount", F.col("is_round"),
         F.concat(F.lit("Round amount of ₱"), _money("amount"), F.lit("."))),
        ("high_value", amount >= policy.HIGH_VALUE_MINOR,
         F.concat(F.lit("High-value claim of ₱"), _money("amount"), F.lit("."))),
    ]
    codes = F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c, _ in factors]))
    messages = F.array_compact(F.array(*[F.when(c, msg) for _, c, msg in factors]))
    return reports.select("report_id", codes.alias("factors"), messages.alias("messages"))


RISK_FACTORS_CODES_SQL = """
SELECT report_id,
  list_filter([CASE WHEN gap_days < 0 THEN 'future' END, CASE WHEN gap_days = 0 THEN 'same_day' END,
               CASE WHEN gap_days > 60 THEN 'late' END, CASE WHEN isodow(purchase_date) >= 6 THEN 'weekend' END,
               CASE WHEN is_affidavit THEN 'no_receipt' END,
               CASE WHEN category_id = 1 AND amount > 5000 THEN 'meals_limit' END,
               CASE WHEN is_round THEN 'round_amount' END,
               CASE WHEN amount >= 50000 THEN 'high_value' END], lambda x: x IS NOT NULL) AS factors
FROM reports
"""


def recommended_action(reports: DataFrame) -> DataFrame:
    """Finance action and manager advice from the stored score and triage."""
    score = F.coalesce(F.col("risk_score"), F.lit(0))
    level = F.upper(strip_edges("triage"))
    finance = (F.when(score >= 85, "senior_audit")
               .when(level == policy.TRIAGE_AUDIT, "full_document_review")
               .otherwise("standard_queue"))
    advice = F.when(score >= policy.AUDIT_AT, "high").when(score >= policy.REVIEW_AT, "moderate").otherwise("low")
    return reports.select("report_id", finance.alias("finance_action"), advice.alias("manager_advice"))


RECOMMENDED_ACTION_SQL = """
SELECT report_id,
  CASE WHEN COALESCE(risk_score, 0) >= 85 THEN 'senior_audit'
       WHEN upper(regexp_replace(triage, '^[\\s\\x{0B}\\p{Z}\\x{85}]+|[\\s\\x{0B}\\p{Z}\\x{85}]+$', '', 'g'))
            = 'AUDIT FLAG' THEN 'full_document_review'
       ELSE 'standard_queue' END AS finance_action,
  CASE WHEN COALESCE(risk_score, 0) >= 70 THEN 'high' WHEN COALESCE(risk_score, 0) >= 40 THEN 'moderate'
       ELSE 'low' END AS manager_advice
FROM reports
"""


def lifecycle_timeline(reports: DataFrame) -> DataFrame:
    """Three steps per claim: submission, manager decision, reimbursement."""
    status = F.col("status")
    rejected = status.isin(REJECTED_SPELLINGS)
    decided = F.col("decision_date").isNotNull()
    step2_state = F.when(decided & rejected, "rejected").when(decided, "approved").otherwise("awaiting")
    step3_state = (F.when(rejected, "not_applicable")
                   .when(F.col("reimbursed_date").isNotNull(), "reimbursed")
                   .when(status.isin(APPROVED_SPELLINGS), "in_queue")
                   .otherwise("pending_approval"))
    step3_date = F.when(~rejected & F.col("reimbursed_date").isNotNull(), F.col("reimbursed_date"))
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("submitted").alias("state"),
                 F.col("submission_date").alias("step_date")),
        F.struct(F.lit(2).alias("step"), step2_state.alias("state"),
                 F.when(decided, F.col("decision_date")).alias("step_date")),
        F.struct(F.lit(3).alias("step"), step3_state.alias("state"), step3_date.alias("step_date")),
    )
    return reports.select("report_id", F.inline(steps)).select(
        "report_id", F.col("step").cast("int"), "state", "step_date")


LIFECYCLE_TIMELINE_SQL = """
SELECT report_id, 1 AS step, 'submitted' AS state, submission_date AS step_date FROM reports
UNION ALL
SELECT report_id, 2, CASE WHEN decision_date IS NULL THEN 'awaiting'
                          WHEN status IN ('Rejected by Manager', 'Rejected') THEN 'rejected' ELSE 'approved' END,
       decision_date FROM reports
UNION ALL
SELECT report_id, 3,
  CASE WHEN status IN ('Rejected by Manager', 'Rejected') THEN 'not_applicable'
       WHEN reimbursed_date IS NOT NULL THEN 'reimbursed'
       WHEN status IN ('Approved by Manager', 'Approved') THEN 'in_queue' ELSE 'pending_approval' END,
  CASE WHEN status NOT IN ('Rejected by Manager', 'Rejected') THEN reimbursed_date END
FROM reports
"""


def manager_priority_list(reports: DataFrame, departments: DataFrame, categories: DataFrame) -> DataFrame:
    """Pending claims a manager should look at first and why: score, triage,
    fired policy rules and budget alert, highest risk first."""
    depts = bounded_broadcast(departments.select("dept_id", "dept_name"))
    cats = bounded_broadcast(categories.select("category_id", "category_name"))
    pending = reports.where(F.col("status") == PENDING)
    rules = stored_rules()
    known = (pending.join(depts, "dept_id").join(cats, "category_id")
             .withColumn("fired_rules", policy.fired_rules(rules)))
    rows = known.join(budget_lookup(reports, departments), "dept_id", "left").select(
        "report_id", "dept_name", "category_name", "amount", "risk_score", "triage", "fired_rules",
        budget_alert().alias("budget_alert"))
    return with_position(rows, [F.col("risk_score").desc_nulls_last(), F.col("report_id").asc()])


def rule_hit_summary(reports: DataFrame) -> DataFrame:
    """Per department and policy rule: hits, their amount and share of the department's claims."""
    rules = stored_rules()
    hits = (reports.select("dept_id", "amount", F.explode(policy.fired_rules(rules)).alias("rule"))
            .groupBy("dept_id", "rule")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("amount").cast("decimal(28,2)").alias("hit_amount")))
    totals = reports.groupBy("dept_id").agg(F.count(F.lit(1)).alias("_all"))
    return (hits.join(totals, hits.dept_id.eqNullSafe(totals.dept_id))
            .select(hits.dept_id, "rule", "hits", "hit_amount",
                    (F.col("hits") / F.col("_all")).cast("double").alias("share")))


RULE_HIT_SUMMARY_SQL = f"""
WITH r AS (SELECT dept_id, amount, unnest({_STORED_RULES_SQL}) AS rule FROM reports),
t AS (SELECT dept_id, COUNT(*) AS n FROM reports GROUP BY dept_id)
SELECT r.dept_id, rule, COUNT(*) AS hits, CAST(SUM(amount) AS DECIMAL(28,2)) AS hit_amount,
       COUNT(*) / ANY_VALUE(t.n) AS share
FROM r JOIN t ON r.dept_id IS NOT DISTINCT FROM t.dept_id GROUP BY r.dept_id, rule
"""


def submitter_risk_summary(reports: DataFrame) -> DataFrame:
    """Per submitter: claims, amount, audit flags, rejections and score statistics."""
    level = F.upper(strip_edges("triage"))
    return reports.where(F.col("submitted_by").isNotNull()).groupBy("submitted_by").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(level == policy.TRIAGE_AUDIT).alias("audit_flags"),
        F.count_if(F.col("status").isin(REJECTED_SPELLINGS)).alias("rejected"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )


SUBMITTER_RISK_SUMMARY_SQL = """
SELECT submitted_by, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
  COUNT(*) FILTER (WHERE upper(regexp_replace(triage, '^[\\s\\x{0B}\\p{Z}\\x{85}]+|[\\s\\x{0B}\\p{Z}\\x{85}]+$', '',
                   'g')) = 'AUDIT FLAG') AS audit_flags,
  COUNT(*) FILTER (WHERE status IN ('Rejected by Manager', 'Rejected')) AS rejected,
  CAST(AVG(risk_score) AS DOUBLE) AS avg_risk_score, MAX(risk_score) AS max_risk_score
FROM reports WHERE submitted_by IS NOT NULL GROUP BY submitted_by
"""


def decision_turnaround(reports: DataFrame) -> DataFrame:
    """Per department: decided claims and decision days (mean, exact median, max).

    The exact median keeps one counter per distinct day count, which stays small."""
    days = F.datediff("decision_date", "submission_date")
    return (reports.where(F.col("decision_date").isNotNull()).select("dept_id", days.alias("days"))
            .groupBy("dept_id").agg(
                F.count(F.lit(1)).alias("decided"),
                F.avg("days").cast("double").alias("mean_days"),
                F.percentile(F.col("days"), 0.5).cast("double").alias("median_days"),
                F.max("days").cast("int").alias("max_days")))


DECISION_TURNAROUND_SQL = """
SELECT dept_id, COUNT(*) AS decided, AVG(d) AS mean_days, CAST(median(d) AS DOUBLE) AS median_days,
       CAST(MAX(d) AS INTEGER) AS max_days
FROM (SELECT dept_id, CAST(decision_date - submission_date AS INTEGER) AS d FROM reports
      WHERE decision_date IS NOT NULL) GROUP BY dept_id
"""

QUANTILES = [0.25, 0.50, 0.75, 0.95, 0.99]


def approx_amount_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount quantiles per department and category (bounded-memory sketches)."""
    q = F.percentile_approx("amount", QUANTILES, accuracy)
    agg = reports.groupBy("dept_id", "category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["q25", "q50", "q75", "q95", "q99"]
    return agg.select("dept_id", "category_id", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)])


def approx_distinct_sellers(reports: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct sellers per department and month, with the month's claim count.

    Sellers compare trimmed and lower-cased; blanks are not counted.  One aggregation with HyperLogLog
    sketches, which count few sellers exactly and many with a standard error below 1%, so only sketches are shuffled."""
    seller = F.lower(blank_to_null("seller"))
    sketch = F.hll_sketch_agg(seller, F.lit(log2_buckets))
    return reports.groupBy("dept_id", F.trunc("submission_date", "month").alias("month")).agg(
        F.count("*").alias("claims"), F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("sellers"))


def manager_priority_list_sql() -> str:
    from claimlens.operators.budgets import APPROVAL_BUDGET_ALERT_SQL

    return f"""
WITH a AS ({APPROVAL_BUDGET_ALERT_SQL})
SELECT r.report_id, d.dept_name, c.category_name, r.amount, r.risk_score, r.triage,
       r.fired_rules, a.alert AS budget_alert,
       row_number() OVER (ORDER BY r.risk_score DESC NULLS LAST, r.report_id) AS position
FROM (SELECT *, {_STORED_RULES_SQL} AS fired_rules FROM reports) r JOIN departments d ON r.dept_id = d.dept_id JOIN categories c ON r.category_id = c.category_id
JOIN a ON a.report_id = r.report_id
WHERE r.status = 'Pending Manager Review'
"""


def approver_workload(reports: DataFrame) -> DataFrame:
    """Per manager and decision week (Tuesday to Monday, labelled by the Monday before):
    decisions taken, the share that were approvals, and the median days from
    submission to decision.  Manager names compare trimmed; claims without a
    decision date or a manager name are left out."""
    from claimlens.operators.trends import week_of

    decided = reports.where(F.col("decision_date").isNotNull()).select(
        blank_to_null("manager_name").alias("manager_name"), week_of("decision_date").alias("week"),
        (~F.col("status").isin(REJECTED_SPELLINGS)).alias("_approved"),
        F.datediff("decision_date", "submission_date").alias("_days"))
    return decided.where(F.col("manager_name").isNotNull()).groupBy("manager_name", "week").agg(
        F.count(F.lit(1)).alias("decisions"),
        (F.count_if("_approved") / F.count(F.lit(1))).cast("double").alias("approval_share"),
        F.percentile(F.col("_days"), 0.5).cast("double").alias("median_days"))


APPROVER_WORKLOAD_SQL = """
WITH d AS (
  SELECT NULLIF(regexp_replace(manager_name, '^[\\s\\x{0B}\\p{Z}\\x{85}]+|[\\s\\x{0B}\\p{Z}\\x{85}]+$', '', 'g'), '')
           AS manager_name,
         CAST(date_trunc('week', decision_date - INTERVAL 1 DAY) AS DATE) AS week,
         status NOT IN ('Rejected by Manager', 'Rejected') AS approved,
         CAST(decision_date - submission_date AS INTEGER) AS days
  FROM reports WHERE decision_date IS NOT NULL)
SELECT manager_name, week, COUNT(*) AS decisions, COUNT(*) FILTER (WHERE approved) / COUNT(*) AS approval_share,
       CAST(median(days) AS DOUBLE) AS median_days
FROM d WHERE manager_name IS NOT NULL GROUP BY manager_name, week
"""


def rule_hit_trend(reports: DataFrame) -> DataFrame:
    """Per submission week (Tuesday to Monday, labelled by the Monday before), department and
    policy rule: claims firing the rule, their amount, and the share of that week's
    department claims, to see whether a rule moves review load over time."""
    from claimlens.operators.trends import week_of

    keyed = reports.select("dept_id", week_of("submission_date").alias("week"), "amount",
                           policy.fired_rules(stored_rules()).alias("_rules"))
    hits = (keyed.select("week", "dept_id", "amount", F.explode("_rules").alias("rule"))
            .groupBy("week", "dept_id", "rule")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("amount").cast("decimal(28,2)").alias("hit_amount")))
    totals = keyed.groupBy("week", "dept_id").agg(F.count(F.lit(1)).alias("_all"))
    cond = (hits.week == totals.week) & hits.dept_id.eqNullSafe(totals.dept_id)
    return hits.join(totals, cond).select(hits.week, hits.dept_id, "rule", "hits", "hit_amount",
                                          (F.col("hits") / F.col("_all")).cast("double").alias("share"))


RULE_HIT_TREND_SQL = f"""
WITH k AS (SELECT dept_id, CAST(date_trunc('week', submission_date - INTERVAL 1 DAY) AS DATE) AS week, amount,
                  {_STORED_RULES_SQL} AS rules FROM reports),
h AS (SELECT week, dept_id, unnest(rules) AS rule, amount FROM k),
t AS (SELECT week, dept_id, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT h.week, h.dept_id, rule, COUNT(*) AS hits, CAST(SUM(amount) AS DECIMAL(28,2)) AS hit_amount,
       COUNT(*) / ANY_VALUE(t.n) AS share
FROM h JOIN t ON h.week = t.week AND h.dept_id IS NOT DISTINCT FROM t.dept_id
GROUP BY h.week, h.dept_id, rule
"""
