"""Queries that watch spending, reminders and work in progress over stored claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.labels import PENDING, REIMBURSED, REJECTED
from claimlens.functions.text import is_blank, strip_edges
from claimlens.operators.upkeep import MIGRATE_LEGACY_REPORTS_SQL

LATE_AFTER_DAYS = 60
MEALS_CATEGORY = 1
DAILY_MEALS_LIMIT = 5000
WAITING_FOR_REVIEW = [PENDING, "Pending", "Pending Review"]
WAITING_FOR_PAYMENT = ["Approved by Manager", "Approved"]


def seller_key() -> Column:
    """A seller without edge spaces and case; null when blank."""
    return F.when(~is_blank("seller"), F.lower(strip_edges("seller")))


def seller_concentration(reports: DataFrame, k: int = 5) -> DataFrame:
    """Per department and quarter, the ``k`` sellers with most spend and their share of the whole."""
    group = ["dept_id", "quarter"]
    spend = (reports.where(~F.col("status").eqNullSafe(REJECTED))
             .groupBy("dept_id", F.trunc("submission_date", "quarter").alias("quarter"), seller_key().alias("seller"))
             .agg(F.count("*").alias("claims"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    whole = spend.groupBy(*group).agg(F.sum("amount").cast("decimal(28,2)").alias("_whole"))
    largest = Window.partitionBy(*group).orderBy(F.col("amount").desc(), F.col("seller"))
    top = spend.where("seller is not null").withColumn("position", F.row_number().over(largest)).where(F.col("position") <= k)
    so_far = F.sum("amount").over(Window.partitionBy(*group).orderBy("position"))

    def share(part: Column) -> Column:
        return F.when(F.col("_whole") != 0, part.cast("double") / F.col("_whole").cast("double"))

    return top.withColumn("_so_far", so_far).join(whole, group).select(
        *group, "position", "seller", "claims", "amount", share(F.col("amount")).alias("share"), share(F.col("_so_far")).alias("cumulative_share"))


SELLER_CONCENTRATION_SQL = r"""
WITH r AS (SELECT dept_id, CAST(date_trunc('quarter', submission_date) AS DATE) AS quarter, amount,
    NULLIF(lower(regexp_replace(seller, '^[\s\x{0B}\p{Z}\x{85}]+|[\s\x{0B}\p{Z}\x{85}]+$', '', 'g')), '') AS seller
  FROM reports WHERE status IS DISTINCT FROM 'Rejected by Manager'),
w AS (SELECT dept_id, quarter, SUM(amount) AS whole FROM r GROUP BY ALL),
s AS (SELECT dept_id, quarter, seller, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount FROM r
  WHERE seller IS NOT NULL GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY dept_id, quarter ORDER BY amount DESC, seller) AS INTEGER) AS position FROM s)
SELECT dept_id, quarter, position, seller, claims, amount, CASE WHEN whole <> 0 THEN CAST(amount AS DOUBLE) / CAST(whole AS DOUBLE) END AS share,
  CASE WHEN whole <> 0 THEN CAST(SUM(amount) OVER (PARTITION BY dept_id, quarter ORDER BY position) AS DOUBLE) / CAST(whole AS DOUBLE) END
    AS cumulative_share
FROM p JOIN w USING (dept_id, quarter) WHERE position <= 5
"""


def late_submission_profile(reports: DataFrame) -> DataFrame:
    """Per submitter, the share of claims submitted over 60 days after purchase, and the mean gap."""
    gap = F.datediff("submission_date", "purchase_date")
    return reports.where("submitted_by is not null").groupBy("submitted_by").agg(
        F.count("*").alias("claims"), F.count_if(gap > LATE_AFTER_DAYS).alias("late_claims"),
        (F.count_if(gap > LATE_AFTER_DAYS) / F.count("*")).alias("late_share"), F.avg(gap).alias("mean_gap_days"))


LATE_SUBMISSION_PROFILE_SQL = """
SELECT submitted_by, COUNT(*) AS claims, COUNT(*) FILTER (WHERE submission_date - purchase_date > 60) AS late_claims,
  COUNT(*) FILTER (WHERE submission_date - purchase_date > 60) / COUNT(*) AS late_share, AVG(submission_date - purchase_date) AS mean_gap_days
FROM reports WHERE submitted_by IS NOT NULL GROUP BY submitted_by
"""


def daily_meals_limit(reports: DataFrame) -> DataFrame:
    """Days on which a submitter's meals together exceed the limit that the policy sets for one claim."""
    meals = reports.where((F.col("category_id") == MEALS_CATEGORY) & F.col("submitted_by").isNotNull() &
                          ~F.coalesce(F.col("status").isin(REJECTED, "Rejected"), F.lit(False)))
    total = F.sum("amount").cast("decimal(28,2)")
    return meals.groupBy("submitted_by", "purchase_date").agg(
        F.count("*").alias("claims"), total.alias("total_amount"), (total - DAILY_MEALS_LIMIT).cast("decimal(28,2)").alias("excess"),
        (F.max("amount") <= DAILY_MEALS_LIMIT).alias("split")).where(F.col("excess") > 0)


DAILY_MEALS_LIMIT_SQL = """
SELECT submitted_by, purchase_date, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(SUM(amount) - 5000 AS DECIMAL(28,2)) AS excess, MAX(amount) <= 5000 AS split
FROM reports WHERE category_id = 1 AND submitted_by IS NOT NULL AND status NOT IN ('Rejected by Manager', 'Rejected')
GROUP BY submitted_by, purchase_date HAVING SUM(amount) > 5000
"""


def double_billed_claims(claims: DataFrame) -> DataFrame:
    """Claims that bill the purchase (date, amount and seller) of an earlier claim, with that claim's id.

    ``claims`` are merged current and legacy claims.  Groups are aggregated before claims are joined with them, so a
    purchase billed very often costs no more than others."""
    purchase = ["purchase_date", "amount", "_seller"]
    billed = claims.where(~F.col("status").eqNullSafe(REJECTED)).withColumn("_seller", seller_key()).where("_seller is not null")
    first = billed.groupBy(*purchase).agg(
        F.count("*").alias("copies"), F.min(F.struct("submission_date", "report_id", "submitted_by")).alias("_first")).where("copies > 1")
    return billed.join(first, purchase).where(F.col("report_id") != F.col("_first.report_id")).select(
        "report_id", F.col("_first.report_id").alias("original_report_id"), "amount", "copies",
        F.datediff("submission_date", F.col("_first.submission_date")).alias("days_apart"),
        (F.col("submitted_by") == F.col("_first.submitted_by")).alias("same_submitter"))


DOUBLE_BILLED_CLAIMS_SQL = rf"""
WITH m AS ({MIGRATE_LEGACY_REPORTS_SQL}),
b AS (SELECT report_id, amount, submission_date, submitted_by, purchase_date,
    NULLIF(lower(regexp_replace(seller, '^[\s\x{{0B}}\p{{Z}}\x{{85}}]+|[\s\x{{0B}}\p{{Z}}\x{{85}}]+$', '', 'g')), '') AS s
  FROM m WHERE status IS DISTINCT FROM 'Rejected by Manager'),
g AS (SELECT *, COUNT(*) OVER w AS copies, first_value(report_id) OVER o AS first_id, first_value(submission_date) OVER o AS first_day,
    first_value(submitted_by) OVER o AS first_by
  FROM b WHERE s IS NOT NULL WINDOW w AS (PARTITION BY purchase_date, amount, s),
    o AS (PARTITION BY purchase_date, amount, s ORDER BY submission_date, report_id))
SELECT report_id, first_id AS original_report_id, amount, copies, submission_date - first_day AS days_apart,
  submitted_by = first_by AS same_submitter
FROM g WHERE report_id <> first_id
"""


def review_backlog(reports: DataFrame) -> DataFrame:
    """Per day and department, the claims and amounts waiting for a manager's decision and for payment.

    Every wait adds to its first day and takes from the day after its last; running sums over the calendar of a department
    (one row per day) give the backlog, so no claim is repeated for the days it waits."""
    status, decided, paid = F.col("status"), F.col("decision_date"), F.col("reimbursed_date")
    last_day = reports.agg(F.greatest(F.max("submission_date"), F.max("decision_date"), F.max("reimbursed_date"))).first()[0]
    far = F.date_add(F.lit(last_day), 1)
    review_until = F.when(status.isin(WAITING_FOR_REVIEW), far).otherwise(decided)
    payment_until = F.when(status.isin(WAITING_FOR_PAYMENT), far).when(status == REIMBURSED, paid)

    def change(day: Column, queue: str, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(queue).alias("queue"), F.lit(sign).alias("sign"))

    waits = reports.select("dept_id", "amount", F.explode(F.concat(
        F.when(review_until > F.col("submission_date"), F.array(change(F.col("submission_date"), "review", 1), change(review_until, "review", -1)))
        .otherwise(F.array()),
        F.when(payment_until > decided, F.array(change(decided, "payment", 1), change(payment_until, "payment", -1))).otherwise(F.array()))
    ).alias("c")).select("dept_id", "amount", "c.*")

    def sums(queue: str) -> list[Column]:
        own = F.when(F.col("queue") == queue, F.col("sign"))
        return [F.sum(own).alias(f"awaiting_{queue}"), F.sum(own * F.col("amount")).cast("decimal(28,2)").alias(f"{queue}_amount")]

    changes = waits.groupBy("dept_id", "day").agg(*sums("review"), *sums("payment"))
    calendar = changes.groupBy("dept_id").agg(F.min("day").alias("_from")).select(
        "dept_id", F.explode(F.sequence("_from", F.lit(last_day))).alias("day"))
    running = Window.partitionBy("dept_id").orderBy("day")
    totals = {c: F.coalesce(F.sum(c).over(running), F.lit(0)) for c in ("awaiting_review", "review_amount", "awaiting_payment", "payment_amount")}
    daily = calendar.join(changes, ["dept_id", "day"], "left").select("day", "dept_id", *[
        v.cast("decimal(28,2)" if "amount" in c else "long").alias(c) for c, v in totals.items()])
    return daily.where("awaiting_review > 0 or awaiting_payment > 0")


REVIEW_BACKLOG_SQL = """
WITH l AS (SELECT greatest(MAX(submission_date), MAX(decision_date), MAX(reimbursed_date)) AS last_day FROM reports),
v AS (SELECT dept_id, amount, submission_date AS a, 1 AS review,
    CASE WHEN status IN ('Pending Manager Review', 'Pending', 'Pending Review') THEN last_day ELSE decision_date - 1 END AS b FROM reports, l
  UNION ALL SELECT dept_id, amount, decision_date, 0,
    CASE WHEN status IN ('Approved by Manager', 'Approved') THEN last_day WHEN status = 'Reimbursed' THEN reimbursed_date - 1 END FROM reports, l),
d AS (SELECT CAST(unnest(generate_series((SELECT MIN(submission_date) FROM reports), last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, dept_id, CAST(SUM(review) AS BIGINT) AS awaiting_review, CAST(SUM(review * amount) AS DECIMAL(28,2)) AS review_amount,
  CAST(SUM(1 - review) AS BIGINT) AS awaiting_payment, CAST(SUM((1 - review) * amount) AS DECIMAL(28,2)) AS payment_amount
FROM d JOIN v ON day BETWEEN a AND b GROUP BY day, dept_id
"""
