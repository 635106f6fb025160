"""The claim view and what users browse: scope, filters, queues, listings, facets.

All operators are lazy DataFrame transformations.  Dimensions are broadcast
behind a size check; user-scope and filter values become predicates that
Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.labels import APPROVED, PENDING, ROLES, status_label
from claimlens.plans.joins import STAFF_MAX_ROWS, bounded_broadcast
from claimlens.plans.ranking import top_k_positions, with_position
from claimlens.sources.tables import REPORT_COLUMNS

ENRICHED_COLUMNS = REPORT_COLUMNS + ["dept_name", "category_name", "submitter_name"]
ALL = "All"


def enriched_reports(reports: DataFrame, departments: DataFrame, categories: DataFrame,
                     staff: DataFrame) -> DataFrame:
    """Stored claims with department, category and submitter names.

    Claims whose department or category is unknown drop out (inner joins);
    an unknown or missing submitter keeps the claim with a null name."""
    depts = bounded_broadcast(departments.select("dept_id", "dept_name"))
    cats = bounded_broadcast(categories.select("category_id", "category_name"))
    users = bounded_broadcast(
        staff.select(F.col("user_id").alias("_uid"), F.col("full_name").alias("submitter_name")),
        STAFF_MAX_ROWS,
    )
    joined = (
        reports.join(depts, "dept_id", "inner")
        .join(cats, "category_id", "inner")
        .join(users, F.col("submitted_by") == F.col("_uid"), "left")
    )
    return joined.select(*ENRICHED_COLUMNS)


ENRICHED_REPORTS_SQL = """
SELECT r.*, d.dept_name, c.category_name, s.full_name AS submitter_name
FROM reports r
JOIN departments d ON r.dept_id = d.dept_id
JOIN categories c ON r.category_id = c.category_id
LEFT JOIN staff s ON r.submitted_by = s.user_id
"""


def viewer_role(staff: DataFrame, viewer: int) -> str | None:
    """The viewer's role (one value looked up on the staff table)."""
    rows = staff.where(F.col("user_id") == F.lit(viewer)).select("role").limit(2).collect()
    return rows[0]["role"] if len(rows) == 1 else None


def visible_reports(enriched: DataFrame, staff: DataFrame, viewer: int) -> DataFrame:
    """Claims the viewer may see: an Employee their own, Managers and Finance
    Officers all.  An unknown viewer or role sees nothing."""
    role = viewer_role(staff, viewer)
    if role == "Employee":
        return enriched.where(F.col("submitted_by") == F.lit(viewer))
    if role in ROLES:
        return enriched
    return enriched.where(F.lit(False))


def visible_reports_sql(viewer: int) -> str:
    return f"""
SELECT v.* FROM ({ENRICHED_REPORTS_SQL}) v, (SELECT role FROM staff WHERE user_id = {viewer}) s
WHERE (s.role = 'Employee' AND v.submitted_by = {viewer}) OR s.role IN ('Manager', 'Finance Officer')
"""


def department_known(departments: DataFrame, name: str) -> bool:
    return departments.where(F.col("dept_name") == F.lit(name)).limit(1).count() > 0


def filter_condition(departments: DataFrame, status: str = ALL, triage: str = ALL,
                     department: str = ALL) -> Column:
    """The page filters as one predicate; 'All' or an unknown department name is no filter."""
    cond = F.lit(True)
    if status != ALL:
        cond = cond & (F.col("status") == F.lit(status))
    if triage != ALL:
        cond = cond & (F.col("triage") == F.lit(triage))
    if department != ALL and department_known(departments, department):
        cond = cond & (F.col("dept_name") == F.lit(department))
    return F.coalesce(cond, F.lit(False))


def filter_reports(enriched: DataFrame, departments: DataFrame, status: str = ALL, triage: str = ALL,
                   department: str = ALL) -> DataFrame:
    """Rows equal to every given filter value, compared exactly."""
    return enriched.where(filter_condition(departments, status, triage, department))


def filter_reports_sql(status: str = ALL, triage: str = ALL, department: str = ALL) -> str:
    conds = ["TRUE"]
    if status != ALL:
        conds.append(f"status = '{status}'")
    if triage != ALL:
        conds.append(f"triage = '{triage}'")
    if department != ALL:
        conds.append(f"(dept_name = '{department}' OR NOT EXISTS "
                     f"(SELECT 1 FROM departments WHERE dept_name = '{department}'))")
    return f"SELECT * FROM ({ENRICHED_REPORTS_SQL}) v WHERE " + " AND ".join(conds)


# Starting status filter of each role's worklist; None means no filter.
WORKLIST_STATUS = {"Manager": PENDING, "Finance Officer": APPROVED, "Employee": None}


def default_worklist(enriched: DataFrame, role: str) -> DataFrame:
    """The role's starting worklist with the status it filtered on.

    Falls back to all rows when no row has the role's status."""
    chosen = WORKLIST_STATUS.get(role)
    if chosen is not None and enriched.where(F.col("status") == F.lit(chosen)).limit(1).count() == 0:
        chosen = None
    rows = enriched if chosen is None else enriched.where(F.col("status") == F.lit(chosen))
    return rows.select("report_id", "status", F.lit(chosen).cast("string").alias("chosen_status"))


def default_worklist_sql(role: str) -> str:
    chosen = WORKLIST_STATUS.get(role)
    base = f"({ENRICHED_REPORTS_SQL})"
    if chosen is None:
        return f"SELECT report_id, status, CAST(NULL AS VARCHAR) AS chosen_status FROM {base} v"
    return f"""
WITH v AS {base}, c AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM v WHERE status = '{chosen}')
                         THEN '{chosen}' END AS chosen)
SELECT v.report_id, v.status, c.chosen AS chosen_status FROM v, c
WHERE c.chosen IS NULL OR v.status = c.chosen
"""


def report_listing(enriched: DataFrame) -> DataFrame:
    """Display rows: peso amounts with thousands separators, whole-percent risk, ISO dates."""
    return enriched.select(
        "report_id", "title", "dept_name", "category_name",
        F.concat(F.lit("₱"), F.format_number(F.bround("amount", 0), 0)).alias("amount_text"),
        F.concat(F.bround("risk_score", 0).cast("bigint").cast("string"), F.lit("%")).alias("risk_text"),
        "triage", "status",
        F.date_format("submission_date", "yyyy-MM-dd").alias("submitted_on"),
    )


def decode_labels(reports: DataFrame, departments: DataFrame, categories: DataFrame) -> DataFrame:
    """Status labels and department and category names; unknown codes show as themselves."""
    depts = bounded_broadcast(departments.select("dept_id", "dept_name"))
    cats = bounded_broadcast(categories.select("category_id", "category_name"))
    return (
        reports.select("report_id", "status", "dept_id", "category_id")
        .join(depts, "dept_id", "left")
        .join(cats, "category_id", "left")
        .select(
            "report_id",
            status_label("status").alias("status_label"),
            F.coalesce("dept_name", F.col("dept_id").cast("string")).alias("dept_label"),
            F.coalesce("category_name", F.col("category_id").cast("string")).alias("category_label"),
        )
    )


DECODE_LABELS_SQL = """
SELECT r.report_id,
       CASE r.status WHEN 'Pending Manager Review' THEN 'Pending Review'
                     WHEN 'Approved by Manager' THEN 'Approved — Awaiting Reimbursement'
                     WHEN 'Rejected by Manager' THEN 'Rejected'
                     ELSE r.status END AS status_label,
       COALESCE(d.dept_name, CAST(r.dept_id AS VARCHAR)) AS dept_label,
       COALESCE(c.category_name, CAST(r.category_id AS VARCHAR)) AS category_label
FROM reports r LEFT JOIN departments d ON r.dept_id = d.dept_id
LEFT JOIN categories c ON r.category_id = c.category_id
"""


def facet_values(enriched: DataFrame) -> DataFrame:
    """Distinct statuses, triage levels and departments for filter menus.

    One pass: every claim gives its three values, and the partial aggregate leaves only distinct ones to shuffle."""
    from pyspark.sql import Window

    def facet(name: str, col: str, order: Column) -> Column:
        return F.struct(F.lit(name).alias("facet"), F.col(col).alias("value"), order.cast("long").alias("_order"))

    values = enriched.select(F.inline(F.array(
        facet("status", "status", F.lit(None)), facet("triage", "triage", F.lit(None)), facet("department", "dept_name", F.col("dept_id")))))
    distinct = values.where("value is not null").groupBy("facet", "value").agg(F.min("_order").alias("_order"))
    w = Window.partitionBy("facet").orderBy(F.col("_order").asc_nulls_last(), F.col("value"))
    return distinct.select("facet", "value", F.row_number().over(w).cast("int").alias("position"))


FACET_VALUES_SQL = f"""
WITH v AS ({ENRICHED_REPORTS_SQL})
SELECT 'status' AS facet, status AS value,
       CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS position
FROM (SELECT DISTINCT status FROM v WHERE status IS NOT NULL)
UNION ALL
SELECT 'triage', triage, CAST(row_number() OVER (ORDER BY triage) AS INTEGER)
FROM (SELECT DISTINCT triage FROM v WHERE triage IS NOT NULL)
UNION ALL
SELECT 'department', dept_name, CAST(row_number() OVER (ORDER BY m, dept_name) AS INTEGER)
FROM (SELECT dept_name, min(dept_id) AS m FROM v WHERE dept_name IS NOT NULL GROUP BY dept_name)
"""


def recent_reports(enriched: DataFrame, k: int | None = None) -> DataFrame:
    """Newest claims first by creation time (ties by id), optionally the newest k."""
    order = [F.col("created_at").desc(), F.col("report_id").asc()]
    rows = enriched.select("report_id", "created_at")
    if k is not None:
        return top_k_positions(rows, order, k)
    return with_position(rows, order)


RECENT_REPORTS_SQL = f"""
SELECT report_id, created_at, row_number() OVER (ORDER BY created_at DESC, report_id) AS position
FROM ({ENRICHED_REPORTS_SQL}) v
"""


def manager_queue(enriched: DataFrame) -> DataFrame:
    """Pending claims, highest risk first (null scores last, ties by id)."""
    rows = enriched.where(F.col("status") == PENDING).select("report_id", "risk_score", "triage")
    return with_position(rows, [F.col("risk_score").desc_nulls_last(), F.col("report_id").asc()])


MANAGER_QUEUE_SQL = f"""
SELECT report_id, risk_score, triage,
       row_number() OVER (ORDER BY risk_score DESC NULLS LAST, report_id) AS position
FROM ({ENRICHED_REPORTS_SQL}) v WHERE status = 'Pending Manager Review'
"""


def finance_queue(enriched: DataFrame) -> DataFrame:
    """Manager-approved claims awaiting payment, oldest decision first (null dates first)."""
    rows = enriched.where(F.col("status") == APPROVED).select("report_id", "decision_date", "amount")
    return with_position(rows, [F.col("decision_date").asc_nulls_first(), F.col("report_id").asc()])


FINANCE_QUEUE_SQL = f"""
SELECT report_id, decision_date, amount,
       row_number() OVER (ORDER BY decision_date ASC NULLS FIRST, report_id) AS position
FROM ({ENRICHED_REPORTS_SQL}) v WHERE status = 'Approved by Manager'
"""

REPORT_LISTING_SQL = f"""
SELECT report_id, title, dept_name, category_name,
       '₱' || format('{{:,}}', CAST(round_even(amount, 0) AS BIGINT)) AS amount_text,
       CAST(CAST(round_even(risk_score, 0) AS BIGINT) AS VARCHAR) || '%' AS risk_text,
       triage, status, strftime(submission_date, '%Y-%m-%d') AS submitted_on
FROM ({ENRICHED_REPORTS_SQL}) v
"""
