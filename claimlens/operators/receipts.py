"""Checks of claims against the receipts attached to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _letters_and_digits(text: str) -> Column:
    """What tells two printed numbers apart: neither case nor spaces nor punctuation.  Null if there is no digit."""
    kept = F.upper(F.regexp_replace(text, "[^A-Za-z0-9]", ""))
    return F.when(kept.rlike("[0-9]"), kept)


def receipt_key() -> Column:
    """Equal for rows that show the same receipt; null for rows that are too incomplete to tell."""
    parts = [_letters_and_digits("seller_tax_id"), _letters_and_digits("receipt_number"), F.col("issued_on").cast("string")]
    return F.when(F.greatest(*[p.isNull() for p in parts]), None).otherwise(F.concat_ws("|", *parts))


def _union_sizes(sets: DataFrame, name: str, members: DataFrame) -> DataFrame:
    """How many different members the keys of each set have together, as column ``name``.

    ``sets`` has ``set`` and ``key``, ``members`` has ``key`` and ``member``, both without repeated rows.  The largest
    key of a set is counted as a whole, and only members of its other keys are looked at one by one; so many
    claims that share one very common receipt don't list its members over and over."""
    sized = sets.join(members.groupBy("key").agg(F.count("*").alias("n")), "key")
    largest = sized.groupBy("set").agg(F.max(F.struct("n", "key")).alias("_top"))
    others = sized.join(largest, "set").where(F.col("key") != F.col("_top.key")).select("set", "key", F.col("_top.key").alias("_base"))
    new = others.join(members, "key").select("set", F.col("_base").alias("key"), "member").distinct().join(
        members, ["key", "member"], "left_anti")
    more = new.groupBy("set").agg(F.count("*").alias("_more"))
    return largest.join(more, "set", "left").select("set", (F.col("_top.n") + F.coalesce("_more", F.lit(0))).alias(name))


def forged_receipts(receipts: DataFrame, reports: DataFrame) -> DataFrame:
    """Claims with a receipt that claims of other submitters carry too, and how many submitters and claims those are."""
    claims = reports.where("submitted_by is not null").select("report_id", "submitted_by")
    shown = receipts.select("report_id", receipt_key().alias("key"), "total").where("key is not null").join(claims, "report_id")
    by_claim = shown.groupBy("key", "submitted_by", "report_id").agg(F.min("total").alias("low"), F.max("total").alias("high"))
    # First by submitter, so that a receipt on very many claims is summed up before it meets in one task.
    by_submitter = by_claim.groupBy("key", "submitted_by").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    shared = by_submitter.groupBy("key").agg(F.count("*").alias("_submitters"), (F.min("low") < F.max("high")).alias("differ")).where(
        "_submitters > 1").select("key", F.coalesce("differ", F.lit(False)).alias("differ"))
    carried = by_claim.join(shared, "key").select("key", "submitted_by", "report_id", "differ")

    flagged = carried.groupBy("report_id", "submitted_by").agg(
        F.count("*").alias("shared_receipts"), F.max("differ").alias("totals_differ"), F.array_sort(F.collect_list("key")).alias("set"))
    # Claims with the same receipts have the same answer: it is worked out once for each set of receipts.
    sets = flagged.select("set").distinct().select("set", F.explode("set").alias("key"))
    submitters = _union_sizes(sets, "_submitters", carried.select("key", F.col("submitted_by").alias("member")).distinct())
    everyone = _union_sizes(sets, "_claims", carried.select("key", F.col("report_id").alias("member")))
    own_set = F.struct("set", "submitted_by")
    own_sets = flagged.select("set", "submitted_by").distinct().select(
        own_set.alias("set"), F.explode("set").alias("key"), "submitted_by").select("set", F.struct("key", "submitted_by").alias("key"))
    own = _union_sizes(own_sets, "_own", carried.select(F.struct("key", "submitted_by").alias("key"), F.col("report_id").alias("member")))
    own = own.select(F.col("set.set").alias("set"), F.col("set.submitted_by").alias("submitted_by"), "_own")
    return flagged.join(submitters, "set").join(everyone, "set").join(own, ["set", "submitted_by"]).select(
        "report_id", "submitted_by", "shared_receipts", (F.col("_submitters") - 1).alias("other_submitters"),
        (F.col("_claims") - F.col("_own")).alias("other_claims"), "totals_differ")


_RECEIPTS_SQL = r"""
n AS (SELECT *, upper(regexp_replace(seller_tax_id, '[^A-Za-z0-9]', '', 'g')) AS t,
             upper(regexp_replace(receipt_number, '[^A-Za-z0-9]', '', 'g')) AS r FROM receipts),
k AS (SELECT *, CASE WHEN issued_on IS NOT NULL AND regexp_matches(t, '[0-9]') AND regexp_matches(r, '[0-9]')
                     THEN t || '|' || r || '|' || issued_on END AS key FROM n)
"""

FORGED_RECEIPTS_SQL = f"""
WITH {_RECEIPTS_SQL},
c AS (SELECT key, report_id, submitted_by, total FROM k JOIN reports USING (report_id) WHERE key IS NOT NULL AND submitted_by IS NOT NULL),
s AS (SELECT key, COUNT(DISTINCT total) > 1 AS differ FROM c GROUP BY key HAVING COUNT(DISTINCT submitted_by) > 1)
SELECT a.report_id, a.submitted_by, COUNT(DISTINCT a.key) AS shared_receipts,
       COUNT(DISTINCT b.submitted_by) FILTER (WHERE b.submitted_by <> a.submitted_by) AS other_submitters,
       COUNT(DISTINCT b.report_id) FILTER (WHERE b.submitted_by <> a.submitted_by) AS other_claims, bool_or(differ) AS totals_differ
FROM c a JOIN s USING (key) JOIN c b USING (key) GROUP BY a.report_id, a.submitted_by
"""


def receipt_mismatches(reports: DataFrame, receipts: DataFrame) -> DataFrame:
    """Claims that their receipts don't bear out, with a code for each mismatch."""
    rows = receipts.select("report_id", F.coalesce(receipt_key(), F.concat(F.lit("row "), F.col("receipt_id"))).alias("key"), "total", "issued_on")
    single = rows.groupBy("report_id", "key").agg(F.max("total").alias("total"), F.max("issued_on").alias("issued_on"))  # rows of a key share the day
    shown = single.groupBy("report_id").agg(
        F.count("*").alias("receipts"), F.when(F.count("total") == F.count("*"), F.sum("total")).cast("decimal(28,2)").alias("receipt_total"),
        F.collect_set("issued_on").alias("days"), F.count_if(F.col("issued_on").isNull()).alias("undated"))
    j = reports.select("report_id", "amount", "is_affidavit", "purchase_date").join(shown, "report_id", "left")
    count = F.coalesce("receipts", F.lit(0)).cast("long")
    bears_date = F.coalesce(F.array_contains("days", F.col("purchase_date")), F.lit(False))
    codes = {"no_document": (count == 0) & ~F.col("is_affidavit"), "needless_affidavit": (count > 0) & F.col("is_affidavit"),
             "amount_above_receipts": F.col("amount") > F.col("receipt_total"),
             "wrong_date": (count > 0) & (F.col("undated") == 0) & ~bears_date}
    mismatches = F.array_compact(F.array(*[F.when(found, code) for code, found in codes.items()]))
    return j.select("report_id", "amount", count.alias("receipts"), "receipt_total", mismatches.alias("mismatches")).where(F.size("mismatches") > 0)


RECEIPT_MISMATCHES_SQL = f"""
WITH {_RECEIPTS_SQL},
g AS (SELECT report_id, COALESCE(key, 'row ' || receipt_id) AS key, MAX(total) AS total FROM k GROUP BY ALL),
s AS (SELECT report_id, COUNT(*) AS receipts, CASE WHEN COUNT(total) = COUNT(*) THEN CAST(SUM(total) AS DECIMAL(28,2)) END AS receipt_total
      FROM g GROUP BY report_id),
d AS (SELECT p.report_id, bool_and(issued_on IS NOT NULL) AND NOT COALESCE(bool_or(issued_on = purchase_date), false) AS wrong
      FROM reports p JOIN receipts USING (report_id) GROUP BY p.report_id),
m AS (SELECT p.report_id, amount, COALESCE(receipts, 0) AS receipts, receipt_total, list_filter([
        CASE WHEN receipts IS NULL AND NOT is_affidavit THEN 'no_document' END,
        CASE WHEN receipts IS NOT NULL AND is_affidavit THEN 'needless_affidavit' END,
        CASE WHEN amount > receipt_total THEN 'amount_above_receipts' END, CASE WHEN wrong THEN 'wrong_date' END], lambda x: x IS NOT NULL) AS mismatches
      FROM reports p LEFT JOIN s USING (report_id) LEFT JOIN d USING (report_id))
SELECT * FROM m WHERE len(mismatches) > 0
"""
