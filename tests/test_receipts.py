"""Receipts shared between submitters, on small made-up claims with a very common receipt."""

import datetime as dt
from decimal import Decimal

import duckdb

from claimlens.operators.receipts import FORGED_RECEIPTS_SQL, forged_receipts

DAY = dt.date(2024, 5, 1)


def test_common_and_rare_receipts_together(spark):
    claims = [(i, i % 7 if i % 11 else None) for i in range(1, 200)]
    rows = [(i, "12-3", "OR 9", DAY) for i, _ in claims if i % 3]  # one receipt on most claims
    rows += [(i, " 12 3", f"x{i // 20}-1", DAY) for i, _ in claims if i % 2]  # others on a few, beside it or alone
    rows += [(i, "55", "or-9", DAY if i % 5 else None) for i, _ in claims if i < 60]
    rows += [(1, "12", "none", DAY), (2, "12", "none", DAY), (999, "12-3", "OR 9", DAY), (5, None, "1", DAY), (6, None, "1", DAY)]
    receipts = spark.createDataFrame([(n, *r, Decimal(10 + n % 2)) for n, r in enumerate(rows)],
                                     "receipt_id long, report_id long, seller_tax_id string, receipt_number string, issued_on date, total decimal(18,2)")
    reports = spark.createDataFrame(claims, "report_id long, submitted_by long")

    con = duckdb.connect()
    con.register("receipts", receipts.toPandas())
    con.register("reports", reports.toPandas().astype({"submitted_by": "Int64"}))
    want = con.execute(FORGED_RECEIPTS_SQL).fetchall()
    columns = ["report_id", "submitted_by", "shared_receipts", "other_submitters", "other_claims", "totals_differ"]
    assert sorted(map(tuple, forged_receipts(receipts, reports).select(columns).collect())) == sorted(want)
    assert len(want) > 100
