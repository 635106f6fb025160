"""Risk signals and model features of a claim, as Column expressions.

One definition serves training, batch scoring, streaming intake and edits, so
the model always sees features computed the same way.  All of these are
JVM-side expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model feature order: the three numeric features that get scaled come first.
NUMERIC_FEATURES = ["log_amount", "gap_days", "gap_ratio"]
PASSTHROUGH_FEATURES = [
    "is_affidavit", "category_id", "dept_id", "is_weekend", "is_round",
    "high_amount_no_receipt", "amount_tier", "same_day_no_receipt",
]
MODEL_FEATURES = NUMERIC_FEATURES + PASSTHROUGH_FEATURES

# Lower edges (inclusive) of amount tiers 1..4; below the first edge is tier 0.
AMOUNT_TIER_EDGES = [1000, 5000, 50000, 100000]
# Days after which a submission counts as late.
LATE_AFTER_DAYS = 60
# Amount above which a claim without a receipt counts as a high-amount one.
HIGH_AMOUNT_NO_RECEIPT = 10000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def gap_days(purchase_date, submission_date) -> Column:
    """Days from purchase to submission; negative for a future purchase."""
    return F.datediff(_c(submission_date), _c(purchase_date))


def is_weekend_day(day) -> Column:
    """True when the date is a Saturday or a Sunday."""
    return F.dayofweek(_c(day)).isin(1, 7)


def is_multiple_of(amount, unit: int) -> Column:
    """Exact decimal test: the amount is a whole multiple of ``unit`` (0 included)."""
    return (_c(amount) % F.lit(unit)) == 0


def log_amount(amount) -> Column:
    a = _c(amount).cast("double")
    return F.when(a > -1, F.log1p(a))


def gap_ratio(gap) -> Column:
    return _c(gap).cast("double") / F.lit(float(LATE_AFTER_DAYS))


def amount_tier(amount) -> Column:
    a = _c(amount)
    e1, e2, e3, e4 = AMOUNT_TIER_EDGES
    return (
        F.when(a.isNull(), F.lit(None).cast("int"))
        .when(a >= e4, 4)
        .when(a >= e3, 3)
        .when(a >= e2, 2)
        .when(a >= e1, 1)
        .otherwise(0)
    )


def high_amount_no_receipt(amount, is_affidavit) -> Column:
    return (_c(amount) > HIGH_AMOUNT_NO_RECEIPT) & _c(is_affidavit)


def same_day_no_receipt(gap, is_affidavit) -> Column:
    return (_c(gap) == 0) & _c(is_affidavit)


def derived_features(amount="amount", gap="gap_days", is_affidavit="is_affidavit") -> dict[str, Column]:
    """The five derived model features from amount, gap and the affidavit flag."""
    return {
        "log_amount": log_amount(amount),
        "gap_ratio": gap_ratio(gap),
        "high_amount_no_receipt": high_amount_no_receipt(amount, is_affidavit),
        "amount_tier": amount_tier(amount),
        "same_day_no_receipt": same_day_no_receipt(gap, is_affidavit),
    }


def submit_signals(purchase_date="purchase_date", submission_date="submission_date",
                   amount="amount", has_receipt="has_receipt") -> dict[str, Column]:
    """Signals as the submit form derives them: gap from the submission date,
    weekend from the purchase date, round as a multiple of 500."""
    return {
        "gap_days": gap_days(purchase_date, submission_date),
        "is_weekend": is_weekend_day(purchase_date),
        "is_round": is_multiple_of(amount, 500),
        "is_affidavit": ~_c(has_receipt),
    }


def edit_signals(edit_date, purchase_date="purchase_date", amount="amount",
                 has_receipt="has_receipt") -> dict[str, Column]:
    """Signals as the edit screen derives them: gap and the model's weekend flag
    from the edit date, round as a multiple of 100."""
    return {
        "gap_days": gap_days(purchase_date, edit_date),
        "is_weekend": is_weekend_day(edit_date),
        "is_round": is_multiple_of(amount, 100),
        "is_affidavit": ~_c(has_receipt),
    }


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day) -> Column:
    """00:00 UTC of a date, as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_c(day)).cast("long") * F.lit(86_400))
