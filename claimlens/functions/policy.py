"""The expense policy: explainable point rules added to the model score.

Each rule is an id, a predicate and its points.  Fired rules come out as an
ordered ``array<string>`` and points as a plain sum of ``when`` terms, which
keeps scoring inside whole-stage code generation (no higher-order functions,
no Python).  Users may extend the policy by passing extra ``Rule`` objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.functions.signals import LATE_AFTER_DAYS, is_weekend_day

# Policy constants: meals per-claim limit, value thresholds, model bridge.
MEALS_CATEGORY_ID = 1
MEALS_LIMIT = 5000
HIGH_VALUE_MAJOR = 100000
HIGH_VALUE_MINOR = 50000
MODEL_BRIDGE_AT = 40
# Triage edges on the final 0..100 score.
AUDIT_AT = 70
REVIEW_AT = 40

TRIAGE_AUDIT = "AUDIT FLAG"
TRIAGE_REVIEW = "STANDARD REVIEW"
TRIAGE_LOW = "LOW RISK"


@dataclass(frozen=True)
class Rule:
    rule_id: str
    fires: Column
    points: Column


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def policy_rules(gap="gap_days", is_affidavit="is_affidavit", purchase_date="purchase_date",
                 category_id="category_id", amount="amount", is_round="is_round") -> list[Rule]:
    """The policy rules in the order they are listed when they fire."""
    g, amt = _c(gap), _c(amount)
    weekend = is_weekend_day(purchase_date)
    meals = (_c(category_id) == MEALS_CATEGORY_ID) & (amt > MEALS_LIMIT)
    high = amt >= HIGH_VALUE_MINOR
    return [
        Rule("no_receipt", _c(is_affidavit), F.lit(15)),
        Rule("future", g < 0, F.lit(25)),
        Rule("same_day", g == 0, F.lit(25)),
        Rule("late", g > LATE_AFTER_DAYS, F.lit(15)),
        Rule("weekend", weekend, F.lit(20)),
        Rule("meals_limit", meals, F.lit(20)),
        Rule("round_amount", _c(is_round), F.lit(15)),
        Rule("high_value", high, F.when(amt >= HIGH_VALUE_MAJOR, 25).otherwise(15)),
    ]


def model_bridge_rule(raw_score) -> Rule:
    """+30 when the raw model score alone reaches the bridge, so it ends as an audit flag."""
    return Rule("model_bridge", _c(raw_score) >= MODEL_BRIDGE_AT, F.lit(30))


def fired_rules(rules: list[Rule]) -> Column:
    """Ids of the rules that fire, in rule order, as ``array<string>``."""
    return F.array_compact(F.array(*[F.when(r.fires, F.lit(r.rule_id)) for r in rules]))


def rule_points(rules: list[Rule]) -> Column:
    """Uncapped sum of the points of the rules that fire (an int)."""
    total = None
    for r in rules:
        term = F.when(r.fires, r.points).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def capped_score(raw_score, points) -> Column:
    """min(raw + points, 100); a null raw score stays null (least() would not)."""
    raw = _c(raw_score).cast("double")
    return F.when(raw.isNotNull(), F.least(raw + _c(points), F.lit(100.0)))


def triage(score) -> Column:
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= AUDIT_AT, TRIAGE_AUDIT)
        .when(s >= REVIEW_AT, TRIAGE_REVIEW)
        .otherwise(TRIAGE_LOW)
    )


def score_with_model(raw_score, rules: list[Rule]) -> dict[str, Column]:
    """Policy plus model bridge over a raw 0..100 model score.

    Returns fired_rules, points, final_score (unrounded) and triage (from the
    unrounded score)."""
    all_rules = rules + [model_bridge_rule(raw_score)]
    pts = rule_points(all_rules)
    final = capped_score(raw_score, pts)
    return {
        "fired_rules": fired_rules(all_rules),
        "points": pts,
        "final_score": final,
        "triage": triage(final),
    }
