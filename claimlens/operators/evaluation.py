"""Evaluation of scored claims: confusion counts, metrics, ROC and PR curves.

Every operator takes any table of (model, label, probability) rows, so it
works for held-out predictions of any model.  Rows are first reduced to one
row per (model, distinct score) with label counts; curves are running sums
over that table computed with range partitioning (no single-task window),
and areas use integer counts so ties earn exactly half credit.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import policy
from claimlens.plans.ranking import with_running_sums

DEFAULT_THRESHOLD = 0.40
AUDIT_RAW_SCORE = 70


def pct_half_up(num: str, den: str, decimals: int = 2) -> Column:
    """100 x num / den rounded half up, exact on non-negative integer counts (integer
    division, no floating point); 0 when den is 0.  ``num`` and ``den`` are SQL
    expressions over count columns."""
    scale = 10 ** decimals
    exact = F.expr(f"(({200 * scale} * ({num}) + ({den})) div (2 * ({den})))") / F.lit(float(scale))
    return F.when(F.expr(f"({den}) > 0"), exact.cast("double")).otherwise(F.lit(0.0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def predict_flags(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flag each scored claim whose probability reaches the threshold (equal counts)."""
    return predictions.select("id", "model", "probability",
                              (F.col("probability") >= F.lit(threshold)).alias("flagged"))


def confusion_matrix(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """TP, TN, FP, FN per model in one pass."""
    flagged = F.col("probability") >= F.lit(threshold)
    pos, neg = F.col("label") == 1, F.col("label") == 0
    return predictions.groupBy("model").agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(~flagged & neg).alias("tn"),
        F.count_if(flagged & neg).alias("fp"), F.count_if(~flagged & pos).alias("fn"))


def score_counts(predictions: DataFrame) -> DataFrame:
    """One row per (model, distinct probability) with positive and negative counts."""
    return predictions.groupBy("model", F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0).cast("long").alias("neg"))


def _curve_points(predictions: DataFrame) -> DataFrame:
    counts = score_counts(predictions)
    run = with_running_sums(counts, ["model"], [F.col("threshold").desc()], ["pos", "neg"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return run.join(F.broadcast(totals), "model")


def roc_curve(predictions: DataFrame) -> DataFrame:
    """FPR and TPR at every distinct score (descending) after an origin point at position 0."""
    pts = _curve_points(predictions)
    fpr = F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N"))
    tpr = F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P"))
    body = pts.select("model", F.col("_seq").alias("position"), "threshold", fpr.alias("fpr"), tpr.alias("tpr"))
    totals = predictions.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("P"),
                                              F.count_if(F.col("label") == 0).alias("N"))
    origin = totals.select("model", F.lit(0).cast("long").alias("position"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(body)


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Area under the ROC curve with ties earning half credit (Mann-Whitney form)."""
    pts = _curve_points(predictions)
    # Each negative at score s wins against positives strictly above s and ties half with those at s.
    pairs = F.col("neg").cast("decimal(38,0)") * (F.lit(2) * (F.col("cum_pos") - F.col("pos")) + F.col("pos"))
    agg = pts.groupBy("model").agg(F.sum(pairs).alias("_twice_wins"), F.first("P").alias("positives"),
                                   F.first("N").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_twice_wins").cast("double")
                 / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select("model", auc.alias("auc"), F.col("positives").cast("long"), F.col("negatives").cast("long"))


def pr_curve(predictions: DataFrame) -> DataFrame:
    """Precision, recall and F1 with each distinct score used as the threshold."""
    pts = _curve_points(predictions)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, F.col("P"))
    out = pts.select("model", "threshold", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def best_threshold(pr: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per model: the F1-maximizing threshold (lowest on ties) and F1 at the default cut."""
    best = F.max(F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")))
    at_default = F.min(F.when(F.col("threshold") >= F.lit(default), F.struct("threshold", "f1")))
    agg = pr.groupBy("model").agg(best.alias("_b"), at_default.alias("_d"))
    return agg.select("model", (-F.col("_b.neg_t")).alias("threshold"), F.col("_b.f1").alias("best_f1"),
                      F.col("_d.f1").alias("default_f1"))


def binary_metrics(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Accuracy, recall, per-class precision, F1, AUC, counts and error rates per model."""
    cm = confusion_matrix(predictions, threshold)
    auc = roc_auc(predictions).select("model", "auc")
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    total = tp + tn + fp + fn
    auc_pct = F.round(F.col("auc") * F.lit(100.0), 2)
    return cm.join(auc, "model", "left").select(
        "model",
        pct_half_up("tp + tn", "tp + tn + fp + fn").alias("accuracy"),
        pct_half_up("tp", "tp + fn").alias("recall"),
        pct_half_up("tn", "tn + fn").alias("precision_0"),
        pct_half_up("tp", "tp + fp").alias("precision_1"),
        pct_half_up("2 * tp", "2 * tp + fp + fn").alias("f1"),
        auc_pct.alias("auc"),
        total.cast("long").alias("total"),
        (tp + fp).cast("long").alias("flagged"),
        (tn + fn).cast("long").alias("cleared"),
        pct_half_up("fn", "fn + tp").alias("fnr"),
        pct_half_up("fp", "fp + tn").alias("fpr"),
    )


def _row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
    return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                    recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                    support.cast("long").alias("support"))


def _class_rows(cm: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    total = tp + tn + fp + fn

    def f1(p: Column, r: Column) -> Column:
        return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = (tp + fn), (tn + fp)
    base = cm.select("model", "cut", "threshold",
                     p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_"), s1.alias("s1"),
                     total.alias("n"), _ratio(tp + tn, total).alias("acc"))
    c0, c1 = F.col("s0").cast("double"), F.col("s1").cast("double")
    n = F.col("n").cast("double")

    def wavg(a: str, b: str) -> Column:
        return F.when(F.col("n") > 0, (F.col(a) * c0 + F.col(b) * c1) / n).otherwise(F.lit(0.0))

    rows = F.array(
        _row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        _row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        _row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        _row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
             (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        _row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1_"), F.col("n")),
    )
    return base.select("model", "cut", "threshold", F.inline(rows)).select(
        "model", "cut", "threshold", "row", "precision", "recall", "f1", F.col("support").cast("long"))


def classification_report(predictions: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages,
    at the default cut and at each model's best-F1 threshold."""
    best = best_threshold(pr_curve(predictions), default).select("model", F.col("threshold").alias("_best"))
    cuts = best.select("model", F.array(
        F.struct(F.lit("default").alias("cut"), F.lit(default).alias("threshold")),
        F.struct(F.lit("best").alias("cut"), F.col("_best").alias("threshold"))).alias("_cuts")).select(
        "model", F.inline("_cuts"))
    flagged = F.col("probability") >= F.col("threshold")
    pos, neg = F.col("label") == 1, F.col("label") == 0
    cm = predictions.join(F.broadcast(cuts), "model").groupBy("model", "cut", "threshold").agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(~flagged & neg).alias("tn"),
        F.count_if(flagged & neg).alias("fp"), F.count_if(~flagged & pos).alias("fn"))
    return _class_rows(cm)


COMPARED_METRICS = ["accuracy", "recall", "precision_0", "precision_1", "f1", "auc", "fnr", "fpr"]
LOWER_IS_BETTER = {"fnr", "fpr"}


def compare_models(metrics: DataFrame, main: str = "boosted", baseline: str = "tree") -> DataFrame:
    """Metric-by-metric comparison of the main model against the baseline, with winners."""
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in COMPARED_METRICS)
    long = metrics.where(F.col("model").isin(main, baseline)).selectExpr(
        "model", f"stack({len(COMPARED_METRICS)}, {stack}) AS (metric, value)")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("model") == main, F.col("value"))).alias(main),
        F.max(F.when(F.col("model") == baseline, F.col("value"))).alias(baseline))
    a, b = F.col(main), F.col(baseline)
    lower = F.col("metric").isin(list(LOWER_IS_BETTER))
    main_wins = F.when(lower, a < b).otherwise(a > b)
    winner = F.when(a.isNull() | b.isNull(), F.lit(None).cast("string")).when(main_wins, main).otherwise(baseline)
    return wide.select("metric", a.alias("boosted"), b.alias("tree"), (a - b).alias("difference"),
                       winner.alias("winner"))


def business_impact(predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Share sent to audit by raw score (100 x p >= 70) and left to standard review, with error rates."""
    audit = F.col("probability") * F.lit(100.0) >= F.lit(float(AUDIT_RAW_SCORE))
    flagged = F.col("probability") >= F.lit(threshold)
    pos, neg = F.col("label") == 1, F.col("label") == 0
    agg = predictions.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(audit).alias("_a"),
        F.count_if(flagged & pos).alias("tp"), F.count_if(~flagged & neg).alias("tn"),
        F.count_if(flagged & neg).alias("fp"), F.count_if(~flagged & pos).alias("fn"))
    rows = F.col("rows")
    return agg.select(
        "model", rows.cast("long").alias("rows"),
        pct_half_up("_a", "rows", 1).alias("audit_share"),
        pct_half_up("rows - _a", "rows", 1).alias("standard_share"),
        pct_half_up("fn", "fn + tp").alias("fnr"),
        pct_half_up("fp", "fp + tn").alias("fpr"))


# ---------------------------------------------------------------- reference SQL

_COUNTS_SQL = """
s AS (SELECT model, probability AS t, COUNT(*) FILTER (WHERE label = 1) AS pos,
             COUNT(*) FILTER (WHERE label = 0) AS neg FROM predictions GROUP BY 1, 2),
tot AS (SELECT model, SUM(pos) AS P, SUM(neg) AS N FROM s GROUP BY 1),
c AS (SELECT model, t, pos, neg, SUM(pos) OVER w AS cp, SUM(neg) OVER w AS cn, row_number() OVER w AS i
      FROM s WINDOW w AS (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING))"""

ROC_CURVE_SQL = f"""
WITH {_COUNTS_SQL}
SELECT model, CAST(0 AS BIGINT) AS position, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT c.model, i, t, CASE WHEN N > 0 THEN cn / N END, CASE WHEN P > 0 THEN cp / P END
FROM c JOIN tot USING (model)
"""

ROC_AUC_SQL = """
SELECT a.model,
  CASE WHEN P > 0 AND N > 0 THEN
    CAST((SELECT COUNT(*) FILTER (WHERE p.probability > n.probability)
               + 0.5 * COUNT(*) FILTER (WHERE p.probability = n.probability)
          FROM predictions p, predictions n
          WHERE p.model = a.model AND n.model = a.model AND p.label = 1 AND n.label = 0) AS DOUBLE) / (P * N)
  END AS auc, P AS positives, N AS negatives
FROM (SELECT model, COUNT(*) FILTER (WHERE label = 1) AS P, COUNT(*) FILTER (WHERE label = 0) AS N
      FROM predictions GROUP BY model) a
"""

PR_CURVE_SQL = f"""
WITH {_COUNTS_SQL},
p AS (SELECT c.model, t AS threshold, cp / (cp + cn) AS precision,
             CASE WHEN P > 0 THEN cp / P ELSE 0.0 END AS recall FROM c JOIN tot USING (model))
SELECT model, threshold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM p
"""

BEST_THRESHOLD_SQL = f"""
WITH pr AS ({PR_CURVE_SQL})
SELECT model, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS best_f1,
       arg_min(f1, threshold) FILTER (WHERE threshold >= 0.4) AS default_f1
FROM pr GROUP BY model
"""


def _pct_sql(num: str, den: str, decimals: int = 2) -> str:
    scale = 10 ** decimals
    return f"CASE WHEN ({den}) > 0 THEN ((({200 * scale} * ({num}) + ({den})) // (2 * ({den}))) / {scale}.0) ELSE 0.0 END"


CONFUSION_MATRIX_SQL = """
SELECT model, COUNT(*) FILTER (WHERE probability >= 0.4 AND label = 1) AS tp,
       COUNT(*) FILTER (WHERE probability < 0.4 AND label = 0) AS tn,
       COUNT(*) FILTER (WHERE probability >= 0.4 AND label = 0) AS fp,
       COUNT(*) FILTER (WHERE probability < 0.4 AND label = 1) AS fn
FROM predictions GROUP BY model
"""

PREDICT_FLAGS_SQL = "SELECT id, model, probability, probability >= 0.4 AS flagged FROM predictions"

BINARY_METRICS_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}), a AS ({ROC_AUC_SQL})
SELECT cm.model, {_pct_sql('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_pct_sql('tp', 'tp + fn')} AS recall,
       {_pct_sql('tn', 'tn + fn')} AS precision_0, {_pct_sql('tp', 'tp + fp')} AS precision_1,
       {_pct_sql('2 * tp', '2 * tp + fp + fn')} AS f1, round(a.auc * 100.0, 2) AS auc,
       tp + tn + fp + fn AS total, tp + fp AS flagged, tn + fn AS cleared,
       {_pct_sql('fn', 'fn + tp')} AS fnr, {_pct_sql('fp', 'fp + tn')} AS fpr
FROM cm LEFT JOIN a USING (model)
"""

COMPARE_MODELS_SQL = f"""
WITH m AS ({BINARY_METRICS_SQL}),
l AS (UNPIVOT m ON accuracy, recall, precision_0, precision_1, f1, auc, fnr, fpr INTO NAME metric VALUE value),
w AS (SELECT metric, max(value) FILTER (WHERE model = 'boosted') AS boosted,
             max(value) FILTER (WHERE model = 'tree') AS tree FROM l GROUP BY metric)
SELECT metric, boosted, tree, boosted - tree AS difference,
  CASE WHEN boosted IS NULL OR tree IS NULL THEN NULL
       WHEN metric IN ('fnr', 'fpr') THEN CASE WHEN boosted < tree THEN 'boosted' ELSE 'tree' END
       ELSE CASE WHEN boosted > tree THEN 'boosted' ELSE 'tree' END END AS winner
FROM w
"""

BUSINESS_IMPACT_SQL = f"""
WITH a AS (SELECT model, COUNT(*) AS rows, COUNT(*) FILTER (WHERE probability * 100.0 >= 70) AS au,
  COUNT(*) FILTER (WHERE probability >= 0.4 AND label = 1) AS tp,
  COUNT(*) FILTER (WHERE probability < 0.4 AND label = 0) AS tn,
  COUNT(*) FILTER (WHERE probability >= 0.4 AND label = 0) AS fp,
  COUNT(*) FILTER (WHERE probability < 0.4 AND label = 1) AS fn FROM predictions GROUP BY model)
SELECT model, rows, {_pct_sql('au', 'rows', 1)} AS audit_share, {_pct_sql('rows - au', 'rows', 1)} AS standard_share,
       {_pct_sql('fn', 'fn + tp')} AS fnr, {_pct_sql('fp', 'fp + tn')} AS fpr
FROM a
"""


def policy_backtest(predictions: DataFrame, claims: DataFrame) -> DataFrame:
    """Audit flags and reviews of the whole risk decision on labelled claims, with all rules ('none' left out) and without each.

    ``claims`` are the labelled training claims that the predictions are about; their stored signals are read."""
    p = predictions.join(claims.drop("label").withColumnRenamed("exp_id", "id"), "id").withColumn("_raw", F.lit(100.0) * F.col("probability"))
    rules = [replace(r, fires=F.col("is_weekend")) if r.rule_id == "weekend" else r
             for r in policy.policy_rules(purchase_date=F.lit(None).cast("date"))]
    rules.append(policy.model_bridge_rule("_raw"))
    variants = {"none": rules} | {out.rule_id: [r for r in rules if r is not out] for out in rules}
    finals = {name: policy.capped_score("_raw", policy.rule_points(kept)) for name, kept in variants.items()}
    # One aggregation for all variants: each row is read once.
    p = p.withColumns({f"_{name}": final for name, final in finals.items()})

    def counts(name: str) -> Column:
        final, risky = F.col(f"_{name}"), F.col("label") == 1
        audit = final >= policy.AUDIT_AT
        return F.struct(F.lit(name).alias("without_rule"), F.count("*").alias("claims"), F.count_if(audit).alias("audit_flags"),
                        F.count_if((final >= policy.REVIEW_AT) & ~audit).alias("reviews"), F.count_if(audit & risky).alias("_hits"),
                        F.count_if(risky).alias("_risky"))

    rows = p.groupBy("model").agg(F.array(*map(counts, variants)).alias("_rows")).select("model", F.inline("_rows"))
    return rows.select("model", "without_rule", "claims", "audit_flags", "reviews",
                       F.try_divide(F.col("_hits").cast("double"), "audit_flags").alias("precision"),
                       F.try_divide(F.col("_hits").cast("double"), "_risky").alias("recall"))


POLICY_BACKTEST_SQL = """
WITH p AS (SELECT p.model, p.label, 100.0 * p.probability AS raw, t.* EXCLUDE (label) FROM predictions p JOIN training_claims t ON p.id = t.exp_id),
r AS (SELECT model, label, raw, MAP {'no_receipt': CASE WHEN is_affidavit THEN 15 ELSE 0 END, 'future': CASE WHEN gap_days < 0 THEN 25 ELSE 0 END,
    'same_day': CASE WHEN gap_days = 0 THEN 25 ELSE 0 END, 'late': CASE WHEN gap_days > 60 THEN 15 ELSE 0 END,
    'weekend': CASE WHEN is_weekend THEN 20 ELSE 0 END, 'meals_limit': CASE WHEN category_id = 1 AND amount > 5000 THEN 20 ELSE 0 END,
    'round_amount': CASE WHEN is_round THEN 15 ELSE 0 END,
    'high_value': CASE WHEN amount >= 100000 THEN 25 WHEN amount >= 50000 THEN 15 ELSE 0 END,
    'model_bridge': CASE WHEN raw >= 40 THEN 30 ELSE 0 END} AS points FROM p),
v AS (SELECT unnest(['none', 'no_receipt', 'future', 'same_day', 'late', 'weekend', 'meals_limit', 'round_amount', 'high_value', 'model_bridge']) AS without_rule),
f AS (SELECT model, label, without_rule, least(raw + list_sum(map_values(points)) - COALESCE(points[without_rule], 0), 100) AS final FROM r, v)
SELECT model, without_rule, COUNT(*) AS claims, COUNT(*) FILTER (WHERE final >= 70) AS audit_flags,
       COUNT(*) FILTER (WHERE final >= 40 AND final < 70) AS reviews,
       COUNT(*) FILTER (WHERE final >= 70 AND label = 1) / NULLIF(CAST(COUNT(*) FILTER (WHERE final >= 70) AS DOUBLE), 0) AS precision,
       COUNT(*) FILTER (WHERE final >= 70 AND label = 1) / NULLIF(CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE), 0) AS recall
FROM f GROUP BY model, without_rule
"""
