"""Profiles of the training table: shape, classes, flag rates, correlations, box statistics.

Each profile is one aggregation pass (several aggregates share the scan);
per-group quantiles use the scalable exact quantile helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import signals
from claimlens.plans.materialize import cut_lineage
from claimlens.plans.quantiles import quantiles_of_counts, value_counts


def dataset_profile(claims: DataFrame) -> DataFrame:
    """Row count, column count and number of missing cells (NaN counts as missing)."""
    missing = []
    for f in claims.schema.fields:
        c = F.col(f.name)
        cond = c.isNull() | F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        missing.append(F.count_if(cond))
    total = missing[0]
    for m in missing[1:]:
        total = total + m
    return claims.agg(F.count(F.lit(1)).alias("rows"), total.cast("bigint").alias("missing_cells")).select(
        "rows", F.lit(len(claims.columns)).alias("columns"), "missing_cells")


def dataset_profile_sql(columns: list[str]) -> str:
    miss = " + ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in columns)
    return (f"SELECT COUNT(*) AS rows, CAST({len(columns)} AS INTEGER) AS columns, "
            f"CAST({miss} AS BIGINT) AS missing_cells FROM training_claims")


def class_distribution(claims: DataFrame) -> DataFrame:
    """Claims and their percentage per label."""
    counts = claims.groupBy("label").agg(F.count(F.lit(1)).alias("claims"))
    total = F.sum("claims").over(Window.partitionBy(F.lit(1)))
    return counts.select("label", "claims", (F.lit(100.0) * F.col("claims") / total).alias("pct"))


CLASS_DISTRIBUTION_SQL = """
SELECT label, COUNT(*) AS claims, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct FROM training_claims GROUP BY label
"""


def amount_by_class(claims: DataFrame) -> DataFrame:
    """Mean amount of each label and the largest amount."""
    return claims.agg(
        F.avg(F.when(F.col("label") == 0, F.col("amount").cast("double"))).alias("mean_amount_0"),
        F.avg(F.when(F.col("label") == 1, F.col("amount").cast("double"))).alias("mean_amount_1"),
        F.max("amount").alias("max_amount"))


AMOUNT_BY_CLASS_SQL = """
SELECT CAST(AVG(amount) FILTER (WHERE label = 0) AS DOUBLE) AS mean_amount_0,
       CAST(AVG(amount) FILTER (WHERE label = 1) AS DOUBLE) AS mean_amount_1, MAX(amount) AS max_amount
FROM training_claims
"""

FLAGS = ["is_affidavit", "is_weekend", "is_round", "high_amount_no_receipt"]


def flag_anomaly_rates(claims: DataFrame) -> DataFrame:
    """Positive-label rate among claims carrying each risk flag, beside the overall rate."""
    df = claims.withColumn("high_amount_no_receipt",
                           signals.high_amount_no_receipt("amount", "is_affidavit"))
    pos = F.col("label") == 1
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(pos).alias("_p")]
    for f in FLAGS:
        aggs += [F.count_if(F.col(f)).alias(f"n_{f}"), F.count_if(F.col(f) & pos).alias(f"p_{f}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f}', n_{f}, p_{f}" for f in FLAGS)
    long = wide.selectExpr("_n", "_p", f"stack({len(FLAGS)}, {stack}) AS (flag, flagged, _fp)")
    rate = F.when(F.col("flagged") > 0, F.lit(100.0) * F.col("_fp") / F.col("flagged"))
    overall = F.when(F.col("_n") > 0, F.lit(100.0) * F.col("_p") / F.col("_n"))
    out = long.select("flag", F.col("flagged").cast("bigint"), rate.alias("positive_rate"),
                      overall.alias("overall_rate"))
    band = (F.when(F.col("positive_rate").isNull(), F.lit(None).cast("string"))
            .when(F.col("positive_rate") > 80, "severe").when(F.col("positive_rate") > 50, "elevated")
            .otherwise("normal"))
    return out.withColumn("band", band)


FLAG_ANOMALY_RATES_SQL = """
WITH t AS (SELECT *, amount > 10000 AND is_affidavit AS high_amount_no_receipt FROM training_claims),
o AS (SELECT 100.0 * COUNT(*) FILTER (WHERE label = 1) / COUNT(*) AS overall_rate FROM t),
f AS (
  SELECT 'is_affidavit' AS flag, COUNT(*) FILTER (WHERE is_affidavit) AS flagged,
         COUNT(*) FILTER (WHERE is_affidavit AND label = 1) AS p FROM t
  UNION ALL SELECT 'is_weekend', COUNT(*) FILTER (WHERE is_weekend), COUNT(*) FILTER (WHERE is_weekend AND label = 1) FROM t
  UNION ALL SELECT 'is_round', COUNT(*) FILTER (WHERE is_round), COUNT(*) FILTER (WHERE is_round AND label = 1) FROM t
  UNION ALL SELECT 'high_amount_no_receipt', COUNT(*) FILTER (WHERE high_amount_no_receipt),
         COUNT(*) FILTER (WHERE high_amount_no_receipt AND label = 1) FROM t)
SELECT flag, flagged, CASE WHEN flagged > 0 THEN 100.0 * p / flagged END AS positive_rate, overall_rate,
       CASE WHEN flagged = 0 THEN NULL WHEN 100.0 * p / flagged > 80 THEN 'severe'
            WHEN 100.0 * p / flagged > 50 THEN 'elevated' ELSE 'normal' END AS band
FROM f, o
"""


def label_correlations(frame: DataFrame) -> DataFrame:
    """Pearson correlation of each model feature with the label, ranked by signed value.

    ``frame`` holds the 11 model features as numbers and ``label``."""
    feats = signals.MODEL_FEATURES
    wide = frame.agg(*[F.corr(F.col(f).cast("double"), F.col("label").cast("double")).alias(f) for f in feats])
    stack = ", ".join(f"'{f}', `{f}`" for f in feats)
    long = wide.selectExpr(f"stack({len(feats)}, {stack}) AS (feature, correlation)")
    clean = long.select("feature", F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("correlation").desc_nulls_last(), F.col("feature"))
    return clean.select("feature", "correlation", F.row_number().over(w).cast("int").alias("position"))


def box_stats(claims: DataFrame) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts of
    amount and gap days for each label."""
    long = claims.select("label", F.inline(F.array(
        F.struct(F.lit("amount").alias("measure"), F.col("amount").cast("double").alias("value")),
        F.struct(F.lit("gap_days").alias("measure"), F.col("gap_days").cast("double").alias("value")))))
    # Everything below follows from how often each value comes, so the claims are read once.
    counts = cut_lineage(value_counts(long, ["label", "measure"], "value"))
    q = quantiles_of_counts(counts, ["label", "measure"], "value", [0.25, 0.5, 0.75]).select(
        "label", "measure", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    fences = q.select("label", "measure", "q1", "median", "q3",
                      (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("value")
    stats = counts.join(F.broadcast(fences), ["label", "measure"]).groupBy(
        "label", "measure").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_cnt")).otherwise(0)).alias("outliers"))
    return fences.join(stats, ["label", "measure"]).select(
        "label", "measure", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("bigint"))


BOX_STATS_SQL = """
WITH l AS (SELECT label, 'amount' AS measure, CAST(amount AS DOUBLE) AS value FROM training_claims
           UNION ALL SELECT label, 'gap_days', CAST(gap_days AS DOUBLE) FROM training_claims),
q AS (SELECT label, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM l WHERE value IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.label, f.measure, q1, median, q3, MIN(value) FILTER (WHERE value >= lo) AS lower_whisker,
       MAX(value) FILTER (WHERE value <= hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN l ON f.label IS NOT DISTINCT FROM l.label AND f.measure = l.measure AND l.value IS NOT NULL
GROUP BY f.label, f.measure, q1, median, q3
"""

LABEL_CORRELATIONS_SQL = """
WITH t AS (SELECT label, CASE WHEN amount > -1 THEN ln(1 + CAST(amount AS DOUBLE)) END AS log_amount,
  CAST(gap_days AS DOUBLE) AS gap_days, gap_days / 60.0 AS gap_ratio, CAST(is_affidavit AS DOUBLE) AS is_affidavit,
  CAST(category_id AS DOUBLE) AS category_id, CAST(dept_id AS DOUBLE) AS dept_id,
  CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(is_round AS DOUBLE) AS is_round,
  CAST(amount > 10000 AND is_affidavit AS DOUBLE) AS high_amount_no_receipt,
  CAST(CASE WHEN amount >= 100000 THEN 4 WHEN amount >= 50000 THEN 3 WHEN amount >= 5000 THEN 2
            WHEN amount >= 1000 THEN 1 ELSE 0 END AS DOUBLE) AS amount_tier,
  CAST(gap_days = 0 AND is_affidavit AS DOUBLE) AS same_day_no_receipt FROM training_claims),
c AS (SELECT unnest(['log_amount', 'gap_days', 'gap_ratio', 'is_affidavit', 'category_id', 'dept_id', 'is_weekend', 'is_round', 'high_amount_no_receipt', 'amount_tier', 'same_day_no_receipt']) AS feature, unnest([corr(log_amount, label), corr(gap_days, label), corr(gap_ratio, label), corr(is_affidavit, label), corr(category_id, label), corr(dept_id, label), corr(is_weekend, label), corr(is_round, label), corr(high_amount_no_receipt, label), corr(amount_tier, label), corr(same_day_no_receipt, label)]) AS correlation FROM t),
d AS (SELECT feature, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM c)
SELECT feature, correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER) AS position
FROM d
"""
