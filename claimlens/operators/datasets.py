"""Training data: feature table, weak and noisy labels, seeded splits and folds, class weights.

Randomness is derived from a hash of (seed, stream, exp_id), never from
``rand()``, so a split depends only on the seed and the rows' values, not on
how the table happens to be partitioned or ordered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import signals
from claimlens.plans.ranking import with_running_sums

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
FOLDS = 5
NOISE_SD = 0.3
FLIP_PROBABILITY = 0.04
WEAK_LABEL_AT_TENTHS = 30

TRAINING_TABLE_COLUMNS = [
    "dept_id", "category_id", "amount", "is_round", "is_affidavit", "gap_days", "is_weekend", "label",
    "log_amount", "gap_ratio", "high_amount_no_receipt", "amount_tier", "same_day_no_receipt",
]


def uniform(seed: int, stream: str, key: str = "exp_id") -> Column:
    """A uniform number in [0, 1) from a 53-bit slice of xxhash64(seed, stream, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col(key))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def training_feature_table(claims: DataFrame) -> DataFrame:
    """The 13-column training table (plus exp_id to identify rows); booleans as 0/1."""
    feats = claims.withColumns(signals.derived_features())
    as_int = ["is_round", "is_affidavit", "is_weekend", "high_amount_no_receipt", "same_day_no_receipt"]
    cols = [F.col("exp_id")]
    for c in TRAINING_TABLE_COLUMNS:
        if c == "amount":
            cols.append(F.col(c).cast("double").alias(c))
        elif c in as_int:
            cols.append(F.col(c).cast("int").alias(c))
        elif c == "amount_tier":
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return feats.select(*cols)


def model_frame(claims: DataFrame) -> DataFrame:
    """exp_id, label and the 11 model features as doubles (booleans as 0/1)."""
    feats = claims.withColumns(signals.derived_features())
    return feats.select("exp_id", "label", *[F.col(c).cast("double").alias(c) for c in signals.MODEL_FEATURES])


def weak_risk_tenths(amount="amount", is_affidavit="is_affidavit", gap="gap_days", is_weekend="is_weekend",
                     is_round="is_round", category_id="category_id") -> Column:
    """The weak risk sum in integer tenths (first match within each signal line)."""
    a = F.col(amount)
    parts = [
        F.when(a >= 100000, 35).when(a >= 50000, 20).when(a >= 10000, 8).otherwise(0),
        F.when(F.col(is_affidavit), F.when(a >= 10000, 25).when(a >= 1000, 15).otherwise(8)).otherwise(0),
        F.when(F.col(gap) == 0, 20).when(F.col(gap) > 45, 15).when(F.col(gap) > 30, 8).otherwise(0),
        F.when(F.col(is_weekend), 6).otherwise(0),
        F.when(F.col(is_round), 7).otherwise(0),
        F.when((F.col(category_id) == 1) & (a > 5000), 10).otherwise(0),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def weak_labels(claims: DataFrame) -> DataFrame:
    """Weak risk sum from fixed signal weights and the weak label (sum >= 3.0)."""
    t = weak_risk_tenths()
    return claims.select("exp_id", (t / F.lit(10.0)).alias("weak_risk"),
                         F.when(t >= WEAK_LABEL_AT_TENTHS, 1).otherwise(0).alias("weak_label"))


WEAK_LABELS_SQL = """
WITH t AS (SELECT exp_id,
  (CASE WHEN amount >= 100000 THEN 35 WHEN amount >= 50000 THEN 20 WHEN amount >= 10000 THEN 8 ELSE 0 END)
  + (CASE WHEN is_affidavit THEN CASE WHEN amount >= 10000 THEN 25 WHEN amount >= 1000 THEN 15 ELSE 8 END ELSE 0 END)
  + (CASE WHEN gap_days = 0 THEN 20 WHEN gap_days > 45 THEN 15 WHEN gap_days > 30 THEN 8 ELSE 0 END)
  + (CASE WHEN is_weekend THEN 6 ELSE 0 END) + (CASE WHEN is_round THEN 7 ELSE 0 END)
  + (CASE WHEN category_id = 1 AND amount > 5000 THEN 10 ELSE 0 END) AS tenths FROM training_claims)
SELECT exp_id, tenths / 10.0 AS weak_risk, CASE WHEN tenths >= 30 THEN 1 ELSE 0 END AS weak_label FROM t
"""


def noisy_labels(claims: DataFrame, seed: int = DEFAULT_SEED, noise_sd: float = NOISE_SD,
                 flip_probability: float = FLIP_PROBABILITY) -> DataFrame:
    """Weak risk plus Gaussian noise (Box-Muller over hashed uniforms) thresholded
    at 3.0, then each label flipped with a small probability."""
    t = weak_risk_tenths()
    u1 = F.lit(1.0) - uniform(seed, "noise-1")
    u2 = uniform(seed, "noise-2")
    noise = F.lit(noise_sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    flip = uniform(seed, "flip") < F.lit(flip_probability)
    out = claims.select("exp_id", (t / F.lit(10.0)).alias("weak_risk"), noise.alias("noise"), flip.alias("flipped"))
    base = F.when(F.col("weak_risk") + F.col("noise") >= 3.0, 1).otherwise(0)
    return out.withColumn("label_before_flip", base).withColumn(
        "noisy_label", F.when(F.col("flipped"), F.lit(1) - base).otherwise(base))


def _label_rank(claims: DataFrame, seed: int, stream: str) -> DataFrame:
    """Rows with their 1-based rank inside their label by a seeded hash order."""
    keyed = claims.select("exp_id", "label", F.xxhash64(F.lit(seed), F.lit(stream), F.col("exp_id")).alias("_h"))
    ranked = with_running_sums(keyed, ["label"], [F.col("_h").asc(), F.col("exp_id").asc()], [])
    return ranked.withColumnRenamed("_seq", "_rank")


def test_quotas(label_counts: dict, fraction: float) -> dict:
    """Test rows per label: floor(fraction x c) each, plus one for the labels with the
    largest remainders until the total is ceil(fraction x n)."""
    n = sum(label_counts.values())
    want = math.ceil(round(fraction * n, 9))
    quotas = {k: math.floor(round(fraction * c, 9)) for k, c in label_counts.items()}
    extra = want - sum(quotas.values())
    order = sorted(label_counts, key=lambda k: (-(fraction * label_counts[k] - quotas[k]), str(k)))
    for k in order[:max(extra, 0)]:
        quotas[k] += 1
    return quotas


def stratified_split(claims: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split keeping label proportions; exact per-label test counts."""
    counts = {r["label"]: r["n"] for r in claims.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(counts, test_fraction)
    quota_col = F.create_map(*[x for k, q in quotas.items() if k is not None for x in (F.lit(k), F.lit(q))])
    ranked = _label_rank(claims, seed, "split")
    is_test = F.col("_rank") <= F.coalesce(F.try_element_at(quota_col, F.col("label")), F.lit(0))
    return ranked.select("exp_id", "label", F.when(is_test, "test").otherwise("train").alias("split"))


def stratified_folds(claims: DataFrame, k: int = FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded k folds keeping label proportions: fold sizes within a label differ by at most one."""
    ranked = _label_rank(claims, seed, "folds")
    return ranked.select("exp_id", "label", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


def class_weights(claims: DataFrame) -> DataFrame:
    """Negatives, positives and the positive-class weight negatives / positives."""
    agg = claims.agg(F.count_if(F.col("label") == 0).alias("negatives"),
                     F.count_if(F.col("label") == 1).alias("positives"))
    return agg.select("negatives", "positives",
                      F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("pos_weight"))


CLASS_WEIGHTS_SQL = """
SELECT COUNT(*) FILTER (WHERE label = 0) AS negatives, COUNT(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN COUNT(*) FILTER (WHERE label = 1) > 0
            THEN COUNT(*) FILTER (WHERE label = 0) / COUNT(*) FILTER (WHERE label = 1) END AS pos_weight
FROM training_claims
"""

TRAINING_FEATURE_TABLE_SQL = """
SELECT exp_id, dept_id, category_id, CAST(amount AS DOUBLE) AS amount, CAST(is_round AS INTEGER) AS is_round,
       CAST(is_affidavit AS INTEGER) AS is_affidavit, gap_days, CAST(is_weekend AS INTEGER) AS is_weekend, label,
       CASE WHEN amount > -1 THEN ln(1 + CAST(amount AS DOUBLE)) END AS log_amount, gap_days / 60.0 AS gap_ratio,
       CAST(amount > 10000 AND is_affidavit AS INTEGER) AS high_amount_no_receipt,
       CAST(CASE WHEN amount >= 100000 THEN 4 WHEN amount >= 50000 THEN 3 WHEN amount >= 5000 THEN 2
                 WHEN amount >= 1000 THEN 1 ELSE 0 END AS INTEGER) AS amount_tier,
       CAST(gap_days = 0 AND is_affidavit AS INTEGER) AS same_day_no_receipt
FROM training_claims
"""

TRAINING_CLAIMS_COLUMNS = ["exp_id", "exp_date", "submitted_date", "dept_id", "category_id", "amount", "is_round",
                           "is_affidavit", "gap_days", "is_weekend", "label"]
