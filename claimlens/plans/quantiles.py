"""Exact quantiles that scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory.  ``exact_quantiles`` instead counts distinct values, turns the
counts into running totals with range partitioning (so a large group spans
many tasks), and picks the order statistics by joining a tiny table of target
ranks.  Quantiles interpolate linearly at position (n - 1) x p, 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.plans.ranking import with_running_sums


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """One row per group with ``n`` and a column ``q_<i>`` per probability (null on empty groups)."""
    return quantiles_of_counts(value_counts(df, keys, value), keys, value, probs)


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often each value comes in its group, as ``_cnt``; nulls are left out."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def quantiles_of_counts(counts: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """``exact_quantiles`` of rows that ``value_counts`` has counted."""
    run = with_running_sums(counts, keys, [F.col(value).asc()], ["_cnt"])
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(p))
        targets.append(F.struct(F.lit(i).alias("_i"), F.floor(pos).cast("long").alias("_lo"),
                                F.ceil(pos).cast("long").alias("_hi"),
                                (pos - F.floor(pos)).alias("_frac")))
    tgt = sizes.select(*keys, "n", F.inline(F.array(*targets)))
    ranks = tgt.select(*keys, "_i", F.col("_lo").alias("_r"), F.lit("lo").alias("_side")).unionByName(
        tgt.select(*keys, "_i", F.col("_hi").alias("_r"), F.lit("hi").alias("_side")))
    # A distinct value covers 0-based ranks [cum - cnt, cum - 1].
    cover = (F.col("_r") >= F.col("cum__cnt") - F.col("_cnt")) & (F.col("_r") < F.col("cum__cnt"))
    picked = run.join(F.broadcast(ranks), keys).where(cover).select(*keys, "_i", "_side", F.col(value).alias("_v"))
    wide = picked.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"))
    q = (tgt.join(wide, keys + ["_i"], "left")
         .withColumn("_q", F.col("_vlo").cast("double")
                     + F.col("_frac") * (F.col("_vhi").cast("double") - F.col("_vlo").cast("double"))))
    out = q.groupBy(*keys).agg(F.first("n").alias("n"),
                               *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q_{i}")
                                 for i in range(len(probs))])
    return out
