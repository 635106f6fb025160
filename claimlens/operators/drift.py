"""How far the risk model's inputs have moved from its training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.plans.ranking import with_running_sums

MEASURED = ["amount", "gap_days"]
CODED = ["dept_id", "category_id", "is_affidavit", "is_weekend", "is_round"]
BINS = 10
#: Shares below this count as this, so that an empty bin has a finite weight.
LEAST_SHARE = 0.0001


def _tenths(training: DataFrame) -> dict[str, list]:
    """Per measured feature, its smallest value, the inner bin edges and its largest value.

    Edge k is the smallest value with at least k tenths of the rows at or below it."""
    values = training.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("decimal(18,2)").alias("x")) for c in MEASURED]))).where("x is not null")
    counts = values.groupBy("feature", "x").agg(F.count("*").alias("n"))
    total = counts.groupBy("feature").agg(F.sum("n").alias("m"))
    reached = with_running_sums(counts, ["feature"], [F.col("x")], ["n"]).join(F.broadcast(total), "feature")
    edges = [F.min(F.when(F.col("cum_n") * BINS >= F.col("m") * k, F.col("x"))).alias(f"e{k}") for k in range(1, BINS)]
    return {r.feature: list(r[1:]) for r in reached.groupBy("feature").agg(F.min("x").alias("low"), *edges, F.max("x").alias("high")).collect()}


def feature_drift(reports: DataFrame, training: DataFrame) -> DataFrame:
    """Per quarter and feature, the population stability index against the training claims, and the share of claims with
    values that training never saw."""
    tenths = _tenths(training)

    def binned(df: DataFrame, *keys: Column) -> DataFrame:
        """Counts per feature and bin, and how many values lie outside the training range."""
        bins = []
        for c in MEASURED:
            low, *edges, high = tenths.get(c, [None] * (BINS + 1))
            place = sum((F.when(F.col(c) > e, 1).otherwise(0) for e in sorted({e for e in edges if e is not None})), F.lit(0))
            outside = F.coalesce((F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high)), F.lit(low is None))
            bins.append(F.struct(F.lit(c).alias("feature"), place.cast("string").alias("bin"), outside.alias("outside")))
        bins += [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("none")).alias("bin"), F.lit(False).alias("outside"))
                 for c in CODED]
        names = ["quarter"] if keys else []
        return df.select(*keys, F.inline(F.array(*bins))).groupBy(*names, "feature", "bin").agg(
            F.count("*").alias("n"), F.count_if("outside").alias("outside"))

    now = binned(reports, F.trunc("submission_date", "quarter").alias("quarter"))
    before = binned(training).select("feature", "bin", F.col("n").alias("trained"))
    totals = now.groupBy("quarter", "feature").agg(F.sum("n").alias("claims"))
    trained = before.groupBy("feature").agg(F.sum("trained").alias("all_trained"))
    # Every bin of either side, for every quarter.
    bins = totals.join(before.select("feature", "bin"), "feature").select("quarter", "feature", "bin").unionByName(
        now.select("quarter", "feature", "bin")).distinct()
    rows = (bins.join(now, ["quarter", "feature", "bin"], "left").join(before, ["feature", "bin"], "left")
            .join(totals, ["quarter", "feature"]).join(trained, "feature", "left"))

    def share(part: str, whole: str) -> Column:
        return F.greatest(F.coalesce(F.col(part) / F.col(whole), F.lit(0.0)), F.lit(LEAST_SHARE))

    p, q = share("n", "claims"), share("trained", "all_trained")
    unseen = F.when(F.col("feature").isin(MEASURED), F.col("outside")).when(F.col("trained").isNull(), F.col("n"))
    return rows.groupBy("quarter", "feature").agg(
        F.first("claims").alias("claims"), F.sum((p - q) * F.log(p / q)).alias("psi"),
        (F.coalesce(F.sum(unseen), F.lit(0)) / F.first("claims")).alias("unseen_share"))
