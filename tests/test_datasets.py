"""Training data: weak labels, seeded splits and folds, class weights, the feature table round trip."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.operators import datasets as ds
from claimlens.sources.tables import TRAINING_CLAIMS, Tables


def test_weak_risk_of_a_large_claim_without_receipt(spark):
    row = (1, None, None, 101, 4, Decimal("10000.00"), True, True, 3, False, 0)
    df = spark.createDataFrame([row], TRAINING_CLAIMS)
    r = ds.weak_labels(df).first()
    assert r.weak_risk == 4.0 and r.weak_label == 1  # 0.8 for the amount, 2.5 without a receipt, 0.7 round
    assert ds.weak_labels(df.withColumn("gap_days", F.lit(31))).first().weak_risk == 4.8


def test_split_keeps_label_counts_and_ignores_partitioning(spark, sf_mid):
    claims = Tables(spark, sf_mid).training_claims
    a = ds.stratified_split(claims)
    b = ds.stratified_split(claims.repartition(11).orderBy(F.rand(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = claims.count()
    test = a.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    for row in a.groupBy("label").agg(F.count("*").alias("c"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert math.floor(0.2 * row.c) <= row.t <= math.ceil(0.2 * row.c)


def test_folds_are_balanced_within_labels(spark, sf_mid):
    claims = Tables(spark, sf_mid).training_claims
    folds = ds.stratified_folds(claims)
    assert folds.count() == claims.count()
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in {r.label for r in sizes}:
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_quotas_hit_the_total(spark):
    q = ds.test_quotas({0: 1677, 1: 323}, 0.2)
    assert sum(q.values()) == 400 and q[1] in (64, 65)


def test_class_weight_is_negatives_over_positives(spark, sf_mid):
    r = ds.class_weights(Tables(spark, sf_mid).training_claims).first()
    assert r.pos_weight == r.negatives / r.positives


def test_noisy_labels_are_repeatable(spark, sf_small):
    claims = Tables(spark, sf_small).training_claims
    a = ds.noisy_labels(claims).orderBy("exp_id").collect()
    b = ds.noisy_labels(claims.repartition(3)).orderBy("exp_id").collect()
    assert a == b
    flipped = sum(r.flipped for r in a) / len(a)
    assert 0.01 < flipped < 0.08
