"""The risk models: a class-weighted boosted-tree model and a baseline tree.

Both are ``pyspark.ml`` pipelines: scale the three numeric features (fitted on
the training rows only), fill missing values with a sentinel (trees route it
to its own side of a split), assemble the 11 features in model order, and
fit an MLlib tree learner.  The whole pipeline saves and loads as one object.

The boosted learner passes over its rows some 2,000 times, so on a large table
it gets every distinct combination of features and label once, weighted by its
number of rows (see ``fit_on_distinct``).

The baseline tree is grown as a regression tree on the 0/1 label with
variance impurity: on a 0/1 label the variance p(1 - p) is half the Gini
impurity, so every split is the one Gini would choose, and each leaf's value
is the share of class 1 among its training rows, which is the tree's
probability.  (MLlib's classification tree merges sibling leaves that predict
the same class, which would discard those probabilities.)
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.signals import MODEL_FEATURES, NUMERIC_FEATURES, PASSTHROUGH_FEATURES
from claimlens.operators.scalers import FeatureScaler
from claimlens.plans.materialize import cut_lineage

# Boosted model settings: rounds, learning rate, depth, row and feature sampling, seed.
BOOSTED_ROUNDS = 300
BOOSTED_STEP = 0.05
MAX_DEPTH = 6
SAMPLING = 0.85
SEED = 42
MAX_BINS = 128
# A minimum child weight of 3 in logistic-loss hessian units (each row weighs at most
# p(1 - p) <= 0.25) corresponds to at least 12 rows per leaf.
MIN_ROWS_PER_LEAF = 12
# The baseline tree has no other regularization, so its leaves hold more rows.
TREE_ROWS_PER_LEAF = 20
# From this many training rows on, the boosted model is fitted on distinct rows with their counts.
DISTINCT_FROM = 100_000
MISSING = -999.0
DECISION_THRESHOLD = 0.40

SCALED = [f"{c}_s" for c in NUMERIC_FEATURES]
# The assembled vector: scaled numeric features first, then the passthrough ones.
VECTOR_INPUTS = SCALED + PASSTHROUGH_FEATURES
# The amount is the only feature that differs in almost every row; this column holds the number of its range.
AMOUNT_RANGE = "log_amount_range"


class FillMissing(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace null or NaN inputs with a sentinel value (as doubles)."""

    value = Param(Params._dummy(), "value", "sentinel for missing values", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, value=MISSING):
        super().__init__()
        self._setDefault(value=MISSING)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        v = float(self.getOrDefault(self.value))
        return dataset.withColumns({
            c: F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), F.lit(v))
            .otherwise(F.col(c).cast("double")) for c in self.getInputCols()})


def _preparation(scaler: str) -> list:
    return [FeatureScaler(inputCols=NUMERIC_FEATURES, outputCols=SCALED, method=scaler), FillMissing(inputCols=VECTOR_INPUTS)]


def _boosted_classifier(rounds: int, seed: int) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, stepSize=BOOSTED_STEP,
                         maxDepth=MAX_DEPTH, subsamplingRate=SAMPLING,
                         featureSubsetStrategy=str(SAMPLING), seed=seed, maxBins=MAX_BINS,
                         minInstancesPerNode=MIN_ROWS_PER_LEAF)


def risk_pipeline(kind: str = "boosted", scaler: str = "robust", rounds: int = BOOSTED_ROUNDS,
                  seed: int = SEED, weight_col: str | None = "weight") -> Pipeline:
    """Scaler, missing-value fill, assembler and classifier as one pipeline."""
    if kind == "boosted":
        clf = _boosted_classifier(rounds, seed)
        if weight_col:
            clf.setWeightCol(weight_col)
    elif kind == "tree":
        clf = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=MAX_DEPTH,
                                    impurity="variance", seed=seed, maxBins=MAX_BINS, minInstancesPerNode=TREE_ROWS_PER_LEAF)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=_preparation(scaler) + [VectorAssembler(inputCols=VECTOR_INPUTS, outputCol="features"), clf])


def fit_on_distinct(train: DataFrame, pos_weight: float, scaler: str = "robust", rounds: int = BOOSTED_ROUNDS,
                    seed: int = SEED) -> PipelineModel:
    """Fit the boosted model on the distinct combinations of features and label, each weighted by its number of rows.

    The learner only sees which of at most ``MAX_BINS`` ranges a value lies in. Here the pipeline itself puts amounts into that
    many ranges, so that rows which look the same to the learner become one. Every row counts in every split; row
    sampling takes or leaves a combination as a whole, and a leaf holds at least ``MIN_ROWS_PER_LEAF`` combinations."""
    ranges = QuantileDiscretizer(inputCol=SCALED[0], outputCol=AMOUNT_RANGE, numBuckets=MAX_BINS)
    prepared = Pipeline(stages=_preparation(scaler) + [ranges]).fit(train)
    inputs = [AMOUNT_RANGE] + VECTOR_INPUTS[1:]
    # Without its metadata the range is a number to the learner; with it, a category that has no order.
    numbered = prepared.transform(train).withMetadata(AMOUNT_RANGE, {})
    counts = numbered.groupBy(*inputs, "label").agg(F.count("*").alias("n"))
    weighted = with_class_weight(counts, pos_weight).withColumn("weight", F.col("weight") * F.col("n"))
    # Even parts in a fixed order: each of the many passes waits for its largest part, and row sampling follows the order.
    parts = train.sparkSession.sparkContext.defaultParallelism
    rows = cut_lineage(weighted.repartition(parts, *inputs).sortWithinPartitions(*inputs, "label"))
    fitted = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                              _boosted_classifier(rounds, seed).setWeightCol("weight")]).fit(rows)
    return PipelineModel(stages=prepared.stages + fitted.stages)


def with_class_weight(frame: DataFrame, pos_weight: float) -> DataFrame:
    """Weight positive rows by ``pos_weight`` (negatives / positives of the training rows)."""
    return frame.withColumn("weight", F.when(F.col("label") == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def label_counts(train: DataFrame) -> tuple[int, int]:
    """How many rows have label 0 and label 1."""
    return tuple(train.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first())


def fit_risk_model(train: DataFrame, kind: str = "boosted", scaler: str = "robust",
                   rounds: int = BOOSTED_ROUNDS, seed: int = SEED, distinct_from: int = DISTINCT_FROM) -> PipelineModel:
    """Fit a risk model on training rows (the boosted model is class-weighted)."""
    if kind == "boosted":
        negatives, positives = label_counts(train)
        pos_weight = negatives / positives if positives else 1.0
        if negatives + positives >= distinct_from:
            return fit_on_distinct(train, pos_weight, scaler, rounds, seed)
        return risk_pipeline(kind, scaler, rounds, seed).fit(with_class_weight(train, pos_weight))
    return risk_pipeline(kind, scaler, rounds, seed, weight_col=None).fit(train)


def probability_of_risk(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Add ``probability_1``, the model's probability of class 1 (a double in 0..1)."""
    scored = model.transform(frame)
    if "probability" in scored.columns:
        p1 = vector_to_array("probability")[1]
    else:
        p1 = F.col("prediction").cast("double")
    return scored.withColumn("probability_1", p1).drop(
        "features", "rawPrediction", "probability", "prediction", AMOUNT_RANGE, *SCALED)


def score_frame(model: PipelineModel, frame: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """exp_id, label, probability and flagged for the given rows."""
    s = probability_of_risk(model, frame)
    return s.select("exp_id", "label", F.col("probability_1").alias("probability"),
                    (F.col("probability_1") >= F.lit(threshold)).alias("flagged"))
