"""Linear models that are trained with MLlib, persisted as a weights table and scored with column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.frames import one_row, record
from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import Table

# Maps feature names to expressions. Null and false are treated as 0.
Features = Mapping[str, Column]

INTERCEPT = "intercept"

# Probabilities that match to this many decimals are ranked as ties, which bounds the number of rows to rank.
RANKING_DECIMALS = 5


def to_numeric_feature(feature: Column) -> Column:
    """Cast a feature to double, replacing null with 0."""
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def logistic_regression() -> Estimator:
    """Create a lightly regularised estimator, so weights stay finite if a feature perfectly separates the labels."""
    return LogisticRegression(family="binomial", regParam=1e-4, maxIter=50, tol=1e-5)


@dataclass(frozen=True)
class LinearModel:
    """A model persisted in `folder`. Training writes a new version, and scoring always uses the latest one."""

    spark: SparkSession
    folder: str
    features: Features

    @property
    def weights(self) -> Table:
        return Table(self.spark, self.folder, "feature string, weight double")

    def train(
        self,
        estimator: Estimator,
        examples: DataFrame,
        label: Column,
        pool_equal: bool = False,
        weight: Column | int = 1,
    ) -> None:
        """Fit the model with sample weight `weight` and save its weights, which are all zero if `examples` is empty.

        For low-cardinality features, `pool_equal` pre-aggregates identical examples, so that each training
        iteration reads a few thousand rows instead of the full dataset.
        """
        weights = dict.fromkeys([INTERCEPT, *self.features], 0.0)
        feature_cols = (
            to_numeric_feature(feature).alias(name)
            for name, feature in self.features.items()
        )
        examples = examples.select(
            *feature_cols,
            label.cast("double").alias("label"),
            F.lit(weight).alias("count")
        )
        if pool_equal:
            examples = materialize(
                examples.groupBy(*self.features, "label").agg(
                    F.sum("count").alias("count")
                )
            )
        if not examples.isEmpty():
            training_df = examples.withColumn(
                "features", array_to_vector(F.array(*self.features))
            )
            model = estimator.fit(training_df, {estimator.weightCol: "count"})
            weights = dict(
                zip(weights, [model.intercept, *model.coefficients.toArray().tolist()])
            )
        rows = (
            record(feature=feature, weight=weight)
            for feature, weight in weights.items()
        )
        self.weights.replace(one_row(self.spark).select(F.inline(F.array(*rows))))

    def score(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        weights = dict(self.weights.read().collect())
        terms = (
            weights[name] * to_numeric_feature(feature)
            for name, feature in self.features.items()
        )
        return reduce(add, terms, F.lit(weights[INTERCEPT]))

    def probability(self) -> Column:
        """Convert a logistic model's score to a probability with the sigmoid function."""
        return 1 / (1 + F.exp(-self.score()))


def evaluate_classifier(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with ROC AUC and calibration metrics for `probability`, ignoring unlabelled rows."""
    buckets = (
        predictions.filter(F.isnotnull(label_col))
        .groupBy(F.round("probability", RANKING_DECIMALS).alias("level"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
            F.sum("probability").alias("expected"),
        )
    )
    negatives = F.col("negatives").cast("double")
    positives = F.col("positives")
    ranked = buckets.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    )
    row_count = F.sum(positives + F.col("negatives"))
    return ranked.agg(
        F.coalesce(row_count, F.lit(0)).alias("labelled_rows"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives), row_count).alias("positive_share"),
        F.try_divide(F.sum("expected"), row_count).alias("mean_probability"),
    )
