"""Rider dormancy prediction and segmentation."""

from datetime import date, timedelta
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import is_weekend, utc_day
from spokehouse.operators.frames import one_row, record
from spokehouse.operators.regression import (
    Features,
    LinearModel,
    evaluate_classifier,
    logistic_regression,
)
from spokehouse.plans.periods import LAST_MONTH_START
from spokehouse.plans.validation.layer import load_latest_rentals
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize, resolve_work_dir
from spokehouse.sources.table import Table, overwrite_table

DORMANCY_DAYS = 30
TRAINING_PERIODS = 2

NUM_SEGMENTS = 4
SEGMENT_FEATURES = ("log_rentals", "log_duration", "weekend_share")
# K-means only finds a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEGMENT_SEEDS = (1, 2, 3)
SEGMENTATION_SCHEMA = (
    "trait string, mean double, deviation double, centres array<double>"
)


def build_activity_snapshots(rentals: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build point-in-time activity metrics and a dormancy label for each cutoff and rider with an earlier rental."""
    daily_rentals = (
        rentals.filter(F.isnotnull("user_id"))
        .groupBy("user_id", utc_day("start_time").alias("day"))
        .agg(F.count("*").alias("rentals"))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
    )
    days_before_cutoff = F.date_diff("cutoff", "day")

    def count_recent_rentals(lookback_days: int) -> Column:
        return F.sum(
            F.when(days_before_cutoff.between(1, lookback_days), F.col("rentals"))
        )

    return (
        daily_rentals.groupBy("user_id", "cutoff")
        .agg(
            F.sum(F.when(days_before_cutoff > 0, F.col("rentals"))).alias(
                "past_rentals"
            ),
            count_recent_rentals(DORMANCY_DAYS).alias("last_month"),
            count_recent_rentals(3 * DORMANCY_DAYS).alias("last_quarter"),
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "idle_days"
            ),
            F.max(days_before_cutoff).alias("tenure_days"),
            (F.count_if(days_before_cutoff.between(1 - DORMANCY_DAYS, 0)) == 0).alias(
                "went_dormant"
            ),
        )
        .filter(F.isnotnull("past_rentals"))
    )


def dormancy_features() -> Features:
    """Return log-scaled frequency, recency, tenure and the rentals missed while idle at the rider's average rate."""
    input_cols = (
        "past_rentals",
        "last_month",
        "last_quarter",
        "idle_days",
        "tenure_days",
    )
    missed_rentals = F.col("idle_days") * F.col("past_rentals") / F.col("tenure_days")
    return {
        **{f"log_{name}": F.log1p(name) for name in input_cols},
        "log_missed_rentals": F.log1p(missed_rentals),
    }


def build_rider_profiles(rentals: DataFrame) -> DataFrame:
    """Compute each rider's log rental count, mean log duration and share of weekend rides."""
    return (
        rentals.filter(
            F.isnotnull("user_id")
            & F.isnotnull("start_time")
            & (F.col("duration_sec") > 0)
        )
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_rentals"),
            F.avg(F.log("duration_sec")).alias("log_duration"),
            F.avg(is_weekend(utc_day("start_time")).cast("double")).alias(
                "weekend_share"
            ),
        )
    )


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    # Floating-point error can give a constant feature a tiny nonzero standard deviation.
    return (F.col(feature) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)


def fit_segments(profiles: DataFrame, model_table: Table) -> None:
    """Fit k-means on the rider profiles and persist each feature's scaling parameters and centroid coordinates."""
    spark = profiles.sparkSession
    stat_exprs = (
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in SEGMENT_FEATURES
    )
    rider_count, *feature_stats = profiles.agg(F.count("*"), *stat_exprs).first()
    if rider_count:
        scaled_cols = (
            _standardize(feature, *stats)
            for feature, stats in zip(SEGMENT_FEATURES, feature_stats)
        )
        vectors = profiles.select(
            array_to_vector(F.array(*scaled_cols)).alias("features")
        )
        estimators = [
            KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=100, tol=0.01, solver="row")
            for seed in SEGMENT_SEEDS
        ]
        models = run_concurrently(
            spark, (partial(estimator.fit, vectors) for estimator in estimators)
        )
        centroids = [
            c.tolist()
            for c in min(
                models, key=lambda model: model.summary.trainingCost
            ).clusterCenters()
        ]
    else:
        feature_stats, centroids = [(0.0, 0.0)] * len(SEGMENT_FEATURES), [
            [0.0] * len(SEGMENT_FEATURES)
        ]
    rows = (
        record(
            trait=feature, mean=mean, deviation=stddev, centres=F.lit(list(coordinates))
        )
        for feature, (mean, stddev), coordinates in zip(
            SEGMENT_FEATURES, feature_stats, zip(*centroids)
        )
    )
    model_table.replace(one_row(spark).select(F.inline(F.array(*rows))))


def nearest_segment(model_table: Table) -> Column:
    """Return the index of the persisted segment whose centroid is closest to the rider's profile."""
    squared_diffs = [
        [
            (_standardize(feature, mean, stddev) - coordinate) ** 2
            for coordinate in coordinates
        ]
        for feature, mean, stddev, coordinates in model_table.read().collect()
    ]
    distances = (
        record(distance=reduce(add, diffs), segment=index)
        for index, diffs in enumerate(zip(*squared_diffs))
    )
    return F.array_min(F.array(*distances)).segment


def rider_dormancy_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = LAST_MONTH_START,
) -> DataFrame:
    """Train on the periods before the cutoff and predict which riders will not rent in the following 30 days."""
    output_dir = resolve_work_dir(spark, work_dir)
    cutoffs = [
        cutoff - timedelta(DORMANCY_DAYS * offset)
        for offset in range(TRAINING_PERIODS + 1)
    ]
    snapshots = materialize(
        build_activity_snapshots(load_latest_rentals(spark, data_dir), cutoffs)
    )

    model = LinearModel(spark, f"{output_dir}/dormancy_model", dormancy_features())
    model.train(
        logistic_regression(),
        snapshots.filter(F.col("cutoff") < cutoff),
        F.col("went_dormant"),
    )

    scored = snapshots.filter(F.col("cutoff") == cutoff).select(
        "user_id",
        "past_rentals",
        "went_dormant",
        model.probability().alias("probability"),
    )
    overwrite_table(
        evaluate_classifier(scored, "went_dormant"),
        "dormancy_model_quality",
        output_dir,
    )
    return scored


def rider_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster riders into four segments by ride frequency, duration and weekend share."""
    profiles = materialize(build_rider_profiles(load_latest_rentals(spark, data_dir)))
    model_table = Table(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/rider_segmentation",
        SEGMENTATION_SCHEMA,
    )
    fit_segments(profiles, model_table)
    return profiles.withColumn("segment", nearest_segment(model_table))
