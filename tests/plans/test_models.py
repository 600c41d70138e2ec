"""Tests for model accuracy on holdout periods, data leakage and degenerate inputs."""

import math
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from spokehouse.functions import sql
from spokehouse.plans.models.demand import zone_demand_forecast
from spokehouse.plans.models.fares import expected_fare_model
from spokehouse.plans.models.fraud import anomaly_probability_model
from spokehouse.plans.models.riders import (
    SEGMENT_FEATURES,
    rider_dormancy_model,
    rider_segments,
)
from spokehouse.plans.validation import sql as validated
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run(job, *args) -> pd.DataFrame:
    return job(*args).toArrow().to_pandas()


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_anomaly_model_meets_auc_threshold_and_is_calibrated(spark, folder, work_dir):
    labelled = (
        run(anomaly_probability_model, spark, folder, work_dir)
        .dropna(subset="label")
        .astype({"label": bool})
    )
    auc = roc_auc(labelled.label, labelled.probability)
    assert auc >= 0.75
    assert labelled.probability.mean() == pytest.approx(labelled.label.mean(), abs=0.03)

    metrics = spark.read.parquet(f"{work_dir}/anomaly_model_quality/*/*").first()
    assert (metrics.labelled_rows, metrics.roc_auc) == (
        len(labelled),
        pytest.approx(auc, abs=1e-3),
    )


def test_dormancy_model_meets_auc_threshold(spark, folder):
    riders = run(rider_dormancy_model, spark, folder)
    assert roc_auc(riders.went_dormant, riders.probability) >= 0.75

    ground_truth_sql = f"""
        SELECT user_id, count(*) FILTER (WHERE start_time < '2025-12-01') AS past,
            count(*) FILTER (WHERE start_time >= '2025-12-01' AND start_time < '2025-12-31') = 0
        FROM {validated.LATEST_RENTALS} WHERE user_id IS NOT NULL GROUP BY 1 HAVING past > 0"""
    assert sorted(riders.drop(columns="probability").itertuples(index=False)) == sorted(
        run_sql(folder, ground_truth_sql)[1]
    )


def test_rider_clusters_are_compact_and_converged(spark, folder):
    riders = run(rider_segments, spark, folder)
    features = riders[list(SEGMENT_FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(riders.segment.unique()) == [0, 1, 2, 3]

    squared_distances = np.array(
        [
            ((scaled - scaled[riders.segment == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == riders.segment).mean() >= 0.97
    assert (
        squared_distances[riders.segment, range(len(riders))].sum()
        <= 0.55 * (scaled**2).sum()
    )


def test_fare_model_median_relative_error_is_within_tolerance(spark, folder):
    paid_rentals = run(expected_fare_model, spark, folder).query("price > 0")
    assert (
        (paid_rentals.expected_price - paid_rentals.price).abs() / paid_rentals.price
    ).median() <= 0.15


def test_forecast_mse_is_bounded_relative_to_zone_mean_baseline(spark, folder):
    forecasts = run(zone_demand_forecast, spark, folder)
    zone_stats_sql = f"""
        SELECT city_zone, count(*) FILTER (WHERE month(start_time) < 12) / 334,
            count(*) FILTER (WHERE month(start_time) = 12)
        FROM {validated.filter_valid(validated.STATIONS_VALID)}
            LEFT JOIN {validated.LATEST_RENTALS} ON start_station_id = station_id AND year(start_time) = 2025
        WHERE city_zone IS NOT NULL GROUP BY 1"""
    zones = pd.DataFrame(
        run_sql(folder, zone_stats_sql)[1], columns=["zone", "daily_mean", "december"]
    ).set_index("zone")
    assert len(forecasts) == 31 * len(zones)
    assert (
        forecasts.groupby("city_zone").actual.sum().to_dict()
        == zones.december.to_dict()
    )

    baseline_mse = (
        (forecasts.city_zone.map(zones.daily_mean) - forecasts.actual) ** 2
    ).mean()
    max_mse_ratio = 0.7 if forecasts.actual.sum() >= 5_000 else 1.15
    assert (
        (forecasts.forecast - forecasts.actual) ** 2
    ).mean() <= max_mse_ratio * baseline_mse


@pytest.mark.parametrize(
    ("job", "keys", "prediction", "cutoff", "held_out", "other_value"),
    [
        (
            anomaly_probability_model,
            ["rental_id"],
            "probability",
            "2025-10-01",
            "is_flagged",
            "true",
        ),
        (
            expected_fare_model,
            ["rental_id"],
            "expected_price",
            "2025-10-01",
            "price",
            "1",
        ),
        (
            rider_dormancy_model,
            ["user_id"],
            "probability",
            "2025-12-01",
            "user_id",
            "nobody",
        ),
        (
            zone_demand_forecast,
            ["city_zone", "day"],
            "forecast",
            "2025-12-01",
            "start_station_id",
            "nowhere",
        ),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, keys, prediction, cutoff, held_out, other_value
):
    shutil.copy(Path(sample_dir, "raw_stations.parquet"), tmp_path)
    replace_expr = f"if({sql.time('start_time')} >= '{cutoff}', '{other_value}', {held_out}) AS {held_out}"
    rentals = duckdb.sql(
        f"SELECT * REPLACE ({replace_expr}) FROM '{sample_dir}/raw_rentals.parquet'"
    )
    rentals.write_parquet(str(tmp_path / "raw_rentals.parquet"))

    before, after = (
        run(job, spark, data_dir).sort_values(keys)[prediction]
        for data_dir in (sample_dir, str(tmp_path))
    )
    np.testing.assert_allclose(after, before, rtol=1e-6)
