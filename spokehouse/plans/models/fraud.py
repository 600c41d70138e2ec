"""Rental anomaly probability model, trained on the source system's fraud flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import STATIONS
from spokehouse.functions.clock import (
    HOUR,
    timestamp_literal,
    midnight,
    time_bucket_index,
)
from spokehouse.functions.geo import great_circle_km
from spokehouse.functions.parsing import read_truth
from spokehouse.operators.lookup import lookup
from spokehouse.operators.regression import (
    Features,
    LinearModel,
    evaluate_classifier,
    logistic_regression,
)
from spokehouse.plans.anomalies.behaviour import SHORT_TRIP_SECONDS
from spokehouse.plans.anomalies.devices import find_shared_devices
from spokehouse.plans.anomalies.locations import GPS_TOLERANCE_KM, get_station_positions
from spokehouse.plans.curation.facts import anomaly_rules
from spokehouse.plans.periods import LAST_QUARTER_START
from spokehouse.plans.validation.layer import load_dimension, load_latest_rentals
from spokehouse.sources.scratch import materialize, resolve_work_dir
from spokehouse.sources.table import overwrite_table

HIGH_SPEED_KMH = 35
# A position this far from its station indicates a missing GPS fix rather than the rider's real location.
GPS_OUTLIER_KM = 100
NIGHT_END_HOUR = 5


def build_feature_inputs(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the label and feature input columns for rentals that have a start time."""
    positions = get_station_positions(stations).withColumnRenamed(
        "site_id", "start_station_id"
    )
    enriched = lookup(
        rentals.filter(F.isnotnull("start_time")), positions, "start_station_id", "left"
    ).select(
        *(
            "rental_id",
            "user_id",
            "channel",
            "device_info",
            "start_time",
            "duration_sec",
            "distance_km",
            "speed_kmh",
        ),
        great_circle_km(F.col("start_position"), F.col("position")).alias(
            "start_gap_km"
        ),
        read_truth("is_flagged").alias("label"),
    )
    enriched = materialize(enriched)
    shared_devices = materialize(
        find_shared_devices(enriched).select("device_info", "accounts", "rentals")
    )
    return lookup(enriched, shared_devices, "device_info", "left")


def features() -> Features:
    """Return fraud features over the output of `build_feature_inputs`. None of them depends on the label."""
    rules = anomaly_rules()
    is_short = F.col("duration_sec") < SHORT_TRIP_SECONDS
    is_high_speed = F.col("speed_kmh") > HIGH_SPEED_KMH
    return {
        **{code.lower(): is_violated for code, is_violated in rules.items()},
        "short": is_short,
        "no_duration": F.col("duration_sec") <= 0,
        "brisk": is_high_speed,
        "short_and_brisk": is_short & is_high_speed,
        "away_from_station": F.col("start_gap_km").between(
            GPS_TOLERANCE_KM, GPS_OUTLIER_KM
        ),
        "shared_device": F.isnotnull("accounts"),
        "device_accounts_per_rental": F.round(F.col("accounts") / F.col("rentals"), 2),
        "at_night": F.pmod(time_bucket_index("start_time", HOUR), F.lit(24))
        < NIGHT_END_HOUR,
    }


def anomaly_probability_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = LAST_QUARTER_START,
) -> DataFrame:
    """Train an anomaly classifier on rentals before the cutoff, score later rentals and write evaluation metrics."""
    output_dir = resolve_work_dir(spark, work_dir)
    rentals = build_feature_inputs(
        load_latest_rentals(spark, data_dir), load_dimension(spark, data_dir, STATIONS)
    )
    is_before_cutoff = F.col("start_time") < timestamp_literal(midnight(cutoff))

    model = LinearModel(spark, f"{output_dir}/anomaly_model", features())
    model.train(
        logistic_regression(),
        rentals.filter(is_before_cutoff & F.isnotnull("label")),
        F.col("label"),
        pool_equal=True,
    )

    scored = rentals.filter(~is_before_cutoff).select(
        "rental_id", "label", model.probability().alias("probability")
    )
    scored = overwrite_table(scored, "anomaly_probabilities", output_dir)
    overwrite_table(
        evaluate_classifier(scored, "label"), "anomaly_model_quality", output_dir
    )
    return scored
