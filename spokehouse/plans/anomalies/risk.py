"""Score rentals against the six-rule anomaly catalog and prioritize riders for review."""

from datetime import datetime
from enum import IntEnum
from functools import reduce
from itertools import starmap
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import STATIONS, Layer
from spokehouse.functions.clock import utc_month
from spokehouse.functions.measures import percent
from spokehouse.functions.parsing import read_truth
from spokehouse.functions.rules import any_of, first_match, flag
from spokehouse.operators.frames import record
from spokehouse.operators.lookup import lookup
from spokehouse.plans.anomalies.behaviour import (
    SHORT_TRIP_SECONDS,
    find_zero_battery_starts,
    find_repeat_short_trip_riders,
)
from spokehouse.plans.anomalies.devices import APP_CHANNEL, find_shared_devices
from spokehouse.plans.anomalies.locations import GPS_TOLERANCE_KM, with_position_checks
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.layer import validate_dimensions
from spokehouse.plans.validation.rentals import (
    assess_trips,
    filter_valid_foreign_keys,
    get_latest_rentals,
)
from spokehouse.sources.raw import read_raw_layer
from spokehouse.sources.scratch import materialize, scratch_space
from spokehouse.sources.table import overwrite_table


class Severity(IntEnum):
    """Rule severity. The value is the rule's weight in the risk score."""

    HIGH = 3
    MED = 2
    LOW = 1


RULE_CATALOG = {
    "repeated_short": Severity.HIGH,
    "gps_mismatch": Severity.HIGH,
    "unrealistic_speed": Severity.MED,
    "zero_battery": Severity.MED,
    "device_reuse": Severity.MED,
    "outside_geofence": Severity.LOW,
}

REVIEW_QUEUE_SIZE = 100

# Rental columns required by the anomaly detectors and foreign key checks.
_RULE_INPUT_COLUMNS = (
    "rental_id",
    "user_id",
    "bike_id",
    "start_station_id",
    "end_station_id",
    "start_time",
    "duration_sec",
    "channel",
    "device_info",
    "start_position",
    "end_position",
    "unrealistic_speed_flag",
)


def with_rule_hits(
    rentals: DataFrame,
    rental_history: DataFrame,
    stations: DataFrame,
    raw_bikes: DataFrame,
) -> DataFrame:
    """Add one flag column per catalog rule to assessed rentals that have a rider.

    Behavioural patterns are detected from `rental_history`.
    """
    zero_battery_starts = find_zero_battery_starts(rental_history, raw_bikes).select(
        "rental_id", F.lit(True).alias("was_empty")
    )
    enriched = with_position_checks(rentals, stations).join(
        zero_battery_starts, "rental_id", "left"
    )
    enriched = lookup(
        enriched, find_repeat_short_trip_riders(rental_history), "user_id", "left"
    )
    enriched = lookup(
        enriched,
        find_shared_devices(rental_history).select("device_info", "accounts"),
        "device_info",
        "left",
    )
    rule_conditions = {
        "repeated_short": F.isnotnull("short_trips")
        & (F.col("duration_sec") < SHORT_TRIP_SECONDS),
        "gps_mismatch": F.greatest("start_gap_km", "end_gap_km") > GPS_TOLERANCE_KM,
        "unrealistic_speed": F.col("unrealistic_speed_flag") == 1,
        "zero_battery": F.col("was_empty"),
        "device_reuse": F.isnotnull("accounts") & (F.col("channel") == APP_CHANNEL),
        "outside_geofence": F.col("is_remote"),
    }
    return enriched.withColumns(
        {rule: flag(rule_conditions[rule]) for rule in RULE_CATALOG}
    )


def compute_risk_scores(
    raw: Layer, run_time: datetime, *extra_columns: str
) -> DataFrame:
    """Score the rentals that pass validation, keeping `rental_id` and `extra_columns`.

    The detectors also use rentals dropped by validation, since those can reveal suspicious rider behaviour.
    """
    dimensions = validate_dimensions(raw, run_time)
    rentals = materialize(
        assess_trips(get_latest_rentals(raw.rentals)).select(
            *dict.fromkeys([*_RULE_INPUT_COLUMNS, *extra_columns])
        )
    )
    hits = with_rule_hits(
        filter_valid_foreign_keys(rentals, dimensions),
        rentals,
        dimensions[STATIONS],
        raw.bikes,
    )

    score = reduce(
        add, (F.col(rule) * severity.value for rule, severity in RULE_CATALOG.items())
    )
    level_conditions = {
        level.name: any_of(
            F.col(rule) == 1
            for rule, severity in RULE_CATALOG.items()
            if severity is level
        )
        for level in Severity
    }
    flags = hits.select("rental_id", *extra_columns, *RULE_CATALOG)
    return flags.withColumns(
        {"risk_score": score, "risk_level": first_match(level_conditions, "NONE")}
    )


def rank_riders_by_risk(scores: DataFrame, top_n: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """Return the `top_n` riders by total risk score, ranked from 1.

    The limit is applied first, so the unpartitioned window only processes those riders.
    """
    rider_totals = scores.groupBy("user_id").agg(
        F.count("*").alias("rentals"),
        F.count_if(F.col("risk_level") == Severity.HIGH.name).alias(
            "high_risk_rentals"
        ),
        F.sum("risk_score").alias("total_score"),
    )
    sort_keys = (F.desc("total_score"), F.desc("high_risk_rentals"), "user_id")
    top_riders = (
        rider_totals.filter(F.col("total_score") > 0).orderBy(*sort_keys).limit(top_n)
    )
    return top_riders.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("queue_place"), "*"
    )


def compute_risk_trend(scores: DataFrame) -> DataFrame:
    """Return rental counts by risk level and the high-risk percentage for each start month."""
    level_counts = (
        F.count_if(F.col("risk_level") == level.name).alias(
            f"{level.name.lower()}_risk"
        )
        for level in Severity
    )
    monthly_counts = scores.groupBy(utc_month("start_time").alias("month")).agg(
        *level_counts, F.count("*").alias("total")
    )
    return monthly_counts.withColumn("high_risk_pct", percent("high_risk", "total"))


def evaluate_rules(scores: DataFrame) -> DataFrame:
    """Compute each rule's precision and recall against the source fraud labels, skipping null or unparseable labels."""
    fraud_label = read_truth("is_flagged")

    def count_rule_hits(rule: str, severity: Severity) -> Column:
        hit = F.col(rule) == 1
        return record(
            rule=rule,
            severity=severity.name,
            hits=F.count_if(hit),
            confirmed=F.count_if(hit & fraud_label),
        )

    return (
        scores.filter(fraud_label.isNotNull())
        .agg(
            F.array(*starmap(count_rule_hits, RULE_CATALOG.items())).alias("rules"),
            F.count_if(fraud_label).alias("marks"),
        )
        .select(F.inline("rules"), "marks")
        .withColumns(
            {
                "precision_pct": percent("confirmed", "hits"),
                "recall_pct": percent("confirmed", "marks"),
            }
        )
        .drop("marks")
    )


def rental_risk_score(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Score every validated rental against the anomaly catalog, weighted by severity, and store the scores."""
    with scratch_space(spark):
        return overwrite_table(
            compute_risk_scores(read_raw_layer(spark, data_dir), run_time, "user_id"),
            "rental_risk_scores",
            work_dir,
        )


def high_risk_riders(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the top 100 riders by total risk score, ranked by review priority."""
    return rank_riders_by_risk(
        compute_risk_scores(read_raw_layer(spark, data_dir), run_time, "user_id")
    )


def kpi_high_risk_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the monthly percentage of high-risk rentals, using the full anomaly catalog."""
    return compute_risk_trend(
        compute_risk_scores(read_raw_layer(spark, data_dir), run_time, "start_time")
    )


def anomaly_rule_precision(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Evaluate each catalog rule against the source fraud labels to check whether its severity is justified."""
    return evaluate_rules(
        compute_risk_scores(read_raw_layer(spark, data_dir), run_time, "is_flagged")
    )
