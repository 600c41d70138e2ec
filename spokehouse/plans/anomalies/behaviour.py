"""Detect anomalous rides from their own attributes, the rider's history or the bike's status reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LOAD_TIME
from spokehouse.functions.parsing import read_number
from spokehouse.functions.rules import all_matches
from spokehouse.operators.dedup import last_loaded
from spokehouse.operators.lookup import lookup
from spokehouse.operators.timeline import as_of_join
from spokehouse.plans.curation.facts import anomaly_rules
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import BIKE_TYPE
from spokehouse.plans.validation.layer import load_latest_rentals, load_validated
from spokehouse.plans.validation.rentals import drop_null_ids
from spokehouse.sources.raw import read_raw

SHORT_TRIP_SECONDS = 120
MIN_SHORT_TRIPS = 2


def find_rule_violations(facts: DataFrame) -> DataFrame:
    """Return one row per rental and violated rule, using the fact table's anomaly rules."""
    reason = F.explode(all_matches(anomaly_rules())).alias("reason")
    return facts.select(
        "rental_id", reason, "user_id", "duration_sec", "distance_km", "speed_kmh"
    )


def find_repeat_short_trip_riders(
    rentals: DataFrame,
    threshold_seconds: int = SHORT_TRIP_SECONDS,
    min_trips: int = MIN_SHORT_TRIPS,
) -> DataFrame:
    """Return riders with at least `min_trips` short trips, along with their `short_trips` count."""
    short_trips = rentals.filter(F.col("duration_sec") < threshold_seconds)
    return (
        short_trips.groupBy("user_id")
        .agg(F.count("*").alias("short_trips"))
        .filter(F.col("short_trips") >= min_trips)
    )


def find_repeated_short_trips(
    rentals: DataFrame,
    threshold_seconds: int = SHORT_TRIP_SECONDS,
    min_trips: int = MIN_SHORT_TRIPS,
) -> DataFrame:
    """Return all short trips by riders who have made at least `min_trips` of them."""
    short_trips = rentals.filter(F.col("duration_sec") < threshold_seconds)
    repeat_riders = find_repeat_short_trip_riders(rentals, threshold_seconds, min_trips)
    return lookup(short_trips, repeat_riders, "user_id").select(
        "rental_id", "user_id", "duration_sec", "short_trips"
    )


def find_zero_battery_starts(rentals: DataFrame, raw_bikes: DataFrame) -> DataFrame:
    """Return rentals whose bike was an e-bike with an empty battery in the last report loaded as of the start time."""
    is_empty = (BIKE_TYPE.standardize("bike_type") == "EBIKE") & (
        read_number("battery_level") == 0
    )
    # Only bikes that ever reported an empty battery need to be sorted for the as-of join.
    candidate_bikes = raw_bikes.filter(is_empty).select("bike_id").distinct()
    reports = last_loaded(
        lookup(raw_bikes, candidate_bikes, "bike_id", "left_semi"), "bike_id", LOAD_TIME
    )
    states = reports.select(
        "bike_id", F.col(LOAD_TIME).alias("reported_at"), is_empty.alias("is_empty")
    )
    starts = lookup(rentals, candidate_bikes, "bike_id", "left_semi").select(
        "rental_id", "bike_id", "start_time"
    )
    return (
        as_of_join(starts, "start_time", states, "reported_at", "bike_id")
        .filter("is_empty")
        .drop("is_empty")
    )


def anomaly_reasons(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """List which of the three anomaly rules each flagged rental violates."""
    return find_rule_violations(
        drop_null_ids(load_validated(spark, data_dir, run_time).rentals)
    )


def repeated_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips under two minutes by riders who make them repeatedly."""
    return find_repeated_short_trips(load_latest_rentals(spark, data_dir))


def zero_battery_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rentals that started on an e-bike whose last report showed an empty battery."""
    return find_zero_battery_starts(
        load_latest_rentals(spark, data_dir), read_raw(spark, data_dir, BIKES)
    )
