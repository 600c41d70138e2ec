"""Data quality checks and normalisations beyond those applied in the validated layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import RENTALS, STATIONS
from spokehouse.functions.geo import round_coordinate
from spokehouse.functions.parsing import read_position, read_time
from spokehouse.functions.rules import OK, first_match
from spokehouse.operators.dedup import last_loaded
from spokehouse.operators.lookup import lookup
from spokehouse.operators.timeline import SegmentedWindow, running_max
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import station_dq_rules
from spokehouse.plans.validation.layer import (
    load_dimension,
    load_latest_rentals,
    load_validated,
)
from spokehouse.plans.validation.rentals import deduplicate_raw_rentals
from spokehouse.sources.raw import read_raw
from spokehouse.sources.scratch import cached, materialize, resolve_work_dir
from spokehouse.sources.table import overwrite_table

LOCAL_ZONE = "Asia/Kolkata"

DURATION_TOLERANCE_SECONDS = 60


def with_end_station_reason(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a `reason` column: NULL_KEY, NOT_FOUND, or the end station's dq_reason (OK if the station is VALID)."""
    station_reasons = stations.select(
        F.col("station_id").alias("end_station_id"), F.col("dq_reason").alias("reason")
    )
    unmatched_reason = first_match(
        {"NULL_KEY": F.isnull("end_station_id")}, "NOT_FOUND"
    )
    return lookup(rentals, station_reasons, "end_station_id", "left").select(
        *rentals.columns, F.coalesce("reason", unmatched_reason).alias("reason")
    )


def compute_range_rule_impact(stations: DataFrame, rentals: DataFrame) -> DataFrame:
    """Revalidate stations with coordinate range checks and count the rentals starting at each newly invalid one."""
    start_counts = rentals.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count("*").alias("starts")
    )
    strict_reason = first_match(station_dq_rules(check_ranges=True), OK)
    affected_count = F.when(
        (F.col("dq_reason") == OK) & (strict_reason != OK), F.col("starts")
    )
    return stations.join(start_counts, "station_id", "left").select(
        "station_id",
        "latitude",
        "longitude",
        "dq_reason",
        strict_reason.alias("strict_reason"),
        F.coalesce(affected_count, F.lit(0)).alias("rentals_affected"),
    )


def normalize_times_and_positions(raw_rentals: DataFrame, zone: str) -> DataFrame:
    """Convert raw rental times from local time in `zone` to UTC and round coordinates to a fixed precision."""
    with_positions = raw_rentals.withColumns(
        {"start": read_position("start_gps"), "end": read_position("end_gps")}
    )
    return with_positions.select(
        "rental_id",
        read_time("start_time", zone).alias("start_utc"),
        read_time("end_time", zone).alias("end_utc"),
        round_coordinate(F.col("start.latitude")).alias("start_lat"),
        round_coordinate(F.col("start.longitude")).alias("start_lon"),
        round_coordinate(F.col("end.latitude")).alias("end_lat"),
        round_coordinate(F.col("end.longitude")).alias("end_lon"),
    )


def find_overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """Find rentals that overlap an earlier rental of the same bike, using a running maximum of end_time."""
    rides = materialize(
        rentals.filter(F.isnotnull("bike_id")).select(
            "rental_id", "bike_id", "start_time", "end_time"
        )
    )
    bike_window = SegmentedWindow.of(rides, "bike_id", ["start_time", "rental_id"])
    valid_intervals = rides.filter(F.col("start_time") <= F.col("end_time"))
    overlap_micros = F.unix_micros(F.least("end_time", "busy_until")) - F.unix_micros(
        "start_time"
    )
    return (
        bike_window.before(valid_intervals, busy_until=running_max(F.col("end_time")))
        .filter(F.col("start_time") < F.col("busy_until"))
        .withColumn(
            "overlap_sec", F.call_function("div", overlap_micros, F.lit(1_000_000))
        )
        .drop("end_time")
    )


def find_duration_mismatches(
    rentals: DataFrame, tolerance_sec: int = DURATION_TOLERANCE_SECONDS
) -> DataFrame:
    """Find rentals whose reported duration differs from end_time - start_time by more than `tolerance_sec`."""
    elapsed = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    within_tolerance = F.col("duration_sec").between(
        elapsed - tolerance_sec, elapsed + tolerance_sec
    )
    return rentals.filter(~within_tolerance).select(
        "rental_id", "bike_id", "duration_sec", elapsed.alias("elapsed_sec")
    )


def rentals_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rentals, keeping the most recently loaded record per rental with all columns unchanged."""
    return last_loaded(read_raw(spark, data_dir, RENTALS), RENTALS.key)


def rentals_end_station_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Split validated rentals into two tables by whether the end station is VALID, and return the quarantined rows."""
    output_dir = resolve_work_dir(spark, work_dir)
    validated = load_validated(spark, data_dir, run_time)
    is_resolved = F.col("reason") == OK
    with cached(
        with_end_station_reason(validated.rentals, validated.stations)
    ) as checked:
        overwrite_table(
            checked.filter(is_resolved).drop("reason"),
            "fully_resolved_rentals",
            output_dir,
        )
        quarantined = checked.filter(~is_resolved).select(
            "rental_id", "start_station_id", "end_station_id", "reason"
        )
        return overwrite_table(quarantined, "end_station_quarantine", output_dir)


def stations_geo_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check station coordinate ranges and report how many rentals the stricter rule would reject."""
    return compute_range_rule_impact(
        load_dimension(spark, data_dir, STATIONS), load_latest_rentals(spark, data_dir)
    )


def rentals_utc_geo_normalize(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Normalise rental times from local time to UTC, and GPS strings to fixed-precision coordinates."""
    return normalize_times_and_positions(
        deduplicate_raw_rentals(read_raw(spark, data_dir, RENTALS)), zone
    )


def bike_overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that start before an earlier rental of the same bike has ended."""
    return find_overlapping_rentals(load_latest_rentals(spark, data_dir))


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals whose duration (used to derive speed and flags) is inconsistent with their start and end times."""
    return find_duration_mismatches(load_latest_rentals(spark, data_dir))
