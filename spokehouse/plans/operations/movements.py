"""Bike movement reports: station-pair flows, relocations between rides and fleet utilization."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, STATIONS
from spokehouse.functions.clock import DAY, midnight
from spokehouse.functions.measures import money_total
from spokehouse.functions.rules import is_valid
from spokehouse.operators.frames import explode_date_range, one_row, record
from spokehouse.operators.lookup import lookup
from spokehouse.operators.timeline import SegmentedWindow, running_max
from spokehouse.plans.periods import REPORT_YEAR, YEAR_END_RUN
from spokehouse.plans.validation.layer import (
    load_dimension,
    load_latest_rentals,
    load_validated,
)
from spokehouse.plans.validation.rentals import filter_billable
from spokehouse.sources.scratch import materialize

BIKE_TYPES = ("CLASSIC", "EBIKE")

_STATION_PAIR_COLUMNS = ["start_station_id", "end_station_id"]
_DAY_SECONDS = int(DAY.total_seconds())


def compute_pair_flows(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute trips, riders, median duration, revenue and net trips (outbound minus reverse) per station pair."""
    rides = _filter_by_valid_stations(
        filter_billable(facts), stations, "end_station_id"
    )
    rides = materialize(
        rides.select(*_STATION_PAIR_COLUMNS, "user_id", "duration_sec", "price")
    )
    totals = rides.groupBy(*_STATION_PAIR_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.count_distinct("user_id").alias("riders"),
        money_total("price").alias("revenue"),
    )
    # Pre-aggregate so the median of a skewed pair processes one row per distinct duration rather than one per ride.
    duration_counts = rides.groupBy(*_STATION_PAIR_COLUMNS, "duration_sec").count()
    medians = duration_counts.groupBy(*_STATION_PAIR_COLUMNS).agg(
        F.percentile("duration_sec", 0.5, F.col("count")).alias("median")
    )
    two_way_trips = F.sum("trips").over(
        Window.partitionBy(
            F.least(*_STATION_PAIR_COLUMNS), F.greatest(*_STATION_PAIR_COLUMNS)
        )
    )
    net_trips = F.when(
        F.col(_STATION_PAIR_COLUMNS[0]) == F.col(_STATION_PAIR_COLUMNS[1]), 0
    ).otherwise(2 * F.col("trips") - two_way_trips)
    return totals.join(medians, _STATION_PAIR_COLUMNS).select(
        *_STATION_PAIR_COLUMNS,
        "trips",
        "riders",
        F.col("median").alias("median_duration_sec"),
        "revenue",
        net_trips.alias("net_trips")
    )


def find_relocations(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Find rentals whose start station differs from the bike's previous end station. Both stations must be VALID."""
    ride_cols = ("start_time", "rental_id", "end_station_id", "end_time")
    rides = materialize(
        rentals.dropna(subset=["bike_id", "start_time"]).select(
            "bike_id", "start_station_id", *ride_cols
        )
    )
    with_previous = SegmentedWindow.of(rides, "bike_id", ride_cols[:2]).before(
        rides, previous=running_max(F.struct(*ride_cols))
    )
    previous = F.col("previous")
    was_parked = previous.end_time.between(previous.start_time, F.col("start_time"))
    relocations = with_previous.filter(
        was_parked & (previous.end_station_id != F.col("start_station_id"))
    ).select(
        "rental_id",
        previous.rental_id.alias("previous_rental_id"),
        "bike_id",
        previous.end_station_id.alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
        previous.end_time.alias("left_at"),
        F.col("start_time").alias("found_at"),
    )
    return _filter_by_valid_stations(
        relocations, stations, "from_station_id", "to_station_id"
    )


def compute_daily_utilization(
    rentals: DataFrame, bikes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the number of VALID bikes used, their seconds in use and peak concurrency per day and bike type."""
    intervals = materialize(_build_usage_intervals(rentals, bikes, first_day, last_day))
    keys = ["day", "bike_type"]
    usage = intervals.groupBy(*keys).agg(
        F.count_distinct("bike_id").alias("bikes_used"),
        F.sum(F.col("until") - F.col("since")).alias("busy_sec"),
    )
    # Aggregate per second so each running-sum partition is bounded by the number of seconds in a day.
    events = F.array(
        record(second=F.col("since"), change=1),
        record(second=F.col("until"), change=-1),
    )
    deltas = (
        intervals.select(*keys, F.inline(events))
        .groupBy(*keys, "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = deltas.withColumn(
        "out", F.sum("change").over(Window.partitionBy(*keys).orderBy("second"))
    )
    peaks = concurrency.groupBy(*keys).agg(F.max("out").alias("peak_bikes_out"))
    days = one_row(rentals.sparkSession).select(explode_date_range(first_day, last_day))
    grid = days.withColumn("bike_type", F.explode(F.lit(list(BIKE_TYPES))))
    return grid.join(usage, keys, "left").join(peaks, keys, "left").fillna(0)


def _build_usage_intervals(
    rentals: DataFrame, bikes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build non-overlapping [`since`, `until`) usage intervals per bike, in epoch seconds and split at midnight."""
    period_start, period_end = (
        F.lit(int(midnight(day).timestamp())) for day in (first_day, last_day + DAY)
    )
    rides = rentals.dropna(subset=["start_time", "end_time"]).select(
        "bike_id",
        "rental_id",
        F.greatest(F.unix_seconds("start_time"), period_start).alias("since"),
        F.least(F.unix_seconds("end_time"), period_end).alias("until"),
    )
    bike_types = bikes.filter(is_valid()).select("bike_id", "bike_type")
    rides = materialize(lookup(rides.filter("since < until"), bike_types, "bike_id"))
    with_previous_end = SegmentedWindow.of(
        rides, "bike_id", ["since", "rental_id"]
    ).before(rides, back=running_max(F.col("until")))
    non_overlapping = with_previous_end.withColumn(
        "since", F.greatest("since", "back")
    ).filter("since < until")

    epoch_days = F.sequence(
        F.floor(F.col("since") / _DAY_SECONDS),
        F.floor((F.col("until") - 1) / _DAY_SECONDS),
    )
    day_start = F.col("number") * _DAY_SECONDS
    return non_overlapping.withColumn("number", F.explode(epoch_days)).select(
        F.date_from_unix_date(F.col("number").cast("int")).alias("day"),
        "bike_type",
        "bike_id",
        F.greatest("since", day_start).alias("since"),
        F.least("until", day_start + _DAY_SECONDS).alias("until"),
    )


def _filter_by_valid_stations(
    df: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    for column in columns:
        df = lookup(
            df,
            stations.filter(is_valid()).select(F.col("station_id").alias(column)),
            column,
            "left_semi",
        )
    return df


def station_pair_flows(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the origin-destination table: trips, riders, median duration, revenue and net trips per station pair."""
    validated = load_validated(spark, data_dir, run_time)
    return compute_pair_flows(validated.rentals, validated.stations)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rebalancing moves from rentals whose start station differs from the bike's previous end station."""
    return find_relocations(
        load_latest_rentals(spark, data_dir), load_dimension(spark, data_dir, STATIONS)
    )


def fleet_utilization(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Return the bikes used, time in use and peak concurrency per day and bike type, for fleet sizing."""
    bikes = load_dimension(spark, data_dir, BIKES, run_time)
    return compute_daily_utilization(
        load_latest_rentals(spark, data_dir),
        bikes,
        date(year, 1, 1),
        date(year, 12, 31),
    )
