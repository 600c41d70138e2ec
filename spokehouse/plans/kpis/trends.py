"""Anomaly, engagement, dormancy and fleet health trends over a year."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LOAD_TIME
from spokehouse.functions.clock import midnight, utc_day, utc_month
from spokehouse.functions.measures import percent
from spokehouse.functions.parsing import read_date
from spokehouse.functions.rules import is_valid
from spokehouse.operators.frames import (
    explode_date_range,
    one_row,
    record,
    sum_or_zero,
    union_all,
)
from spokehouse.plans.kpis.headline import (
    ACTIVE_RIDER_DAYS,
    anomaly_score,
    fleet_health,
)
from spokehouse.plans.periods import REPORT_YEAR, YEAR_END_RUN
from spokehouse.plans.validation.dimensions import (
    get_latest_bike_reports,
    assess_bike_reports,
)
from spokehouse.plans.validation.layer import load_validated
from spokehouse.plans.validation.rentals import drop_null_ids
from spokehouse.sources.raw import read_raw


def compute_anomaly_trend(rentals: DataFrame) -> DataFrame:
    """Compute the anomaly score per start month. Rentals without a start time are grouped under a null month."""
    return anomaly_score(rentals.withColumn("month", utc_month("start_time")), "month")


def compute_engagement_trend(
    facts: DataFrame, users: DataFrame, year: int, days: int = ACTIVE_RIDER_DAYS
) -> DataFrame:
    """Compute, for each day of the year, the riders active in the trailing `days` days as a share of those registered.

    Each ride day opens an activity interval that ends at the rider's next ride day, or after `days` days at most.
    A rider's intervals never overlap, so a running sum of +1/-1 deltas gives an exact distinct count without exploding
    rides into every trailing window. Both window specs see at most one row per calendar day in each partition.
    """
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    day = F.col("day")

    ride_days = (
        facts.select("user_id", utc_day("start_time").alias("day"))
        .filter(day.between(first_day - timedelta(days), last_day))
        .distinct()
    )
    next_ride_day = F.lead(day).over(Window.partitionBy("user_id").orderBy(day))
    intervals = ride_days.withColumn(
        "until", F.least(next_ride_day, F.date_add(day, days))
    )
    deltas = intervals.select(
        F.inline(
            F.array(record(day=day, active=1), record(day=F.col("until"), active=-1))
        )
    )

    registered_on = F.greatest(read_date("registration_date"), F.lit(first_day))
    registrations = users.filter(is_valid()).select(
        registered_on.alias("day"), F.lit(1).alias("registered")
    )

    calendar = one_row(facts.sparkSession).select(
        explode_date_range(first_day, last_day)
    )
    cumulative_window = Window.orderBy(day)
    return (
        union_all([calendar, deltas, registrations])
        .filter(day <= last_day)
        .groupBy(day)
        .agg(
            sum_or_zero("active").alias("active"),
            sum_or_zero("registered").alias("registered"),
        )
        .select(
            day,
            F.sum("active").over(cumulative_window).alias("active_count"),
            F.sum("registered").over(cumulative_window).alias("total_count"),
        )
        .filter(day >= first_day)
        .withColumn("engagement_pct", percent("active_count", "total_count"))
    )


def compute_dormancy_trend(facts: DataFrame, year: int) -> DataFrame:
    """Count the new, retained, returned, lapsed and dormant riders for each month of the year.

    Each rider's activity is encoded as a bitmask: bits 2 to 13 are the months of the year, bit 1 is the previous
    December and bit 0 is any earlier time. Riders are pre-aggregated by bitmask before exploding to one row per month.
    """
    month = F.col("month")
    bit_index = F.greatest((F.year(month) - year) * 12 + F.month(month) + 1, F.lit(0))
    pattern_counts = (
        facts.select("user_id", utc_month("start_time").alias("month"))
        .filter(F.year(month) <= year)
        .groupBy("user_id")
        .agg(F.bit_or(_bit_mask(bit_index)).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("riders"))
    )
    # Add a placeholder row so that every month appears even when there are no riders.
    per_month = union_all([pattern_counts, one_row(facts.sparkSession)]).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    month_number = F.col("number")
    pattern = F.col("pattern")
    active = F.bit_get(pattern, month_number + 1) == 1
    active_last_month = F.bit_get(pattern, month_number) == 1
    active_earlier = pattern.bitwiseAND(_bit_mask(month_number + 1) - 1) != 0

    def count_riders(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("riders")))

    return per_month.groupBy(
        F.make_date(F.lit(year), month_number, F.lit(1)).alias("month")
    ).agg(
        count_riders(active).alias("active_riders"),
        count_riders(active & ~active_earlier).alias("new_riders"),
        count_riders(active & active_last_month).alias("retained_riders"),
        count_riders(active & active_earlier & ~active_last_month).alias(
            "returned_riders"
        ),
        count_riders(~active & active_last_month).alias("lapsed_riders"),
        count_riders(~active & active_earlier).alias("dormant_riders"),
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), bit_index)


def compute_fleet_health_trend(raw_bikes: DataFrame, year: int) -> DataFrame:
    """Compute the fleet health index as of each month end, using only the reports loaded by then.

    Reports are first deduplicated to one per bike and month, so each month end has at most twelve candidates per bike.
    """
    load_date = F.greatest(utc_day(LOAD_TIME), F.lit(date(year, 1, 1)))
    reports = raw_bikes.filter(F.year(load_date) == year).withColumn(
        "load_month", F.month(load_date)
    )
    candidates = (
        get_latest_bike_reports(reports, "load_month")
        .withColumn("number", F.explode(F.sequence("load_month", F.lit(12))))
        .withColumn("month", F.make_date(F.lit(year), "number", F.lit(1)))
    )
    bikes = assess_bike_reports(
        get_latest_bike_reports(candidates, "month"), midnight(date(year + 1, 1, 1))
    )
    return fleet_health(bikes, F.add_months("month", 1), "month")


def kpi_anomaly_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the monthly share of anomalous rentals."""
    return compute_anomaly_trend(load_validated(spark, data_dir, run_time).rentals)


def kpi_engagement_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Return, for each day, the riders active in the trailing 30 days as a share of those registered by then."""
    validated = load_validated(spark, data_dir, run_time)
    return compute_engagement_trend(
        drop_null_ids(validated.rentals), validated.users, year
    )


def rider_dormancy_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Return monthly counts of new, retained, returned, lapsed and dormant riders."""
    return compute_dormancy_trend(
        drop_null_ids(load_validated(spark, data_dir, run_time).rentals), year
    )


def kpi_fleet_health_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the fleet health index at each month end, to show whether maintenance keeps up with wear."""
    return compute_fleet_health_trend(read_raw(spark, data_dir, BIKES), year)
