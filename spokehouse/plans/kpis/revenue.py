"""Rider spend metrics and revenue breakdowns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, STATIONS, USERS
from spokehouse.functions.clock import utc_day, utc_month
from spokehouse.functions.measures import money_total
from spokehouse.functions.rules import first_match, is_valid
from spokehouse.operators.lookup import lookup
from spokehouse.plans.curation.dimensions import dim_users_scd2
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.layer import load_validated, validate_dimensions
from spokehouse.plans.validation.rentals import (
    Dimensions,
    filter_billable,
    is_anomalous,
    assess_trips,
    deduplicate_raw_rentals,
    parse_rentals,
)
from spokehouse.sources.raw import read_raw_layer
from spokehouse.sources.table import overwrite_table


def compute_spend_per_rider(facts: DataFrame) -> DataFrame:
    """Aggregate billable rentals and spend per rider. The average excludes rentals with a null price."""
    total_spend = money_total("price")
    return (
        filter_billable(facts)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rentals"),
            total_spend.alias("total_spend"),
            F.try_divide(total_spend, F.count("price")).alias("avg_spend"),
            F.min("start_time").alias("first_rental"),
            F.max("start_time").alias("last_rental"),
        )
    )


def compute_spend_correlation(rider_spend: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of rental count and spend, or null if either is constant (where `corr` fails)."""
    # Floating-point error can give a constant column a tiny nonzero stddev, so compare min and max instead.
    both_vary = (F.min("rentals") < F.max("rentals")) & (
        F.min("total_spend") < F.max("total_spend")
    )
    stddev_product = F.when(
        both_vary, F.stddev_pop("rentals") * F.stddev_pop("total_spend")
    )
    correlation = F.nanvl(
        F.try_divide(F.covar_pop("rentals", "total_spend"), stddev_product), F.lit(None)
    )
    return rider_spend.filter(F.isnotnull("total_spend")).agg(
        F.count("*").alias("riders"), correlation.alias("correlation")
    )


def compute_revenue_by_home_city(
    facts: DataFrame, rider_history: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the rider's city as of the rental date, using a point-in-time join."""
    rentals = (
        filter_billable(facts)
        .filter(F.isnotnull("start_time"))
        .withColumn("day", utc_day("start_time"))
    )
    day = F.col("day")
    is_effective = (F.col("start_date") <= day) & (
        F.isnull("end_date") | (day < F.col("end_date"))
    )
    return (
        lookup(rentals, rider_history, "user_id", "left", where=is_effective)
        .groupBy(F.trunc(day, "month").alias("month"), "city")
        .agg(F.count("*").alias("rentals"), money_total("price").alias("revenue"))
    )


def compute_revenue_by_dimensions(
    raw_rentals: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Aggregate rentals, riders, revenue and anomalies by month, start zone, bike type and rider segment.

    The joins that fetch attributes from VALID dimension records also serve as the foreign key checks.
    """
    stations, bikes, riders = (
        dimensions[entity].filter(is_valid()) for entity in (STATIONS, BIKES, USERS)
    )
    segment = first_match(
        {
            "CORPORATE": F.col("corporate_user_flag") == 1,
            "STUDENT": F.col("student_flag") == 1,
        },
        "REGULAR",
    )
    zones = stations.select(F.col("station_id").alias("start_station_id"), "city_zone")
    rentals = lookup(
        filter_billable(
            deduplicate_raw_rentals(assess_trips(parse_rentals(raw_rentals)))
        ),
        zones,
        "start_station_id",
    )
    rentals = lookup(rentals, bikes.select("bike_id", "bike_type"), "bike_id")
    rentals = lookup(
        rentals, riders.select("user_id", segment.alias("segment")), "user_id"
    )
    return rentals.groupBy(
        utc_month("start_time").alias("month"), "city_zone", "bike_type", "segment"
    ).agg(
        F.count("*").alias("rentals"),
        F.count_distinct("user_id").alias("riders"),
        money_total("price").alias("revenue"),
        F.count_if(is_anomalous()).alias("anomalies"),
    )


def customer_spend(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return each rider's rental count, total and average spend, and first and last rental times."""
    return compute_spend_per_rider(load_validated(spark, data_dir, run_time).rentals)


def activity_spend_correlation(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Return the correlation between riders' rental counts and total spend."""
    return compute_spend_correlation(customer_spend(spark, data_dir, run_time))


def revenue_by_city_at_ride_time(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Return monthly revenue by the rider's home city at the start of the rental."""
    rentals = load_validated(spark, data_dir, run_time).rentals
    return compute_revenue_by_home_city(
        rentals, dim_users_scd2(spark, data_dir, work_dir)
    )


def revenue_star_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Write the dashboard table of rentals, revenue and anomalies by month, zone, bike type and rider segment."""
    raw = read_raw_layer(spark, data_dir)
    return overwrite_table(
        compute_revenue_by_dimensions(raw.rentals, validate_dimensions(raw, run_time)),
        "revenue_star_report",
        work_dir,
    )
