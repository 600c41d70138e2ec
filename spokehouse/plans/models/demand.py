"""Forecast a month of daily departures per city zone, for rebalancing.

A single zone has too few daily rides to estimate weekly and yearly seasonality, so seasonality is fitted on the whole
network. Each zone then gets its own recency-weighted level.

Training uses all history before the cutoff. Each month is weighted by its share of days with rides, so neither the
pre-launch period nor outlier dates from faulty clocks are mistaken for zero demand.
"""

import calendar
import math
from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import STATIONS
from spokehouse.functions.clock import utc_day
from spokehouse.functions.rules import is_valid
from spokehouse.operators.frames import explode_date_range
from spokehouse.operators.lookup import lookup
from spokehouse.operators.regression import Features, LinearModel
from spokehouse.plans.periods import LAST_MONTH_START
from spokehouse.plans.validation.layer import load_dimension, load_latest_rentals
from spokehouse.sources.scratch import materialize, resolve_work_dir
from spokehouse.sources.table import overwrite_table

SEASONALITY_HALF_LIFE_DAYS = 3 * 365
LEVEL_HALF_LIFE_DAYS = 45
DAYS_PER_YEAR = 365.25


def seasonality_features() -> Features:
    """Return yearly Fourier terms and day-of-week indicators for the `day` column."""
    angle = 2 * math.pi * F.unix_date("day") / DAYS_PER_YEAR
    weekday_indicators = {
        f"weekday_{weekday}": F.weekday("day") == weekday for weekday in range(1, 7)
    }
    return {
        "year_sine": F.sin(angle),
        "year_cosine": F.cos(angle),
        **weekday_indicators,
    }


def count_daily_departures(rentals: DataFrame, station_zones: DataFrame) -> DataFrame:
    """Count departures per zone and day, pre-aggregating by station before the zone lookup."""
    per_station = rentals.groupBy(
        F.col("start_station_id").alias("station_id"),
        utc_day("start_time").alias("day"),
    )
    return (
        lookup(per_station.count(), station_zones, "station_id")
        .groupBy("city_zone", "day")
        .agg(F.sum("count").alias("actual"))
    )


def compute_daily_network_totals(history: DataFrame, last_day: date) -> DataFrame:
    """Sum departures across zones for every day of each month with data, adding a monthly coverage weight (`trust`)."""
    totals = history.groupBy("day").agg(F.sum("actual").alias("actual"))
    months = totals.select(F.trunc("day", "month").alias("month")).distinct()
    days = months.withColumn(
        "day",
        F.explode(F.sequence("month", F.least(F.last_day("month"), F.lit(last_day)))),
    )
    month_coverage = F.avg(F.isnotnull("actual").cast("int")).over(
        Window.partitionBy("month")
    )
    return (
        days.join(totals, "day", "left")
        .select("day", "actual", (month_coverage**4).alias("trust"))
        .fillna(0)
    )


def forecast_month(
    departures: DataFrame, zones: DataFrame, first_day: date, model: LinearModel
) -> DataFrame:
    """Train the seasonality model on the days before `first_day`, and forecast each zone from then to month end."""

    def decay_weight(half_life_days: int) -> Column:
        return F.col("trust") * F.pow(
            0.5, F.date_diff(F.lit(first_day), "day") / half_life_days
        )

    last_day = first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )
    history = departures.filter(F.col("day") < first_day)
    network_totals = materialize(
        compute_daily_network_totals(history, first_day - timedelta(1))
    )
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    model.train(
        estimator,
        network_totals,
        F.log1p("actual"),
        weight=decay_weight(SEASONALITY_HALF_LIFE_DAYS),
    )
    seasonal_index = F.exp(model.score())
    weight = decay_weight(LEVEL_HALF_LIFE_DAYS)

    level = F.try_divide(
        F.sum(weight * F.col("actual")),
        network_totals.agg(F.sum(weight * seasonal_index)).scalar(),
    )
    zone_levels = (
        history.join(network_totals.drop("actual"), "day")
        .groupBy("city_zone")
        .agg(level.alias("level"))
    )
    return (
        zones.join(zone_levels, "city_zone", "left")
        .select("*", explode_date_range(first_day, last_day))
        .join(departures, ["city_zone", "day"], "left")
        .fillna(0)
        .select(
            "city_zone",
            "day",
            "actual",
            (F.col("level") * seasonal_index).alias("forecast"),
        )
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = LAST_MONTH_START,
) -> DataFrame:
    """Forecast each zone's daily departures from the cutoff to month end, alongside the actuals."""
    output_dir = resolve_work_dir(spark, work_dir)
    stations = load_dimension(spark, data_dir, STATIONS).filter(
        is_valid() & F.isnotnull("city_zone")
    )
    departures = materialize(
        count_daily_departures(load_latest_rentals(spark, data_dir), stations)
    )
    seasonality_model = LinearModel(
        spark, f"{output_dir}/demand_rhythm", seasonality_features()
    )
    forecast = forecast_month(
        departures, stations.select("city_zone").distinct(), cutoff, seasonality_model
    )
    return overwrite_table(forecast, "zone_demand_forecast", output_dir)
