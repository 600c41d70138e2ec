"""Approximate distinct counts and quantiles. Only the sketches are shuffled, never the underlying values."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import LOAD_TIME, RENTALS
from spokehouse.functions.clock import utc_day, utc_month
from spokehouse.functions.parsing import read_time
from spokehouse.operators.frames import explode_date_range, one_row, record
from spokehouse.plans.kpis.headline import ACTIVE_RIDER_DAYS
from spokehouse.plans.periods import REPORT_YEAR
from spokehouse.plans.validation.layer import load_latest_rentals
from spokehouse.sources.raw import read_raw
from spokehouse.sources.table import overwrite_table

# A HyperLogLog (HLL) sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

TRIP_MEASURES = ("duration_sec", "distance_km", "price", "speed_kmh")
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )


def daily_rider_sketches(raw_rentals: DataFrame) -> DataFrame:
    """Build an HLL sketch of riders per start date. Duplicates do not affect it, so no deduplication is needed."""
    return (
        raw_rentals.groupBy(utc_day(read_time("start_time")).alias("day"))
        .agg(distinct_sketch("user_id").alias("riders"))
        .filter(F.isnotnull("day"))
    )


def estimate_active_riders(
    sketches: DataFrame, year: int, window_days: int = ACTIVE_RIDER_DAYS
) -> DataFrame:
    """Estimate distinct riders for each day of `year` and its trailing `window_days` days from daily sketches alone."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    exploded = sketches.filter(
        F.col("day").between(start_date - timedelta(window_days), end_date)
    ).withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
    estimates = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("riders"))).alias(
            "riders_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("riders")).alias(
            f"riders_{window_days}d"
        ),
    )
    return (
        one_row(sketches.sparkSession)
        .select(explode_date_range(start_date, end_date))
        .join(estimates, "day", "left")
        .fillna(0)
    )


def estimate_trip_quantiles(rentals: DataFrame) -> DataFrame:
    """Estimate quantiles of each measure per channel. Estimates are observed values, never interpolated."""
    measures = (
        record(measure=name, value=F.col(name).cast("double")) for name in TRIP_MEASURES
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        rentals.select("channel", F.inline(F.array(*measures)))
        .filter(F.isnotnull("value"))
        .groupBy("channel", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_monthly_cardinalities(raw_rentals: DataFrame) -> DataFrame:
    """Compute each column's non-null count and approximate distinct count per load month in a single aggregation."""
    column_stats = (
        record(
            column_name=name,
            filled_count=F.count(name),
            distinct_estimate=F.hll_sketch_estimate(distinct_sketch(name)),
        )
        for name in RENTALS.columns
    )
    monthly = raw_rentals.groupBy(utc_month(LOAD_TIME).alias("load_month")).agg(
        F.array(*column_stats).alias("columns")
    )
    return monthly.select("load_month", F.inline("columns"))


def approx_active_riders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write daily rider sketches to a table and use them to estimate daily and 30-day active riders."""
    sketches = overwrite_table(
        daily_rider_sketches(read_raw(spark, data_dir, RENTALS)),
        "daily_rider_sketches",
        work_dir,
    )
    return estimate_active_riders(sketches, year)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of duration, distance, price and speed per channel, for tuning anomaly thresholds."""
    return estimate_trip_quantiles(load_latest_rentals(spark, data_dir))


def approx_cardinality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw rental column per load month."""
    return estimate_monthly_cardinalities(read_raw(spark, data_dir, RENTALS))
