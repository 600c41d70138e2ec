"""Monitoring of defect rates and load delays in the rentals feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import LOAD_TIME, RENTALS
from spokehouse.functions.clock import add_duration, utc_day, utc_month
from spokehouse.functions.measures import percent
from spokehouse.functions.rules import any_of, first_match
from spokehouse.operators.dedup import first_loaded
from spokehouse.plans.validation.rentals import (
    drop_null_ids,
    is_incomplete,
    trip_dq_rules,
    parse_rentals,
)
from spokehouse.sources.raw import read_raw

BASELINE_DAYS = 7
ALERT_FACTOR = 2
ALERT_MINIMUM_DEFECTS = 5

# Inclusive upper bound of each band, measured from a rental's start time to its first load.
DELAY_BANDS = {
    "WITHIN_12_HOURS": timedelta(hours=12),
    "WITHIN_2_DAYS": timedelta(days=2),
    "WITHIN_7_DAYS": timedelta(days=7),
    "WITHIN_30_DAYS": timedelta(days=30),
}


def compute_defect_alerts(raw_rentals: DataFrame) -> DataFrame:
    """Compare each load date's defect rate with the prior week's. The unpartitioned window has only one row per day."""
    is_defective = is_incomplete() | any_of(trip_dq_rules().values())
    daily_counts = (
        parse_rentals(raw_rentals)
        .groupBy(utc_day(LOAD_TIME).alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_defective).alias("defect_count"),
        )
    )
    baseline_window = Window.orderBy(F.unix_date("load_date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    rows = F.col("row_count")
    defects = F.col("defect_count")
    baseline_rows = F.sum(rows).over(baseline_window)
    baseline_defects = F.sum(defects).over(baseline_window)
    # Compare the rates by cross-multiplying as decimals to avoid rounding and overflow.
    exceeds_threshold = (
        defects.cast("decimal(19,0)") * baseline_rows
        > rows.cast("decimal(19,0)") * baseline_defects * ALERT_FACTOR
    )
    return daily_counts.withColumns(
        {
            "defect_rate": defects / rows,
            "baseline_rate": baseline_defects / baseline_rows,
            "alert": F.coalesce(
                (defects >= ALERT_MINIMUM_DEFECTS) & exceeds_threshold, F.lit(False)
            ),
        }
    )


def compute_load_delays(raw_rentals: DataFrame) -> DataFrame:
    """Count rentals by month of first load and by delay band, measured from start time to first load."""
    start_time = F.col("start_time")
    load_time = F.col(LOAD_TIME)
    bands = {
        band: load_time <= add_duration(start_time, max_delay)
        for band, max_delay in DELAY_BANDS.items()
    }
    delay_band = first_match(
        {
            "NO_START": start_time.isNull(),
            "BEFORE_START": load_time < start_time,
            **bands,
        },
        "LATER",
    )
    return (
        first_loaded(parse_rentals(drop_null_ids(raw_rentals)), RENTALS.key)
        .groupBy(utc_month(load_time).alias("load_month"), delay_band.alias("delay"))
        .agg(F.count("*").alias("rentals"))
        .withColumn(
            "share_pct",
            percent("rentals", F.sum("rentals").over(Window.partitionBy("load_month"))),
        )
    )


def dq_monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the daily defect rate of rental rows and alert when it exceeds twice the prior week's rate."""
    return compute_defect_alerts(read_raw(spark, data_dir, RENTALS))


def load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly rental load delays, showing how long late data keeps changing metrics and what streams miss."""
    return compute_load_delays(read_raw(spark, data_dir, RENTALS))
