"""Tables and schema definitions for the curated star schema."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import as_utc, timestamp_literal
from spokehouse.operators.merge import require_unique
from spokehouse.session import run_concurrently
from spokehouse.sources.table import Table

RENTALS_FINAL_SCHEMA = """
    rental_id string, user_id string, bike_id string, start_station_id string, end_station_id string,
    start_time timestamp, end_time timestamp, duration_sec bigint, distance_km double, price double, channel string,
    speed_kmh double, ultra_short_trip_flag int, unrealistic_speed_flag int, dq_status string,
    ingestion_ts timestamp, is_flagged boolean
"""
DIM_USERS_SCHEMA = "user_id string, email string, city string, start_date date, end_date date, is_current boolean"
DIM_BIKES_SCHEMA = "bike_id string, bike_type string, status string, battery_level double, is_active boolean"
DIM_STATIONS_SCHEMA = "station_id string, station_name string, city_zone string, capacity bigint, is_active boolean"
AUDIT_LOG_SCHEMA = (
    "table_name string, load_time timestamp, row_count bigint, status string"
)
QUARANTINE_SCHEMA = "load_time timestamp, record string"


def run_idempotency_key(run_time: datetime) -> str:
    """Return the idempotency key for a write that must happen once per run."""
    return f"run-{as_utc(run_time):%Y%m%dT%H%M%S.%f}"


def overwrite_and_count(table: Table, df: DataFrame) -> int:
    """Overwrite `table` with `df` and return the row count observed during the write."""
    observation = Observation()
    table.replace(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


class CuratedStore:
    """The curated tables stored under one base directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rentals_final = Table(
            spark, f"{folder}/rentals_final", RENTALS_FINAL_SCHEMA, keys=("rental_id",)
        )
        self.dim_users = Table(
            spark,
            f"{folder}/dim_users",
            DIM_USERS_SCHEMA,
            keys=("user_id", "start_date"),
        )
        self.dim_bikes = Table(
            spark, f"{folder}/dim_bikes", DIM_BIKES_SCHEMA, keys=("bike_id",)
        )
        self.dim_stations = Table(
            spark, f"{folder}/dim_stations", DIM_STATIONS_SCHEMA, keys=("station_id",)
        )
        self.audit_log = Table(spark, f"{folder}/audit_log", AUDIT_LOG_SCHEMA)

    def set_aside(self, table: Table) -> Table:
        """Return the quarantine table for `table`, which stores records with a null key as JSON."""
        return Table(
            self.spark, f"{self.folder}/set_aside/{table.name}", QUARANTINE_SCHEMA
        )

    def admit(self, table: Table, source: DataFrame, run_time: datetime) -> DataFrame:
        """Return source rows with a non-null key and quarantine the rest. Raise if the source has duplicate keys."""
        key = table.keys[0]
        valid_rows = source.filter(F.isnotnull(key))
        quarantined_rows = source.filter(F.isnull(key)).select(
            timestamp_literal(run_time).alias("load_time"),
            F.to_json(F.struct("*"), {"timeZone": "UTC"}).alias("record"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: require_unique(valid_rows, key),
                lambda: self.set_aside(table).append(
                    quarantined_rows, run_idempotency_key(run_time)
                ),
            ],
        )
        return valid_rows
