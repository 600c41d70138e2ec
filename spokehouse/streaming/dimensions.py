"""Streaming jobs that maintain the rider history and fleet state dimensions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LINEAGE, LINEAGE_SCHEMA, LOAD_TIME, USERS
from spokehouse.functions.clock import date_literal
from spokehouse.functions.parsing import read_email
from spokehouse.functions.rules import is_valid
from spokehouse.operators.dedup import first_per_key, last_loaded
from spokehouse.operators.history import versions_of_partial_reports
from spokehouse.operators.timeline import SegmentedWindow
from spokehouse.plans.curation.dimensions import TRACKED_RIDER_COLUMNS
from spokehouse.plans.operations.fleet import is_healthy
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import assess_bike_reports
from spokehouse.sources.table import TOMBSTONE_COLUMN
from spokehouse.streaming.job import MergingJob

RIDER_VERSION_SCHEMA = "user_id string, email string, city string, valid_from timestamp, valid_to timestamp, is_current boolean"
BIKE_STATE_SCHEMA = "bike_id string, status string, last_service_date date, odometer_km double, battery_level double, dq_status string"


class RiderHistory(MergingJob):
    """Maintains an SCD Type 2 history of each rider's email and city.

    The history of every rider in a batch is rebuilt from all their records. This handles out-of-order records, as well
    as records that supersede one with the same load time from an earlier batch. Versions that are missing from the
    rebuilt history are deleted.
    """

    reads = {USERS: ("user_id", *TRACKED_RIDER_COLUMNS, *LINEAGE)}

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        record_schema = f"user_id string, email string, city string, {LINEAGE_SCHEMA}"
        self.records = self.table("records", record_schema, "user_id", LOAD_TIME)
        self.history = self.table(
            "history", RIDER_VERSION_SCHEMA, "user_id", "valid_from"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = batch_df.filter(F.isnotnull("user_id")).withColumn(
            "email", read_email("email")
        )
        existing_df = self.records.matching(incoming_df)
        self.records.upsert(
            last_loaded(
                existing_df.union(incoming_df.select(existing_df.columns)),
                *self.records.keys,
            ),
            label,
        )

        records_df = self.records.written_by(label)
        window = SegmentedWindow.of(records_df, "user_id", [LOAD_TIME])
        versions_df = versions_of_partial_reports(
            records_df, window, TRACKED_RIDER_COLUMNS
        )
        tombstones_df = self.history.matching(incoming_df).withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
        changes_df = versions_df.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            tombstones_df
        )
        self.history.upsert(
            first_per_key(changes_df, self.history.keys, [TOMBSTONE_COLUMN]), label
        )

    def result(self) -> DataFrame:
        return self.history.read()


class FleetState(MergingJob):
    """Keeps the record with the latest service date for each bike, regardless of arrival order.

    A bike can become due for service without a new record, so health is not stored but computed on read, as of
    `run_time`.
    """

    reads = {BIKES: (*BIKES.columns, *LINEAGE)}

    def __init__(self, spark: SparkSession, work_dir: str | None, run_time: datetime):
        super().__init__(spark, work_dir)
        self.run_time = run_time
        self.state = self.table(
            "state", f"{BIKE_STATE_SCHEMA}, {LINEAGE_SCHEMA}", "bike_id"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = batch_df.filter(F.isnotnull("bike_id"))
        existing_df = self.state.matching(incoming_df)
        candidates_df = existing_df.union(
            assess_bike_reports(incoming_df, self.run_time).select(existing_df.columns)
        )
        self.state.upsert(
            last_loaded(
                candidates_df, "bike_id", prefer=F.desc_nulls_last("last_service_date")
            ),
            label,
        )

    def result(self) -> DataFrame:
        health = F.when(is_valid(), is_healthy(date_literal(self.run_time)))
        return self.state.read().drop(*LINEAGE).withColumn("is_healthy", health)


def stream_rider_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of email and city changes from the stream of rider records."""
    return RiderHistory(spark, work_dir).drain(data_dir).result()


def stream_fleet_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Maintain each bike's state and health; a stale record never overwrites newer service data."""
    return FleetState(spark, work_dir, run_time).drain(data_dir).result()
