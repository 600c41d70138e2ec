"""Streaming aggregations over windows of rental start time. Results are independent of micro-batch boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.entities import LOAD_TIME
from spokehouse.functions.clock import add_duration, utc_hour
from spokehouse.functions.parsing import read_whole
from spokehouse.operators.dedup import deduplicate_stream
from spokehouse.plans.anomalies.behaviour import MIN_SHORT_TRIPS, SHORT_TRIP_SECONDS
from spokehouse.session import setting
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.scratch import cached
from spokehouse.streaming.batches import BatchHandler, start_foreach_batch_query
from spokehouse.streaming.ordered import (
    ALLOWED_LATENESS,
    WATERMARK_DELAY,
    LoadOrderedJob,
)

BURST_GAP = "30 minutes"

HOURLY_SCHEMA = "hour_start timestamp, channel string, rentals bigint"
BURST_SCHEMA = (
    "user_id string, first_start timestamp, last_start timestamp, trips bigint"
)

_MERGE_SESSIONS_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def _force_batch_evaluation(write_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler to evaluate every batch, even if the write is skipped, as state only advances on evaluation."""

    def handle_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as cached_df:
            if cached_df.count():
                write_batch(cached_df, batch_label)

    return handle_batch


class HourlyRentals(LoadOrderedJob):
    """Counts the distinct on-time rentals per hour and channel.

    Hours that are already closed when the job first starts arrive in full in the first batch. They are aggregated
    statelessly, so that years of backlog never enter the state store.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        self.backlog_counts = self.table("backlog_counts", HOURLY_SCHEMA)
        self.counts = self.table(
            "counts",
            f"{HOURLY_SCHEMA}, channel_key array<string>",
            "hour_start",
            "channel_key",
        )

    def events(self, on_time_df: DataFrame) -> DataFrame:
        return on_time_df.select(
            "rental_id", utc_hour("started").alias("hour_start"), "channel", LOAD_TIME
        )

    def settle_backlog(
        self, events: DataFrame, latest_load_time: Column, batch_label: str
    ) -> DataFrame:
        is_closed = F.col("hour_start") < utc_hour(
            add_duration(latest_load_time, -ALLOWED_LATENESS)
        )
        self.backlog_counts.append(
            _count_hourly_rentals(events.filter(is_closed).drop(LOAD_TIME).distinct()),
            batch_label,
        )
        return events.filter(~is_closed)

    def start(self, events: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        counts = _count_hourly_rentals(
            deduplicate_stream(events.drop(LOAD_TIME), "hour_start", WATERMARK_DELAY)
        )
        # Wrap the nullable channel in an array because upsert keys must be non-null.
        counts = counts.withColumn("channel_key", F.array("channel"))
        handler = _force_batch_evaluation(self.counts.upsert)
        return start_foreach_batch_query(
            counts,
            handler,
            self.checkpoint(),
            trigger_interval,
            "update",
            compacting=[self.counts],
        )

    def result(self) -> DataFrame:
        return self.backlog_counts.read().unionByName(
            self.counts.read().drop("channel_key")
        )


def _count_hourly_rentals(rentals_by_hour: DataFrame) -> DataFrame:
    return rentals_by_hour.groupBy("hour_start", "channel").agg(
        F.count("*").alias("rentals")
    )


class ShortTripBursts(LoadOrderedJob):
    """Emits one alert per burst of short trips by a rider, as soon as no on-time row can extend its session window."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        self.alerts = self.table("alerts", BURST_SCHEMA)

    def of_interest(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(
            F.isnotnull("user_id") & (read_whole("duration_sec") < SHORT_TRIP_SECONDS)
        )

    def events(self, on_time_df: DataFrame) -> DataFrame:
        return on_time_df.select("user_id", "rental_id", "started", LOAD_TIME)

    def start(self, events: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        bursts = (
            deduplicate_stream(events.drop(LOAD_TIME), "started", WATERMARK_DELAY)
            .groupBy("user_id", F.session_window("started", BURST_GAP))
            .agg(
                F.min("started").alias("first_start"),
                F.max("started").alias("last_start"),
                F.count("*").alias("trips"),
            )
            .filter(F.col("trips") >= MIN_SHORT_TRIPS)
        )
        # Merge sessions before the shuffle to avoid skew; otherwise all trips of a very active rider go to one task.
        with setting(self.spark, _MERGE_SESSIONS_BEFORE_SHUFFLE, "true"):
            handler = _force_batch_evaluation(self.alerts.append)
            return start_foreach_batch_query(
                bursts,
                handler,
                self.checkpoint(),
                trigger_interval,
                compacting=[self.alerts],
            )

    def open_bursts(self) -> DataFrame:
        """Read the bursts that are still open from the state store, as of the last committed batch."""
        commits = FileSystem(self.spark, self.folder).names_in(
            f"{self.checkpoint()}/commits"
        )
        if not commits:
            return self.alerts.read(version=0)
        sessions = self.spark.read.format("statestore").load(self.checkpoint())
        bursts = sessions.select("key.user_id", "value.min", "value.max", "value.count")
        return bursts.toDF("user_id", "first_start", "last_start", "trips").filter(
            F.col("trips") >= MIN_SHORT_TRIPS
        )

    def result(self) -> DataFrame:
        return self.alerts.read().unionByName(self.open_bursts())


def stream_hourly_rentals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count rentals per hour and channel as they arrive, dropping duplicates and quarantining late rows."""
    return HourlyRentals(spark, work_dir).drain(data_dir).result()


def stream_short_trip_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on bursts of ultra-short trips by one rider; the result includes the bursts that are still open."""
    return ShortTripBursts(spark, work_dir).drain(data_dir).result()
