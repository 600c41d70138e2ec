"""Support for event-time jobs, windowed on rental start time, whose watermarks require input in load order.

A row is on time if it was loaded within 48 hours of its start. In load order, no such row starts more than 48 hours
before the latest load time seen, so a watermark can evict state without dropping on-time rows. However, rows in the
source files may be in any order. A stateless query therefore first stages the on-time rows in an inbox directory,
range-partitioned by load time, and the stateful query reads those files in order. A row that arrives so long after
later loads that its window may have closed is quarantined as OUT_OF_ORDER.
"""

from abc import abstractmethod
from collections.abc import Iterator
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.entities import LINEAGE, LOAD_TIME, RENTALS
from spokehouse.functions.clock import HOUR, add_duration
from spokehouse.functions.parsing import read_time
from spokehouse.functions.rules import first_match
from spokehouse.operators.frames import one_row, with_columns_evaluated_once
from spokehouse.sources.filesystem import UNLIMITED_MAX_FILE_AGE, FileSystem
from spokehouse.sources.scratch import PARQUET_OPTIONS
from spokehouse.streaming.batches import (
    TRIGGER_INTERVAL,
    await_all,
    start_foreach_batch_query,
)
from spokehouse.streaming.job import BYTES_PER_BATCH, StreamJob

ALLOWED_LATENESS = timedelta(hours=48)

# One hour more than the allowed lateness, because rows exactly at the watermark are also dropped.
WATERMARK_DELAY = f"{(ALLOWED_LATENESS + HOUR) // HOUR} hours"

OUT_OF_ORDER = "OUT_OF_ORDER"


def with_rejection_reason(raw_df: DataFrame, max_load_time: Column) -> DataFrame:
    """Add the parsed start timestamp `started` and a rejection `reason`, which is null for accepted rentals."""
    start_time = F.col("started")
    load_time = F.col(LOAD_TIME)
    rules = {
        "MISSING_ID": F.isnull("rental_id"),
        "UNREADABLE_START": start_time.isNull(),
        "FUTURE_START": start_time > load_time,
        "TOO_LATE": add_duration(start_time, ALLOWED_LATENESS) < load_time,
        OUT_OF_ORDER: add_duration(start_time, ALLOWED_LATENESS) < max_load_time,
    }
    return with_columns_evaluated_once(
        raw_df, started=read_time("start_time")
    ).withColumn("reason", first_match(rules))


class LoadOrderedJob(StreamJob):
    """Processes on-time rentals in load order and in bounded batches, quarantining rejected rows in `set_aside`."""

    reads = {RENTALS: (*RENTALS.columns, *LINEAGE)}

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        self.inbox = f"{self.folder}/inbox"
        self.set_aside = self.table("set_aside", f"{RENTALS.raw_schema}, reason string")
        self.latest_load = self.table("latest_load", "micros bigint")

    def of_interest(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw rentals to those relevant to this job, regardless of lateness."""
        return raw_df

    @abstractmethod
    def events(self, on_time_df: DataFrame) -> DataFrame:
        """Project on-time rentals to the columns the stateful query needs, including load time."""

    def settle_backlog(
        self, events_df: DataFrame, max_load_time: Column, label: str
    ) -> DataFrame:
        """Process the events in the initial backlog that need no streaming state, and return the rest."""
        return events_df

    @abstractmethod
    def start(self, events_df: DataFrame, every: str | None) -> StreamingQuery:
        """Start the stateful query on the ordered stream of events."""

    def follow(
        self,
        raw_dir: str,
        every: str | None = TRIGGER_INTERVAL,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> Self:
        def start_queries() -> Iterator[StreamingQuery]:
            raw_df = self.source(raw_dir, None)
            tables = [self.set_aside, self.latest_load]
            staging_query = start_foreach_batch_query(
                raw_df, self._file, self.checkpoint("filing"), every, compacting=tables
            )
            yield staging_query
            if every is None:
                staging_query.awaitTermination()
            schema = self.events(
                with_rejection_reason(self.set_aside.read(version=0), F.lit(None))
            ).schema
            options = {
                "recursiveFileLookup": True,
                "maxFileAge": UNLIMITED_MAX_FILE_AGE,
                "maxBytesPerTrigger": bytes_per_batch,
            }
            yield self.start(
                self.spark.readStream.load(
                    f"{self.inbox}/batch-*", "parquet", schema, **options
                ),
                every,
            )

        await_all(start_queries())
        return self

    def _file(self, batch_df: DataFrame, label: str) -> None:
        if self.latest_load.version(label):
            return
        (prev_max_load,) = self.latest_load.read().first() or (None,)
        (new_max_load,) = batch_df.agg(
            F.greatest(F.unix_micros(F.max(LOAD_TIME)), F.lit(prev_max_load))
        ).first()
        checked_df = with_rejection_reason(
            self.of_interest(batch_df), _micros_to_timestamp(prev_max_load)
        )
        self.set_aside.append(checked_df.filter(F.isnotnull("reason")), label)
        events_df = self.events(checked_df.filter(F.isnull("reason")))
        if prev_max_load is None:
            events_df = self.settle_backlog(
                events_df, _micros_to_timestamp(new_max_load), label
            )

        fs = FileSystem(self.spark, self.inbox)
        batch_dir = f"{self.inbox}/batch-{label}"
        if not fs.exists(batch_dir):
            with fs.publishing(batch_dir) as temp_dir:
                partitioned_df = events_df.distinct().repartitionByRange(
                    LOAD_TIME, "rental_id"
                )
                partitioned_df.write.options(
                    **PARQUET_OPTIONS, maxRecordsPerFile=0
                ).parquet(temp_dir)
                fs.date_in_order(temp_dir)
        self.latest_load.replace(
            one_row(self.spark).select(F.lit(new_max_load).alias("micros")), label
        )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
