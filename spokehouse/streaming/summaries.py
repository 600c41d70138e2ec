"""Incremental aggregates over the latest version of each rental, retracting values superseded by corrections."""

from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import LINEAGE, LINEAGE_SCHEMA, LOAD_ORDER, RENTALS, STATIONS
from spokehouse.functions.measures import (
    SUM_DECIMAL_TYPE,
    decimal_amount,
    overflow_amount,
    combine_and_round_amount,
)
from spokehouse.functions.rules import any_of
from spokehouse.operators.frames import record, union_all
from spokehouse.plans.operations.stations import (
    compute_station_stock,
    compute_station_traffic,
)
from spokehouse.plans.validation.layer import load_dimension
from spokehouse.plans.validation.rentals import (
    TRIP_COLUMN_PARSERS,
    deduplicate_raw_rentals,
    trip_dq_rules,
    parse_rentals,
)
from spokehouse.sources.scratch import materialize
from spokehouse.streaming.job import MergingJob


class IncrementalAggregator(MergingJob):
    """Tracks each rental's contribution and applies only each batch's deltas to the stored sums.

    An incoming record replaces the stored version only if it is later in load order, so arrival order does not matter.
    """

    contribution_schema: ClassVar[str]
    # The first column is the grouping key; the rest are additive measures.
    sums_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        struct_type = f"struct<{self.contribution_schema}>"
        schema = f"rental_id string, {LINEAGE_SCHEMA}, contribution {struct_type}, superseded {struct_type}"
        self.versions = self.table("versions", schema, "rental_id")
        self.sums = self.table("sums", self.sums_schema)

    @abstractmethod
    def with_contribution(self, raw_df: DataFrame) -> DataFrame:
        """Add a `contribution` struct to raw rentals, null for those excluded from the aggregate."""

    @abstractmethod
    def add_up(self, contributions_df: DataFrame, weight: Column) -> DataFrame:
        """Sum contributions by group, where `weight` is 1 for an addition and -1 for a retraction."""

    def process(self, batch_df: DataFrame, label: str) -> None:
        load_order = F.struct(*LOAD_ORDER)
        existing_df = self.versions.matching(batch_df).select(
            "rental_id",
            load_order.alias("stored_load"),
            F.col("contribution").alias("superseded"),
        )
        incoming_df = self.with_contribution(deduplicate_raw_rentals(batch_df)).join(
            existing_df, "rental_id", "left"
        )
        self.versions.upsert(
            incoming_df.filter(
                F.isnull("stored_load") | (load_order > F.col("stored_load"))
            ),
            label,
        )

        deltas = F.array(
            record(weight=1, part=F.col("contribution")),
            record(weight=-1, part=F.col("superseded")),
        )
        deltas_df = (
            self.versions.written_by(label)
            .select(F.inline(deltas))
            .filter(F.isnotnull("part"))
        )
        prev_sums_df = self.sums.read()
        group_key, *measures = prev_sums_df.columns
        combined_df = union_all(
            [
                prev_sums_df,
                self.add_up(deltas_df.select("weight", "part.*"), F.col("weight")),
            ]
        )
        self.sums.replace(
            combined_df.groupBy(group_key).agg(
                *(F.sum(name).alias(name) for name in measures)
            ),
            label,
        )


class ChannelRevenue(IncrementalAggregator):
    """Aggregates rental count and revenue by channel, excluding versions that fail a trip data quality rule."""

    reads = {RENTALS: ("rental_id", *TRIP_COLUMN_PARSERS, "channel", *LINEAGE)}
    contribution_schema = "channel string, price double"
    sums_schema = f"channel string, rentals bigint, priced bigint, exact {SUM_DECIMAL_TYPE}, outsized double"

    def with_contribution(self, raw_df: DataFrame) -> DataFrame:
        is_valid = ~any_of(trip_dq_rules().values())
        return parse_rentals(raw_df).withColumn(
            "contribution", F.when(is_valid, F.struct("channel", "price"))
        )

    def add_up(self, contributions_df: DataFrame, weight: Column) -> DataFrame:
        return (
            contributions_df.withColumn("price", weight * F.col("price"))
            .groupBy("channel")
            .agg(
                F.sum(weight).alias("rentals"),
                F.sum(F.when(F.isnotnull("price"), weight)).alias("priced"),
                F.sum(decimal_amount("price")).alias("exact"),
                F.sum(overflow_amount("price")).alias("outsized"),
            )
        )

    def result(self) -> DataFrame:
        revenue = F.when(
            F.col("priced") > 0,
            combine_and_round_amount(F.col("exact"), F.col("outsized")),
        )
        channels_df = self.sums.read().filter(F.col("rentals") > 0)
        return channels_df.select(
            "channel",
            F.col("rentals").alias("total_rentals"),
            revenue.alias("total_revenue"),
        )


class StationStock(IncrementalAggregator):
    """Maintains the stock of each VALID station.

    Traffic is tracked for all station ids, so a late-arriving station still gets its earlier traffic.
    """

    reads = {RENTALS: ("rental_id", "start_station_id", "end_station_id", *LINEAGE)}
    contribution_schema = "start_station_id string, end_station_id string"
    sums_schema = "station_id string, departures bigint, arrivals bigint"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None,
        stations: Callable[[], DataFrame],
    ):
        super().__init__(spark, work_dir)
        self.stations = stations
        self.stock = self.table(
            "stock", f"{self.sums_schema}, stock bigint, state string"
        )

    def with_contribution(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.withColumn(
            "contribution", F.struct("start_station_id", "end_station_id")
        )

    def add_up(self, contributions_df: DataFrame, weight: Column) -> DataFrame:
        return compute_station_traffic(contributions_df, weight)

    def process(self, batch_df: DataFrame, label: str) -> None:
        super().process(batch_df, label)
        self.stock.replace(self._current_stock(), label)

    def result(self) -> DataFrame:
        return self.stock.read() if self.stock.version() else self._current_stock()

    def _current_stock(self) -> DataFrame:
        return compute_station_stock(self.stations(), self.sums.read())


def stream_revenue_by_channel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update revenue per channel as rentals and corrections arrive."""
    return ChannelRevenue(spark, work_dir).drain(data_dir).result()


def stream_station_stock(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each station's stock and availability as rentals and corrections arrive."""
    stations_df = materialize(load_dimension(spark, data_dir, STATIONS))
    return StationStock(spark, work_dir, lambda: stations_df).drain(data_dir).result()
