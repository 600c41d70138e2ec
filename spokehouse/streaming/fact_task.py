"""The scheduled task that merges changed rentals into the fact table and then applies the anomaly rules."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import LINEAGE, LINEAGE_SCHEMA, LOAD_TIME, RENTALS
from spokehouse.functions.clock import time_bucket_index
from spokehouse.functions.rules import any_of
from spokehouse.operators.dedup import last_loaded
from spokehouse.operators.frames import union_all
from spokehouse.plans.curation.facts import (
    TASK_CORRECTABLE,
    anomaly_rules,
    as_new_facts,
)
from spokehouse.plans.curation.tables import RENTALS_FINAL_SCHEMA, CuratedStore
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.layer import materialize_dq_results
from spokehouse.plans.validation.rentals import (
    Dimensions,
    drop_null_ids,
    assess_trips,
    foreign_key_dq_rules,
    parse_rentals,
    with_key_checks,
)
from spokehouse.sources.scratch import scratch_space
from spokehouse.sources.table import TOMBSTONE_COLUMN
from spokehouse.streaming.job import MergingJob

CHANGE_SET_LENGTH = timedelta(minutes=5)

VERSION_SCHEMA = (
    f"{RENTALS_FINAL_SCHEMA}, slot bigint, accepted boolean, {LINEAGE_SCHEMA}"
)

# Sentinel slot for facts written by another job, so they sort before all other versions.
_FOREIGN_SLOT = -(2**62)

_TRIP_COLUMNS = RENTALS.columns_except(
    "plan_type", "device_info", "start_gps", "end_gps", "is_flagged"
)


def build_validated_versions(raw_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build a fact from the latest row per rental and `slot`, marked `accepted` if it passes the foreign key checks."""
    bucketed_df = assess_trips(parse_rentals(drop_null_ids(raw_df))).withColumn(
        "slot", time_bucket_index(LOAD_TIME, CHANGE_SET_LENGTH)
    )
    checked_df = with_key_checks(
        last_loaded(bucketed_df, RENTALS.key, "slot"), dimensions
    )
    return as_new_facts(checked_df, datetime.now(UTC)).withColumn(
        "accepted", ~any_of(foreign_key_dq_rules().values())
    )


def merge_fact_versions(versions_df: DataFrame) -> DataFrame:
    """Merge each rental's versions into one fact row, or a tombstone if no version is accepted.

    The result is the first accepted version with the price and duration of the last one. Anomaly rules apply after
    every change set, but an intermediate duration can only violate a rule if `shortest` or `longest` does too.
    """
    excluded_columns = (RENTALS.key, *TASK_CORRECTABLE, *LINEAGE, "slot", "accepted")
    immutable_columns = [
        column for column in versions_df.columns if column not in excluded_columns
    ]
    slot, duration = (
        F.when(F.col("accepted"), F.col(column)) for column in ("slot", "duration_sec")
    )
    return (
        versions_df.groupBy(RENTALS.key)
        .agg(
            F.min_by(F.struct(*immutable_columns), slot).alias("first"),
            F.max_by(F.struct(*TASK_CORRECTABLE), slot).alias("last"),
            F.min(duration).alias("shortest"),
            F.max(duration).alias("longest"),
        )
        .select(
            RENTALS.key,
            "first.*",
            "last.*",
            "shortest",
            "longest",
            F.isnull("first").alias(TOMBSTONE_COLUMN),
        )
    )


class FactMergeTask(MergingJob):
    """Incrementally merges rentals into the fact table, reading and writing only the rentals in each batch.

    The latest row per rental and slot (load time bucket) is stored, and the fact is recomputed from these whenever a
    new row arrives. A slot is therefore treated as one change set even if its rows span multiple batches.

    `dimensions` is called for every batch, so a running task picks up new riders, bikes and stations.
    """

    reads = {RENTALS: (*_TRIP_COLUMNS, *LINEAGE)}

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None,
        dimensions: Callable[[], Dimensions],
    ):
        super().__init__(spark, work_dir)
        self.dimensions = dimensions
        self.versions = self.table(
            "rental_versions", VERSION_SCHEMA, RENTALS.key, "slot"
        )
        self.facts = CuratedStore(spark, self.folder).rentals_final
        self.tables.append(self.facts)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.versions.upsert(self._all_versions(batch_df), label)
        merged_df = merge_fact_versions(self.versions.written_by(label))
        self.facts.upsert(merged_df, label)
        is_anomalous = any_of(
            rule
            for column in ("shortest", "longest")
            for rule in anomaly_rules(column).values()
        )
        anomalies_df = merged_df.filter(~F.col("is_flagged") & is_anomalous)
        self.facts.upsert(
            anomalies_df.withColumn("is_flagged", F.lit(True)), f"{label}.flags"
        )

    def result(self) -> DataFrame:
        return self.facts.read()

    def _all_versions(self, batch_df: DataFrame) -> DataFrame:
        """Return the existing and incoming versions of the rentals in a batch."""
        incoming_df = build_validated_versions(batch_df, self.dimensions())
        if not self.facts.version():
            return incoming_df
        existing_df = self.versions.matching(batch_df)
        external_df = self.facts.matching(batch_df).join(
            existing_df, [RENTALS.key, "ingestion_ts"], "left_anti"
        )
        defaults = {
            "slot": F.lit(_FOREIGN_SLOT),
            "accepted": F.lit(True),
            LOAD_TIME: F.current_timestamp(),
        }
        return last_loaded(
            union_all([existing_df, incoming_df, external_df.withColumns(defaults)]),
            *self.versions.keys,
        )


def rentals_incremental_task(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Merge rentals into the fact table in five-minute change sets, correcting only price and duration."""
    with scratch_space(spark):
        dimensions = materialize_dq_results(spark, data_dir, run_time)
        return (
            FactMergeTask(spark, work_dir, lambda: dimensions).drain(data_dir).result()
        )
