"""Audit logging for daily rental loads."""

from datetime import UTC, datetime
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import FILE_NAME, LOAD_TIME, RENTALS
from spokehouse.functions.clock import timestamp_literal, utc_day
from spokehouse.functions.rules import any_of
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.frames import one_row, union_all
from spokehouse.plans.curation.layer import FAILED, SUCCESS
from spokehouse.plans.validation.rentals import (
    TRIP_COLUMN_PARSERS,
    is_incomplete,
    trip_dq_rules,
    parse_rentals,
)
from spokehouse.streaming.job import MergingJob

COUNT_COLUMNS = ("row_count", "missing_id_rows", "invalid_rows", "incomplete_rows")

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
AUDIT_SCHEMA = f"""
    load_date date, file_count bigint, {_COUNTS_SCHEMA}, status string,
    task_run string, finished_at timestamp, runtime_sec double, error string
"""


class LoadAudit(MergingJob):
    """Logs each task run's runtime and the updated totals for the load dates it affected.

    A failed run is logged with its error and a null load date, since its rows may be unreadable.
    """

    reads = {RENTALS: ("rental_id", *TRIP_COLUMN_PARSERS, FILE_NAME, LOAD_TIME)}

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        super().__init__(spark, work_dir)
        self.files = self.table(
            "file_counts", f"load_date date, {FILE_NAME} string, {_COUNTS_SCHEMA}"
        )
        self.log = self.table("audit_log", AUDIT_SCHEMA)

    def process(self, batch_df: DataFrame, label: str) -> None:
        start_time = monotonic()
        try:
            self.files.append(_count_rows_by_file(batch_df), label)
            batch_dates_df = self.files.written_by(label).select("load_date").distinct()
            daily_totals_df = (
                self.files.read()
                .filter(
                    F.col("load_date").between(
                        *batch_dates_df.agg(
                            F.min("load_date"), F.max("load_date")
                        ).first()
                    )
                )
                .join(batch_dates_df, "load_date", "left_semi")
                .groupBy("load_date")
                .agg(
                    F.count_distinct(FILE_NAME).alias("file_count"),
                    *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
                )
            )
            self.log.append(
                _add_run_metadata(daily_totals_df, label, start_time), label
            )
        except Exception as error:
            null_row_df = union_all([self.log.read(version=0), one_row(self.spark)])
            self.log.append(_add_run_metadata(null_row_df, label, start_time, error))
            raise

    def result(self) -> DataFrame:
        """Return the latest totals per load date, plus a FAILED row if a failed run has no successful retry."""
        log_df = self.log.read()
        succeeded_df = log_df.filter(F.col("status") == SUCCESS)
        failed_df = log_df.filter(F.col("status") == FAILED).join(
            succeeded_df, "task_run", "left_anti"
        )
        latest_df = first_per_key(
            succeeded_df.unionByName(failed_df), ["load_date"], [F.desc("row_count")]
        )
        return latest_df.select("load_date", "file_count", *COUNT_COLUMNS, "status")


def _count_rows_by_file(raw_df: DataFrame) -> DataFrame:
    return (
        parse_rentals(raw_df)
        .groupBy(utc_day(LOAD_TIME).alias("load_date"), FILE_NAME)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("rental_id")).alias("missing_id_rows"),
            F.count_if(any_of(trip_dq_rules().values())).alias("invalid_rows"),
            F.count_if(is_incomplete()).alias("incomplete_rows"),
        )
    )


def _add_run_metadata(
    df: DataFrame, task_run: str, start_time: float, error: Exception | None = None
) -> DataFrame:
    return df.withColumns(
        {
            "status": F.lit(FAILED if error else SUCCESS),
            "task_run": F.lit(task_run),
            "finished_at": timestamp_literal(datetime.now(UTC)),
            "runtime_sec": F.lit(monotonic() - start_time),
            "error": F.lit(str(error) if error else None),
        }
    )


def batch_audit_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Audit incoming rental loads, counting files, rows and data quality failures per day."""
    return LoadAudit(spark, work_dir).drain(data_dir).result()
