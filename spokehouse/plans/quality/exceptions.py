"""Reports on records that validation marks INVALID or drops, with failure reasons and source file lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import (
    DIMENSIONS,
    FILE_NAME,
    FILE_ROW,
    LOAD_TIME,
    RENTALS,
    Layer,
)
from spokehouse.functions.measures import percent
from spokehouse.functions.rules import OK, any_of, first_match, verdict
from spokehouse.operators.dedup import last_loaded
from spokehouse.operators.frames import union_all
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import assess_dimension
from spokehouse.plans.validation.layer import (
    materialize_dq_results,
    validate_dimensions,
)
from spokehouse.plans.validation.rentals import (
    FOREIGN_KEYS,
    foreign_key_dq_rules,
    trip_dq_rules,
    parse_rentals,
    validate_rentals,
    with_key_checks,
)
from spokehouse.sources.raw import read_raw, read_raw_layer
from spokehouse.sources.scratch import resolve_work_dir
from spokehouse.sources.table import Table, overwrite_table

EXCEPTION_LOG_SCHEMA = "entity string, record_id string, reason string, source_file string, source_row bigint"


def get_rentals_with_key_checks(raw: Layer, run_time: datetime) -> DataFrame:
    """Return the latest version of each rental, parsed and with foreign key check results, before any filtering."""
    return parse_rentals(
        with_key_checks(
            last_loaded(raw.rentals, RENTALS.key), validate_dimensions(raw, run_time)
        )
    )


def unresolved_rentals(raw: Layer, run_time: datetime) -> DataFrame:
    """Return the rentals that validation drops, with the result of each foreign key check."""
    return (
        get_rentals_with_key_checks(raw, run_time)
        .filter(any_of(foreign_key_dq_rules().values()))
        .select(
            "rental_id",
            *(key.column for key in FOREIGN_KEYS),
            *(key.check for key in FOREIGN_KEYS),
        )
    )


def find_exceptions(raw: Layer, run_time: datetime) -> DataFrame:
    """Return every current record that is INVALID or dropped, with its first failure reason, source file and row."""
    dq_results = {
        entity: assess_dimension(entity, raw[entity], run_time) for entity in DIMENSIONS
    }
    dq_results[RENTALS] = get_rentals_with_key_checks(raw, run_time).withColumns(
        verdict({**foreign_key_dq_rules(), **trip_dq_rules()})
    )
    return union_all(
        df.filter(F.col("dq_reason") != OK).select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.key).alias("record_id"),
            F.col("dq_reason").alias("reason"),
            F.col(FILE_NAME).alias("source_file"),
            F.col(FILE_ROW).alias("source_row"),
        )
        for entity, df in dq_results.items()
    )


def log_exceptions(log_table: Table, exceptions: DataFrame) -> None:
    """Append only the exceptions not already in the log table, so that reruns are idempotent."""
    log_table.append(
        exceptions.subtract(log_table.read()) if log_table.version() else exceptions
    )


def summarize_quality(validated: Layer) -> DataFrame:
    """Compute the count and percentage of records in each validated table by DQ status and reason."""
    reasons = {entity: F.col("dq_reason") for entity in DIMENSIONS} | {
        RENTALS: first_match(trip_dq_rules(), OK)
    }
    dq_results = union_all(
        df.select(
            F.lit(entity.validated_table).alias("table_name"),
            "dq_status",
            reasons[entity].alias("dq_reason"),
        )
        for entity, df in validated.items()
    )
    return (
        dq_results.groupBy(dq_results.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_pct",
            percent(
                "row_count", F.sum("row_count").over(Window.partitionBy("table_name"))
            ),
        )
    )


def compute_file_lineage(raw: Layer, run_time: datetime) -> DataFrame:
    """Count each rentals file's loads and its raw, superseded, unreferenced, valid and invalid rows."""
    source_file = F.col(FILE_NAME).alias("source_file")
    load_counts = raw.rentals.groupBy(source_file).agg(
        F.count_distinct(LOAD_TIME).alias("times_loaded"),
        F.count("*").alias("raw_rows"),
    )
    failure_rules = {
        "unreferenced_rows": any_of(foreign_key_dq_rules().values()),
        "invalid_rows": any_of(trip_dq_rules().values()),
    }
    outcomes = ("unreferenced_rows", "valid_rows", "invalid_rows")
    outcome_counts = (
        get_rentals_with_key_checks(raw, run_time)
        .withColumn("fate", first_match(failure_rules, "valid_rows"))
        .groupBy(source_file)
        .agg(
            F.count("*").alias("winners"),
            *(
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in outcomes
            ),
        )
    )
    superseded = (F.col("raw_rows") - F.col("winners")).alias("superseded_rows")
    return (
        load_counts.join(outcome_counts, "source_file", "left")
        .fillna(0)
        .select(*load_counts.columns, superseded, *outcomes)
    )


def rentals_reference_rejects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Quarantine the rentals that validation drops, recording which rider, bike or station key checks failed."""
    return overwrite_table(
        unresolved_rentals(read_raw_layer(spark, data_dir), run_time),
        "unresolved_rentals",
        work_dir,
    )


def dq_exception_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Log every record that fails validation, with its failure reason, source file and row number."""
    log_table = Table(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/dq_exceptions",
        EXCEPTION_LOG_SCHEMA,
    )
    log_exceptions(
        log_table, find_exceptions(read_raw_layer(spark, data_dir), run_time)
    )
    return log_table.read()


def dq_report(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Count the records in each validated table by DQ status and reason. Each table is validated only once."""
    dq_results = materialize_dq_results(spark, data_dir, run_time)
    rentals = validate_rentals(read_raw(spark, data_dir, RENTALS), dq_results, run_time)
    return summarize_quality(Layer.build({**dq_results, RENTALS: rentals}.get))


def file_lineage_report(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Report how many rows of each rentals file were superseded, dropped or retained during validation."""
    return compute_file_lineage(read_raw_layer(spark, data_dir), run_time)
