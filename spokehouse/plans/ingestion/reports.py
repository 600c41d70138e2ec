"""Dry-run reports on staged files and how the CSV pipes would process them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.frames import union_all
from spokehouse.plans.ingestion.pipes import CSV_PIPES, Pipe, selected_by
from spokehouse.sources.scratch import materialize
from spokehouse.sources.stage import (
    list_stage_lines,
    number_stage_lines,
    read_stage_lines,
)
from spokehouse.sources.table import overwrite_table


def _parse_by_pipe(lines: DataFrame) -> dict[Pipe, DataFrame]:
    numbered_lines = materialize(
        number_stage_lines(lines.filter(selected_by(CSV_PIPES)))
    )
    return {
        pipe: pipe.parse(numbered_lines.filter(pipe.selects())) for pipe in CSV_PIPES
    }


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the staged data lines that the CSV pipes would reject."""
    return union_all(
        pipe.rejected_lines(parsed) for pipe, parsed in _parse_by_pipe(lines).items()
    )


def file_outcomes(lines: DataFrame) -> DataFrame:
    """Return the load outcome of each file in `lines`. Files that match no CSV pipe are IGNORED."""
    pipe_outcomes = [
        pipe.file_outcomes(parsed) for pipe, parsed in _parse_by_pipe(lines).items()
    ]
    ignored_files = (
        lines.filter(~selected_by(CSV_PIPES))
        .select("file_path", F.lit("IGNORED").alias("status"))
        .distinct()
    )
    return union_all([*pipe_outcomes, ignored_files]).fillna(
        0, ["data_rows", "loaded_rows", "bad_rows"]
    )


def ingest_rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected CSV line with its raw text and rejection reason."""
    return overwrite_table(
        rejected_lines(read_stage_lines(spark, data_dir)), "quarantined_lines", work_dir
    )


def ingest_file_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record each staged file's CSV load status and its loaded and failed row counts."""
    return overwrite_table(
        file_outcomes(read_stage_lines(spark, data_dir)), "load_history", work_dir
    )


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their size and landing time."""
    return list_stage_lines(read_stage_lines(spark, data_dir))
