"""The raw layer: unmodified source records with lineage columns."""

from datetime import datetime
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import LOAD_TIME, Entity, Layer
from spokehouse.functions.clock import timestamp_literal
from spokehouse.sources.filesystem import UNLIMITED_MAX_FILE_AGE, FileSystem
from spokehouse.sources.table import Table

REJECTED_LINES_SCHEMA = (
    "file_path string, data_row bigint, entity string, reason string, line_text string"
)
LOAD_HISTORY_SCHEMA = "file_path string, status string, data_rows bigint, loaded_rows bigint, bad_rows bigint, first_bad_row bigint"


def _table_name(entity: Entity) -> str:
    return f"{entity.raw_table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a raw table from `data_dir`, stored as a single Parquet file, a Parquet directory or `RawStore` commits."""
    reader = spark.read.schema(entity.raw_schema).option("recursiveFileLookup", True)
    return reader.parquet(f"{data_dir}/{_table_name(entity)}")


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream: existing rows first, then new files as they arrive."""
    rate_limit = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": UNLIMITED_MAX_FILE_AGE,
        **rate_limit,
    }
    # Use a glob so that the table can be a single file or not exist yet.
    return spark.readStream.load(
        f"{data_dir}/{{{_table_name(entity)}}}", "parquet", entity.raw_schema, **options
    )


def read_raw_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Read the four raw tables from `data_dir`."""
    return Layer.build(lambda entity: read_raw(spark, data_dir, entity))


def loaded_before(rows: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows loaded before `cutoff`, or all rows if `cutoff` is None."""
    return (
        rows
        if cutoff is None
        else rows.filter(F.col(LOAD_TIME) < timestamp_literal(cutoff))
    )


class RawStore:
    """The tables written by ingestion: the four raw tables, the quarantine of rejected lines and the load history.

    With `copy_of`, the raw tables are shallow clones of those in that directory. The source files are read in place
    and never modified, so only appended rows use additional storage.
    """

    def __init__(self, spark: SparkSession, folder: str, copy_of: str | None = None):
        self.spark = spark
        self.folder = folder
        self.copy_of = copy_of
        self._open = cache(
            lambda name, schema: Table(spark, f"{folder}/{name}", schema)
        )

    def table(self, entity: Entity) -> Table:
        """Return the table of raw rows ingested for an entity, excluding cloned rows."""
        return self._open(_table_name(entity), entity.raw_schema)

    def rejected_lines(self, pipe_name: str) -> Table:
        """Return the quarantine table of lines rejected by a pipe."""
        return self._open(f"rejected_lines/{pipe_name}", REJECTED_LINES_SCHEMA)

    def load_history(self, pipe_name: str) -> Table:
        """Return the table that records the outcome of each file processed by a pipe."""
        return self._open(f"load_history/{pipe_name}", LOAD_HISTORY_SCHEMA)

    def heartbeat(self, pipe_name: str) -> str:
        """Return the path of a pipe's heartbeat file, whose mtime tells other processes when it was last active."""
        return f"{self.folder}/heartbeats/{pipe_name}"

    def holds_rows(self, entity: Entity) -> bool:
        """Return whether the raw table may contain rows, without scanning it."""
        return bool(self.copy_of or self.table(entity).commits())

    def origin(self, entity: Entity) -> str:
        """Return a fingerprint that is stable across appends, but changes if the table or its source is rewritten."""
        hash_inputs = [
            [
                commit.version
                for commit in self.table(entity).commits()
                if not commit.since
            ]
        ]
        if self.copy_of:
            source_path = f"{self.copy_of}/{_table_name(entity)}"
            fs = FileSystem(self.spark, source_path)
            input_files = read_raw(self.spark, self.copy_of, entity).inputFiles()
            hash_inputs += [
                sorted(input_files),
                fs.size_of(source_path),
                fs.modified(source_path),
            ]
        return sha256(repr(hash_inputs).encode()).hexdigest()

    def read(self, entity: Entity, version: int | None = None) -> DataFrame:
        """Read the full raw table, including cloned rows, as of `version` (default: latest)."""
        appended = self.table(entity).read(version)
        return (
            read_raw(self.spark, self.copy_of, entity).unionByName(appended)
            if self.copy_of
            else appended
        )

    def layer(self) -> Layer:
        """Read the four raw tables."""
        return Layer.build(self.read)
