"""Scratch storage in a directory shared by the cluster, so intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import setting
from spokehouse.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Labels and station ids fit in a small dictionary. High-cardinality columns would waste time filling a large one
# before falling back to plain encoding.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 2**15}

_CACHE_COMPRESSION_SETTING = "spark.sql.inMemoryColumnarStorage.compressed"
_cache_setting_lock = Lock()

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_removers: WeakKeyDictionary[DataFrame, Callable[[], object]] = WeakKeyDictionary()


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="spokehouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_dir()


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    return FileSystem(spark, parent).folder_until_exit(parent, "scratch")


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if given, otherwise a unique path under the checkpoint directory."""
    return work_dir or f"{get_checkpoint_dir(spark)}/work-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit. Those DataFrames cannot be read afterwards."""
    parent = get_checkpoint_dir(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as temp_dir:
        token = _scratch_dir.set(temp_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the optimizer accurate size statistics.

    The files are kept until they are released, or until the enclosing `scratch_space` or the application exits.
    """
    spark = rows.sparkSession
    parent = _scratch_dir.get() or _get_app_scratch_dir(
        spark, get_checkpoint_dir(spark)
    )
    path, cleanup = FileSystem(spark, parent).removable_folder(parent, "rows")
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _removers[materialized_df] = cleanup
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read again."""
    for df in dfs:
        _removers.pop(df)()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` while the block writes them to multiple sinks. Lost partitions are recomputed."""
    # Compression dominates the cost of caching and does not pay off for data that is only read twice.
    with _cache_setting_lock, setting(
        rows.sparkSession, _CACHE_COMPRESSION_SETTING, "false"
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
