"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.arrays import sizes_to_offsets, run_offsets
from spokehouse.session import setting
from spokehouse.sources.scratch import materialize

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19

# A batch sent to Python is held in several off-heap copies, and Spark allows it to reach 64 MB.
# No operator processes more than this many bytes at once.
BATCH_BYTES = 2**23
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices whose total size, excluding the last row, is less than `limit`."""
    for start, end in pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, end - start)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `chunk_bytes` bytes (or list elements) in column `sized_by`. Rows are never split."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[sized_by].type)
            else pc.binary_length
        )
        yield from split_batch(
            batch, length_func(batch[sized_by]).fill_null(0).to_numpy(), chunk_bytes
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows."""
    return map_partitions(
        df,
        lambda batches: map(func, iter_chunks(batches, sized_by, chunk_bytes)),
        schema,
    )


def replace_columns(
    df: DataFrame, input_cols: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Replace `input_cols` with the output of `func`. List the largest column first, as chunks are sized by it."""
    passthrough_cols = [name for name in df.columns if name not in input_cols]

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            **{name: chunk[name] for name in passthrough_cols},
            **func(*(chunk[name] for name in input_cols)),
        }

    fields = [
        *(df.schema[name] for name in passthrough_cols),
        *StructType.fromDDL(schema),
    ]
    return map_chunks(
        df, process_chunk, StructType(fields).toNullable(), sized_by=input_cols[0]
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding the group size."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group.combine_chunks()), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def release_unused_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _prepare_arrow_execution(
    spark: SparkSession, schema: str | StructType
) -> pa.Schema:
    _add_package_to_worker_path(spark)
    _limit_batch_size(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. The setting is not restored because evaluation is lazy."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster it must be installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if spark.sparkContext.master.startswith("local") and root not in existing_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*existing_paths, root])
