"""Deduplication by key for batch data, and by full row for streams."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.entities import LOAD_ORDER


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per input partition.
    Sorting is fast when the eight-byte sort prefixes differ. Sequential ids share a prefix, so a hash goes first.
    """
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def last_loaded(
    df: DataFrame, *keys: str | Column, prefer: Column | None = None
) -> DataFrame:
    """Return the last loaded row per key. If given, `prefer` is the primary sort and the latest load breaks ties."""
    latest_first = [F.desc(column) for column in LOAD_ORDER]
    return first_per_key(
        df, keys, latest_first if prefer is None else [prefer, *latest_first]
    )


def first_loaded(df: DataFrame, *keys: str) -> DataFrame:
    """Return the first loaded row per key."""
    return first_per_key(df, keys, LOAD_ORDER)


def deduplicate_stream(df: DataFrame, event_time: str, delay: str) -> DataFrame:
    """Drop duplicate rows from a stream. Each row stays in state until the watermark on `event_time` passes it.

    In streaming, Spark shuffles all duplicates to one task without partial aggregation, so drop them map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema)
        .withWatermark(event_time, delay)
        .dropDuplicates()
    )
