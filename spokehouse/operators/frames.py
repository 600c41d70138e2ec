"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def one_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals. Unlike `createDataFrame`, it starts no Python worker."""
    return spark.range(1, numPartitions=1).drop("id")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return (
        one_row(spark)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate a `day` column with one row per date in the inclusive range."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")


def record(**fields: Column | str | int | float | bool) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns through a generator, so the optimizer cannot inline them into downstream filters."""
    unchanged_columns = (name for name in df.columns if name not in columns)
    return df.select(*unchanged_columns, F.inline(F.array(record(**columns))))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
