"""Skew-tolerant joins to a lookup table with few rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLE_KEY = "_table_key"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on `key`, to the unskewed `lookup_df`. `where` is an extra join condition.

    No broadcast hint is used. Spark broadcasts `lookup_df` if it is below the session's threshold. Otherwise it
    shuffles both sides and splits skewed partitions, unless an upstream or downstream operator shares the join's
    partitioning. Adding the key's hash to the join keys gives the join its own partitioning.
    """
    keys_match = (F.xxhash64(key) == F.xxhash64(_TABLE_KEY)) & (
        F.col(key) == F.col(_TABLE_KEY)
    )
    condition = keys_match if where is None else keys_match & where
    return df.join(lookup_df.withColumnRenamed(key, _TABLE_KEY), condition, how).drop(
        _TABLE_KEY
    )
