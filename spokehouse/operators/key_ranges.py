"""Range predicates that tightly cover a set of string keys and can be pushed down to a Parquet scan."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

# Keys that differ only in a suffix of the given length share a range. Sequential ids differ in their suffix.
_IGNORED_SUFFIX_LENGTHS = (2, 3, 4, 5, 6, 8, 2**30)


def key_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover all values of `key` in `df`. Outliers get their own range."""

    def merge_by_prefix(ranges: DataFrame) -> DataFrame:
        prefix = F.left("low", F.length("low") - F.col("ignored"))
        return ranges.groupBy("ignored", prefix).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    keys = df.filter(F.isnotnull(key)).selectExpr(f"{key} AS low", f"{key} AS high")
    finest = merge_by_prefix(
        keys.withColumn("ignored", F.lit(_IGNORED_SUFFIX_LENGTHS[0]))
    )
    all_ranges = merge_by_prefix(
        finest.select(
            "low",
            "high",
            F.explode(F.lit(list(_IGNORED_SUFFIX_LENGTHS))).alias("ignored"),
        )
    )
    coarsest = all_ranges.orderBy(F.desc("ignored")).take(
        len(_IGNORED_SUFFIX_LENGTHS) * MAX_RANGES + 1
    )
    range_counts = Counter(row.ignored for row in coarsest)
    suffix_length = min(
        (length for length, count in range_counts.items() if count <= MAX_RANGES),
        default=None,
    )
    return _balanced_or(
        [
            F.col(key).between(row.low, row.high)
            for row in coarsest
            if row.ignored == suffix_length
        ]
    )


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree, since Parquet stringifies each subtree again at every level."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])
