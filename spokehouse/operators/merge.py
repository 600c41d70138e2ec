"""Upserts implemented as a full outer join of target and source."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result nondeterministic."""


def require_unique(source: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if any key is duplicated, reporting the most frequent one."""
    duplicate = (
        source.groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), key)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} occurs {duplicate['count']} times in the source of a merge"
        )


def merge(
    target: DataFrame, source: DataFrame, key: str, update: Collection[str]
) -> DataFrame:
    """Return `target` with `source` upserted. Both must have the target's columns and unique, non-null keys.

    New keys are inserted in full. For matched keys, only the `update` columns are overwritten, including with nulls.
    """

    def merge_column(column: str) -> Column:
        preferred, fallback = (
            ("source", "target") if column in update else ("target", "source")
        )
        has_row = F.col(f"{preferred}.{key}").isNotNull()
        return (
            F.when(has_row, F.col(f"{preferred}.{column}"))
            .otherwise(F.col(f"{fallback}.{column}"))
            .alias(column)
        )

    joined = target.alias("target").join(
        source.alias("source"),
        F.col(f"target.{key}") == F.col(f"source.{key}"),
        "full_outer",
    )
    return joined.select(*map(merge_column, target.columns))
