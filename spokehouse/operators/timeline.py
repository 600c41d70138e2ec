"""Skew-tolerant running aggregates per key, which split hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.operators.frames import union_all
from spokehouse.sources.scratch import materialize

# Up to this many rows per key, sorting in a single task is faster than splitting the key.
ROWS_PER_TASK = 50_000

# Segments are hash-partitioned across tasks, so an even distribution needs several per task.
SEGMENTS_PER_TASK = 4

_SEGMENT = "_segment"


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate of `value`. `combine` merges two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum. For a struct that starts with the ordering columns, this is the latest value."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column) -> RunningAggregate:
    """Define a running minimum, which is null if there are no values."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class SegmentedWindow:
    """A window partitioned by `key`, which must not be null, and sorted ascending by `order`.

    With one segment, this is a regular window. With more, the rows are range-partitioned into that many segments of
    roughly equal size, regardless of skew in keys or time. One window runs within each segment, and a second one
    over the segments' partial aggregates carries the result across segment boundaries.
    """

    key: str
    order: Sequence[str]
    segments: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
    ) -> Self:
        """Create a window for `df`, segmented only if a count finds a key with more than one task's share of rows."""
        num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        skew_threshold = F.greatest(F.sum("count") / num_tasks, F.lit(rows_per_task))
        (has_hot_key,) = (
            df.groupBy(key).count().agg(F.max("count") > skew_threshold).first()
        )
        return cls(key, order, SEGMENTS_PER_TASK * num_tasks if has_hot_key else 1)

    def before(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each measure, aggregated over the key's preceding rows (excluding the current row)."""
        return self._scan(df, measures, F.asc)

    def after(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each measure, aggregated over the key's following rows (excluding the current row)."""
        return self._scan(df, measures, F.desc)

    def _scan(
        self,
        df: DataFrame,
        measures: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_window(partition_cols: list[str], order: Sequence[str]) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if self.segments == 1:
            partition_cols = [self.key]
            with_carry = df.withColumns({name: F.lit(None) for name in measures})
        else:
            partition_cols = [self.key, _SEGMENT]
            partitioned = df.repartitionByRange(self.segments, self.key, *self.order)
            segmented = materialize(
                partitioned.withColumn(_SEGMENT, F.spark_partition_id())
            )
            partials = segmented.groupBy(*partition_cols).agg(
                *(m.aggregate(m.value).alias(name) for name, m in measures.items())
            )
            carry_window = build_window([self.key], [_SEGMENT])
            carry = partials.withColumns(
                {
                    name: m.aggregate(F.col(name)).over(carry_window)
                    for name, m in measures.items()
                }
            )
            # Only keys that span a segment boundary have a carry-over, so this broadcasts at most one row per segment.
            with_carry = segmented.join(
                F.broadcast(carry.dropna("all", subset=list(measures))),
                partition_cols,
                "left",
            )

        row_window = build_window(partition_cols, self.order)
        results = {
            name: m.combine(F.col(name), m.aggregate(m.value).over(row_window))
            for name, m in measures.items()
        }
        return with_carry.withColumns(results).select(*df.columns, *measures)


def as_of_join(
    events: DataFrame, event_time: str, states: DataFrame, state_time: str, key: str
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time. Unmatched events are dropped.

    States must be unique per key and time. The inputs are unioned and scanned in time order, avoiding a range join.
    """
    state_cols = [
        column for column in states.columns if column not in (key, state_time)
    ]
    timeline = union_all(
        [
            states.select(
                key,
                F.col(state_time).alias("time"),
                F.struct(state_time, *state_cols).alias("state"),
            ),
            events.select(
                key,
                F.col(event_time).alias("time"),
                F.struct(*events.columns).alias("event"),
            ),
        ]
    )
    timeline = materialize(timeline.dropna(subset=[key, "time"]))
    # Nulls sort first, so a state precedes events with the same timestamp.
    matched = SegmentedWindow.of(timeline, key, ["time", "event"]).before(
        timeline, latest=running_max(F.col("state"))
    )
    return matched.filter(F.isnotnull("event") & F.isnotnull("latest")).select(
        "event.*", "latest.*"
    )
