"""A running total (the level) clamped to 0..capacity, and the time it spends at each bound.

Clamping makes each step depend on the previous one, so a cumulative sum does not work. However, a segment of
changes always reduces to an offset plus a clamp between the results of starting at 0 and at capacity. Each segment
is summarized this way independently, a short scan over the summaries yields every segment's opening level, and the
segments are then replayed independently. Array sizes are bounded by the ticks per segment or the number of
segments, regardless of how many changes a key has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.frames import record, union_all
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import materialize


def time_at_limits(
    entities: DataFrame,
    changes: DataFrame,
    key: str,
    ticks: int,
    ticks_per_segment: int,
) -> DataFrame:
    """Return each entity's `capacity`, `ticks_empty`, `ticks_full` and `closing_level` over ticks 0..ticks-1.

    `entities` has the key, a `capacity` and an `opening_level` in 0..capacity. `changes` has the key, a `tick` and a
    `change`. Changes in the same tick are netted; those with unknown keys or out-of-range ticks are ignored.
    """
    # A zero change at tick 0 ensures that every entity has a first segment.
    initial_changes = entities.select(
        key, F.lit(0).alias("tick"), F.lit(0).alias("change")
    )
    period_changes = changes.filter(F.col("tick").between(0, ticks - 1)).select(
        initial_changes.columns
    )
    segments = (
        union_all([period_changes, initial_changes])
        .groupBy(key, F.col("tick").cast("bigint").alias("tick"))
        .agg(F.sum("change").alias("change"))
        .groupBy(key, F.floor(F.col("tick") / ticks_per_segment).alias("stretch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("tick", "change"))).alias("steps"),
            F.sum("change").alias("shift"),
        )
    )
    segments = materialize(lookup(segments, entities, key))
    simulated = segments.join(
        _compute_opening_levels(segments, key, ticks), [key, "stretch"]
    ).select(key, "capacity", "stretch", _simulate_segment().alias("outcome"))
    return simulated.groupBy(key, "capacity").agg(
        F.sum("outcome.empty").alias("ticks_empty"),
        F.sum("outcome.full").alias("ticks_full"),
        F.max_by("outcome.level", "stretch").alias("closing_level"),
    )


def _add_clamped(level: Column, change: Column, low: Column, high: Column) -> Column:
    # `try_add` returns null on overflow, and `least` ignores nulls.
    return F.greatest(F.least(F.try_add(level, change), high), low)


def _apply_step(level: Column, step: Column) -> Column:
    return _add_clamped(level, step.change, F.lit(0), F.col("capacity"))


def _compute_opening_levels(segments: DataFrame, key: str, ticks: int) -> DataFrame:
    """Compute each segment's opening `level` and its exclusive end tick, `until`."""

    def closing_level(level: Column) -> Column:
        return F.aggregate("steps", level.cast("bigint"), _apply_step)

    def append_next_level(levels: Column, summary: Column) -> Column:
        return F.array_append(
            levels,
            _add_clamped(
                F.element_at(levels, -1), summary.shift, summary.low, summary.high
            ),
        )

    def build_opening_state(summary: Column, index: Column) -> Column:
        end_tick = F.coalesce(F.get("summaries", index + 1).first_tick, F.lit(ticks))
        return record(
            stretch=summary.stretch, level=F.get("levels", index), until=end_tick
        )

    summary = record(
        stretch=F.col("stretch"),
        first_tick=F.col("steps")[0].tick,
        shift=F.col("shift"),
        low=closing_level(F.lit(0)),
        high=closing_level(F.col("capacity")),
    )
    return (
        segments.groupBy(key, "opening_level")
        .agg(F.sort_array(F.collect_list(summary)).alias("summaries"))
        .withColumn(
            "levels",
            F.aggregate(
                "summaries",
                F.array(F.col("opening_level").cast("bigint")),
                append_next_level,
            ),
        )
        .select(key, F.inline(F.transform("summaries", build_opening_state)))
    )


def _simulate_segment() -> Column:
    """Compute a segment's closing level and ticks at each bound, from its first step up to the next segment's."""

    def update_state(state: Column, step: Column) -> Column:
        elapsed = step.tick - state.since
        return record(
            level=_apply_step(state.level, step),
            since=step.tick,
            empty=state.empty + F.when(state.level == 0, elapsed).otherwise(0),
            full=state.full
            + F.when(state.level == F.col("capacity"), elapsed).otherwise(0),
        )

    zero = F.lit(0).cast("bigint")
    initial_state = record(
        level=F.col("level"), since=F.col("steps")[0].tick, empty=zero, full=zero
    )
    return F.aggregate(
        F.array_append("steps", record(tick=F.col("until"), change=zero)),
        initial_state,
        update_state,
    )
