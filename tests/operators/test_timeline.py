from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.timeline import (
    SegmentedWindow,
    as_of_join,
    running_max,
    least,
    total,
)
from tests.support import assert_rows, at, make_df


@pytest.mark.parametrize("segments", [1, 7, 80])
def test_running_aggregates_are_independent_of_segment_count(spark, segments):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, *range(-9, 9)]))
        for position in range(-20, 60)
    ]
    window = SegmentedWindow("key", ["place"], segments)

    df = make_df(spark, "key string, place bigint, value bigint", rows)
    df = window.before(
        df, so_far=total(F.col("value")), highest=running_max(F.col("value"))
    )
    df = window.after(df, lowest_to_come=least(F.col("value")))

    def compute_expected_row(key, position, value):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_rows(df, [compute_expected_row(*row) for row in rows])


def test_window_is_segmented_only_for_skewed_keys(spark):
    skewed_df = make_df(
        spark,
        "key string, place bigint",
        [("hot", 1), ("hot", 2), ("hot", 3), ("cold", 1)],
    )
    uniform_df = spark.range(300).select(
        (F.col("id") % 100).alias("key"), F.col("id").alias("place")
    )
    assert SegmentedWindow.of(skewed_df, "key", ["place"], rows_per_task=2).segments > 1
    assert (
        SegmentedWindow.of(skewed_df, "key", ["place"], rows_per_task=3).segments == 1
    )
    assert (
        SegmentedWindow.of(uniform_df, "key", ["place"], rows_per_task=2).segments == 1
    )


def test_as_of_join_matches_latest_state_at_or_before_each_event(spark):
    def at_minute(offset):
        return at("2025-01-01") + timedelta(minutes=offset)

    states = [
        ("a", at_minute(10), "first"),
        ("a", at_minute(200), None),
        ("b", at_minute(0), "other"),
        (None, at_minute(0), "x"),
    ]
    events = [("a", at_minute(offset)) for offset in (9, 10, 10, 199, 900)] + [
        ("a", None),
        (None, at_minute(5)),
    ]
    joined_df = as_of_join(
        make_df(spark, "key string, happened timestamp", events),
        "happened",
        make_df(spark, "key string, since timestamp, colour string", states),
        "since",
        "key",
    )
    assert_rows(
        joined_df,
        [
            ("a", at_minute(10), at_minute(10), "first"),
            ("a", at_minute(10), at_minute(10), "first"),
            ("a", at_minute(199), at_minute(10), "first"),
            ("a", at_minute(900), at_minute(200), None),
        ],
    )
