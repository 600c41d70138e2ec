from random import Random

import pytest

from spokehouse.operators.bounded_level import time_at_limits
from tests.support import assert_rows, make_df

TICKS = 100


@pytest.mark.parametrize("ticks_per_stretch", [1, 7, TICKS])
def test_time_at_limits_matches_per_tick_simulation(spark, ticks_per_stretch):
    rng = Random(1)
    entities = [
        ("none", 0, 0),
        ("one", 1, 0),
        ("small", 3, 1),
        ("large", 12, 6),
        ("vast", 2**63 - 1, 2**62),
    ]
    keys = [key for key, _, _ in entities] + ["unknown"]
    changes = [
        (rng.choice(keys), rng.randrange(-5, TICKS + 5), rng.choice([-1, 1]))
        for _ in range(900)
    ]
    entities.append(("idle", 2, 2))

    def simulate(key, capacity, level):
        levels = []
        for tick in range(TICKS):
            level = max(
                0,
                min(
                    capacity,
                    level
                    + sum(
                        change
                        for *key_and_tick, change in changes
                        if key_and_tick == [key, tick]
                    ),
                ),
            )
            levels.append(level)
        return key, capacity, levels.count(0), levels.count(capacity), level

    result_df = time_at_limits(
        make_df(spark, "key string, capacity bigint, opening_level bigint", entities),
        make_df(spark, "key string, tick bigint, change bigint", changes),
        "key",
        TICKS,
        ticks_per_stretch,
    )
    assert_rows(result_df, [simulate(*entity) for entity in entities])
