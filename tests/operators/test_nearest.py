import math
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.functions.geo import position
from spokehouse.operators.nearest import filter_remote_points, nearest_site
from tests.support import assert_rows, make_df


def make_positions_df(spark, id_col: str, coordinates: list[tuple[float, float]]):
    df = make_df(
        spark,
        f"{id_col} bigint, a double, b double",
        [(i, *lat_lon) for i, lat_lon in enumerate(coordinates)],
    )
    return df.select(id_col, position(F.col("a"), F.col("b")).alias("position"))


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (0, 1)
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                lat_term
                + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
            )
        )
    )


@pytest.mark.parametrize("beyond_km", [None, 0.0, 0.3, 500.0])
def test_nearest_site_matches_brute_force(spark, beyond_km):
    rng = Random(1)

    def sample_cluster(latitude, longitude, stddev, count):
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    dense_sites = sample_cluster(27.4, 73.6, 0.02, 150)
    equidistant_sites = [(0.0, 0.01), (0.0, -0.01)]
    sites = [
        *dense_sites,
        *dense_sites[:5],
        *sample_cluster(-33, 151, 0.5, 30),
        *equidistant_sites,
        (89.999, 10.0),
        (5.0, 179.999),
    ]
    global_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    edge_cases = [
        (0.0, 0.0),
        (90.0, -170.0),
        (-90.0, 0.0),
        (5.0, -180.0),
        (0.0, 90.0),
        dense_sites[0],
    ]
    points = [
        *sample_cluster(27.4, 73.6, 0.04, 500),
        *sample_cluster(27.4, 73.6, 2, 100),
        *global_points,
        *edge_cases,
    ]

    nearest = [
        min((haversine_km(point, site), site_id) for site_id, site in enumerate(sites))
        for point in points
    ]
    points_df = make_positions_df(spark, "id", points)
    sites_df = make_positions_df(spark, "site_id", sites)
    if beyond_km is not None:
        points_df = filter_remote_points(points_df, sites_df, beyond_km)
    assert_rows(
        nearest_site(points_df, "id", sites_df).drop("position"),
        [
            (point_id, site_id, km)
            for point_id, (km, site_id) in enumerate(nearest)
            if beyond_km is None or km > beyond_km
        ],
    )


def test_empty_sites_returns_all_points_with_nulls(spark):
    empty_sites_df = make_positions_df(spark, "site_id", [])
    result_df = nearest_site(
        filter_remote_points(
            make_positions_df(spark, "id", [(1.0, 2.0)]), empty_sites_df, 0.3
        ),
        "id",
        empty_sites_df,
    )
    assert_rows(result_df.drop("position"), [(0, None, None)])
