"""Detect rentals whose reported GPS positions are inconsistent with station locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import STATIONS
from spokehouse.functions.geo import (
    great_circle_km,
    is_valid_coordinate,
    position,
    round_coordinate,
)
from spokehouse.functions.rules import is_valid
from spokehouse.operators.components import connected_components
from spokehouse.operators.frames import record
from spokehouse.operators.lookup import lookup
from spokehouse.operators.nearest import (
    filter_remote_points,
    nearest_site,
    with_remote_flag,
)
from spokehouse.plans.validation.layer import load_dimension, load_latest_rentals
from spokehouse.sources.scratch import materialize

GPS_TOLERANCE_KM = 0.5
GEOFENCE_RADIUS_KM = 0.3

HOTSPOT_CELL_MICRODEGREES = 2_000
MIN_DENSE_CELL_RENTALS = 3

# (row, column) offsets for four of a cell's eight neighbours. Adjacency is symmetric, so these cover every pair.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the `site_id` and `position` of VALID stations whose coordinates are in range."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return stations.filter(
        is_valid() & is_valid_coordinate(latitude, longitude)
    ).select(
        F.col("station_id").alias("site_id"),
        position(latitude, longitude).alias("position"),
    )


def find_position_mismatches(
    rentals: DataFrame, stations: DataFrame, tolerance_km: float = GPS_TOLERANCE_KM
) -> DataFrame:
    """Return rental starts and ends reported more than `tolerance_km` from the referenced station."""
    endpoints = F.array(
        record(
            side="START",
            site_id=F.col("start_station_id"),
            reported=F.col("start_position"),
        ),
        record(
            side="END", site_id=F.col("end_station_id"), reported=F.col("end_position")
        ),
    )
    gap_km = great_circle_km(F.col("reported"), F.col("position"))
    return (
        lookup(
            rentals.select("rental_id", F.inline(endpoints)),
            get_station_positions(stations),
            "site_id",
        )
        .select(
            "rental_id",
            "side",
            F.col("site_id").alias("station_id"),
            gap_km.alias("gap_km"),
        )
        .filter(F.col("gap_km") > tolerance_km)
    )


def find_starts_outside_geofence(
    rentals: DataFrame, stations: DataFrame, radius_km: float = GEOFENCE_RADIUS_KM
) -> DataFrame:
    """Return the `rental_id` and `position` of rentals that start outside every station's geofence."""
    start_positions = rentals.select(
        "rental_id", F.col("start_position").alias("position")
    )
    return filter_remote_points(
        start_positions, get_station_positions(stations), radius_km
    )


def with_position_checks(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Add distances to the referenced stations (`start_gap_km`, `end_gap_km`) and an `is_remote` flag.

    A rental is remote if it starts outside every station's geofence.
    """
    station_positions = materialize(get_station_positions(stations))
    for side in ("start", "end"):
        join_key = f"{side}_station_id"
        gap_km = great_circle_km(F.col(f"{side}_position"), F.col("position"))
        joined = lookup(
            rentals,
            station_positions.withColumnRenamed("site_id", join_key),
            join_key,
            "left",
        )
        rentals = joined.withColumn(f"{side}_gap_km", gap_km).drop("position")
    return with_remote_flag(
        rentals, "start_position", station_positions, GEOFENCE_RADIUS_KM
    )


def find_nearest_stations(start_positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the nearest station to each start position, with no distance limit."""
    return nearest_site(
        start_positions, "rental_id", get_station_positions(stations)
    ).select(
        "rental_id",
        F.col("site_id").alias("nearest_station_id"),
        F.col("site_km").alias("nearest_km"),
    )


def find_hotspots(
    start_positions: DataFrame,
    cell_microdegrees: int = HOTSPOT_CELL_MICRODEGREES,
    min_rentals: int = MIN_DENSE_CELL_RENTALS,
) -> DataFrame:
    """Cluster adjacent grid cells, including diagonals, that each contain at least `min_rentals` start positions."""

    def to_grid_index(coordinate_column: str) -> Column:
        return F.floor(
            F.rint(round_coordinate(F.col(coordinate_column)) * 1_000_000)
            / cell_microdegrees
        )

    cell_key = record(
        cell_row=to_grid_index("position.latitude"),
        cell_col=to_grid_index("position.longitude"),
    )
    dense_cells = materialize(
        start_positions.groupBy(cell_key.alias("node"))
        .agg(
            F.count("*").alias("rentals"),
            F.sum("position.latitude").alias("latitudes"),
            F.sum("position.longitude").alias("longitudes"),
        )
        .filter(F.col("rentals") >= min_rentals)
    )
    cell = F.col("node")
    neighbours = (
        record(cell_row=cell.cell_row + d_row, cell_col=cell.cell_col + d_col)
        for d_row, d_col in _FORWARD_NEIGHBOURS
    )
    edges = dense_cells.select(
        cell, F.explode(F.array(*neighbours)).alias("neighbour")
    ).join(dense_cells.select(cell.alias("neighbour")), "neighbour", "left_semi")
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .withColumn("least", F.coalesce("component", cell))
        .groupBy("least.cell_row", "least.cell_col")
        .agg(
            F.count("*").alias("cells"),
            F.sum("rentals").alias("rentals"),
            (F.sum("latitudes") / F.sum("rentals")).alias("latitude"),
            (F.sum("longitudes") / F.sum("rentals")).alias("longitude"),
        )
    )


def gps_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rentals whose reported start or end position is far from the referenced station."""
    return find_position_mismatches(
        load_latest_rentals(spark, data_dir), load_dimension(spark, data_dir, STATIONS)
    )


def geofence_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rentals that start outside every station's geofence and report the nearest station."""
    rentals = load_latest_rentals(spark, data_dir)
    stations = load_dimension(spark, data_dir, STATIONS)
    return find_nearest_stations(
        find_starts_outside_geofence(rentals, stations), stations
    )


def geofence_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster start positions outside all geofences into hotspots, as candidates for patrols or new stations."""
    return find_hotspots(
        find_starts_outside_geofence(
            load_latest_rentals(spark, data_dir),
            load_dimension(spark, data_dir, STATIONS),
        )
    )
