"""Exact radius and nearest-neighbour searches on the globe, using equi-joins on a grid of cubic cells."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.lookup import lookup
from spokehouse.sources.scratch import materialize

# The finest grid has 2**16 cells along each axis, and a level-n cell is 2**n of them wide. On Earth, the cell
# widths at these levels are about 800 km, 25 km, 1.6 km and 200 m.
CELLS_PER_AXIS = 2**16
LEVELS = (12, 7, 3, 0)

# A cell id packs the grid indices of the cell's minimum corner into one integer, at these bit offsets.
_LINE_BITS = CELLS_PER_AXIS.bit_length()
_AXES = {"x": 0, "y": _LINE_BITS, "z": 2 * _LINE_BITS}

# Well above the floating-point error of the vector arithmetic, so that equidistant sites are both kept.
_EPSILON = 1e-14


def filter_remote_points(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the points whose `position` is non-null and more than `radius_km` from every site's `position`."""
    return (
        with_remote_flag(points, "position", sites, radius_km)
        .filter("is_remote")
        .drop("is_remote")
    )


def with_remote_flag(
    points: DataFrame, position_col: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Add `is_remote`: whether `position_col` is non-null and more than `radius_km` from every site's `position`.

    Cell width equals the search diameter, so each site is indexed in about eight cells and a point probes only its own.
    """
    # A chord is shorter than its arc, so this is an upper bound; the margin covers rounding error.
    radius = radius_km / EARTH_RADIUS_KM + 1e-9

    def grid_index(coordinate: Column) -> Column:
        return F.floor(coordinate / (2 * radius))

    site_vector = unit_vector(F.col("site"))
    point_vector = unit_vector(F.col(position_col))
    indexed_sites = sites.select(F.col("position").alias("site")).distinct()
    for axis in _AXES:
        indices = F.sequence(
            grid_index(site_vector[axis] - radius),
            grid_index(site_vector[axis] + radius),
        )
        indexed_sites = indexed_sites.withColumn(axis, F.explode(indices))
    sites_by_cell = indexed_sites.groupBy(F.xxhash64(*_AXES).alias("cell")).agg(
        F.collect_list("site").alias("sites")
    )

    indexed_points = points.withColumn(
        "cell", F.xxhash64(*(grid_index(point_vector[axis]) for axis in _AXES))
    )
    has_nearby_site = F.exists(
        "sites", lambda site: great_circle_km(F.col(position_col), site) <= radius_km
    )
    is_remote = F.isnotnull(position_col) & ~has_nearby_site.eqNullSafe(True)
    return lookup(indexed_points, sites_by_cell, "cell", "left").select(
        *points.columns, is_remote.alias("is_remote")
    )


def nearest_site(points: DataFrame, key: str, sites: DataFrame) -> DataFrame:
    """Add `site_id` and `site_km` of each point's nearest site, at any distance. Both are null if there are no sites.

    `points` has a unique `key` and a `position`; `sites` has a `site_id` and a `position`. The lowest id breaks ties.

    The search runs coarse to fine. Each cell keeps only the sites that could be nearest to some location inside it,
    and passes them to its child cells that contain points. Only a few candidates remain in the finest cells, so the
    work per point does not grow with the number of sites, and the number of cells is bounded by the area the
    points cover rather than by their count.
    """
    indexed_points = materialize(
        points.withColumn("cell", _finest_cell(unit_vector(F.col("position"))))
    )
    candidates = _find_candidate_sites(
        materialize(indexed_points.select("cell").distinct()), sites
    )
    distances = lookup(indexed_points, candidates, "cell", "left").select(
        *points.columns,
        "site_id",
        great_circle_km(F.col("position"), F.col("site")).alias("site_km"),
    )
    return first_per_key(distances, [key], ["site_km", "site_id"])


def _find_candidate_sites(occupied_cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest-site candidates for each occupied cell of the finest grid.

    The first level is effectively a cross join of sites and occupied cells, of which the globe has only about 1,000.
    """
    unique_sites = sites.groupBy(F.col("position").alias("site")).agg(
        F.min("site_id").alias("site_id")
    )
    parent_level = _LINE_BITS
    candidates = unique_sites.withColumn("vector", unit_vector(F.col("site")))
    candidates = candidates.withColumn(
        "cell", _enclosing_cell(_finest_cell(F.col("vector")), parent_level)
    )
    for level in LEVELS:
        cells = occupied_cells.select(
            _enclosing_cell(F.col("cell"), level).alias("cell")
        ).distinct()
        parent_candidates = cells.withColumn(
            "parent", _enclosing_cell(F.col("cell"), parent_level)
        ).join(
            candidates.select(
                F.col("cell").alias("parent"), "site_id", "site", "vector"
            ),
            "parent",
        )
        candidates = _prune_dominated_sites(parent_candidates, level)
        parent_level = level
    return candidates.select("cell", "site_id", "site")


def _prune_dominated_sites(candidates: DataFrame, level: int) -> DataFrame:
    """Drop sites that are farther than the anchor from every corner of the cell, and thus from every point in it.

    The anchor is the site nearest the cell centre. On the unit sphere, a nearer site has a larger dot product.
    """
    half_width = 2**level / CELLS_PER_AXIS
    centre = {
        axis: _grid_line(axis) * (2 / CELLS_PER_AXIS) + (half_width - 1)
        for axis in _AXES
    }
    distance_score = -reduce(
        add, (centre[axis] * F.col(f"vector.{axis}") for axis in _AXES)
    )
    anchor = F.first("vector").over(
        Window.partitionBy("cell").orderBy("remoteness", "site_id")
    )
    delta = {axis: F.col(f"anchor.{axis}") - F.col(f"vector.{axis}") for axis in _AXES}
    min_margin = reduce(
        add,
        (
            centre[axis] * delta[axis] - F.abs(delta[axis]) * half_width
            for axis in _AXES
        ),
    )
    return (
        candidates.withColumn("remoteness", distance_score)
        .withColumn("anchor", anchor)
        .filter(min_margin <= _EPSILON)
    )


def _finest_cell(vector: Column) -> Column:
    bit_fields = (
        F.shiftleft(F.floor((vector[axis] + 1) * (CELLS_PER_AXIS / 2)), offset)
        for axis, offset in _AXES.items()
    )
    return reduce(add, bit_fields)


def _enclosing_cell(cell: Column, level: int) -> Column:
    return cell.bitwiseAND(
        sum((2**_LINE_BITS - 2**level) << offset for offset in _AXES.values())
    )


def _grid_line(axis: str) -> Column:
    return F.shiftright("cell", _AXES[axis]) % 2**_LINE_BITS
