"""Station bike stock levels, derived from rentals.

No source reports dock occupancy, so each station's opening stock is assumed to be a fraction of its capacity.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.entities import STATIONS
from spokehouse.functions.clock import DAY, midnight, utc_day, utc_hour
from spokehouse.functions.rules import first_match, is_valid
from spokehouse.operators.bounded_level import time_at_limits
from spokehouse.operators.frames import record
from spokehouse.operators.lookup import lookup
from spokehouse.operators.pagerank import pagerank
from spokehouse.plans.periods import REPORT_YEAR, YEAR_END_RUN
from spokehouse.plans.validation.layer import (
    load_dimension,
    load_latest_rentals,
    load_validated,
)
from spokehouse.plans.validation.rentals import filter_billable
from spokehouse.sources.scratch import materialize

AVAILABLE = "AVAILABLE"
OPENING_STOCK_RATIO = 0.5


def opening_stock(ratio: float) -> Column:
    """Return the station's capacity multiplied by `ratio`, rounded down."""
    return F.floor(F.col("capacity") * F.lit(ratio).cast("decimal(7,6)")).cast("bigint")


def compute_station_traffic(rentals: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count departures and arrivals for each station id in `rentals`, weighting each row by `weight`."""
    endpoints = F.array(
        record(station_id=F.col("start_station_id"), departures=weight, arrivals=0),
        record(station_id=F.col("end_station_id"), departures=0, arrivals=weight),
    )
    return (
        rentals.select(F.inline(endpoints))
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )


def compute_station_stock(
    stations: DataFrame, traffic: DataFrame, opening_ratio: float = OPENING_STOCK_RATIO
) -> DataFrame:
    """Compute each VALID station's unbounded stock after `traffic` and classify it as EMPTY, FULL or AVAILABLE."""
    stock = opening_stock(opening_ratio) + F.col("arrivals") - F.col("departures")
    state = first_match(
        {"EMPTY": stock <= 0, "FULL": stock >= F.col("capacity")}, AVAILABLE
    )
    return (
        stations.filter(is_valid())
        .join(traffic, "station_id", "left")
        .fillna(0, ["departures", "arrivals"])
        .select(
            "station_id",
            "departures",
            "arrivals",
            stock.alias("stock"),
            state.alias("state"),
        )
    )


def _to_stock_movements(facts: DataFrame) -> DataFrame:
    """Explode each billable rental into a -1 movement at its start station and a +1 movement at its end station."""
    endpoints = F.array(
        record(
            station_id=F.col("start_station_id"), time=F.col("start_time"), change=-1
        ),
        record(station_id=F.col("end_station_id"), time=F.col("end_time"), change=1),
    )
    return filter_billable(facts).select(F.inline(endpoints)).dropna()


def compute_rebalancing_need(
    facts: DataFrame, stations: DataFrame, opening_ratio: float = OPENING_STOCK_RATIO
) -> DataFrame:
    """Compute the min and max unbounded stock per station and day, and the resulting bike and dock shortfalls.

    Movements are pre-aggregated per timestamp before the shuffle. The running sum is then computed in two stages,
    within each hour and across hours, to avoid skew from busy stations.
    """
    net_flow = F.col("arrivals") - F.col("departures")
    traffic_aggs = (
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    )
    hourly = (
        _to_stock_movements(facts)
        .groupBy("station_id", "time")
        .agg(
            F.count_if(F.col("change") < 0).alias("departures"),
            F.count_if(F.col("change") > 0).alias("arrivals"),
        )
        .withColumn("hour", utc_hour("time"))
        .withColumn(
            "drift",
            F.sum(net_flow).over(
                Window.partitionBy("hour", "station_id").orderBy("time")
            ),
        )
        .groupBy("station_id", "hour")
        .agg(*traffic_aggs, F.min("drift").alias("low"), F.max("drift").alias("high"))
    )
    daily = (
        hourly.withColumn("day", utc_day("hour"))
        .withColumn(
            "carried",
            F.sum(net_flow).over(
                Window.partitionBy("station_id", "day").orderBy("hour")
            )
            - net_flow,
        )
        .groupBy("station_id", "day")
        .agg(
            *traffic_aggs,
            F.min(F.col("carried") + F.col("low")).alias("low"),
            F.max(F.col("carried") + F.col("high")).alias("high"),
        )
    )
    zero = F.lit(0)
    min_stock = opening_stock(opening_ratio) + F.least("low", zero)
    max_stock = opening_stock(opening_ratio) + F.greatest("high", zero)
    return lookup(
        daily,
        stations.filter(is_valid()).select("station_id", "capacity"),
        "station_id",
    ).select(
        "station_id",
        "day",
        "departures",
        "arrivals",
        min_stock.alias("min_stock"),
        max_stock.alias("max_stock"),
        F.greatest(-min_stock, zero).alias("bikes_short"),
        F.greatest(max_stock - F.col("capacity"), zero).alias("docks_short"),
    )


def compute_service_level(
    facts: DataFrame,
    stations: DataFrame,
    year: int,
    opening_ratio: float = OPENING_STOCK_RATIO,
) -> DataFrame:
    """Compute the seconds each station was empty, full or available in `year`, with stock clamped to [0, capacity]."""
    start, end = (int(midnight(date(y, 1, 1)).timestamp()) for y in (year, year + 1))
    valid_stations = stations.filter(is_valid()).select(
        "station_id", "capacity", opening_stock(opening_ratio).alias("opening_level")
    )
    movements = _to_stock_movements(facts).withColumn(
        "tick", F.unix_seconds("time") - start
    )
    # Clamp at zero because a zero-capacity station counts as both empty and full.
    available_sec = F.greatest(
        end - start - F.col("ticks_empty") - F.col("ticks_full"), F.lit(0)
    )
    return time_at_limits(
        valid_stations, movements, "station_id", end - start, int(DAY.total_seconds())
    ).select(
        "station_id",
        F.col("ticks_empty").alias("empty_sec"),
        F.col("ticks_full").alias("full_sec"),
        available_sec.alias("available_sec"),
        (100 * available_sec / (end - start)).alias("availability_pct"),
        F.col("closing_level").alias("closing_stock"),
    )


def compute_station_pagerank(rentals: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the PageRank of each VALID station, using routes as edges weighted by trip count."""
    nodes = materialize(
        stations.filter(is_valid()).select(F.col("station_id").alias("node"))
    )
    routes = rentals.groupBy("start_station_id", "end_station_id").agg(
        F.count("*").alias("trips")
    )
    for join_key in ("start_station_id", "end_station_id"):
        routes = routes.join(nodes, F.col(join_key) == F.col("node"), "left_semi")
    routes = materialize(routes)
    traffic = compute_station_traffic(routes, F.col("trips")).select(
        "station_id",
        F.col("arrivals").alias("trips_in"),
        F.col("departures").alias("trips_out"),
    )
    scores = pagerank(
        nodes, routes.toDF("source", "target", "weight")
    ).withColumnRenamed("node", "station_id")
    return scores.join(traffic, "station_id", "left").fillna(0)


def station_rebalancing_need(
    spark: SparkSession, data_dir: str, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Report how many more bikes or docks each station needed per day to serve all rides."""
    validated = load_validated(spark, data_dir, run_time)
    return compute_rebalancing_need(validated.rentals, validated.stations)


def station_service_level(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Report the percentage of the year in which each station had both a bike and a free dock."""
    validated = load_validated(spark, data_dir, run_time)
    return compute_service_level(validated.rentals, validated.stations, year)


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank to show where bikes accumulate in the long run."""
    return compute_station_pagerank(
        load_latest_rentals(spark, data_dir), load_dimension(spark, data_dir, STATIONS)
    )
