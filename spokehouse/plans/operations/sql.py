"""DuckDB reference queries used to test the fleet and station reports."""

from spokehouse.functions import sql
from spokehouse.plans.validation import sql as validated

VALID_STATIONS = validated.filter_valid(validated.STATIONS_VALID)


def health_checks(run_date: str = validated.YEAR_END) -> dict[str, str]:
    return {
        "not_active": sql.flag("status <> 'ACTIVE'"),
        "low_battery": sql.flag("battery_level < 25"),
        "service_overdue": sql.flag(f"DATE '{run_date}' - last_service_date > 180"),
        "high_odometer": sql.flag("odometer_km > 8000"),
    }


def is_healthy(run_date: str = validated.YEAR_END) -> str:
    return f"({' + '.join(health_checks(run_date).values())} = 0)"


def stock_after(rentals: str) -> str:
    return f"""
    WITH rides AS {rentals}
    SELECT station_id, departures, arrivals, capacity // 2 + arrivals - departures AS stock,
        CASE WHEN stock <= 0 THEN 'EMPTY' WHEN stock >= capacity THEN 'FULL' ELSE 'AVAILABLE' END AS state
    FROM (
        SELECT *, (SELECT count(*) FROM rides WHERE start_station_id = station_id) AS departures,
            (SELECT count(*) FROM rides WHERE end_station_id = station_id) AS arrivals
        FROM {VALID_STATIONS})"""


FLEET_MAINTENANCE_LIST = f"""
    SELECT bike_id, {", ".join(f"{flag_expr} AS {name}" for name, flag_expr in health_checks().items())},
        count(rental_id) FILTER (WHERE counts) AS rentals_since_service,
        coalesce(sum(distance_km) FILTER (WHERE counts), 0) AS km_since_service
    FROM (
        SELECT *, last_service_date IS NULL OR start_time::DATE > last_service_date AS counts
        FROM {validated.filter_valid(validated.BIKES_VALID)} LEFT JOIN {validated.BILLABLE} USING (bike_id))
    WHERE NOT {is_healthy()} GROUP BY ALL"""

_STOCK_MOVEMENTS = f"""(
    SELECT unnest([start_station_id, end_station_id]) AS station_id, unnest([start_time, end_time]) AS moved_at,
        unnest([-1, 1]) AS change
    FROM {validated.BILLABLE})"""

STATION_REBALANCING_NEED = f"""
    SELECT station_id, day, {sql.count_where("change < 0")} AS departures, {sql.count_where("change > 0")} AS arrivals,
        least(min(stock), capacity // 2)::BIGINT AS min_stock, greatest(max(stock), capacity // 2)::BIGINT AS max_stock,
        greatest(-min_stock, 0) AS bikes_short, greatest(max_stock - capacity, 0) AS docks_short
    FROM (
        SELECT *, moved_at::DATE AS day,
            capacity // 2 + sum(change) OVER (PARTITION BY station_id, day ORDER BY moved_at) AS stock
        FROM {_STOCK_MOVEMENTS} JOIN {VALID_STATIONS} USING (station_id) WHERE moved_at IS NOT NULL)
    GROUP BY station_id, day, capacity"""

STATION_SERVICE_LEVEL = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY second) AS place
        FROM (
            SELECT station_id, date_diff('second', TIMESTAMP '2025-01-01', moved_at) AS second,
                sum(change)::BIGINT AS net
            FROM {_STOCK_MOVEMENTS} WHERE year(moved_at) = 2025 GROUP BY ALL)
    ), walk AS (
        SELECT station_id, capacity, 0::BIGINT AS place, 0::BIGINT AS second, capacity // 2 AS stock
        FROM {VALID_STATIONS}
        UNION ALL
        SELECT walk.station_id, capacity, steps.place, steps.second, greatest(0, least(capacity, stock + net))
        FROM walk JOIN steps ON steps.station_id = walk.station_id AND steps.place = walk.place + 1
    )
    SELECT station_id, sum(if(stock = 0, held, 0))::BIGINT AS empty_sec,
        sum(if(stock = capacity, held, 0))::BIGINT AS full_sec,
        sum(if(stock NOT IN (0, capacity), held, 0))::BIGINT AS available_sec,
        100 * available_sec / 31536000 AS availability_pct, arg_max(stock, place) AS closing_stock
    FROM (SELECT *, lead(second, 1, 31536000) OVER (PARTITION BY station_id ORDER BY place) - second AS held FROM walk)
    GROUP BY station_id"""

_VALID_STATION_IDS = f"(SELECT station_id FROM {VALID_STATIONS})"

STATION_PAIR_FLOWS = f"""
    WITH pairs AS MATERIALIZED (
        SELECT start_station_id, end_station_id, count(*) AS trips, count(DISTINCT user_id) AS riders,
            median(duration_sec::DOUBLE) AS median_duration_sec, {sql.money_total("price")} AS revenue
        FROM {validated.BILLABLE} WHERE end_station_id IN {_VALID_STATION_IDS} GROUP BY ALL)
    SELECT there.*, there.trips - coalesce(back.trips, 0) AS net_trips
    FROM pairs there LEFT JOIN pairs back
        ON back.start_station_id = there.end_station_id AND back.end_station_id = there.start_station_id"""

BIKE_RELOCATIONS = f"""
    SELECT * EXCLUDE previous_start FROM (
        SELECT rental_id, lag(rental_id) OVER rides AS previous_rental_id, bike_id,
            lag(end_station_id) OVER rides AS from_station_id, start_station_id AS to_station_id,
            lag(end_time) OVER rides AS left_at, start_time AS found_at, lag(start_time) OVER rides AS previous_start
        FROM {validated.LATEST_RENTALS} WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
        WINDOW rides AS (PARTITION BY bike_id ORDER BY start_time, rental_id))
    WHERE from_station_id <> to_station_id AND left_at BETWEEN previous_start AND found_at
        AND from_station_id IN {_VALID_STATION_IDS} AND to_station_id IN {_VALID_STATION_IDS}"""

FLEET_UTILIZATION = f"""
    WITH days AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', '2025-12-31', INTERVAL 1 DAY)) AS opening),
    parts AS MATERIALIZED (
        SELECT opening, bike_type, bike_id, greatest(since, opening) AS since,
            least(upto, opening + INTERVAL 1 DAY) AS upto
        FROM days JOIN (
            SELECT bike_type, bike_id, date_trunc('second', start_time) AS since, date_trunc('second', end_time) AS upto
            FROM {validated.LATEST_RENTALS} JOIN {validated.filter_valid(validated.BIKES_VALID)} USING (bike_id)
            WHERE since < upto
        ) rides ON rides.since < opening + INTERVAL 1 DAY AND rides.upto > opening
    ), spells AS MATERIALIZED (
        SELECT opening, bike_type, bike_id, moment, lead(moment) OVER bike AS upto, sum(step) OVER bike AS rides
        FROM (SELECT opening, bike_type, bike_id, unnest([since, upto]) AS moment, unnest([1, -1]) AS step FROM parts)
        WINDOW bike AS (PARTITION BY opening, bike_id ORDER BY moment) QUALIFY rides > 0
    ), levels AS (
        SELECT opening, bike_type, sum(step) OVER (PARTITION BY opening, bike_type ORDER BY instant) AS bikes_out
        FROM (SELECT opening, bike_type, unnest([moment, upto]) AS instant, unnest([1, -1]) AS step FROM spells))
    SELECT opening::DATE AS day, bike_type, count(DISTINCT bike_id) AS bikes_used,
        coalesce(sum(date_diff('second', moment, upto)), 0)::BIGINT AS busy_sec,
        coalesce(max(peak), 0)::BIGINT AS peak_bikes_out
    FROM (SELECT opening, unnest(['CLASSIC', 'EBIKE']) AS bike_type FROM days)
        LEFT JOIN spells USING (opening, bike_type)
        LEFT JOIN (SELECT opening, bike_type, max(bikes_out) peak FROM levels GROUP BY ALL) USING (opening, bike_type)
    GROUP BY opening, bike_type"""

# Input to the flow rank. The tests compute the expected scores by solving a linear system.
ROUTES = f"""
    WITH stations AS {VALID_STATIONS}
    SELECT start_station_id, end_station_id, count(*) AS trips FROM {validated.LATEST_RENTALS}
    WHERE start_station_id IN (SELECT station_id FROM stations) AND end_station_id IN (SELECT station_id FROM stations)
    GROUP BY ALL"""
