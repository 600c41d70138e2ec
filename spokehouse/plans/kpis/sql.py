"""DuckDB reference queries used to test the KPIs, trends and revenue reports."""

from spokehouse.functions import sql
from spokehouse.plans.curation import sql as curated
from spokehouse.plans.operations import sql as operations
from spokehouse.plans.validation import sql as validated

DAYS_OF_YEAR = "(SELECT DATE '2025-01-01' + range::INT AS day FROM range(365))"

_MONTH = "date_trunc('month', start_time)::DATE"
_ANOMALIES = sql.count_where("ultra_short_trip_flag + unrealistic_speed_flag > 0")
_ANOMALY_METRICS = f"""
    {_ANOMALIES} AS anomalies, count(*) AS total, {sql.percent("anomalies", "total")} AS anomaly_percentage"""


def views(
    raw: validated.RawRows = sql.raw, run_date: str = validated.YEAR_END
) -> dict[str, str]:
    """Return the queries for the five published KPIs, keyed by view name."""
    rentals = validated.rentals(raw, run_date)
    return {
        "kpi_anomaly_score": f"SELECT {_ANOMALY_METRICS} FROM ({rentals})",
        "kpi_avg_revenue": f"""
            SELECT channel, count(*) AS total_rentals, {sql.money_mean("price")} AS avg_revenue
            FROM ({rentals}) GROUP BY ALL""",
        "kpi_active_rider_engagement": f"""
            SELECT {sql.count_where("active")} AS active_count, count(*) AS total_count,
                {sql.percent("active_count", "total_count")} AS active_rider_engagement_ratio
            FROM (
                SELECT user_id IN (
                    SELECT user_id FROM ({rentals}) WHERE rental_id IS NOT NULL AND start_time >= DATE '{run_date}' - 30
                ) AS active
                FROM {validated.filter_valid(validated.users(raw, run_date))})""",
        "kpi_fleet_health": f"""
            SELECT {sql.count_where(operations.is_healthy(run_date))} AS healthy_bikes, count(*) AS total_bikes,
                {sql.percent("healthy_bikes", "total_bikes")} AS fleet_health_index
            FROM {validated.filter_valid(validated.bikes(raw, run_date))}""",
        "kpi_revenue_by_channel": f"""
            SELECT channel, count(*) AS total_rentals, {sql.money_mean("price")} AS avg_rental_revenue,
                {sql.money_total("price")} AS total_revenue
            FROM {validated.filter_valid(rentals)} WHERE rental_id IS NOT NULL GROUP BY ALL""",
    }


KPI_ANOMALY_SCORE = views()["kpi_anomaly_score"]
KPI_AVG_REVENUE = views()["kpi_avg_revenue"]
KPI_ACTIVE_RIDER_ENGAGEMENT = views()["kpi_active_rider_engagement"]
KPI_FLEET_HEALTH = views()["kpi_fleet_health"]
KPI_REVENUE_BY_CHANNEL = views()["kpi_revenue_by_channel"]

KPI_STATION_AVAILABILITY = f"""
    SELECT {sql.count_where("state = 'AVAILABLE'")} AS stations_ok, count(*) AS stations_total,
        {sql.percent("stations_ok", "stations_total")} AS availability_pct
    FROM ({operations.stock_after(validated.BILLABLE)})"""

KPI_ANOMALY_TREND = f"SELECT {_MONTH} AS month, {_ANOMALY_METRICS} FROM ({validated.RENTALS_VALID}) GROUP BY 1"

KPI_CHANNEL_SHARE = f"""
    SELECT *, {sql.percent("rentals", "sum(rentals) OVER ()")} AS share_pct
    FROM (SELECT channel, count(*) AS rentals FROM {validated.BILLABLE} GROUP BY ALL)"""

KPI_ENGAGEMENT_TREND = f"""
    WITH rides AS {validated.FACTS},
        riders AS (SELECT {sql.day("registration_date")} AS since FROM {validated.filter_valid(validated.USERS_VALID)})
    SELECT *, {sql.percent("active_count", "total_count")} AS engagement_pct
    FROM (
        SELECT day,
            (SELECT count(DISTINCT user_id) FROM rides WHERE start_time::DATE BETWEEN day - 29 AND day) AS active_count,
            (SELECT count(*) FROM riders WHERE since IS NULL OR since <= day) AS total_count
        FROM {DAYS_OF_YEAR})"""

RIDER_DORMANCY_TREND = f"""
    WITH months AS (SELECT make_date(2025, range, 1) AS month FROM range(1, 13)),
    riders AS (
        SELECT month, user_id, bool_or(ridden = month) AS active, bool_or(ridden < month) AS earlier,
            bool_or(ridden = month - INTERVAL 1 MONTH) AS last_month
        FROM months JOIN (SELECT user_id, {_MONTH} AS ridden FROM {validated.FACTS}) ON ridden <= month GROUP BY ALL)
    SELECT month, {sql.count_where("active")} AS active_riders,
        {sql.count_where("active AND NOT earlier")} AS new_riders,
        {sql.count_where("active AND last_month")} AS retained_riders,
        active_riders - new_riders - retained_riders AS returned_riders,
        {sql.count_where("last_month AND NOT active")} AS lapsed_riders,
        {sql.count_where("earlier AND NOT active")} AS dormant_riders
    FROM months LEFT JOIN riders USING (month) GROUP BY month"""

CUSTOMER_SPEND = f"""
    SELECT user_id, count(*) AS rentals, {sql.money_total("price")} AS total_spend,
        total_spend / count(price) AS avg_spend, min(start_time) AS first_rental, max(start_time) AS last_rental
    FROM {validated.BILLABLE} GROUP BY user_id"""

ACTIVITY_SPEND_CORRELATION = f"""
    SELECT count(*) AS riders, nullif(corr(rentals, total_spend), 'NaN'::DOUBLE) AS correlation
    FROM ({CUSTOMER_SPEND}) WHERE total_spend IS NOT NULL"""

REVENUE_BY_CITY_AT_RIDE_TIME = f"""
    SELECT {_MONTH} AS month, city, count(*) AS rentals, {sql.money_total("price")} AS revenue
    FROM {validated.BILLABLE} rides LEFT JOIN ({curated.DIM_USERS_SCD2}) versions ON rides.user_id = versions.user_id
        AND start_date <= start_time::DATE AND start_time::DATE < coalesce(end_date, 'infinity')
    WHERE start_time IS NOT NULL GROUP BY ALL"""

REVENUE_STAR_REPORT = f"""
    SELECT {_MONTH} AS month, city_zone, bike_type,
        CASE WHEN corporate_user_flag = 1 THEN 'CORPORATE' WHEN student_flag = 1 THEN 'STUDENT' ELSE 'REGULAR' END
            AS segment,
        count(*) AS rentals, count(DISTINCT user_id) AS riders, {sql.money_total("price")} AS revenue,
        {_ANOMALIES} AS anomalies
    FROM {validated.BILLABLE} JOIN ({validated.USERS_VALID}) USING (user_id)
        JOIN ({validated.BIKES_VALID}) USING (bike_id)
        JOIN ({validated.STATIONS_VALID}) ON start_station_id = station_id
    GROUP BY ALL"""

_MONTH_CLOSES = [
    *(f"2025-{month:02d}-01" for month in range(2, 13)),
    validated.YEAR_END,
]

KPI_FLEET_HEALTH_TREND = sql.union_all(
    *(
        f"""
        SELECT (DATE '{close_date}' - INTERVAL 1 MONTH)::DATE AS month, *
        FROM ({views(validated.loaded_before(close_date), close_date)["kpi_fleet_health"]}) WHERE total_bikes > 0"""
        for close_date in _MONTH_CLOSES
    )
)
