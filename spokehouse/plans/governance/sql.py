"""DuckDB reference SQL for testing the secure views."""

from spokehouse.plans.validation import sql as validated

_RIDERS = f"(SELECT * FROM ({validated.USERS_VALID}) WHERE user_id IS NOT NULL)"
_VALIDITY_COLUMNS = f"DATE '{validated.YEAR_END}' AS start_date, NULL::DATE AS end_date, true AS is_current"


def _masked(column: str) -> str:
    return f"if(role = 'ACCOUNTADMIN', {column}, '***MASKED***') AS {column}"


DIM_USERS_EMAIL_MASK = f"""
    SELECT role, user_id, {_masked("email")}, city, {_VALIDITY_COLUMNS}
    FROM (SELECT unnest(['ACCOUNTADMIN', 'ANALYST']) AS role, * FROM {_RIDERS})"""

DIM_USERS_ROW_POLICY = f"""
    SELECT city AS role, user_id, {_masked("email")}, city, {_VALIDITY_COLUMNS}
    FROM {_RIDERS} WHERE city IN ('Varnholt', 'QUELMORA', 'ACCOUNTADMIN')"""

USERS_REGION_SECURE_VIEW = f"""
    SELECT region AS role, user_id, {_masked("email")}, {_masked("phone")}, city, region, kyc_status
    FROM {_RIDERS} WHERE region IN ('North', 'South', 'East', 'West', 'ACCOUNTADMIN')"""

RENTALS_ZONE_SECURE_VIEW = f"""
    SELECT city_zone AS role, rental_id, start_station_id, start_time, price,
        {_masked("start_gps")}, {_masked("end_gps")}
    FROM {validated.FACTS} JOIN ({validated.STATIONS_VALID}) ON start_station_id = station_id
    WHERE city_zone IS NOT NULL"""
