"""DuckDB reference queries for the exact values that the sketches estimate, used by the tests."""

from spokehouse.entities import RENTALS
from spokehouse.functions import sql
from spokehouse.plans.kpis import sql as kpis
from spokehouse.plans.validation import sql as validated

EXACT_ACTIVE_RIDERS = f"""
    SELECT day, count(DISTINCT user_id) FILTER (WHERE ridden = day) AS riders_day, count(DISTINCT user_id) AS riders_30d
    FROM {kpis.DAYS_OF_YEAR} LEFT JOIN (SELECT user_id, start_time::DATE AS ridden FROM {validated.ALL_RENTAL_VERSIONS})
        ON ridden BETWEEN day - 29 AND day
    GROUP BY day"""

SORTED_TRIP_VALUES = sql.union_all(
    *(
        f"""
        SELECT channel, '{measure}' AS measure, list({measure}::DOUBLE ORDER BY {measure}) AS sorted_values
        FROM {validated.LATEST_RENTALS} WHERE {measure} IS NOT NULL GROUP BY channel"""
        for measure in ("duration_sec", "distance_km", "price", "speed_kmh")
    )
)

EXACT_CARDINALITIES = sql.union_all(*(f"""
        SELECT date_trunc('month', _load_timestamp)::DATE AS load_month, '{column}' AS column_name,
            count({column}) AS filled_count, count(DISTINCT {column}) AS distinct_count
        FROM {sql.raw("raw_rentals")} GROUP BY 1""" for column in RENTALS.columns))
