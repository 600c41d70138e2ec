"""DuckDB reference SQL for testing the curated layer."""

from spokehouse import entities
from spokehouse.functions import sql
from spokehouse.plans.validation import sql as validated

VIOLATES_ANOMALY_RULE = "coalesce(duration_sec < 60 OR speed_kmh > 80 OR (distance_km = 0 AND duration_sec > 300), false)"

_MID_YEAR = "2025-07-01"
_MID_YEAR_RENTALS = validated.rentals(validated.loaded_before(_MID_YEAR), _MID_YEAR)
_UPDATABLE_COLUMNS = "duration_sec distance_km price speed_kmh ultra_short_trip_flag unrealistic_speed_flag dq_status".split()


def merged_facts(*run_queries: str, flagged: str = "false") -> str:
    """Return SQL for the fact table after upserting each run's validated rentals.

    Each rental keeps its first inserted row, with the updatable columns taken from its latest run.
    """
    return f"""
    SELECT * EXCLUDE (start_gps, end_gps, _load_timestamp, rn, validated_at)
            REPLACE ({", ".join(f"last_value({column}) OVER runs AS {column}" for column in _UPDATABLE_COLUMNS)}),
        max(validated_at) OVER runs AS ingestion_ts, bool_or({flagged}) OVER runs AS is_flagged
    FROM ({sql.union_all(*run_queries)}) WHERE rental_id IS NOT NULL
    WINDOW runs AS (
        PARTITION BY rental_id ORDER BY validated_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER runs = 1"""


RENTALS_FINAL_MERGE = merged_facts(_MID_YEAR_RENTALS, validated.RENTALS_VALID)

APPLY_ANOMALY_RULES = f"""
    SELECT rental_id, duration_sec, distance_km, speed_kmh, is_flagged
    FROM ({merged_facts(_MID_YEAR_RENTALS, validated.RENTALS_VALID, flagged=VIOLATES_ANOMALY_RULE)})"""


def _rider_history(reopen: bool) -> str:
    """Return SQL for four SCD Type 2 runs, each expiring changed versions and then inserting missing ones."""
    ctes = [
        """after_0 AS (SELECT '' AS user_id, '' AS email, '' AS city, NULL::DATE AS start_date, NULL::DATE AS end_date
            WHERE false)"""
    ]
    for run_number, run_date in enumerate(
        ("2025-01-01", "2025-05-01", "2025-09-01", "2026-01-01"), 1
    ):
        source = validated.users(
            validated.loaded_before(run_date if run_number < 4 else None), run_date
        )
        existing_versions_cte = (
            f"closed_{run_number}" if reopen else f"after_{run_number - 1}"
        )
        ctes.append(
            f"""
        source_{run_number} AS (SELECT user_id, email, city FROM ({source}) WHERE user_id IS NOT NULL),
        closed_{run_number} AS (
            SELECT held.* REPLACE (coalesce(
                end_date, if(held.email <> new.email OR held.city <> new.city, DATE '{run_date}', NULL)) AS end_date)
            FROM after_{run_number - 1} held LEFT JOIN source_{run_number} new ON held.user_id = new.user_id),
        after_{run_number} AS (
            SELECT * FROM closed_{run_number} UNION ALL
            SELECT *, DATE '{run_date}', NULL FROM source_{run_number}
            WHERE user_id NOT IN (SELECT user_id FROM {existing_versions_cte} WHERE end_date IS NULL))"""
        )
    return (
        f"WITH {', '.join(ctes)} SELECT *, end_date IS NULL AS is_current FROM after_4"
    )


DIM_USERS_MERGE = _rider_history(reopen=False)
DIM_USERS_SCD2 = _rider_history(reopen=True)

DIM_BIKES = f"""
    SELECT bike_id, bike_type, status, battery_level, status = 'ACTIVE' AS is_active
    FROM ({validated.BIKES_VALID}) WHERE bike_id IS NOT NULL"""

DIM_STATIONS = f"""
    SELECT station_id, station_name, city_zone, capacity, status = 'ACTIVE' AS is_active
    FROM ({validated.STATIONS_VALID}) WHERE station_id IS NOT NULL"""

CURATED_LAYER_LOAD = sql.union_all(*(f"""
        SELECT '{"RENTALS_FINAL" if name == "rentals" else f"DIM_{name.upper()}"}' AS table_name,
            TIMESTAMP '{validated.YEAR_END}' AS load_time, count({key}) AS row_count, 'SUCCESS' AS status
        FROM ({table})""" for name, (key, table) in validated.ENTITIES.items()))

RENTALS_CHANGE_FEED = f"""
    WITH old AS (SELECT * EXCLUDE (_load_timestamp, rn, validated_at) FROM ({_MID_YEAR_RENTALS})),
        new AS (SELECT * EXCLUDE (_load_timestamp, rn, validated_at) FROM ({validated.RENTALS_VALID}))
    SELECT action, count(*) OVER (PARTITION BY rental_id) = 2 AS is_update, * EXCLUDE (action)
    FROM (SELECT 'DELETE' AS action, * FROM (FROM old EXCEPT FROM new)
        UNION ALL SELECT 'INSERT', * FROM (FROM new EXCEPT FROM old))
    WHERE rental_id IS NOT NULL"""


def _dimension_changes(entity: entities.Entity, derived_columns: str) -> str:
    build_query = getattr(validated, entity.name)
    columns = sorted(
        [*entity.columns[1:], "dq_status", "dq_reason", *derived_columns.split()]
    )
    changed_columns_sql = ", ".join(
        f"if(old.{column} IS DISTINCT FROM new.{column}, '{column}', NULL)"
        for column in columns
    )
    return f"""
    SELECT '{entity.name}_valid' AS table_name, new.{entity.key} AS record_id,
        if(old.{entity.key} IS NULL, 'INSERT', 'UPDATE') AS change_type,
        if(old.{entity.key} IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns
    FROM ({build_query()}) new LEFT JOIN ({build_query(validated.loaded_before(_MID_YEAR))}) old USING ({entity.key})
    WHERE new.{entity.key} IS NOT NULL AND changed_columns IS DISTINCT FROM ''"""


DIMENSION_CHANGE_FEEDS = sql.union_all(
    _dimension_changes(entities.STATIONS, ""),
    _dimension_changes(
        entities.BIKES,
        "low_battery_flag high_usage_flag service_overdue_flag firmware_issue_flag",
    ),
    _dimension_changes(entities.USERS, "age corporate_user_flag student_flag"),
)

DIM_BIKES_SCD2 = f"""
    WITH reports AS (
        SELECT bike_id, {validated.BIKE_TYPE} AS bike_type, {validated.BIKE_STATUS} AS status, firmware_version,
            _load_timestamp AS valid_from
        FROM {validated.latest(sql.raw("raw_bikes"), "bike_id, _load_timestamp")} WHERE bike_id IS NOT NULL
    ), openings AS (
        SELECT * FROM reports
        QUALIFY [bike_type, status, firmware_version] IS DISTINCT FROM
            lag([bike_type, status, firmware_version]) OVER (PARTITION BY bike_id ORDER BY valid_from)
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY bike_id ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM openings"""

_INSERT_ONLY_COLUMNS = "bike_id channel end_station_id end_time start_station_id start_time user_id".split()
_STALE_COLUMNS = ", ".join(
    f"if(facts.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in _INSERT_ONLY_COLUMNS
)

FACT_DRIFT_REPORT = f"""
    SELECT rental_id, if(new.rn IS NULL, 'ORPHANED', 'STALE') AS finding,
        if(new.rn IS NULL, NULL, concat_ws(',', {_STALE_COLUMNS})) AS stale_columns
    FROM ({RENTALS_FINAL_MERGE}) facts LEFT JOIN ({validated.RENTALS_VALID}) new USING (rental_id)
    WHERE stale_columns IS DISTINCT FROM ''"""

RENTALS_FEED_MERGE = f"""
    WITH runs AS (FROM ({sql.union_all(_MID_YEAR_RENTALS, validated.RENTALS_VALID)}) WHERE rental_id IS NOT NULL),
    inserted AS (FROM runs QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY validated_at) = 1),
    stored AS (
        SELECT inserted.* EXCLUDE (start_gps, end_gps, _load_timestamp, rn, validated_at)
                REPLACE (runs.duration_sec AS duration_sec, runs.price AS price),
            inserted.validated_at AS ingestion_ts, runs.validated_at AS run_time
        FROM inserted JOIN runs USING (rental_id))
    SELECT * EXCLUDE (run_time), bool_or({VIOLATES_ANOMALY_RULE}) OVER (PARTITION BY rental_id) AS is_flagged
    FROM stored QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY run_time DESC) = 1"""
