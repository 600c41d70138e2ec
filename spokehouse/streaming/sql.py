"""DuckDB batch queries that compute the expected results of the streaming jobs for tests."""

from spokehouse.functions import sql
from spokehouse.plans.curation import sql as curated
from spokehouse.plans.operations import sql as operations
from spokehouse.plans.quality import sql as quality
from spokehouse.plans.validation import sql as validated

_ON_TIME_RENTALS = f"""(
    SELECT * FROM {validated.ALL_RENTAL_VERSIONS}
    WHERE rental_id IS NOT NULL AND _load_timestamp BETWEEN start_time AND start_time + INTERVAL 48 HOUR)"""
_CHANGE_SETS = validated.latest(
    sql.raw("raw_rentals"), "rental_id, floor(epoch(_load_timestamp) / 300)"
)

# Expected fact table after the five-minute task. Ingestion time is excluded because it depends on the wall clock.
FACTS_AFTER_TASK = f"""
    WITH accepted AS (
        SELECT *, {validated.TRIP_DQ_COLUMNS} FROM {validated.parse_rentals(_CHANGE_SETS)}
        WHERE rental_id IS NOT NULL AND {validated.foreign_key_reason()} = 'OK'
    ), stored AS (
        SELECT * FROM (
            SELECT * EXCLUDE (price, duration_sec, _load_timestamp) FROM accepted
            QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY accepted._load_timestamp) = 1
        ) JOIN (SELECT rental_id, price, duration_sec, _load_timestamp FROM accepted) USING (rental_id)
    )
    SELECT rental_id, user_id, bike_id, start_station_id, end_station_id, start_time, end_time, duration_sec,
        distance_km, price, channel, speed_kmh, ultra_short_trip_flag, unrealistic_speed_flag, dq_status,
        bool_or({curated.VIOLATES_ANOMALY_RULE}) OVER (PARTITION BY rental_id) AS is_flagged
    FROM stored QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _load_timestamp DESC) = 1"""

BATCH_AUDIT_LOG = f"""
    SELECT _load_timestamp::DATE AS load_date, count(DISTINCT _metadata_filename) AS file_count, count(*) AS row_count,
        count(*) - count(rental_id) AS missing_id_rows,
        {sql.count_where(f"{validated.TRIP_REASON} <> 'OK'")} AS invalid_rows,
        {sql.count_where(quality.IS_INCOMPLETE)} AS incomplete_rows, 'SUCCESS' AS status
    FROM {validated.ALL_RENTAL_VERSIONS} GROUP BY 1"""

STREAM_HOURLY_RENTALS = f"""
    SELECT date_trunc('hour', start_time) AS hour_start, channel, count(DISTINCT rental_id) AS rentals
    FROM {_ON_TIME_RENTALS} GROUP BY ALL"""

STREAM_VALIDATE_RENTALS = f"""
    SELECT DISTINCT rental_id,
        if(rental_id IS NULL, 'MISSING_ID', coalesce(nullif(reason, 'OK'), 'ACCEPTED')) AS outcome,
        _metadata_filename, _metadata_file_row_number, _load_timestamp
    FROM (SELECT *, {validated.RENTAL_REASON} AS reason FROM {validated.ALL_RENTAL_VERSIONS})"""

STREAM_LATE_RIDER_MATCH = f"""
    SELECT rental_id, user_id, rental_loaded,
        if(arrived_at <= rental_loaded + INTERVAL 168 HOUR, 'RELEASED', 'EXPIRED') AS outcome,
        if(outcome = 'RELEASED', arrived_at, NULL) AS released_at
    FROM (
        SELECT rental_id, user_id, _load_timestamp AS rental_loaded FROM {sql.raw("raw_rentals")}
        QUALIFY row_number() OVER (
            PARTITION BY rental_id ORDER BY _load_timestamp, _metadata_filename, _metadata_file_row_number) = 1
    ) LEFT JOIN (SELECT user_id, min(_load_timestamp) AS arrived_at FROM {sql.raw("raw_users")} GROUP BY user_id)
        USING (user_id)
    WHERE rental_id IS NOT NULL AND user_id IS NOT NULL AND coalesce(arrived_at > rental_loaded, true)"""

STREAM_REVENUE_BY_CHANNEL = f"""
    SELECT channel, count(*) AS total_rentals, {sql.money_total("price")} AS total_revenue
    FROM {validated.LATEST_RENTALS} WHERE {validated.TRIP_REASON} = 'OK' GROUP BY channel"""

STREAM_RIDER_HISTORY = f"""
    WITH RECURSIVE reports AS MATERIALIZED (
        SELECT user_id, struct_pack(email := {validated.EMAIL}, city, valid_from := _load_timestamp) AS report,
            row_number() OVER (PARTITION BY user_id ORDER BY _load_timestamp) AS place
        FROM {validated.latest(sql.raw("raw_users"), "user_id, _load_timestamp")} WHERE user_id IS NOT NULL
    ), walk AS (
        SELECT user_id, place, report AS held FROM reports WHERE place = 1
        UNION ALL
        SELECT walk.user_id, reports.place, if(report.email <> held.email OR report.city <> held.city, report, held)
        FROM walk JOIN reports ON reports.user_id = walk.user_id AND reports.place = walk.place + 1
    )
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM (SELECT DISTINCT user_id, held.* FROM walk)"""

STREAM_FLEET_STATE = f"""
    SELECT bike_id, status, last_service_date, odometer_km, battery_level, dq_status,
        if(dq_status = 'VALID', {operations.is_healthy()}, NULL) AS is_healthy
    FROM ({validated.BIKES_VALID}) WHERE bike_id IS NOT NULL"""

STREAM_SHORT_TRIP_BURSTS = f"""
    WITH trips AS (
        SELECT *, coalesce(start_time > INTERVAL 30 MINUTE
            + lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time), true)::INT AS opens
        FROM (SELECT DISTINCT user_id, rental_id, start_time FROM {_ON_TIME_RENTALS} WHERE duration_sec < 120)
        WHERE user_id IS NOT NULL)
    SELECT user_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS trips
    FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start_time) AS burst FROM trips)
    GROUP BY user_id, burst HAVING count(*) >= 2"""

STREAM_STATION_STOCK = operations.stock_after(validated.LATEST_RENTALS)
