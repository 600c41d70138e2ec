"""DuckDB reference SQL for testing the anomaly detectors. Uses brute-force search, so it only suits small tables."""

from spokehouse.functions import sql
from spokehouse.plans.validation import sql as validated

_STATION_POSITIONS = f"""(
    SELECT station_id, struct_pack(lat := latitude, lon := longitude) AS site
    FROM {validated.filter_valid(validated.STATIONS_VALID)} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"""
_START_POSITIONS = f"(SELECT rental_id, {sql.position('start_gps')} AS spot FROM {validated.LATEST_RENTALS} WHERE spot NOT NULL)"
_APP_RENTALS = f"""(
    SELECT * FROM {validated.LATEST_RENTALS}
    WHERE channel = 'app' AND user_id IS NOT NULL AND {sql.trim("device_info")} <> '')"""

ANOMALY_REASONS = f"""
    SELECT * FROM (
        SELECT rental_id,
            unnest([if(duration_sec < 60, 'ULTRA_SHORT', NULL), if(speed_kmh > 80, 'UNREALISTIC_SPEED', NULL),
                if(distance_km = 0 AND duration_sec > 300, 'ZERO_MOVEMENT', NULL)]) AS reason,
            user_id, duration_sec, distance_km, speed_kmh
        FROM {validated.FACTS})
    WHERE reason IS NOT NULL"""

REPEATED_SHORT_TRIPS = f"""
    SELECT rental_id, user_id, duration_sec, count(*) OVER (PARTITION BY user_id) AS short_trips
    FROM {validated.LATEST_RENTALS} WHERE user_id IS NOT NULL AND duration_sec < 120 QUALIFY short_trips >= 2"""

GPS_MISMATCH = f"""
    SELECT rental_id, side, station_id, {sql.distance_km("spot", "site")} AS gap_km
    FROM (
        SELECT rental_id, unnest(['START', 'END']) AS side, unnest([start_station_id, end_station_id]) AS station_id,
            unnest([{sql.position("start_gps")}, {sql.position("end_gps")}]) AS spot
        FROM {validated.LATEST_RENTALS}
    ) JOIN {_STATION_POSITIONS} USING (station_id)
    WHERE gap_km > 0.5"""

ZERO_BATTERY_STARTS = f"""
    SELECT rental_id, bike_id, start_time, reported_at
    FROM (
        SELECT rental_id, rides.bike_id, start_time, reports._load_timestamp AS reported_at, bike_type, battery_level
        FROM {validated.LATEST_RENTALS} rides
            JOIN {validated.latest(sql.raw("raw_bikes"), "bike_id, _load_timestamp")} reports
            ON rides.bike_id = reports.bike_id AND reports._load_timestamp <= start_time
        QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY reported_at DESC) = 1)
    WHERE {validated.BIKE_TYPE} = 'EBIKE' AND {sql.number("battery_level")} = 0"""

DEVICE_REUSE = f"""
    SELECT device_info, count(DISTINCT user_id) AS accounts, count(*) AS rentals,
        min(start_time) AS first_seen, max(start_time) AS last_seen
    FROM {_APP_RENTALS} GROUP BY device_info HAVING accounts >= 3"""

GEOFENCE_BREACHES = f"""
    SELECT rental_id, nearest.station_id AS nearest_station_id, nearest.km AS nearest_km
    FROM (
        SELECT rental_id,
            (SELECT min(struct_pack(km := {sql.distance_km("spot", "site")}, station_id)) FROM {_STATION_POSITIONS}) AS nearest
        FROM {_START_POSITIONS})
    WHERE coalesce(nearest.km > 0.3, true)"""

RENTAL_RISK_SCORE = f"""
    SELECT *, 3 * (repeated_short + gps_mismatch) + 2 * (unrealistic_speed + zero_battery + device_reuse)
            + outside_geofence AS risk_score,
        CASE WHEN repeated_short + gps_mismatch > 0 THEN 'HIGH'
            WHEN unrealistic_speed + zero_battery + device_reuse > 0 THEN 'MED'
            WHEN outside_geofence > 0 THEN 'LOW' ELSE 'NONE' END AS risk_level
    FROM (
        SELECT rental_id, facts.user_id,
            (rental_id IN (SELECT rental_id FROM ({REPEATED_SHORT_TRIPS})))::INT AS repeated_short,
            (rental_id IN (SELECT rental_id FROM ({GPS_MISMATCH})))::INT AS gps_mismatch,
            unrealistic_speed_flag AS unrealistic_speed,
            (rental_id IN (SELECT rental_id FROM ({ZERO_BATTERY_STARTS})))::INT AS zero_battery,
            {sql.flag(f"facts.channel = 'app' AND device_info IN (SELECT device_info FROM ({DEVICE_REUSE}))")}
                AS device_reuse,
            (rental_id IN (SELECT rental_id FROM ({GEOFENCE_BREACHES})))::INT AS outside_geofence
        FROM {validated.FACTS} facts JOIN {validated.LATEST_RAW_RENTALS} USING (rental_id))"""

HIGH_RISK_RIDERS = f"""
    SELECT (row_number() OVER (ORDER BY total_score DESC, high_risk_rentals DESC, user_id))::INT AS queue_place, *
    FROM (
        SELECT user_id, count(*) AS rentals, {sql.count_where("risk_level = 'HIGH'")} AS high_risk_rentals,
            sum(risk_score)::BIGINT AS total_score
        FROM ({RENTAL_RISK_SCORE}) GROUP BY user_id HAVING total_score > 0)
    QUALIFY queue_place <= 100"""

KPI_HIGH_RISK_TREND = f"""
    SELECT date_trunc('month', start_time)::DATE AS month, {sql.count_where("risk_level = 'HIGH'")} AS high_risk,
        {sql.count_where("risk_level = 'MED'")} AS med_risk, {sql.count_where("risk_level = 'LOW'")} AS low_risk,
        count(*) AS total, {sql.percent("high_risk", "total")} AS high_risk_pct
    FROM ({RENTAL_RISK_SCORE}) JOIN {validated.LATEST_RENTALS} USING (rental_id) GROUP BY month"""

ANOMALY_RULE_PRECISION = f"""
    WITH marked AS (
        SELECT *, {sql.truth("is_flagged")} AS mark
        FROM ({RENTAL_RISK_SCORE}) JOIN {validated.LATEST_RENTALS} USING (rental_id) WHERE mark IS NOT NULL
    ), outcomes AS (
        UNPIVOT marked ON repeated_short, gps_mismatch, unrealistic_speed, zero_battery, device_reuse, outside_geofence
        INTO NAME rule VALUE hit
    ), rules (rule, severity) AS (
        VALUES ('repeated_short', 'HIGH'), ('gps_mismatch', 'HIGH'), ('unrealistic_speed', 'MED'),
            ('zero_battery', 'MED'), ('device_reuse', 'MED'), ('outside_geofence', 'LOW'))
    SELECT rule, severity, {sql.count_where("hit = 1")} AS hits, {sql.count_where("hit = 1 AND mark")} AS confirmed,
        {sql.percent("confirmed", "hits")} AS precision_pct,
        {sql.percent("confirmed", sql.count_where("mark"))} AS recall_pct
    FROM rules LEFT JOIN outcomes USING (rule) GROUP BY rule, severity"""

ACCOUNT_RINGS = f"""
    WITH RECURSIVE uses AS MATERIALIZED (SELECT DISTINCT user_id, device_info FROM {_APP_RENTALS}),
    links AS MATERIALIZED (SELECT DISTINCT a.user_id, b.user_id AS other FROM uses a JOIN uses b USING (device_info)),
    reach AS (
        SELECT user_id, other FROM links
        UNION SELECT reach.user_id, links.other FROM reach JOIN links ON reach.other = links.user_id),
    members AS (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id)
    SELECT user_id, ring_id, ring_accounts, ring_devices
    FROM members JOIN (
        SELECT ring_id, count(DISTINCT user_id) AS ring_accounts, count(DISTINCT device_info) AS ring_devices
        FROM members JOIN uses USING (user_id) GROUP BY ring_id) USING (ring_id)
    WHERE ring_accounts >= 2"""

GEOFENCE_HOTSPOTS = f"""
    WITH RECURSIVE dense AS MATERIALIZED (
        SELECT [floor(round({sql.round_coordinate("spot.lat")} * 1e6) / 2000)::BIGINT,
                floor(round({sql.round_coordinate("spot.lon")} * 1e6) / 2000)::BIGINT] AS cell,
            count(*) AS starts, sum(spot.lat) AS latitudes, sum(spot.lon) AS longitudes
        FROM {_START_POSITIONS} SEMI JOIN ({GEOFENCE_BREACHES}) USING (rental_id) GROUP BY 1 HAVING count(*) >= 3),
    reach AS (
        SELECT cell, cell AS other FROM dense
        UNION SELECT reach.cell, dense.cell
        FROM reach JOIN dense ON abs(other[1] - dense.cell[1]) <= 1 AND abs(other[2] - dense.cell[2]) <= 1)
    SELECT least_cell[1] AS cell_row, least_cell[2] AS cell_col, count(*) AS cells, sum(starts)::BIGINT AS rentals,
        sum(latitudes) / sum(starts) AS latitude, sum(longitudes) / sum(starts) AS longitude
    FROM dense JOIN (SELECT cell, min(other) AS least_cell FROM reach GROUP BY cell) USING (cell) GROUP BY least_cell"""
