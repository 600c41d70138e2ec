"""DuckDB reference queries for the data quality reports, used by the tests."""

from spokehouse.entities import ENTITIES
from spokehouse.functions import sql
from spokehouse.plans.validation import sql as validated

IS_INCOMPLETE = "start_time IS NULL OR end_time IS NULL OR duration_sec IS NULL OR distance_km IS NULL OR price IS NULL"

_RENTALS_WITH_REASON = f"""(
    SELECT *, {validated.RENTAL_REASON} AS reason FROM {validated.parse_rentals(validated.LATEST_RAW_RENTALS)})"""

RENTALS_DEDUP_LATEST = f"SELECT * FROM {validated.LATEST_RAW_RENTALS}"

MERGE_KEY_CONFLICTS = sql.union_all(
    *(
        f"""
        SELECT '{entity.raw_table}' AS table_name, {entity.key} AS record_id, count(*) AS row_count,
            count(DISTINCT [{", ".join(entity.columns)}]) AS version_count,
            min(_load_timestamp) AS first_loaded, max(_load_timestamp) AS last_loaded
        FROM {sql.raw(entity.raw_table)} WHERE {entity.key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
        for entity in ENTITIES
    )
)

RENTALS_REFERENCE_REJECTS = f"""
    SELECT rental_id, rentals.user_id, rentals.bike_id, start_station_id,
        if(rentals.user_id IS NULL, 'NULL_KEY', coalesce(users.dq_status, 'NOT_FOUND')) AS user_check,
        if(rentals.bike_id IS NULL, 'NULL_KEY', coalesce(bikes.dq_status, 'NOT_FOUND')) AS bike_check,
        if(start_station_id IS NULL, 'NULL_KEY', coalesce(stations.dq_status, 'NOT_FOUND')) AS station_check
    FROM {validated.LATEST_RAW_RENTALS} rentals
        LEFT JOIN ({validated.USERS_VALID}) users ON rentals.user_id = users.user_id
        LEFT JOIN ({validated.BIKES_VALID}) bikes ON rentals.bike_id = bikes.bike_id
        LEFT JOIN ({validated.STATIONS_VALID}) stations ON start_station_id = station_id
    WHERE [user_check, bike_check, station_check] <> ['VALID', 'VALID', 'VALID']"""

RENTALS_END_STATION_CHECK = f"""
    SELECT rental_id, start_station_id, end_station_id,
        if(end_station_id IS NULL, 'NULL_KEY', coalesce(dq_reason, 'NOT_FOUND')) AS reason
    FROM ({validated.RENTALS_VALID}) LEFT JOIN ({validated.STATIONS_VALID}) ON end_station_id = station_id
    WHERE reason <> 'OK'"""

STATIONS_GEO_RANGE_CHECK = f"""
    SELECT station_id, latitude, longitude, dq_reason, strict_reason,
        count(rental_id) FILTER (WHERE dq_reason = 'OK' AND strict_reason <> 'OK') AS rentals_affected
    FROM (
        SELECT *, {validated.station_reason("NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)")}
            AS strict_reason
        FROM ({validated.STATIONS_VALID})
    ) LEFT JOIN {validated.LATEST_RAW_RENTALS} ON start_station_id = station_id
    GROUP BY ALL"""

RENTALS_UTC_GEO_NORMALIZE = f"""
    SELECT rental_id, {sql.time("start_time", 330)} AS start_utc, {sql.time("end_time", 330)} AS end_utc,
        {sql.round_coordinate("origin.lat")} AS start_lat, {sql.round_coordinate("origin.lon")} AS start_lon,
        {sql.round_coordinate("destination.lat")} AS end_lat, {sql.round_coordinate("destination.lon")} AS end_lon
    FROM (
        SELECT *, {sql.position("start_gps")} AS origin, {sql.position("end_gps")} AS destination
        FROM {validated.LATEST_RAW_RENTALS} WHERE rental_id IS NOT NULL)"""

BIKE_OVERLAPPING_RENTALS = f"""
    SELECT rental_id, bike_id, start_time,
        max(end_time) OVER (
            PARTITION BY bike_id ORDER BY start_time, rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until,
        date_sub('second', start_time, least(end_time, busy_until)) AS overlap_sec
    FROM {validated.LATEST_RENTALS} WHERE bike_id IS NOT NULL AND start_time <= end_time
    QUALIFY start_time < busy_until"""

DQ_EXCEPTION_LOG = sql.union_all(
    *(
        f"""
        SELECT '{name}' AS entity, judged.{key} AS record_id, dq_reason AS reason,
            _metadata_filename AS source_file, _metadata_file_row_number AS source_row
        FROM ({validated.ENTITIES[name][1]}) judged JOIN {validated.latest(sql.raw(f"raw_{name}"), key, order_by)} kept
            ON judged.{key} IS NOT DISTINCT FROM kept.{key}
        WHERE dq_status = 'INVALID'"""
        for name, key, order_by in (
            ("stations", "station_id", f"{sql.day('install_date')} DESC NULLS FIRST"),
            ("bikes", "bike_id", f"{sql.day('last_service_date')} DESC NULLS LAST"),
            ("users", "user_id", "registration_date DESC NULLS LAST"),
        )
    ),
    f"""SELECT 'rentals', rental_id, reason, _metadata_filename, _metadata_file_row_number
    FROM {_RENTALS_WITH_REASON} WHERE reason <> 'OK'""",
)

DQ_REPORT = sql.union_all(
    *(
        f"""
        SELECT *, {sql.percent("row_count", "sum(row_count) OVER ()")} AS share_pct
        FROM (
            SELECT '{name}_valid' AS table_name, dq_status,
                {validated.TRIP_REASON if name == "rentals" else "dq_reason"} AS dq_reason, count(*) AS row_count
            FROM ({table}) GROUP BY ALL)"""
        for name, (_, table) in validated.ENTITIES.items()
    )
)

RAW_NULL_PROFILE = sql.union_all(*(f"""
        SELECT '{entity.raw_table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, {sql.count_where(f"{sql.trim(column)} = ''")} AS blank_count,
            count(DISTINCT {column}) AS distinct_count
        FROM {entity.raw_table}""" for entity in ENTITIES for column in entity.columns))

UNREADABLE_VALUES_REPORT = sql.union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS filled_count,
            count({column}) - count({parser(column)}) AS unreadable_count,
            (SELECT {column} FROM {table} WHERE {column} IS NOT NULL AND {parser(column)} IS NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_unreadable
        FROM {table}"""
        for table, parser, columns in (
            ("raw_stations", sql.number, "latitude longitude"),
            ("raw_stations", sql.whole, "capacity"),
            ("raw_stations", sql.day, "install_date"),
            ("raw_bikes", sql.day, "purchase_date last_service_date"),
            ("raw_bikes", sql.number, "odometer_km battery_level"),
            ("raw_users", sql.day, "dob registration_date"),
            ("raw_users", sql.whole, "phone"),
            ("raw_users", sql.truth, "is_student"),
            ("raw_rentals", sql.time, "start_time end_time"),
            ("raw_rentals", sql.whole, "duration_sec"),
            ("raw_rentals", sql.number, "distance_km price"),
            ("raw_rentals", sql.position, "start_gps end_gps"),
            ("raw_rentals", sql.truth, "is_flagged"),
        )
        for column in columns.split()
    )
)

CATEGORY_MAPPING_REPORT = sql.union_all(
    *(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, {label} AS standard_value,
            standard_value IN ('UNKNOWN', 'OTHER') AS is_default, count(*) AS row_count
        FROM {table} GROUP BY {column}"""
        for table, column, label in (
            ("raw_stations", "status", validated.STATION_STATUS),
            ("raw_bikes", "bike_type", validated.BIKE_TYPE),
            ("raw_bikes", "status", validated.BIKE_STATUS),
            ("raw_users", "gender", validated.GENDER),
            ("raw_users", "kyc_status", validated.KYC_STATUS),
        )
    )
)

DQ_MONITOR_ALERTS = f"""
    WITH days AS (
        SELECT _load_timestamp::DATE AS load_date, count(*) AS row_count,
            {sql.count_where(f"{IS_INCOMPLETE} OR {validated.TRIP_REASON} <> 'OK'")} AS defect_count
        FROM {validated.ALL_RENTAL_VERSIONS} GROUP BY ALL)
    SELECT today.*, today.defect_count / today.row_count AS defect_rate,
        sum(past.defect_count) / sum(past.row_count) AS baseline_rate,
        coalesce(today.defect_count >= 5
            AND today.defect_count * sum(past.row_count) > 2 * sum(past.defect_count) * today.row_count, false) AS alert
    FROM days today LEFT JOIN days past ON today.load_date - past.load_date BETWEEN 1 AND 7
    GROUP BY today.load_date, today.row_count, today.defect_count"""

FILE_LINEAGE_REPORT = f"""
    SELECT _metadata_filename AS source_file, times_loaded, raw_rows, raw_rows - count(reason) AS superseded_rows,
        {sql.count_where("reason LIKE 'MISSING%'")} AS unreferenced_rows,
        {sql.count_where("reason = 'OK'")} AS valid_rows, count(reason) - unreferenced_rows - valid_rows AS invalid_rows
    FROM (
        SELECT _metadata_filename, count(DISTINCT _load_timestamp) AS times_loaded, count(*) AS raw_rows
        FROM raw_rentals GROUP BY ALL
    ) LEFT JOIN {_RENTALS_WITH_REASON} USING (_metadata_filename)
    GROUP BY 1, 2, 3"""

DURATION_MISMATCHES = f"""
    SELECT rental_id, bike_id, duration_sec, (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS elapsed_sec
    FROM {validated.LATEST_RENTALS} WHERE abs(duration_sec::HUGEINT - elapsed_sec) > 60"""

LOAD_DELAY_REPORT = f"""
    WITH firsts AS (
        SELECT date_trunc('month', _load_timestamp)::DATE AS load_month,
            (epoch_us(_load_timestamp) - epoch_us(start_time)) / 3.6e9 AS hours
        FROM {validated.ALL_RENTAL_VERSIONS} WHERE rental_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY rental_id ORDER BY _load_timestamp, _metadata_filename, _metadata_file_row_number) = 1
    ), bands AS (
        SELECT load_month,
            CASE WHEN hours > 720 THEN 'LATER' WHEN hours > 168 THEN 'WITHIN_30_DAYS'
                WHEN hours > 48 THEN 'WITHIN_7_DAYS' WHEN hours > 12 THEN 'WITHIN_2_DAYS'
                WHEN hours >= 0 THEN 'WITHIN_12_HOURS' WHEN hours < 0 THEN 'BEFORE_START' ELSE 'NO_START' END AS delay,
            count(*) AS rentals
        FROM firsts GROUP BY ALL)
    SELECT *, {sql.percent("rentals", "sum(rentals) OVER (PARTITION BY load_month)")} AS share_pct FROM bands"""
