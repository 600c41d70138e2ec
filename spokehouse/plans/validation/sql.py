"""DuckDB reference SQL for the validated layer, used by the tests. The builders accept any raw source and run time."""

from collections.abc import Callable

from spokehouse.functions import sql

# Maps a raw table name to the SQL for its rows.
RawRows = Callable[[str], str]

YEAR_END = "2026-01-01"


def loaded_before(cutoff: str | None) -> RawRows:
    return lambda table: sql.raw(table, cutoff)


def _map_category(expr: str, default: str, **mapping: str) -> str:
    branches = (
        f"WHEN '{variant}' THEN '{label}'"
        for label, variants in mapping.items()
        for variant in variants.split()
    )
    return f"CASE lower({expr}) {' '.join(branches)} ELSE '{default}' END"


STATION_STATUS = _map_category(
    "status", "UNKNOWN", ACTIVE="active in_service", INACTIVE="inactive out_of_service"
)
BIKE_TYPE = _map_category(
    sql.trim("bike_type"), "UNKNOWN", CLASSIC="classic regular", EBIKE="ebike electric"
)
BIKE_STATUS = _map_category(
    "status",
    "UNKNOWN",
    ACTIVE="available active in_service",
    INACTIVE="inactive out_of_service repair",
)
GENDER = _map_category("gender", "OTHER", MALE="male m", FEMALE="female f")
KYC_STATUS = _map_category(
    "kyc_status",
    "UNKNOWN",
    VERIFIED="verified approved",
    PENDING="pending",
    REJECTED="rejected failed",
)
EMAIL = r"if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), lower(email), NULL)"


def first_reason(**conditions: str) -> str:
    """Build a SQL expression that returns the name of the first true condition, or OK if there is none."""
    candidates = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"coalesce({', '.join(candidates)}, 'OK')"


def _dq_columns(reason: str) -> str:
    return (
        f"if({reason} = 'OK', 'VALID', 'INVALID') AS dq_status, {reason} AS dq_reason"
    )


def latest(rows: str, key: str, *sort_exprs: str) -> str:
    order_by = ", ".join([*sort_exprs, sql.LATEST_LOAD_FIRST])
    return f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def station_reason(invalid_geo_condition: str = "latitude + longitude IS NULL") -> str:
    return first_reason(
        MISSING_ID="station_id IS NULL",
        MISSING_NAME="station_name IS NULL",
        INVALID_GEO=invalid_geo_condition,
        INVALID_CAPACITY="capacity IS NULL",
    )


def stations(raw: RawRows = sql.raw, run_time: str = YEAR_END) -> str:
    return f"""
    SELECT *, {_dq_columns(station_reason())}, TIMESTAMP '{run_time}' AS validated_at
    FROM (
        SELECT station_id, {sql.trim("station_name")} AS station_name,
            {sql.round_coordinate(sql.number("latitude"))} AS latitude,
            {sql.round_coordinate(sql.number("longitude"))} AS longitude,
            if({sql.whole("capacity")} < 0, NULL, {sql.whole("capacity")}) AS capacity,
            neighborhood, upper({sql.trim("city_zone")}) AS city_zone,
            {sql.day("install_date")} AS install_date, {STATION_STATUS} AS status
        FROM {latest(raw("raw_stations"), "station_id", sql.day("install_date") + " DESC NULLS FIRST")})"""


def bikes(raw: RawRows = sql.raw, run_time: str = YEAR_END) -> str:
    reason = first_reason(
        MISSING_ID="bike_id IS NULL",
        INVALID_TYPE="bike_type = 'UNKNOWN'",
        INVALID_ODOMETER="odometer_km IS NULL",
        INVALID_BATTERY="bike_type = 'EBIKE' AND battery_level IS NULL",
        INVALID_SERVICE_DATE="last_service_date < purchase_date",
    )
    odometer = sql.number("odometer_km")
    battery = sql.number("battery_level")
    return f"""
    SELECT *, {_dq_columns(reason)},
        {sql.flag("bike_type = 'EBIKE' AND battery_level < 15")} AS low_battery_flag,
        {sql.flag("odometer_km > 50000")} AS high_usage_flag,
        {sql.flag(f"DATE '{run_time}' - last_service_date > 180")} AS service_overdue_flag,
        (coalesce({sql.trim("firmware_version")}, '') = '')::INT AS firmware_issue_flag,
        TIMESTAMP '{run_time}' AS validated_at
    FROM (
        SELECT bike_id, {BIKE_TYPE} AS bike_type, {BIKE_STATUS} AS status,
            {sql.day("purchase_date")} AS purchase_date, {sql.day("last_service_date")} AS last_service_date,
            if({odometer} < 0, NULL, {odometer}) AS odometer_km,
            if({battery} BETWEEN 0 AND 100, {battery}, NULL) AS battery_level, firmware_version
        FROM {latest(raw("raw_bikes"), "bike_id", sql.day("last_service_date") + " DESC NULLS LAST")})"""


def users(raw: RawRows = sql.raw, run_time: str = YEAR_END) -> str:
    reason = first_reason(
        MISSING_ID="user_id IS NULL",
        MISSING_NAME="customer_name IS NULL",
        MISSING_DOB="dob IS NULL",
        INVALID_AGE="age <= 10",
        INVALID_EMAIL="email IS NULL",
        INVALID_PHONE="phone IS NULL",
        INVALID_KYC="kyc_status = 'UNKNOWN'",
    )
    return f"""
    SELECT *, {_dq_columns(reason)}, {sql.flag("corporate_id IS NOT NULL")} AS corporate_user_flag,
        {sql.flag(sql.truth("is_student"))} AS student_flag, TIMESTAMP '{run_time}' AS validated_at
    FROM (
        SELECT * EXCLUDE (_metadata_filename, _metadata_file_row_number, _load_timestamp) REPLACE (
                {sql.trim("customer_name")} AS customer_name, {GENDER} AS gender, {EMAIL} AS email,
                right({sql.whole("phone")}::VARCHAR, 10) AS phone, {KYC_STATUS} AS kyc_status),
            (year(DATE '{run_time}') - year({sql.day("dob")}))::INT AS age
        FROM {latest(raw("raw_users"), "user_id", "registration_date DESC NULLS LAST")})"""


def parse_rentals(rows: str) -> str:
    return f"""(
    SELECT *, if(duration_sec > 0, distance_km / (duration_sec / 3600), NULL) AS speed_kmh
    FROM (
        SELECT * REPLACE (
            {sql.time("start_time")} AS start_time, {sql.time("end_time")} AS end_time,
            {sql.whole("duration_sec")} AS duration_sec, {sql.number("distance_km")} AS distance_km,
            {sql.number("price")} AS price)
        FROM {rows}))"""


def filter_valid(statement: str) -> str:
    return f"(SELECT * FROM ({statement}) WHERE dq_status = 'VALID')"


def foreign_key_reason(raw: RawRows = sql.raw, run_time: str = YEAR_END) -> str:
    def is_unmatched(column: str, key: str, dimension: str) -> str:
        return f"NOT coalesce({column} IN (SELECT {key} FROM {filter_valid(dimension)}), false)"

    return first_reason(
        MISSING_USER=is_unmatched("user_id", "user_id", users(raw, run_time)),
        MISSING_BIKE=is_unmatched("bike_id", "bike_id", bikes(raw, run_time)),
        MISSING_STATION=is_unmatched(
            "start_station_id", "station_id", stations(raw, run_time)
        ),
    )


TRIP_REASON = first_reason(
    END_BEFORE_START="end_time < start_time",
    NEGATIVE_DURATION="duration_sec < 0",
    NEGATIVE_DISTANCE="distance_km < 0",
)
TRIP_DQ_COLUMNS = f"""
    {sql.flag("duration_sec < 60")} AS ultra_short_trip_flag, {sql.flag("speed_kmh > 60")} AS unrealistic_speed_flag,
    if({TRIP_REASON} = 'OK', 'VALID', 'INVALID') AS dq_status"""
RENTAL_REASON = f"coalesce(nullif({foreign_key_reason()}, 'OK'), {TRIP_REASON})"


def rentals(raw: RawRows = sql.raw, run_time: str = YEAR_END) -> str:
    return f"""
    SELECT * EXCLUDE (plan_type, device_info, is_flagged, _metadata_filename, _metadata_file_row_number, speed_kmh),
        1 AS rn, speed_kmh, {TRIP_DQ_COLUMNS}, TIMESTAMP '{run_time}' AS validated_at
    FROM {parse_rentals(latest(raw("raw_rentals"), "rental_id"))}
    WHERE {foreign_key_reason(raw, run_time)} = 'OK'"""


STATIONS_VALID = stations()
BIKES_VALID = bikes()
USERS_VALID = users()
RENTALS_VALID = rentals()

# The key column and validated table query for each entity.
ENTITIES = {
    "stations": ("station_id", STATIONS_VALID),
    "bikes": ("bike_id", BIKES_VALID),
    "users": ("user_id", USERS_VALID),
    "rentals": ("rental_id", RENTALS_VALID),
}

ALL_RENTAL_VERSIONS = parse_rentals(sql.raw("raw_rentals"))
LATEST_RAW_RENTALS = latest(sql.raw("raw_rentals"), "rental_id")
LATEST_RENTALS = (
    f"(SELECT * FROM {parse_rentals(LATEST_RAW_RENTALS)} WHERE rental_id IS NOT NULL)"
)
FACTS = f"(SELECT * FROM ({RENTALS_VALID}) WHERE rental_id IS NOT NULL)"
BILLABLE = filter_valid(FACTS)

VALIDATED_LAYER_REFRESH = sql.union_all(*(f"""
        SELECT '{name.upper()}_VALID' AS table_name, (SELECT count(*) FROM raw_{name}) AS raw_rows,
            (SELECT sum(copies - 1)::BIGINT FROM (SELECT count(*) AS copies FROM raw_{name} GROUP BY {key}
                UNION ALL SELECT 1)) AS superseded_rows,
            (SELECT count(*) FROM (SELECT DISTINCT {key} FROM raw_{name})) - count(*) AS unreferenced_rows,
            {sql.count_where("dq_status = 'VALID'")} AS valid_rows,
            {sql.count_where("dq_status = 'INVALID'")} AS invalid_rows
        FROM ({table})""" for name, (key, table) in ENTITIES.items()))
