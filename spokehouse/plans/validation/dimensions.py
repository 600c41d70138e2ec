"""Cleaning and validation of the station, bike and user dimensions.

Records that fail a data quality (DQ) rule are kept and marked INVALID. The results retain the lineage columns of the
raw row selected for each id, so that a DQ exception can be traced back to its source file.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LINEAGE, STATIONS, USERS, Entity
from spokehouse.functions.clock import as_utc, date_literal, timestamp_literal
from spokehouse.functions.geo import is_valid_coordinate, round_coordinate
from spokehouse.functions.parsing import (
    is_blank,
    read_date,
    read_email,
    read_number,
    read_phone,
    read_truth,
    read_whole,
)
from spokehouse.functions.rules import (
    Rules,
    LabelMapping,
    flag,
    null_if_out_of_range,
    verdict,
)
from spokehouse.operators.dedup import last_loaded

# The source system values that map to each standard label.
STATION_STATUS = LabelMapping(
    {"ACTIVE": ("active", "in_service"), "INACTIVE": ("inactive", "out_of_service")}
)
BIKE_TYPE = LabelMapping(
    {"CLASSIC": ("classic", "regular"), "EBIKE": ("ebike", "electric")},
    ignore_spaces=True,
)
BIKE_STATUS = LabelMapping(
    {
        "ACTIVE": ("available", "active", "in_service"),
        "INACTIVE": ("inactive", "out_of_service", "repair"),
    }
)
GENDER = LabelMapping(
    {"MALE": ("male", "m"), "FEMALE": ("female", "f")}, default="OTHER"
)
KYC_STATUS = LabelMapping(
    {
        "VERIFIED": ("verified", "approved"),
        "PENDING": ("pending",),
        "REJECTED": ("rejected", "failed"),
    }
)

# Thresholds for the maintenance flags and the user age check.
LOW_BATTERY_PERCENT = 15
HIGH_USAGE_KM = 50_000
SERVICE_INTERVAL_DAYS = 180
MINIMUM_AGE = 11


def station_dq_rules(check_ranges: bool = False) -> Rules:
    """Return the DQ rules for cleaned stations. With `check_ranges`, coordinates must also be within valid bounds."""
    missing_coords = F.isnull("latitude") | F.isnull("longitude")
    return {
        "MISSING_ID": F.isnull("station_id"),
        "MISSING_NAME": F.isnull("station_name"),
        "INVALID_GEO": (
            missing_coords | ~is_valid_coordinate(F.col("latitude"), F.col("longitude"))
            if check_ranges
            else missing_coords
        ),
        "INVALID_CAPACITY": F.isnull("capacity"),
    }


def assess_stations(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate stations by latest install date, then clean and validate. Null or unparseable dates rank first."""
    latest = last_loaded(
        raw, STATIONS.key, prefer=read_date("install_date").desc_nulls_first()
    )
    cleaned = latest.withColumns(
        {
            "station_name": F.trim("station_name"),
            "latitude": round_coordinate(read_number("latitude")),
            "longitude": round_coordinate(read_number("longitude")),
            "capacity": null_if_out_of_range(read_whole("capacity"), 0),
            "city_zone": F.upper(F.trim("city_zone")),
            "install_date": read_date("install_date"),
            "status": STATION_STATUS.standardize("status"),
        }
    )
    return cleaned.withColumns(
        {**verdict(station_dq_rules()), "validated_at": timestamp_literal(run_time)}
    )


def service_overdue(today: Column) -> Column:
    """Return whether a cleaned bike is past its service interval, or null if it has no service date."""
    return F.date_diff(today, "last_service_date") > SERVICE_INTERVAL_DAYS


def get_latest_bike_reports(raw: DataFrame, *group_cols: str) -> DataFrame:
    """Return each bike's latest raw report, overall or per group. Ranks by service date so stale reports never win."""
    return last_loaded(
        raw,
        BIKES.key,
        *group_cols,
        prefer=read_date("last_service_date").desc_nulls_last(),
    )


def assess_bike_reports(reports: DataFrame, run_time: datetime) -> DataFrame:
    """Clean raw bike reports and add DQ columns and maintenance flags."""
    cleaned = reports.withColumns(
        {
            "bike_type": BIKE_TYPE.standardize("bike_type"),
            "status": BIKE_STATUS.standardize("status"),
            "purchase_date": read_date("purchase_date"),
            "last_service_date": read_date("last_service_date"),
            "odometer_km": null_if_out_of_range(read_number("odometer_km"), 0),
            "battery_level": null_if_out_of_range(read_number("battery_level"), 0, 100),
        }
    )
    is_ebike = F.col("bike_type") == "EBIKE"
    dq_rules = {
        "MISSING_ID": F.isnull("bike_id"),
        "INVALID_TYPE": F.col("bike_type") == BIKE_TYPE.default,
        "INVALID_ODOMETER": F.isnull("odometer_km"),
        "INVALID_BATTERY": is_ebike & F.isnull("battery_level"),
        "INVALID_SERVICE_DATE": F.col("last_service_date") < F.col("purchase_date"),
    }
    return cleaned.withColumns(
        {
            **verdict(dq_rules),
            "low_battery_flag": flag(
                is_ebike & (F.col("battery_level") < LOW_BATTERY_PERCENT)
            ),
            "high_usage_flag": flag(F.col("odometer_km") > HIGH_USAGE_KM),
            "service_overdue_flag": flag(service_overdue(date_literal(run_time))),
            "firmware_issue_flag": flag(
                F.isnull("firmware_version") | is_blank("firmware_version")
            ),
            "validated_at": timestamp_literal(run_time),
        }
    )


def assess_bikes(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Clean and validate the latest report for each bike."""
    return assess_bike_reports(get_latest_bike_reports(raw), run_time)


def assess_users(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Deduplicate users by latest registration date, then clean and validate. Age is run year minus birth year."""
    latest = last_loaded(raw, USERS.key, prefer=F.desc_nulls_last("registration_date"))
    cleaned = latest.withColumns(
        {
            "customer_name": F.trim("customer_name"),
            "gender": GENDER.standardize("gender"),
            "email": read_email("email"),
            "phone": read_phone("phone"),
            "kyc_status": KYC_STATUS.standardize("kyc_status"),
            "age": as_utc(run_time).year - F.year(read_date("dob")),
        }
    )
    dq_rules = {
        "MISSING_ID": F.isnull("user_id"),
        "MISSING_NAME": F.isnull("customer_name"),
        "MISSING_DOB": F.isnull("dob"),
        "INVALID_AGE": F.col("age") < MINIMUM_AGE,
        "INVALID_EMAIL": F.isnull("email"),
        "INVALID_PHONE": F.isnull("phone"),
        "INVALID_KYC": F.col("kyc_status") == KYC_STATUS.default,
    }
    return cleaned.withColumns(
        {
            **verdict(dq_rules),
            "corporate_user_flag": flag(F.isnotnull("corporate_id")),
            "student_flag": flag(read_truth("is_student")),
            "validated_at": timestamp_literal(run_time),
        }
    )


_ASSESSORS = {STATIONS: assess_stations, BIKES: assess_bikes, USERS: assess_users}


def validation_period_key(entity: Entity, run_time: datetime) -> str:
    """Return the part of the run time an entity's rules depend on: the year for age, the date for overdue service."""
    return as_utc(run_time).strftime({USERS: "%Y", BIKES: "%Y-%m-%d"}.get(entity, ""))


def assess_dimension(entity: Entity, raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return one cleaned and validated row per station, bike or user, including lineage columns."""
    return _ASSESSORS[entity](raw, run_time)


def validate_dimension(entity: Entity, raw: DataFrame, run_time: datetime) -> DataFrame:
    """Return a validated dimension in its published schema, without lineage columns."""
    return assess_dimension(entity, raw, run_time).drop(*LINEAGE)
