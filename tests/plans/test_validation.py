from datetime import date

import pytest

from spokehouse.entities import BIKES, STATIONS, USERS
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import validate_dimension
from tests.records import make_raw_df
from tests.support import assert_rows


def validated(spark, entity, records):
    return validate_dimension(entity, make_raw_df(spark, entity, records), YEAR_END_RUN)


# Data quality reason codes per entity, in order of precedence, mapped to the field overrides that trigger them.
DEFECTS = {
    STATIONS: {
        "MISSING_ID": {"station_id": None},
        "MISSING_NAME": {"station_name": None},
        "INVALID_GEO": {"longitude": "n/a"},
        "INVALID_CAPACITY": {"capacity": "-5"},
        "OK": {"station_name": " ", "latitude": "999", "capacity": "0"},
    },
    BIKES: {
        "MISSING_ID": {"bike_id": None},
        "INVALID_TYPE": {"bike_type": "cargo"},
        "INVALID_ODOMETER": {"odometer_km": "-1"},
        "INVALID_BATTERY": {"bike_type": " Electric ", "battery_level": "150"},
        "INVALID_SERVICE_DATE": {"last_service_date": "2023-12-31"},
        "OK": {
            "bike_type": "regular",
            "battery_level": None,
            "last_service_date": None,
        },
    },
    USERS: {
        "MISSING_ID": {"user_id": None},
        "MISSING_NAME": {"customer_name": None},
        "MISSING_DOB": {"dob": None},
        "INVALID_AGE": {"dob": "2016-01-01"},
        "INVALID_EMAIL": {"email": "rider@example.com "},
        "INVALID_PHONE": {"phone": "none"},
        "INVALID_KYC": {"kyc_status": " verified"},
        "OK": {"dob": "2015-12-31", "phone": "7", "kyc_status": "FAILED"},
    },
}


@pytest.mark.parametrize("entity", DEFECTS, ids=lambda entity: entity.name)
def test_record_with_multiple_defects_gets_highest_precedence_reason(spark, entity):
    records, expected, overrides = [], [], {}
    for reason, override in reversed(DEFECTS[entity].items()):
        overrides |= override
        records.append({entity.key: reason, **overrides})
        expected.append(
            (records[-1][entity.key], "VALID" if reason == "OK" else "INVALID", reason)
        )
    assert_rows(
        validated(spark, entity, records).select(entity.key, "dq_status", "dq_reason"),
        expected,
    )


def test_station_dedup_prefers_null_install_date_then_last_loaded(spark):
    records = [
        {"install_date": None, "station_name": "early file", "file": "a", "row": 9},
        {
            "install_date": "unknown",
            "station_name": " winner ",
            "file": "b",
            "row": 1,
            "latitude": "-1.2345675",
        },
        {"install_date": "2025-01-01", "loaded": "2025-12-01"},
    ]
    assert_rows(
        validated(spark, STATIONS, records).select("station_name", "latitude"),
        [("winner", -1.234568)],
    )


def test_bike_dedup_keeps_latest_service_date(spark):
    records = [
        {"last_service_date": day}
        for day in ("2025-06-01", "2025-01-01", None, "unknown")
    ]
    assert_rows(
        validated(spark, BIKES, records).select("last_service_date"),
        [(date(2025, 6, 1),)],
    )


def test_maintenance_flags_are_set_only_past_thresholds(spark):
    at_thresholds = {
        "battery_level": "15",
        "odometer_km": "50000",
        "last_service_date": "2025-07-05",
    }
    past_thresholds = {
        "battery_level": "14.9",
        "odometer_km": "50000.1",
        "last_service_date": "2025-07-04",
    }
    bikes_df = validated(
        spark,
        BIKES,
        [at_thresholds, {"bike_id": "B2", "firmware_version": " ", **past_thresholds}],
    )
    assert_rows(
        bikes_df.select("bike_id", bikes_df.colRegex("`.*_flag`")),
        [("B1", 0, 0, 0, 0), ("B2", 1, 1, 1, 1)],
    )
