"""Raw-table builders for tests. All names, addresses and phone numbers are synthetic."""

from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.entities import BIKES, ENTITIES, RENTALS, STATIONS, USERS, Entity
from tests.support import at, make_df

# A default record per entity that passes all validation checks. Tests specify only the columns to override, and
# may set the lineage fields `loaded`, `file` and `row`.
VALID_RECORDS = {
    STATIONS: {
        "station_id": "S1",
        "station_name": "Mill Lane",
        "latitude": "10.0",
        "longitude": "20.0",
        "capacity": "4",
        "neighborhood": "Old Town",
        "city_zone": "Z1",
        "install_date": "2020-01-01",
        "status": "active",
    },
    BIKES: {
        "bike_id": "B1",
        "bike_type": "ebike",
        "status": "available",
        "purchase_date": "2024-01-01",
        "last_service_date": "2025-12-01",
        "odometer_km": "100",
        "battery_level": "80",
        "firmware_version": "fw-1",
    },
    USERS: {
        "user_id": "U1",
        "customer_name": "Test Rider",
        "dob": "1990-05-05",
        "gender": "F",
        "email": "rider@example.com",
        "phone": "+9990123456789",
        "address": "1 Example Road",
        "city": "Varnholt",
        "state": "Upland",
        "region": "North",
        "kyc_status": "verified",
        "registration_date": "2024-06-01",
        "is_student": "0",
        "corporate_id": None,
    },
    RENTALS: {
        "rental_id": "R1",
        "user_id": "U1",
        "bike_id": "B1",
        "start_station_id": "S1",
        "end_station_id": "S1",
        "start_time": "2025-03-01 10:00:00",
        "end_time": "2025-03-01 10:30:00",
        "duration_sec": "1800",
        "distance_km": "5",
        "price": "10",
        "plan_type": "payg",
        "channel": "app",
        "device_info": "phone-1",
        "start_gps": "10.0,20.0",
        "end_gps": "10.0,20.0",
        "is_flagged": "false",
    },
}


def raw_rows(entity: Entity, records: Iterable[Mapping]) -> list[tuple]:
    rows = []
    for row_num, overrides in enumerate(records, 1):
        defaults = {
            **VALID_RECORDS[entity],
            "file": f"{entity.name}.csv",
            "row": row_num,
            "loaded": "2025-03-01 12:00",
        }
        assert overrides.keys() <= defaults.keys()
        *values, load_time = {**defaults, **overrides}.values()
        rows.append((*values, at(load_time)))
    return rows


def make_raw_df(
    spark: SparkSession, entity: Entity, records: Iterable[Mapping]
) -> DataFrame:
    return make_df(spark, entity.raw_schema, raw_rows(entity, records))


def make_csv_line(entity: Entity, **overrides: str | None) -> str:
    def escape_field(value: str | None) -> str:
        value = value or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or '"' in value
            else value
        )

    return ",".join(map(escape_field, {**VALID_RECORDS[entity], **overrides}.values()))


def assign_rental_ids(rentals: Iterable[Mapping]) -> list[dict]:
    """Return the rentals with sequential IDs (R1, R2, ...), preserving any explicit `rental_id`."""
    return [
        {"rental_id": f"R{index}", **rental} for index, rental in enumerate(rentals, 1)
    ]
