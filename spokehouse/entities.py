"""Definitions of the four cycle-hire entities and the lineage columns on every raw record."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

FILE_NAME = "_metadata_filename"
FILE_ROW = "_metadata_file_row_number"
LOAD_TIME = "_load_timestamp"

LINEAGE = (FILE_NAME, FILE_ROW, LOAD_TIME)
LINEAGE_SCHEMA = f"{FILE_NAME} string, {FILE_ROW} bigint, {LOAD_TIME} timestamp"

# Rows that tie on all three columns are exact duplicates, so this ordering is deterministic.
LOAD_ORDER = (LOAD_TIME, FILE_NAME, FILE_ROW)


@dataclass(frozen=True)
class Entity:
    """A record type. `columns` lists its business columns in file order; the first is the business key."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    def columns_except(self, *excluded: str) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in excluded)

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def validated_table(self) -> str:
        return f"{self.name}_valid"

    @property
    def text_schema(self) -> str:
        """DDL schema of the source business columns. All are strings, so ingestion never loses a value."""
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def raw_schema(self) -> str:
        return f"{self.text_schema}, {LINEAGE_SCHEMA}"


STATIONS = Entity(
    "stations",
    (
        "station_id",
        "station_name",
        "latitude",
        "longitude",
        "capacity",
        "neighborhood",
        "city_zone",
        "install_date",
        "status",
    ),
)
BIKES = Entity(
    "bikes",
    (
        "bike_id",
        "bike_type",
        "status",
        "purchase_date",
        "last_service_date",
        "odometer_km",
        "battery_level",
        "firmware_version",
    ),
)
USERS = Entity(
    "users",
    (
        "user_id",
        "customer_name",
        "dob",
        "gender",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "region",
        "kyc_status",
        "registration_date",
        "is_student",
        "corporate_id",
    ),
)
RENTALS = Entity(
    "rentals",
    (
        "rental_id",
        "user_id",
        "bike_id",
        "start_station_id",
        "end_station_id",
        "start_time",
        "end_time",
        "duration_sec",
        "distance_km",
        "price",
        "plan_type",
        "channel",
        "device_info",
        "start_gps",
        "end_gps",
        "is_flagged",
    ),
)

DIMENSIONS = (STATIONS, BIKES, USERS)
ENTITIES = (*DIMENSIONS, RENTALS)


@dataclass(frozen=True)
class Layer:
    """One DataFrame per entity, all at the same stage of processing."""

    stations: DataFrame
    bikes: DataFrame
    users: DataFrame
    rentals: DataFrame

    @classmethod
    def build(cls, df_factory: Callable[[Entity], DataFrame]) -> "Layer":
        return cls(**{entity.name: df_factory(entity) for entity in ENTITIES})

    def __getitem__(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Layer":
        return Layer.build(lambda entity: func(self[entity]))

    def items(self) -> Iterator[tuple[Entity, DataFrame]]:
        return ((entity, self[entity]) for entity in ENTITIES)
