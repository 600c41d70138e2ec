"""Rental parsing, foreign key checks and trip-level data quality (DQ) rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LOAD_TIME, RENTALS, STATIONS, USERS, Entity
from spokehouse.functions.clock import timestamp_literal
from spokehouse.functions.parsing import (
    read_number,
    read_position,
    read_time,
    read_whole,
)
from spokehouse.functions.rules import (
    VALID,
    Rules,
    any_of,
    first_match,
    flag,
    is_valid,
    verdict,
)
from spokehouse.operators.dedup import last_loaded
from spokehouse.operators.frames import union_all
from spokehouse.operators.lookup import lookup
from spokehouse.operators.sieve import BloomFilter
from spokehouse.sources.scratch import materialize

# The validated station, bike and user tables.
Dimensions = Mapping[Entity, DataFrame]

# Thresholds for the two anomaly flags on validated rentals.
ULTRA_SHORT_SECONDS = 60
UNREALISTIC_SPEED_KMH = 60

# The parser for each timestamp and numeric trip column.
TRIP_COLUMN_PARSERS = {
    "start_time": read_time,
    "end_time": read_time,
    "duration_sec": read_whole,
    "distance_km": read_number,
    "price": read_number,
}


@dataclass(frozen=True)
class ForeignKey:
    """A rental column that must reference a VALID record of another entity."""

    name: str
    column: str
    entity: Entity

    @property
    def check(self) -> str:
        return f"{self.name}_check"

    @property
    def reference(self) -> Column:
        """The key value, prefixed with the key name to avoid collisions with other entities' ids."""
        return F.concat(F.lit(f"{self.name}:"), self.column)

    def valid_ids(self, dimensions: Dimensions) -> DataFrame:
        """Return the VALID ids of the referenced dimension, aliased to the foreign key column."""
        return (
            dimensions[self.entity]
            .filter(is_valid())
            .select(F.col(self.entity.key).alias(self.column))
        )


FOREIGN_KEYS = (
    ForeignKey("user", "user_id", USERS),
    ForeignKey("bike", "bike_id", BIKES),
    ForeignKey("station", "start_station_id", STATIONS),
)

# Distinguishes rental ids from foreign key values when they share a column.
_RENTAL_ID_PREFIX = "id:"


def parse_rentals(raw: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric columns of raw rentals and add speed_kmh."""
    parsed = raw.withColumns(
        {column: parser(column) for column, parser in TRIP_COLUMN_PARSERS.items()}
    )
    hours = F.greatest("duration_sec", F.lit(0)) / 3600
    return parsed.withColumn("speed_kmh", F.try_divide("distance_km", hours))


def drop_null_ids(rentals: DataFrame) -> DataFrame:
    """Drop rentals with a null id."""
    return rentals.filter(F.isnotnull(RENTALS.key))


def deduplicate_raw_rentals(raw: DataFrame) -> DataFrame:
    """Return the most recently loaded raw row for each non-null rental id."""
    return last_loaded(drop_null_ids(raw), RENTALS.key)


def get_latest_rentals(raw: DataFrame) -> DataFrame:
    """Return each rental's latest version, parsed, with start_position and end_position. Foreign keys are not checked.

    Parsing precedes deduplication so that the optimizer cannot inline a parser into every downstream filter and join.
    """
    positions = {
        "start_position": read_position("start_gps"),
        "end_position": read_position("end_gps"),
    }
    return deduplicate_raw_rentals(parse_rentals(raw).withColumns(positions))


def trip_dq_rules() -> Rules:
    """Return the DQ rules that mark a parsed rental INVALID. Null values do not fail them."""
    return {
        "END_BEFORE_START": F.col("end_time") < F.col("start_time"),
        "NEGATIVE_DURATION": F.col("duration_sec") < 0,
        "NEGATIVE_DISTANCE": F.col("distance_km") < 0,
    }


def is_incomplete() -> Column:
    """Return whether any timestamp or numeric trip column of a parsed rental is null."""
    return any_of(map(F.isnull, TRIP_COLUMN_PARSERS))


def is_anomalous() -> Column:
    """Return whether a validated rental has either anomaly flag set."""
    return F.greatest("ultra_short_trip_flag", "unrealistic_speed_flag") == 1


def filter_billable(validated: DataFrame) -> DataFrame:
    """Keep the rentals that count towards revenue and inventory: VALID rows with a non-null id."""
    return drop_null_ids(validated).filter(is_valid())


def filter_valid_foreign_keys(
    rentals: DataFrame,
    dimensions: Dimensions,
    keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Keep the rentals whose foreign keys all reference VALID records.

    The smallest dimension is joined first, so that fewer rows are left if a larger one needs a shuffle.
    """
    for key in reversed(keys):
        rentals = lookup(rentals, key.valid_ids(dimensions), key.column, "left_semi")
    return rentals


def with_key_checks(rentals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add user_check, bike_check and station_check: NULL_KEY, NOT_FOUND, or the referenced record's dq_status."""
    for key in FOREIGN_KEYS:
        statuses = dimensions[key.entity].select(
            F.col(key.entity.key).alias(key.column), F.col("dq_status").alias(key.check)
        )
        unmatched = first_match({"NULL_KEY": F.isnull(key.column)}, "NOT_FOUND")
        rentals = lookup(rentals, statuses, key.column, "left").withColumn(
            key.check, F.coalesce(key.check, unmatched)
        )
    return rentals


def foreign_key_dq_rules() -> Rules:
    """Return the foreign key rules that cause a rental to be dropped. Requires the columns from `with_key_checks`."""
    return {
        f"MISSING_{key.name.upper()}": F.col(key.check) != VALID for key in FOREIGN_KEYS
    }


def assess_trips(rentals: DataFrame) -> DataFrame:
    """Add the two anomaly flags and dq_status to parsed rentals."""
    return rentals.withColumns(
        {
            "ultra_short_trip_flag": flag(F.col("duration_sec") < ULTRA_SHORT_SECONDS),
            "unrealistic_speed_flag": flag(F.col("speed_kmh") > UNREALISTIC_SPEED_KMH),
            "dq_status": verdict(trip_dq_rules())["dq_status"],
        }
    )


def validate_rentals(
    raw: DataFrame, dimensions: Dimensions, run_time: datetime
) -> DataFrame:
    """Validate the latest version (`rn` = 1) of each rental, with no fallback to older versions.

    Parsing and trip checks run before the shuffles, which then move compact numeric values instead of raw strings.
    """
    latest = last_loaded(assess_trips(parse_rentals(raw)), RENTALS.key)
    return _select_output_columns(
        filter_valid_foreign_keys(latest, dimensions), run_time
    )


def validate_stored_rentals(
    raw: DataFrame,
    dimensions: Dimensions,
    run_time: datetime,
    suspect_ids: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as `validate_rentals` with less shuffling. The inputs must be safe to read twice.

    `suspect_ids` is the stored result of `find_suspect_ids`. A row that matches none of them is its rental's only
    version and passes every foreign key check, so it is parsed and validated without a shuffle. If the `previous`
    validated rentals are given, `suspect_ids` must come from `find_suspect_ids_since` instead. Rows that match none
    of those are unchanged, so they are reused from `previous`.
    """
    bloom_filter = BloomFilter(suspect_ids, "id")
    id_cols = (_prefixed_rental_id(), *(key.reference for key in FOREIGN_KEYS))
    suspect, non_suspect = bloom_filter.split(raw, *id_cols, nulls_pass=True)
    if previous is None:
        assessed = assess_trips(parse_rentals(non_suspect))
    else:
        _, assessed = bloom_filter.split(previous, *id_cols, nulls_pass=True)
    return validate_rentals(suspect, dimensions, run_time).unionByName(
        _select_output_columns(assessed, run_time)
    )


def find_suspect_ids(raw: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find duplicate rental ids and foreign key values with no VALID record, in a single scan of the key columns.

    Every other id has exactly one record: a raw row for a rental id, or a VALID user, bike or station otherwise.
    """
    rental_keys = _explode_references(raw, _prefixed_rental_id()).select(
        "id", _is_rental_id().alias("is_record")
    )
    counts_by_id = (
        rental_keys.unionByName(_get_valid_references(dimensions))
        .groupBy("id")
        .agg(F.count_if("is_record").alias("records"))
    )
    return counts_by_id.filter("records != 1").select("id")


def find_suspect_ids_since(
    suspect_ids: DataFrame,
    new_rows: DataFrame,
    previous_dims: Dimensions,
    current_dims: Dimensions,
) -> DataFrame:
    """Return the rental ids in `new_rows` and the dimension keys whose validity changed between the two snapshots.

    Rental ids in the existing `suspect_ids` are kept, because all versions of a rental must be deduplicated together.
    """
    return union_all(
        [
            suspect_ids.filter(_is_rental_id()),
            new_rows.select(_prefixed_rental_id().alias("id")),
            _find_changed_references(previous_dims, current_dims),
        ]
    )


def find_affected_rentals(
    raw: DataFrame, previous_dims: Dimensions, current_dims: Dimensions
) -> DataFrame:
    """Return the ids of raw rentals whose user, bike or station is VALID in only one of the two snapshots."""
    return (
        BloomFilter(
            materialize(_find_changed_references(previous_dims, current_dims)), "id"
        )
        .matches(_explode_references(raw))
        .select(RENTALS.key)
    )


def _prefixed_rental_id() -> Column:
    return F.concat(F.lit(_RENTAL_ID_PREFIX), RENTALS.key)


def _is_rental_id() -> Column:
    return F.col("id").startswith(_RENTAL_ID_PREFIX)


def _explode_references(rentals: DataFrame, *extra_ids: Column) -> DataFrame:
    ids = F.array(*extra_ids, *(key.reference for key in FOREIGN_KEYS))
    return rentals.select(RENTALS.key, F.explode(ids).alias("id"))


def _get_valid_references(dimensions: Dimensions) -> DataFrame:
    ids = union_all(
        key.valid_ids(dimensions).select(key.reference.alias("id"))
        for key in FOREIGN_KEYS
    )
    return ids.withColumn("is_record", F.lit(True))


def _find_changed_references(
    previous_dims: Dimensions, current_dims: Dimensions
) -> DataFrame:
    valid_refs = _get_valid_references(previous_dims).unionByName(
        _get_valid_references(current_dims)
    )
    return valid_refs.groupBy("id").count().filter("count = 1").select("id")


def _select_output_columns(rentals: DataFrame, run_time: datetime) -> DataFrame:
    return rentals.select(
        *RENTALS.columns_except("plan_type", "device_info", "is_flagged"),
        LOAD_TIME,
        F.lit(1).alias("rn"),
        "speed_kmh",
        "ultra_short_trip_flag",
        "unrealistic_speed_flag",
        "dq_status",
        timestamp_literal(run_time).alias("validated_at"),
    )
