"""Raw table profiling. Covers all rows, including duplicates and superseded versions, in one scan per table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import (
    BIKES,
    ENTITIES,
    LOAD_TIME,
    RENTALS,
    STATIONS,
    USERS,
    Entity,
    Layer,
)
from spokehouse.functions.parsing import (
    is_blank,
    read_date,
    read_number,
    read_position,
    read_truth,
    read_whole,
)
from spokehouse.operators.frames import one_row, record, sum_or_zero, union_all
from spokehouse.plans.validation.dimensions import (
    BIKE_STATUS,
    BIKE_TYPE,
    GENDER,
    KYC_STATUS,
    STATION_STATUS,
)
from spokehouse.plans.validation.rentals import TRIP_COLUMN_PARSERS
from spokehouse.sources.raw import read_raw_layer

TYPED_COLUMNS = {
    STATIONS: {
        "latitude": read_number,
        "longitude": read_number,
        "capacity": read_whole,
        "install_date": read_date,
    },
    BIKES: {
        "purchase_date": read_date,
        "last_service_date": read_date,
        "odometer_km": read_number,
        "battery_level": read_number,
    },
    USERS: {
        "dob": read_date,
        "phone": read_whole,
        "registration_date": read_date,
        "is_student": read_truth,
    },
    RENTALS: {
        **TRIP_COLUMN_PARSERS,
        "start_gps": read_position,
        "end_gps": read_position,
        "is_flagged": read_truth,
    },
}

CATEGORY_COLUMNS = {
    STATIONS: {"status": STATION_STATUS},
    BIKES: {"bike_type": BIKE_TYPE, "status": BIKE_STATUS},
    USERS: {"gender": GENDER, "kyc_status": KYC_STATUS},
}

_COLUMN_KEY = ("table_name", "column_name")


def _unpivot_columns(
    entity: Entity, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Unpivot the given columns into rows of table_name, column_name and raw_value."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.withColumn("table_name", F.lit(entity.raw_table))


def _list_columns(
    spark: SparkSession, columns: Mapping[Entity, Iterable[str]]
) -> DataFrame:
    """Return one row per column, so that reports also include the columns of empty tables."""
    names = (
        record(table_name=entity.raw_table, column_name=name)
        for entity in columns
        for name in columns[entity]
    )
    return one_row(spark).select(F.inline(F.array(*names)))


def profile_nulls(raw: Layer) -> DataFrame:
    """Count nulls, blanks and exact distinct values per column, grouping by value instead of collecting a set."""

    def profile_entity(entity: Entity) -> DataFrame:
        # Identify columns by index during aggregation and resolve their names afterwards.
        unpivoted = raw[entity].select(
            F.posexplode(F.array(*entity.columns)).alias("place", "raw_value")
        )
        value_counts = unpivoted.groupBy("place", "raw_value").agg(
            F.count("*").alias("rows")
        )
        column_stats = value_counts.groupBy("place").agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("raw_value"), F.col("rows"))).alias("null_count"),
            F.sum(F.when(is_blank("raw_value"), F.col("rows"))).alias("blank_count"),
            F.count("raw_value").alias("distinct_count"),
        )
        names = {
            "table_name": F.lit(entity.raw_table),
            "column_name": F.get(F.lit(list(entity.columns)), "place"),
        }
        return column_stats.withColumns(names).drop("place")

    columns = _list_columns(
        raw.rentals.sparkSession, {entity: entity.columns for entity in ENTITIES}
    )
    return columns.join(
        union_all(map(profile_entity, ENTITIES)), list(_COLUMN_KEY), "left"
    ).fillna(0)


def count_unparseable_values(raw: Layer) -> DataFrame:
    """Count the non-null values that fail to parse in each typed column, and report the most frequent one."""

    def check_parsing(entity: Entity) -> DataFrame:
        checks = (
            record(
                column_name=name,
                filled=F.isnotnull(name),
                unreadable=F.when(parser(name).isNull(), F.col(name)),
            )
            for name, parser in TYPED_COLUMNS[entity].items()
        )
        return raw[entity].select(
            F.lit(entity.raw_table).alias("table_name"), F.inline(F.array(*checks))
        )

    parse_results = union_all(map(check_parsing, TYPED_COLUMNS)).filter("filled")
    value_counts = parse_results.groupBy(*_COLUMN_KEY, "unreadable").agg(
        F.count("*").alias("rows")
    )
    unparseable_count = F.when(F.isnotnull("unreadable"), F.col("rows"))
    most_frequent_first = F.when(
        F.isnotnull("unreadable"), F.struct(-F.col("rows"), "unreadable")
    )
    return (
        union_all(
            [value_counts, _list_columns(parse_results.sparkSession, TYPED_COLUMNS)]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            sum_or_zero("rows").alias("filled_count"),
            sum_or_zero(unparseable_count).alias("unreadable_count"),
            F.min_by("unreadable", most_frequent_first).alias("top_unreadable"),
        )
    )


def count_category_mappings(raw: Layer) -> DataFrame:
    """Count each raw category value and add its standard label. Values are grouped first so each is mapped once."""

    def count_entity_mappings(entity: Entity) -> DataFrame:
        vocabularies = CATEGORY_COLUMNS[entity]
        mapping_exprs = []
        for name, vocabulary in vocabularies.items():
            label = vocabulary.standardize("raw_value")
            mapping = record(
                standard_value=label, is_default=label == vocabulary.default
            )
            mapping_exprs.append(F.when(F.col("column_name") == name, mapping))
        return (
            _unpivot_columns(entity, raw[entity], vocabularies)
            .groupBy(*_COLUMN_KEY, "raw_value")
            .agg(
                F.coalesce(*mapping_exprs).alias("outcome"),
                F.count("*").alias("row_count"),
            )
            .select(*_COLUMN_KEY, "raw_value", "outcome.*", "row_count")
        )

    return union_all(map(count_entity_mappings, CATEGORY_COLUMNS))


def find_key_conflicts(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys and count the distinct record versions of each."""
    versions = (
        raw_df.filter(F.isnotnull(entity.key))
        .groupBy(*entity.columns)
        .agg(
            F.count("*").alias("rows"),
            F.min(LOAD_TIME).alias("first"),
            F.max(LOAD_TIME).alias("last"),
        )
    )
    return (
        versions.groupBy(
            F.lit(entity.raw_table).alias("table_name"),
            F.col(entity.key).alias("record_id"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
        )
        .filter(F.col("row_count") > 1)
    )


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw business column: nulls, blanks and exact distinct values."""
    return profile_nulls(read_raw_layer(spark, data_dir))


def unreadable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the raw values that parsing would silently convert to null."""
    return count_unparseable_values(read_raw_layer(spark, data_dir))


def category_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw category value is standardised and which values fall back to the default."""
    return count_category_mappings(read_raw_layer(spark, data_dir))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys before a merge, and whether their records conflict."""
    return union_all(
        find_key_conflicts(entity, df)
        for entity, df in read_raw_layer(spark, data_dir).items()
    )
