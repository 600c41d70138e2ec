"""Build the validated layer, either as lazy DataFrames or as stored tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.entities import (
    BIKES,
    DIMENSIONS,
    RENTALS,
    STATIONS,
    USERS,
    Entity,
    Layer,
)
from spokehouse.functions.clock import timestamp_literal
from spokehouse.functions.rules import is_valid
from spokehouse.operators.frames import sum_or_zero, union_all
from spokehouse.operators.sieve import BloomFilter
from spokehouse.plans.periods import YEAR_END_RUN
from spokehouse.plans.validation.dimensions import validate_dimension
from spokehouse.plans.validation.rentals import (
    Dimensions,
    find_affected_rentals,
    find_suspect_ids,
    find_suspect_ids_since,
    get_latest_rentals,
    validate_rentals,
    validate_stored_rentals,
)
from spokehouse.plans.validation.tables import ValidatedStore
from spokehouse.session import run_concurrently
from spokehouse.sources.raw import loaded_before, read_raw, read_raw_layer
from spokehouse.sources.scratch import materialize, scratch_space, resolve_work_dir


def validate_dimensions(raw: Layer, run_time: datetime) -> Dimensions:
    """Return the validated stations, bikes and users as lazy DataFrames."""
    return {
        entity: validate_dimension(entity, raw[entity], run_time)
        for entity in DIMENSIONS
    }


def validate(raw: Layer, run_time: datetime) -> Layer:
    """Return the validated layer as lazy DataFrames, so Spark can prune the columns a report does not use."""
    dimensions = validate_dimensions(raw, run_time)
    return Layer.build(
        {**dimensions, RENTALS: validate_rentals(raw.rentals, dimensions, run_time)}.get
    )


def replay_refreshes(
    raw: Layer, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, Layer]]:
    """Yield each run time with the validated layer built from the rows loaded before it. The last run uses all rows."""
    for run_time in run_times[:-1]:
        yield run_time, validate(
            raw.transform(partial(loaded_before, cutoff=run_time)), run_time
        )
    yield run_times[-1], validate(raw, run_times[-1])


def refresh(
    raw: Layer,
    store: ValidatedStore,
    run_time: datetime,
    label: str | None = None,
    new_rows: Mapping[Entity, DataFrame] | None = None,
) -> Layer:
    """Refresh the four validated tables: the dimensions concurrently, then the rentals that depend on them.

    Entities in `new_rows` (from `RawPositions`) are refreshed incrementally. Only ids with new raw rows and rentals
    whose user, bike or station changed validity are revalidated, each from all its raw rows. The result matches a
    full refresh.

    Without a `label`, rentals build on the `unlabelled_layer`, if there is one. No revised ids are then recorded for
    their change feed, which saves a scan of the raw rows; instead, all rentals with multiple versions are re-ranked.
    """
    new_rows = new_rows or {}
    previous_layer = (
        store.unlabelled_layer() if RENTALS in new_rows and not label else None
    )

    def needs_refresh(entity: Entity) -> bool:
        return not (label and store.table(entity).version(label))

    def revalidate_ids(
        entity: Entity, ids: DataFrame, validate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        ids = materialize(ids.distinct())
        split = partial(BloomFilter(ids, entity.key).split, nulls_pass=True)
        (affected, _), (_, unchanged) = split(raw[entity]), split(store.read(entity))
        df = validate_fn(affected).unionByName(
            unchanged.withColumn("validated_at", timestamp_literal(run_time))
        )
        store.revise(entity, df, ids, label)

    def update_dimension(entity: Entity) -> None:
        validate_fn = partial(validate_dimension, entity, run_time=run_time)
        if entity in new_rows:
            revalidate_ids(entity, new_rows[entity].select(entity.key), validate_fn)
        else:
            store.replace(entity, validate_fn(raw[entity]), label)

    def overwrite_rentals(
        dimensions: Dimensions,
        suspect_ids: DataFrame,
        previous: DataFrame | None = None,
    ) -> None:
        store.doubts().replace(suspect_ids)
        df = validate_stored_rentals(
            raw.rentals, dimensions, run_time, store.doubts().read(), previous
        )
        store.replace(RENTALS, df, label)

    def update_rentals(dimensions: Dimensions) -> None:
        if RENTALS in new_rows and label:
            previous_label = store.label_before(label)
            previous_dims = {
                entity: store.table(entity).written_by(previous_label)
                for entity in DIMENSIONS
            }
            ids = (
                new_rows[RENTALS]
                .select(RENTALS.key)
                .unionByName(
                    find_affected_rentals(raw.rentals, previous_dims, dimensions)
                )
            )
            revalidate_ids(
                RENTALS,
                ids,
                partial(validate_rentals, dimensions=dimensions, run_time=run_time),
            )
        elif previous_layer:
            suspect_ids = find_suspect_ids_since(
                store.doubts().read(),
                new_rows[RENTALS],
                dict(previous_layer.items()),
                dimensions,
            )
            overwrite_rentals(dimensions, suspect_ids, previous_layer.rentals)
        else:
            overwrite_rentals(dimensions, find_suspect_ids(raw.rentals, dimensions))

    with scratch_space(store.spark):
        run_concurrently(
            store.spark,
            (
                partial(update_dimension, entity)
                for entity in filter(needs_refresh, DIMENSIONS)
            ),
        )
        if needs_refresh(RENTALS):
            update_rentals(store.dimensions())
    return store.layer()


def reconcile(raw: Layer, validated: Layer) -> DataFrame:
    """Count each table's raw rows by outcome: superseded, dropped by a foreign key check, VALID or INVALID."""
    counts = []
    for entity, raw_df in raw.items():
        table_name = F.lit(entity.validated_table.upper()).alias("table_name")
        counts_by_id = raw_df.groupBy(entity.key).count()
        counts.append(
            counts_by_id.agg(
                table_name, F.sum("count").alias("raw_rows"), F.count("*").alias("ids")
            )
        )
        counts.append(
            validated[entity].agg(
                table_name,
                F.count_if(is_valid()).alias("valid_rows"),
                F.count_if(~is_valid()).alias("invalid_rows"),
            )
        )
    totals = (
        sum_or_zero(column).alias(column)
        for column in ("raw_rows", "ids", "valid_rows", "invalid_rows")
    )
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(*totals)
        .select(
            "table_name",
            "raw_rows",
            (F.col("raw_rows") - F.col("ids")).alias("superseded_rows"),
            (F.col("ids") - F.col("valid_rows") - F.col("invalid_rows")).alias(
                "unreferenced_rows"
            ),
            "valid_rows",
            "invalid_rows",
        )
    )


def load_validated(
    spark: SparkSession, raw_dir: str, run_time: datetime = YEAR_END_RUN
) -> Layer:
    """Build the validated layer from the raw tables in `raw_dir` without writing it."""
    return validate(read_raw_layer(spark, raw_dir), run_time)


def load_dimension(
    spark: SparkSession, raw_dir: str, entity: Entity, run_time: datetime = YEAR_END_RUN
) -> DataFrame:
    """Build one validated dimension from its raw table in `raw_dir` without writing it."""
    return validate_dimension(entity, read_raw(spark, raw_dir, entity), run_time)


def materialize_dq_results(
    spark: SparkSession, raw_dir: str, run_time: datetime
) -> Dimensions:
    """Materialize the id, dq_status and dq_reason columns of each dimension, for jobs that read them more than once."""

    def materialize_entity(entity: Entity) -> DataFrame:
        validated = load_dimension(spark, raw_dir, entity, run_time)
        return materialize(validated.select(entity.key, "dq_status", "dq_reason"))

    return dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, (partial(materialize_entity, entity) for entity in DIMENSIONS)
            ),
        )
    )


def refresh_dimension(
    spark: SparkSession,
    raw_dir: str,
    entity: Entity,
    work_dir: str | None,
    run_time: datetime,
) -> DataFrame:
    """Overwrite one validated dimension table in the job's work directory and return the stored rows."""
    store = ValidatedStore(spark, resolve_work_dir(spark, work_dir))
    return store.replace(entity, load_dimension(spark, raw_dir, entity, run_time))


def load_latest_rentals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load and parse the latest version of each rental in `raw_dir`, including those that validation would drop."""
    return get_latest_rentals(read_raw(spark, raw_dir, RENTALS))


def stations_valid(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild the validated stations: one cleaned row per station with its DQ status and reason."""
    return refresh_dimension(spark, data_dir, STATIONS, work_dir, run_time)


def bikes_valid(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild the validated bikes: one cleaned row per bike with DQ columns and four maintenance flags."""
    return refresh_dimension(spark, data_dir, BIKES, work_dir, run_time)


def users_valid(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild the validated users: one row per user with checked contact details, age, DQ columns and segment flags."""
    return refresh_dimension(spark, data_dir, USERS, work_dir, run_time)


def rentals_valid(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild the validated rentals, after rebuilding the users, bikes and stations they reference."""
    store = ValidatedStore(spark, resolve_work_dir(spark, work_dir))
    return refresh(read_raw_layer(spark, data_dir), store, run_time).rentals


def validated_layer_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_time: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild all four validated tables and return a row count reconciliation against the raw layer."""
    raw = read_raw_layer(spark, data_dir)
    return reconcile(
        raw,
        refresh(
            raw, ValidatedStore(spark, resolve_work_dir(spark, work_dir)), run_time
        ),
    )
