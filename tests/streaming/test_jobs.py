"""Tests for the streaming jobs' persisted output and state eviction."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokehouse.entities import BIKES, LOAD_TIME, RENTALS, STATIONS, USERS
from spokehouse.operators.dedup import deduplicate_stream
from spokehouse.session import setting
from spokehouse.sources.raw import RawStore, stream_raw
from spokehouse.streaming import sql
from spokehouse.streaming.audit import LoadAudit
from spokehouse.streaming.batches import start_foreach_batch_query
from spokehouse.streaming.fact_task import rentals_incremental_task
from spokehouse.streaming.summaries import ChannelRevenue
from spokehouse.streaming.windows import HourlyRentals, ShortTripBursts
from tests.records import assign_rental_ids, make_raw_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    crash_at_write,
    collect_sorted_rows,
)


@pytest.fixture
def raw(spark, tmp_path) -> RawStore:
    return RawStore(spark, str(tmp_path / "raw"))


def ingest_records(job, raw: RawStore, records, entity=RENTALS) -> None:
    raw.table(entity).append(make_raw_df(raw.spark, entity, records))
    job.drain(raw.folder)


def test_fact_task_matches_reference_sql(spark, sample_dir):
    facts_df = rentals_incremental_task(spark, sample_dir)
    assert facts_df.filter("ingestion_ts IS NULL").isEmpty()
    assert_matches_sql(facts_df.drop("ingestion_ts"), sample_dir, sql.FACTS_AFTER_TASK)


def test_rental_correction_retracts_previous_contribution(spark, raw, work_dir):
    job = ChannelRevenue(spark, work_dir)
    ingest_records(
        job,
        raw,
        assign_rental_ids([{"price": "1e300"}, {"price": "0.1"}, {"channel": "web"}]),
    )
    ingest_records(
        job,
        raw,
        [{"rental_id": "R1", "price": "?", "channel": None, "loaded": "2025-09-01"}],
    )
    ingest_records(
        job, raw, [{"rental_id": "R3", "distance_km": "-1", "loaded": "2025-10-01"}]
    )
    assert_rows(job.result(), [("app", 1, 0.1), (None, 1, None)])


def test_closed_windows_are_evicted_from_state_and_late_rows_are_quarantined(
    spark, raw, work_dir
):
    job = HourlyRentals(spark, work_dir)
    now = "2025-03-03 10:00"
    ingest_records(
        job,
        raw,
        [{"rental_id": "old", "start_time": "2025-02-01", "loaded": "2025-02-01"}],
    )
    ingest_records(
        job, raw, [{"rental_id": "newest", "start_time": f"{now}:00", "loaded": now}]
    )
    start_times = (
        "2025-03-01 10:00:00",
        "2025-03-01 09:59:59.999999",
        "2025-03-03 10:00:01",
        "?",
    )
    ingest_records(
        job,
        raw,
        assign_rental_ids(
            {"start_time": start, "loaded": now} for start in start_times
        ),
    )

    open_windows = [(at("2025-03-01 10:00"),), (at(now),)]
    assert collect_sorted_rows(job.result(), "hour_start") == [
        (at("2025-02-01"),),
        *open_windows,
    ]
    for operator_id in (0, 1):
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(job.checkpoint())
        )
        assert collect_sorted_rows(state_df, "key.hour_start") == open_windows
    assert collect_sorted_rows(job.set_aside.read(), "rental_id", "reason") == [
        ("R2", "TOO_LATE"),
        ("R3", "FUTURE_START"),
        ("R4", "UNREADABLE_START"),
    ]


def test_burst_alert_is_emitted_once_after_session_window_closes(spark, raw, work_dir):
    def make_trip(start, loaded="2025-03-01 12:00", day="2025-03-01"):
        return {
            "rental_id": start,
            "start_time": f"{day} {start}",
            "duration_sec": "119",
            "loaded": loaded,
        }

    job = ShortTripBursts(spark, work_dir)
    ingest_records(
        job,
        raw,
        [
            make_trip("10:00:00"),
            make_trip("10:00:00"),
            make_trip("11:00:00"),
            make_trip("11:30:00.000001"),
        ],
    )
    assert_rows(job.result(), [])

    ingest_records(job, raw, [make_trip("10:30:00", loaded="2025-03-03 10:30")])
    expected_burst = ("U1", at("2025-03-01 10:00"), at("2025-03-01 11:00"), 3)
    assert_rows(job.alerts.read(), [])
    assert_rows(job.open_bursts(), [expected_burst])

    ingest_records(
        job, raw, [make_trip("09:00:00", loaded="2025-03-09 09:00", day="2025-03-09")]
    )
    assert_rows(job.alerts.read(), [expected_burst])
    assert_rows(job.open_bursts(), [])


def test_duplicates_are_reduced_before_reaching_state_store(spark, raw, work_dir):
    duplicates_df = make_raw_df(spark, RENTALS, [{}]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    )
    raw.table(RENTALS).append(duplicates_df)
    deduped_df = deduplicate_stream(
        stream_raw(spark, raw.folder, RENTALS).select("rental_id", LOAD_TIME),
        LOAD_TIME,
        "1 hour",
    )

    output_rows = []
    query = start_foreach_batch_query(
        deduped_df,
        lambda df, _: output_rows.extend(collect_sorted_rows(df, "rental_id")),
        work_dir,
    )
    query.awaitTermination()
    assert output_rows == [("R1",)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_corrupt_batch_is_audited_as_failed_until_retry_succeeds(spark, raw, work_dir):
    raw.table(RENTALS).append(make_raw_df(spark, RENTALS, [{}]).coalesce(1))
    (file,) = Path(raw.folder).rglob("part-*.parquet")
    original_bytes = file.read_bytes()
    # Deliberately corrupt the Parquet file.
    file.write_bytes(bytes(len(original_bytes)))

    job = LoadAudit(spark, work_dir)
    with pytest.raises(StreamingQueryException):
        job.drain(raw.folder)
    assert collect_sorted_rows(job.result(), "row_count", "status") == [
        (None, "FAILED")
    ]

    file.write_bytes(original_bytes)
    job.drain(raw.folder)
    assert collect_sorted_rows(job.result(), "row_count", "status") == [(1, "SUCCESS")]
    assert collect_sorted_rows(job.log.read().filter("runtime_sec > 0"), "status") == [
        ("FAILED",),
        ("SUCCESS",),
    ]


def test_backlog_is_split_into_batches_and_reruns_are_incremental(spark, raw, work_dir):
    def run_audit():
        audit = LoadAudit(spark, work_dir).follow(
            raw.folder, every=None, bytes_per_batch=1
        )
        return [
            count
            for _, count in collect_sorted_rows(
                audit.result(), "load_date", "row_count"
            )
        ], audit.log.version()

    def append_rental(load_time):
        raw.table(RENTALS).append(
            make_raw_df(spark, RENTALS, [{"loaded": load_time}]).coalesce(1)
        )

    for month in (3, 4, 5):
        append_rental(f"2025-0{month}-01")
    assert run_audit() == ([1, 1, 1], 3)
    assert run_audit() == ([1, 1, 1], 3)
    append_rental("2025-05-01 06:00")
    assert run_audit() == ([1, 1, 2], 4)


def test_closed_backlog_windows_bypass_state_store(spark, raw, work_dir):
    job = HourlyRentals(spark, work_dir)
    start_times = ("2025-03-01 09:59:59", "2025-03-01 10:30:00", "2025-03-03 10:30:00")
    ingest_records(
        job,
        raw,
        2
        * assign_rental_ids(
            {"start_time": start, "loaded": start} for start in start_times
        ),
    )
    ingest_records(
        job,
        raw,
        [
            {
                "rental_id": rental_id,
                "start_time": start_times[1],
                "loaded": start_times[2],
            }
            for rental_id in ("R2", "R4")
        ],
    )

    assert_rows(job.backlog_counts.read(), [(at("2025-03-01 09:00"), "app", 1)])
    assert [
        rentals
        for _, rentals in collect_sorted_rows(job.result(), "hour_start", "rentals")
    ] == [1, 2, 1]


def test_file_with_old_modification_time_is_ingested(spark, raw, work_dir):
    job = LoadAudit(spark, work_dir)
    ingest_records(job, raw, [{}])
    raw.table(RENTALS).append(make_raw_df(spark, RENTALS, [{"row": 2}]))
    for file in Path(raw.table(RENTALS).commits()[-1].folder).iterdir():
        os.utime(file, (time.time() - 30 * 86_400,) * 2)
    assert collect_sorted_rows(job.drain(raw.folder).result(), "row_count") == [(2,)]


def test_task_interval_split_across_batches_is_merged_as_one_change_set(
    spark, raw, work_dir
):
    def ingest_and_merge(*records):
        raw.table(RENTALS).append(
            make_raw_df(spark, RENTALS, assign_rental_ids(records))
        )
        facts_df = rentals_incremental_task(spark, raw.folder, work_dir)
        return collect_sorted_rows(
            facts_df, "rental_id", "channel", "speed_kmh", "is_flagged"
        )

    for entity in (STATIONS, BIKES, USERS):
        raw.table(entity).append(make_raw_df(spark, entity, [{}]))
    first_load = {"loaded": "2025-03-01 12:01"}
    second_load = {"loaded": "2025-03-01 12:03"}
    assert ingest_and_merge(first_load | {"duration_sec": "30"}, first_load) == [
        ("R1", "app", 600.0, True),
        ("R2", "app", 10.0, False),
    ]
    corrections = second_load | {
        "duration_sec": "900",
        "channel": "web",
    }, second_load | {"bike_id": "unknown"}
    assert ingest_and_merge(*corrections) == [("R1", "web", 20.0, False)]


def short_trips(*days: int) -> list[dict]:
    """Return two short-trip records for each given day in March 2025."""
    start_times = (
        f"2025-03-{day:02d} 10:{minute}:00" for minute in (10, 20) for day in days
    )
    return [
        {"rental_id": start, "start_time": start, "loaded": start, "duration_sec": "60"}
        for start in start_times
    ]


@pytest.mark.parametrize("kind", [HourlyRentals, ShortTripBursts])
def test_out_of_order_rows_are_counted_or_quarantined(spark, raw, work_dir, kind):
    job = kind(spark, work_dir)
    ingest_records(job, raw, short_trips(20))
    ingest_records(job, raw, short_trips(1, 19))
    assert [row[-1] for row in collect_sorted_rows(job.result())] == [2, 2]
    assert collect_sorted_rows(job.set_aside.read(), "reason") == 2 * [
        ("OUT_OF_ORDER",)
    ]


def test_unordered_backlog_is_processed_in_ordered_batches(spark, raw, work_dir):
    raw.table(RENTALS).append(make_raw_df(spark, RENTALS, short_trips(25, 1, 17, 9)))
    job = ShortTripBursts(spark, work_dir)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with crash_at_write(3), pytest.raises(StreamingQueryException):
            job.follow(raw.folder, every=None, bytes_per_batch=1)
        job.follow(raw.folder, every=None, bytes_per_batch=1)
    assert collect_sorted_rows(job.result(), "trips") == 4 * [(2,)]
    assert job.alerts.version() == 3
