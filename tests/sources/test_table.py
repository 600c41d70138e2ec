from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.table import TOMBSTONE_COLUMN, ConcurrentWriteError, Table
from tests.support import assert_rows, make_df

SCHEMA = "id string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, SCHEMA, values.items())


def test_new_table_is_empty_with_declared_schema(spark, work_dir):
    table = Table(spark, work_dir, SCHEMA, keys=("id",))
    assert table.read().dtypes == [("id", "string"), ("value", "bigint")]
    assert_rows(table.read(), [])
    assert table.version() == 0


def test_table_supports_self_overwrite_and_time_travel(spark, work_dir, rows):
    table = Table(spark, work_dir, SCHEMA)
    table.append(rows(a=1))
    table.append(rows(a=1))
    table.replace(table.read().groupBy("id").agg(F.sum("value").alias("value")))
    assert_rows(table.read(), [("a", 2)])
    assert_rows(table.read(version=2), [("a", 1), ("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, work_dir, rows):
    table = Table(spark, work_dir, SCHEMA)
    table.replace(rows(a=1))
    failing_df = spark.range(8).withColumn(
        "value", F.when(F.col("id") < 7, 0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", 1)])
    assert table.version() == 1

    table.replace(rows(b=2))
    assert_rows(table.read(), [("b", 2)])


def test_labelled_write_is_idempotent(spark, work_dir, rows):
    table = Table(spark, work_dir, SCHEMA)
    table.append(rows(a=1), "first")
    table.append(rows(b=2), "second")
    Table(spark, work_dir, SCHEMA).append(rows(a=1), "first")
    assert_rows(table.read(), [("a", 1), ("b", 2)])
    assert_rows(table.written_by("second"), [("b", 2)])


def test_rejects_path_traversal_in_label(spark, work_dir, rows):
    with pytest.raises(ValueError, match="label"):
        Table(spark, work_dir, SCHEMA).append(rows(a=1), "x/../../elsewhere")


def test_upserts_replace_rows_by_key_across_compaction(spark, work_dir, rows):
    table = Table(spark, work_dir, SCHEMA, keys=("id",), compact_after=2)
    for updates_df in (rows(a=1, b=1, c=1), rows(b=2, d=2), rows(b=None), rows(a=4)):
        table.upsert(updates_df)
        table.compact()
    assert any(commit.since < commit.version for commit in table.commits())
    assert_rows(table.read(), [("a", 4), ("b", None), ("c", 1), ("d", 2)])
    assert_rows(
        table.matching(rows(a=0, b=0, z=0).select("id")), [("a", 4), ("b", None)]
    )


def test_compaction_merges_small_batches_without_rewriting_large_table(
    spark, work_dir, rows
):
    table = Table(spark, work_dir, SCHEMA, keys=("id",), compact_after=3)
    table.replace(spark.range(50_000).withColumn("value", F.xxhash64("id")))
    table.upsert(rows(**{"7": None}).withColumn(TOMBSTONE_COLUMN, F.lit(True)))
    for batch_id in range(12):
        table.upsert(rows(a=batch_id))
        table.compact()
        assert all(commit.since > 1 for commit in table.commits()[1:])
        assert len(list(Path(work_dir).iterdir())) <= 7
    assert table.read().count() == 50_000
    assert_rows(table.matching(rows(**{"a": 0, "7": 0})), [("a", 11)])


def inject_concurrent_write(monkeypatch, write_fn) -> None:
    """Run a competing write after a commit finds its version available but before it claims that version."""
    original_move = FileSystem.move

    def write_then_move(fs, path, target):
        if Path(target).name.isdigit():
            monkeypatch.undo()
            write_fn()
        return original_move(fs, path, target)

    monkeypatch.setattr(FileSystem, "move", write_then_move)


def test_replace_fails_on_write_conflict_and_leaves_no_orphan_files(
    spark, work_dir, rows, monkeypatch
):
    table = Table(spark, work_dir, SCHEMA, keys=("id",))
    inject_concurrent_write(monkeypatch, lambda: table.upsert(rows(b=2), "other"))
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows(a=1))
    assert_rows(table.read(), [("b", 2)])
    assert len(list(Path(work_dir).glob("*/*"))) == 1


def test_append_retries_with_next_version_on_write_conflict(
    spark, work_dir, rows, monkeypatch
):
    table = Table(spark, work_dir, SCHEMA)
    inject_concurrent_write(monkeypatch, lambda: table.append(rows(b=2), "fast"))
    table.append(rows(a=1), "slow")
    assert [(commit.version, commit.label) for commit in table.commits()] == [
        (1, "fast"),
        (2, "slow"),
    ]
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_matching_returns_no_rows_for_empty_input_or_null_keys(spark, work_dir, rows):
    table = Table(spark, work_dir, SCHEMA, keys=("id",))
    table.upsert(rows(a=1))
    assert_rows(table.matching(rows()), [])
    assert_rows(table.matching(make_df(spark, SCHEMA, [(None, 1)])), [])
