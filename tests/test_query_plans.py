"""Query plan checks for performance problems that would go unnoticed on small test tables."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spokehouse.entities import RENTALS
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.lookup import lookup
from spokehouse.operators.sieve import BITS_PER_KEY, BloomFilter
from spokehouse.plans.kpis.revenue import compute_revenue_by_dimensions
from spokehouse.plans.periods import MID_YEAR_RUN
from spokehouse.plans.quality.exceptions import dq_report
from spokehouse.plans.validation.layer import validate_dimensions
from spokehouse.session import setting
from spokehouse.sources.raw import loaded_before, read_raw, read_raw_layer
from spokehouse.sources.table import Table
from tests.support import assert_rows, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent Parquet write, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def count_scans(plans: list[str], path: str) -> int:
    return len(re.findall(rf"Location: .*{re.escape(path)}", "".join(plans)))


@pytest.fixture
def as_if_huge(spark):
    """Simulate large tables by disabling broadcast joins and lowering the AQE skew threshold to 4 KB."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "64",
    }
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.enter_context(setting(spark, key, value))
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )


def test_deduplication_reduces_hot_key_before_shuffle(skewed, plan_of):
    pre_shuffle_plan = plan_of(first_per_key(skewed, ["key"], ["id"])).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, plan_of, how):
    aggregated_df = (
        lookup(skewed, skewed.groupBy("key").count(), "key", how)
        .groupBy("key")
        .agg(F.max(F.struct("*")))
    )
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in plan_of(aggregated_df)


def test_load_time_filter_is_pushed_down(spark, sample_dir, plan_of):
    df = loaded_before(read_raw(spark, sample_dir, RENTALS), MID_YEAR_RUN)
    assert re.search(
        r"PushedFilters: .*LessThan\(_load_timestamp", plan_of(df, "formatted")
    )


def test_batch_key_range_is_pushed_down_to_table_scan(spark, work_dir, plan_of):
    table = Table(spark, work_dir, "id string", keys=("id",))
    table.upsert(make_df(spark, "id string", [("R1",)]))
    plan = plan_of(
        table.matching(make_df(spark, "id string", [("R7",), ("R9",), (None,)])),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,R7\), LessThanOrEqual\(id,R9\)", plan
    )


def test_outlier_key_is_pushed_down_as_separate_range(spark, work_dir, plan_of):
    table = Table(spark, work_dir, "id string", keys=("id",))
    table.upsert(make_df(spark, "id string", [("R1",)]))
    keys_df = make_df(
        spark,
        "id string",
        [(f"R{number:07d}",) for number in (42, *range(9_000_000, 9_000_100))],
    )
    pushed_filters = re.search(
        r"PushedFilters: .*", plan_of(table.matching(keys_df), "formatted")
    )[0]
    assert sorted(
        re.findall(
            r"Greater\w+\(id,R0*(\d+)\), ?Less\w+\(id,R0*(\d+)\)", pushed_filters
        )
    ) == [
        ("42", "42"),
        ("9000000", "9000099"),
    ]


def test_revenue_report_joins_each_dimension_once(spark, sample_dir, plan_of):
    raw = read_raw_layer(spark, sample_dir)
    assert (
        plan_of(
            compute_revenue_by_dimensions(
                raw.rentals, validate_dimensions(raw, MID_YEAR_RUN)
            )
        ).count("Join")
        == 3
    )


def test_dq_report_reuses_materialized_validation_results(spark, sample_dir):
    input_files = " ".join(dq_report(spark, sample_dir).inputFiles())
    assert set(re.findall(r"/(raw_\w+)\.parquet", input_files)) == {"raw_rentals"}


@pytest.mark.parametrize("nulls_pass", [True, False])
def test_bloom_filter_computes_mask_once_and_routes_each_row_to_one_output(
    spark, plan_of, nulls_pass
):
    known_keys = [("a",), ("a",), ("",)]
    unknown_keys = [("b",)]
    null_keys = [(None,)]
    bloom_filter = BloomFilter(
        make_df(spark, "id string", known_keys + null_keys), "id"
    )
    candidates_df, unmatched_df = bloom_filter.split(
        make_df(spark, "id string", known_keys + unknown_keys + null_keys),
        nulls_pass=nulls_pass,
    )
    assert (
        re.search(r"Filter .*", plan_of(candidates_df))[0].count("shiftleft")
        == BITS_PER_KEY
    )
    assert_rows(candidates_df, known_keys + null_keys if nulls_pass else known_keys)
    assert_rows(unmatched_df, unknown_keys if nulls_pass else unknown_keys + null_keys)
