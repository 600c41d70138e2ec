import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from spokehouse.functions.clock import add_duration, utc_day, utc_hour, utc_month
from spokehouse.functions.geo import great_circle_km, position
from spokehouse.functions.measures import money_mean, money_total, percent
from spokehouse.functions.rules import LabelMapping, all_matches, verdict
from tests.support import assert_rows, at, make_df


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    df = make_df(
        spark,
        "time timestamp",
        [(at("2025-03-01 00:10"),), (at("1969-12-31 23:59:59.999999"),)],
    )
    assert_rows(
        df.select(utc_hour("time"), utc_day("time"), utc_month("time")),
        [
            (at("2025-03-01"), date(2025, 3, 1), date(2025, 3, 1)),
            (at("1969-12-31 23:00"), date(1969, 12, 31), date(1969, 12, 1)),
        ],
    )


def test_add_duration_ignores_daylight_saving(spark):
    df = make_df(spark, "time timestamp", [(at("2025-03-05 12:00"),)])
    assert_rows(
        df.select(add_duration("time", timedelta(days=7))), [(at("2025-03-12 12:00"),)]
    )


def test_validation_reports_first_failed_rule_and_ignores_null_conditions(spark):
    df = make_df(
        spark, "a boolean, b boolean", [(True, True), (None, True), (None, False)]
    )
    rules = {"A": F.col("a"), "B": F.col("b")}
    assert_rows(
        df.select(*verdict(rules).values(), F.array_join(all_matches(rules), "+")),
        [("INVALID", "A", "A+B"), ("INVALID", "B", "B"), ("VALID", "OK", "")],
    )


def test_label_mapping_ignores_case_and_optionally_spaces(spark):
    df = make_df(spark, "word string", [("On",), (" on",), (None,)])
    strict, lenient = (
        LabelMapping({"ON": ("on",)}, ignore_spaces=ignore) for ignore in (False, True)
    )
    assert_rows(
        df.select(strict.standardize("word"), lenient.standardize("word")),
        [("ON", "ON"), ("UNKNOWN", "ON"), ("UNKNOWN", "UNKNOWN")],
    )


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    df = make_df(spark, "part bigint, whole bigint", [(201, 20_000), (1, 3), (0, 0)])
    assert_rows(df.select(percent("part", "whole")), [(1.01,), (33.33,), (None,)])


def test_money_aggregates_preserve_precision(spark):
    prices = {
        "tie": [10.01, 10.02],
        "refund": [-0.005],
        "cancels": [1e17, 0.03, -1e17],
        "absurd": [1e300, 1e300],
    }
    rows = [
        (group, price)
        for group, values in {**prices, "unpriced": [None]}.items()
        for price in values
    ]
    assert_rows(
        make_df(spark, "kind string, price double", rows)
        .groupBy("kind")
        .agg(money_total("price"), money_mean("price")),
        [
            ("tie", 20.03, 10.02),
            ("refund", -0.01, -0.01),
            ("cancels", 0.03, 0.01),
            ("absurd", 2e300, 1e300),
            ("unpriced", None, None),
        ],
    )


def test_great_circle_distances(spark):
    pairs = [
        (0, 179.5, 0, -179.5),
        (30, 10, -30, -170),
        (90, 0, 90, 77),
        (None, 0, 0, 0),
    ]
    df = make_df(spark, "a double, b double, c double, d double", pairs)
    distance = great_circle_km(position(df.a, df.b), position(df.c, df.d))
    assert_rows(
        df.select(distance),
        [(6371 * math.pi / 180,), (6371 * math.pi,), (0.0,), (None,)],
    )
