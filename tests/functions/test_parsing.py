from datetime import date
from functools import partial

import pytest

from spokehouse.functions.parsing import (
    read_date,
    read_email,
    read_number,
    read_phone,
    read_position,
    read_time,
    read_truth,
    read_whole,
)
from spokehouse.session import setting
from tests.support import assert_rows, at, make_df, collect_sorted_rows


def assert_parses(spark, parser, valid_cases: dict, invalid_inputs: list[str]) -> None:
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", " ", None])}
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(2)
    assert dict(collect_sorted_rows(df.select("text", parser("text")))) == expected


def test_parses_numbers(spark):
    assert_parses(
        spark,
        read_number,
        {
            "16306.6": 16306.6,
            " -1.5 ": -1.5,
            "+.5": 0.5,
            "5.": 5.0,
            "1.2E4": 12000.0,
            "1e-999": 0.0,
        },
        [
            "NaN",
            "Infinity",
            "inf",
            "1e999",
            "3,5",
            "4 km",
            "1d",
            "1f",
            "0x1p3",
            "\t1",
            "1\n",
            "- 1",
            ".",
            "1e",
            "١",
        ],
    )


def test_parses_integers_with_exact_rounding(spark):
    assert_parses(
        spark,
        read_whole,
        {
            "12.5": 13,
            "-12.5": -13,
            "0.49999999999999999999": 0,
            "-0.4": 0,
            " +007 ": 7,
            "1.5e1": 15,
            "0e50": 0,
            "1e-999999999": 0,
            "9007199254740993.4": 9007199254740993,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
        [
            "9223372036854775807.5",
            "9223372036854775808",
            "1e999999999",
            "twenty",
            "1L",
            "1\t",
        ],
    )


def test_parses_dates(spark):
    assert_parses(
        spark,
        read_date,
        {"2024-02-29": date(2024, 2, 29), " 0001-01-01 ": date(1, 1, 1)},
        [
            "2025-02-29",
            "2024-13-01",
            "0000-00-00",
            "2024-1-1",
            "2024",
            "2024-01-01 10:00:00",
            "01.02.2024",
        ],
    )


@pytest.fixture(params=["UTC", "Europe/London", "America/St_Johns"])
def any_session_zone(request, spark):
    with setting(spark, "spark.sql.session.timeZone", request.param):
        yield


@pytest.mark.usefixtures("any_session_zone")
def test_timestamps_without_offset_default_to_utc(spark):
    assert_parses(
        spark,
        read_time,
        {
            "2025-03-09": at("2025-03-09"),
            "2025-07-01": at("2025-07-01"),
            "2025-03-09 02:30:00": at("2025-03-09 02:30"),
            " 2025-03-09T02:30:00Z ": at("2025-03-09 02:30"),
            "2025-03-09T02:30:00.1234567+05:30": at("2025-03-08 21:00:00.123456"),
            "2025-03-09 23:00:00-04:00": at("2025-03-10 03:00"),
        },
        [
            "2025-03-09 02:30",
            "2025-03-09 24:00:00",
            "2025-03-09Z",
            "2025-02-30 00:00:00",
            "10:00:00",
            "now",
        ],
    )


def test_timestamp_parsing_ignores_time_zone_change_between_planning_and_execution(
    spark,
):
    parsed_df = make_df(spark, "text string", [("2025-07-01 12:00:00",)]).select(
        read_time("text")
    )
    with setting(spark, "spark.sql.session.timeZone", "UTC"):
        assert_rows(parsed_df, [(at("2025-07-01 12:00"),)])


def test_parses_local_timestamps_in_given_time_zone(spark):
    valid_cases = {
        "2025-01-01": at("2024-12-31 18:30"),
        "2025-01-01 05:30:00.5": at("2025-01-01 00:00:00.5"),
        "2025-01-01 05:30:00Z": at("2025-01-01 05:30"),
    }
    assert_parses(spark, partial(read_time, zone="Asia/Kolkata"), valid_cases, [])


def test_parses_booleans(spark):
    valid_cases = {
        "True": True,
        " y ": True,
        "1": True,
        "NO": False,
        "f": False,
        "0": False,
    }
    assert_parses(spark, read_truth, valid_cases, ["unsure", "1.0", "on"])


def test_parses_coordinates(spark):
    assert_parses(
        spark,
        read_position,
        {"0.0,0.0": (0.0, 0.0), " -90 , 1.8e2 ": (-90.0, 180.0)},
        ["90.1,0", "0,-180.1", "10", "1,2,3", "1;2", "NaN,NaN", "1,", "no fix"],
    )


# The email addresses and phone numbers below are synthetic.
def test_parses_email_addresses(spark):
    assert_parses(
        spark,
        read_email,
        {"A.b+c@Example.COM": "a.b+c@example.com"},
        [
            "a@example",
            "a@examplexcom",
            "a@example.c",
            "a@example.com ",
            "a@example.com\n",
            "é@example.com",
        ],
    )


def test_parses_phone_numbers(spark):
    valid_cases = {
        "+9992000030936": "2000030936",
        "+9990000000001": "0000000001",
        "00001351": "1351",
        "-12.5": "-13",
    }
    assert_parses(spark, read_phone, valid_cases, ["none", "+999 20655-14818"])
