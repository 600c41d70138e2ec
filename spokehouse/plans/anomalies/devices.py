"""Detect accounts that share devices. Only app rentals count, since dock consoles are shared by all riders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.parsing import is_blank
from spokehouse.operators.components import connected_components
from spokehouse.operators.frames import sum_or_zero
from spokehouse.operators.lookup import lookup
from spokehouse.plans.validation.layer import load_latest_rentals
from spokehouse.sources.scratch import materialize

APP_CHANNEL = "app"
MIN_SHARED_DEVICE_ACCOUNTS = 3


def filter_app_rentals(rentals: DataFrame) -> DataFrame:
    """Return the app rentals that link an account to a personal device."""
    return rentals.filter(
        (F.col("channel") == APP_CHANNEL)
        & F.isnotnull("user_id")
        & ~is_blank("device_info")
    )


def find_shared_devices(
    rentals: DataFrame, min_accounts: int = MIN_SHARED_DEVICE_ACCOUNTS
) -> DataFrame:
    """Return devices used by at least `min_accounts` accounts, with rental counts and first and last seen times."""
    return (
        filter_app_rentals(rentals)
        .groupBy("device_info")
        .agg(
            F.count_distinct("user_id").alias("accounts"),
            F.count("*").alias("rentals"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .filter(F.col("accounts") >= min_accounts)
    )


def find_account_rings(rentals: DataFrame) -> DataFrame:
    """Return accounts connected through shared devices, each with its ring's id (the minimum user id) and size.

    Linking a device's accounts to its minimum user id takes one edge per account instead of one per pair.
    """
    device_users = materialize(
        filter_app_rentals(rentals).select("device_info", "user_id").distinct()
    )
    owners = device_users.groupBy("device_info").agg(F.min("user_id").alias("owner"))
    members = connected_components(
        lookup(device_users, owners, "device_info").select("user_id", "owner")
    )
    members = members.toDF("user_id", "ring_id")

    # Attribute each device to its minimum user id so that it is counted only once.
    device_counts = owners.groupBy(F.col("owner").alias("user_id")).agg(
        F.count("*").alias("devices")
    )
    ring_sizes = (
        members.join(device_counts, "user_id", "left")
        .groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_accounts"),
            sum_or_zero("devices").alias("ring_devices"),
        )
    )
    return lookup(members, ring_sizes, "ring_id").select(
        "user_id", "ring_id", "ring_accounts", "ring_devices"
    )


def device_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used for rentals by three or more accounts."""
    return find_shared_devices(load_latest_rentals(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings that are linked through chains of shared devices."""
    return find_account_rings(load_latest_rentals(spark, data_dir))
