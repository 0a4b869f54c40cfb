"""Gap-filled time series of ride counts and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.resample import DAILY, MONTH_END, WEEKLY, resample
from farelens.sources.tables import read_table


def compute_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and ride counts from the first to last pickup, filling gaps with 0."""
    return resample(
        read_table(spark, data_dir, "rides"),
        "pickup_at",
        DAILY,
        label="date",
        revenue=("fare_usd", "sum"),
        n_rides=("ride_id", "size"),
    )


def compute_weekly_mean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per week, labelled by week-ending Sunday; null if there are no fares."""
    return resample(
        read_table(spark, data_dir, "rides"),
        "pickup_at",
        WEEKLY,
        label="week_end",
        mean_fare=("fare_usd", "mean"),
        n_fares=("fare_usd", "count"),
    )


def count_driver_monthly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly rides from each driver's first to last active month, filling gaps with 0."""
    return resample(
        read_table(spark, data_dir, "rides"),
        "pickup_at",
        MONTH_END,
        by="driver_id",
        label="month_end",
        n_rides=("ride_id", "size"),
    )
