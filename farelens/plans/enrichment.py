"""Joins and unions of rides with drivers, riders, neighborhoods and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, trunc

from farelens.functions.dates import calendar_date, in_time_range
from farelens.operators.aggregate import attach_group_stats, summarise, total
from farelens.operators.cardinality import cardinality_report
from farelens.operators.columns import prefix_columns
from farelens.operators.joins import anti_join, merge, semi_join
from farelens.operators.missing import drop_missing, nan_to_null
from farelens.operators.stacking import union_with_label
from farelens.sources.tables import read_table

# The first week of December 2025, from Monday (inclusive) to the next Monday (exclusive).
ROSTER_WEEK = ("2025-12-01", "2025-12-08")

# Joins covered by the cardinality check, as (left table, right table, join key).
CHECKED_JOINS = {
    "rides_drivers": ("rides", "drivers", "driver_id"),
    "rides_riders": ("rides", "riders", "rider_id"),
    "profiles_rides": ("rider_profiles", "rides", "rider_id"),
}


def rides_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rides to drivers. Fails if the drivers table has a duplicate `driver_id`."""
    return merge(
        nan_to_null(read_table(spark, data_dir, "rides")),
        read_table(spark, data_dir, "drivers"),
        "driver_id",
        "left",
        suffixes=("_ride", "_driver"),
        validate="many_to_one",
        match_nulls=False,
    )


def rides_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rides to the driver and rider dimensions, prefixing the dimension columns.

    If a rider has multiple registrations, their rides fan out to one row per registration.
    """
    enriched = nan_to_null(read_table(spark, data_dir, "rides"))
    for role, table_name in [("driver", "drivers"), ("rider", "riders")]:
        dimension_df = prefix_columns(
            read_table(spark, data_dir, table_name), f"{role}_"
        )
        join_key = f"{role}_id"
        enriched = merge(
            enriched,
            dimension_df,
            join_key,
            "left",
            right_on=f"{role}_{join_key}",
            match_nulls=False,
        )
    return enriched


def rides_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join rides to neighborhoods, adding their city (`city_y`), name and minority share."""
    rides = read_table(spark, data_dir, "rides").select(
        "ride_id", "neighborhood_id", "city", "fare_usd", "distance_mi"
    )
    neighborhoods = read_table(spark, data_dir, "neighborhoods")
    return nan_to_null(
        merge(rides, neighborhoods, "neighborhood_id", match_nulls=False)
    )


def fare_vs_city_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride with its city's mean and total fare, and its difference from that mean."""
    fares = read_table(spark, data_dir, "rides").select("ride_id", "city", "fare_usd")
    with_city_stats = attach_group_stats(
        fares, "city", city_avg_fare=avg("fare_usd"), city_total_fare=total("fare_usd")
    )
    return with_city_stats.withColumn(
        "fare_above_city_avg", col("fare_usd") - col("city_avg_fare")
    )


def drivers_without_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver records with no matching ride."""
    drivers = read_table(spark, data_dir, "drivers")
    rides = read_table(spark, data_dir, "rides")
    return anti_join(drivers, rides, "driver_id", match_nulls=False)


def riders_with_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider records with at least one ride, using a semi join to avoid fan-out."""
    riders = read_table(spark, data_dir, "riders")
    rides = read_table(spark, data_dir, "rides")
    return semi_join(riders, rides, "rider_id", match_nulls=False)


def driver_roster_week(
    spark: SparkSession, data_dir: str, week: tuple[str, str] = ROSTER_WEEK
) -> DataFrame:
    """Left join drivers to their rides in `week`. Ride columns are null for drivers with none."""
    rides = read_table(spark, data_dir, "rides").where(
        in_time_range("pickup_at", *week)
    )
    rides = nan_to_null(rides.select("driver_id", "ride_id", "pickup_at", "fare_usd"))
    drivers = read_table(spark, data_dir, "drivers").select(
        "driver_id", "signup_date", "gender"
    )
    # Spark can split a skewed driver key in an inner join, but not on the nullable side of an
    # outer join.
    matched_df = merge(drivers, rides, "driver_id", match_nulls=False)
    unmatched_df = anti_join(drivers, rides, "driver_id", match_nulls=False)
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def signups_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join driver and rider signup counts per city and day. Missing counts are null.

    The join is null-safe: a null city or date matches a null on the other side.
    """
    join_keys = ["city", "signup_date"]
    driver_signups, rider_signups = (
        summarise(
            read_table(spark, data_dir, table_name),
            join_keys,
            keep_missing_keys=True,
            n=count("*"),
        )
        for table_name in ("drivers", "riders")
    )
    return merge(
        driver_signups,
        rider_signups,
        join_keys,
        "outer",
        suffixes=("_drivers", "_riders"),
    )


def requests_rides_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to every ride taken by the same rider in the same calendar month."""
    join_keys = ["rider_id", "month_start"]

    def read_with_month(
        table_name: str, timestamp_column: str, *columns: str
    ) -> DataFrame:
        month = trunc(calendar_date(timestamp_column), "month").alias("month_start")
        df = drop_missing(
            read_table(spark, data_dir, table_name), ["rider_id", timestamp_column]
        )
        return nan_to_null(df.select("rider_id", month, *columns))

    requests = read_with_month(
        "ride_requests", "requested_at", "request_id", "accepted"
    )
    rides = read_with_month("rides", "pickup_at", "ride_id", "fare_usd")
    return merge(requests, rides, join_keys, match_nulls=False, split_hot_keys=True)


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality and output row count of each join in `CHECKED_JOINS`."""
    reports = {
        name: cardinality_report(
            read_table(spark, data_dir, left),
            read_table(spark, data_dir, right),
            join_key,
        )
        for name, (left, right, join_key) in CHECKED_JOINS.items()
    }
    return union_with_label(reports, "join_name")


def stack_rides_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union rides and requests by column name, labeling each row with its `source` table."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("rides", "ride_requests")
    }
    return nan_to_null(union_with_label(tables, "source"))
