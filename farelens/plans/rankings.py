"""Top-N, ranking and row-numbering queries for rides, drivers and riders.

`ride_id` increases in arrival order, so it is the tiebreaker and defines which ride is first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelens.functions.numeric import safe_divide
from farelens.operators.missing import drop_missing, nan_to_null
from farelens.operators.ordering import descending, number_rows
from farelens.operators.ranking import (
    dense_rank,
    entity_percentile,
    first_per_key,
    most_frequent,
    top_n_per_group,
    top_n_with_ties,
)
from farelens.plans.features import LONG_TRIP_MILES
from farelens.sources.tables import read_table


def top_rates_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rides with the highest fare per mile in each city."""
    rides = nan_to_null(read_table(spark, data_dir, "rides"))
    rates_df = rides.withColumn("fare_per_mile", safe_divide("fare_usd", "distance_mi"))
    top_rides = top_n_per_group(
        rates_df, "city", [descending("fare_per_mile"), "ride_id"], 5
    )
    return top_rides.select(
        "city", "place", "ride_id", "fare_usd", "distance_mi", "fare_per_mile"
    )


def top_fares_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's three highest-fare rides, with missing fares ranked last."""
    rides = read_table(spark, data_dir, "rides")
    top_rides = top_n_per_group(
        rides, "driver_id", [descending("fare_usd"), "ride_id"], 3
    )
    return top_rides.select("driver_id", "place", "ride_id", "fare_usd")


def top_fares_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides with the five highest distinct fares in each city, including all ties."""
    rides = read_table(spark, data_dir, "rides")
    top_rides = top_n_with_ties(rides, "city", "fare_usd", 5, rank="fare_rank")
    return top_rides.select("city", "fare_rank", "ride_id", "fare_usd")


def rank_fares_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank rides by fare within each city; the rank is null if fare or city is missing."""
    fares = read_table(spark, data_dir, "rides").select("ride_id", "city", "fare_usd")
    return dense_rank(fares, "city", "fare_usd", rank="fare_rank")


def top_driver_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's most frequent driver and ride count; ties go to the smallest id."""
    rides = read_table(spark, data_dir, "rides")
    return most_frequent(rides, "rider_id", "driver_id", count="n_rides")


def first_ride_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of each driver's first ride, treating null `driver_id` as one group."""
    return first_per_key(
        nan_to_null(read_table(spark, data_dir, "rides")), "driver_id", "ride_id"
    )


def compute_driver_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's mean-fare percentile among all drivers in their first ride's city."""
    rides = read_table(spark, data_dir, "rides")
    percentiles_df = entity_percentile(
        rides, "driver_id", "city", "fare_usd", arrival="ride_id"
    )
    return percentiles_df.withColumnRenamed("mean", "avg_fare")


def sort_and_index_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global zero-based index to rides, ordered by city and then by descending fare."""
    fares = read_table(spark, data_dir, "rides").select("ride_id", "city", "fare_usd")
    indexed_df = number_rows(fares, ["city", descending("fare_usd"), "ride_id"])
    return indexed_df.select("row_index", *fares.columns)


def get_distinct_long_trip_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct riders who took a long trip, indexed from 0 in `rider_id` order."""
    rides = drop_missing(
        read_table(spark, data_dir, "rides"), ["rider_id", "distance_mi"]
    )
    riders = (
        rides.where(col("distance_mi") > LONG_TRIP_MILES).select("rider_id").distinct()
    )
    return number_rows(riders, "rider_id")
