"""Ride demand, fare and rating aggregations by city and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, weekday

from farelens.functions.dates import day_name, in_time_range
from farelens.functions.numeric import finite, safe_divide, round_half_even
from farelens.operators.aggregate import share, summarise
from farelens.operators.columns import round_columns
from farelens.operators.missing import non_finite_to_null
from farelens.operators.ordering import descending, head, number_rows
from farelens.operators.quantiles import approximate_percentiles, quantile
from farelens.operators.reshape import crosstab, pivot_longer, pivot_wider
from farelens.sources.tables import read_table

# Inclusive pickup hour ranges for the peak periods: 07:00 to 09:00 and 17:00 to 19:00.
MORNING_PEAK = (7, 8)
EVENING_PEAK = (17, 18)
# The start of the last 30 days of 2025.
RECENT_START_DATE = "2025-12-02"

HOURS = range(24)
HOUR_COLUMN_TEMPLATE = "h{level:02d}"
STAR_RATINGS = range(1, 6)


def weekday_morning_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare per city in the Monday to Friday morning peak, rounded to the cent."""
    rides = read_table(spark, data_dir, "rides")
    peak_rides = rides.where(
        (weekday("pickup_at") < 5) & F.hour("pickup_at").between(*MORNING_PEAK)
    )
    return round_columns(summarise(peak_rides, "city", mean_fare=avg("fare_usd")), 2)


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's share of rides in peak hours. Null pickup times count as off-peak."""
    hour = F.hour("pickup_at")
    in_peak = hour.between(*MORNING_PEAK) | hour.between(*EVENING_PEAK)
    return summarise(
        read_table(spark, data_dir, "rides"),
        "city",
        n_rides=count("*"),
        n_peak=count_if(in_peak),
        peak_share=round_half_even(share(in_peak), 3),
    )


def recent_top_cities(
    spark: SparkSession, data_dir: str, since: str = RECENT_START_DATE
) -> DataFrame:
    """Return the top three cities by ride count on or after `since`, breaking ties by name."""
    recent_rides = read_table(spark, data_dir, "rides").where(
        in_time_range("pickup_at", start=since)
    )
    city_counts = summarise(recent_rides, "city", n_rides=count("*"))
    top_cities = head(city_counts, [descending("n_rides"), "city"], 3, place="place")
    return top_cities.select("place", "city", "n_rides")


def hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ride counts to one row per city and one column per hour. Empty cells are null."""
    rides = read_table(spark, data_dir, "rides").withColumn("hour", F.hour("pickup_at"))
    counts = summarise(rides, ["city", "hour"], n_rides=count("*"))
    return pivot_wider(
        counts, "city", "hour", "n_rides", levels=HOURS, name=HOUR_COLUMN_TEMPLATE
    )


def hourly_matrix_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot `hourly_matrix` to long format: 24 rows per city, including null counts."""
    hour_by_column = {HOUR_COLUMN_TEMPLATE.format(level=hour): hour for hour in HOURS}
    wide_df = hourly_matrix(spark, data_dir)
    return pivot_longer(
        wide_df, "city", hour_by_column, variable="hour", value="n_rides"
    )


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count, mean fare and mean log of positive fares per city and day of the week."""
    rides = read_table(spark, data_dir, "rides").withColumn(
        "weekday", day_name("pickup_at")
    )
    return summarise(
        rides,
        ["city", "weekday"],
        n_rides=count("*"),
        avg_fare=avg("fare_usd"),
        avg_log=avg(log("fare_usd")),
    )


def five_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by their share of five-star rides. The denominator includes unrated rides."""
    city_stats = summarise(
        read_table(spark, data_dir, "rides"),
        "city",
        n_rides=count("*"),
        pct_5star=share(col("rider_rating") == 5),
    )
    ranked = number_rows(city_stats, [descending("pct_5star"), "city"], index="place")
    return ranked.withColumn("place", (col("place") + 1).cast("int"))


def rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate city by star rating, with the ride count and mean fare in each cell."""
    rides = read_table(spark, data_dir, "rides")
    return crosstab(
        rides, "city", "rider_rating", levels=STAR_RATINGS, fare=avg("fare_usd")
    )


def city_rating_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count and mean fare per city and rating. Null keys form their own groups."""
    return summarise(
        read_table(spark, data_dir, "rides"),
        ["city", "rider_rating"],
        keep_missing_keys=True,
        n_rides=count("*"),
        mean_fare=avg("fare_usd"),
    )


def city_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count, mean distance, and the mean, exact median and p90 fare per city."""
    return summarise(
        non_finite_to_null(read_table(spark, data_dir, "rides")),
        "city",
        n_rides=count("*"),
        n_fares=count("fare_usd"),
        avg_fare=avg("fare_usd"),
        median_fare=("fare_usd", "median"),
        p90_fare=("fare_usd", quantile(0.9)),
        avg_distance=avg("distance_mi"),
    )


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and p90 of fare, distance and fare per mile for each city.

    Each estimate is an observed value, with a rank error of at most 0.1% of the row count.
    """
    fare = finite("fare_usd")
    distance = finite("distance_mi")
    measures = read_table(spark, data_dir, "rides").select(
        "city",
        fare.alias("fare_usd"),
        distance.alias("distance_mi"),
        finite(safe_divide(fare, distance)).alias("fare_per_mile"),
    )
    long_df = pivot_longer(measures, "city", variable="measure")
    return approximate_percentiles(
        long_df, ["city", "measure"], "value", [25, 50, 75, 90]
    )
