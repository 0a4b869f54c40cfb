"""Row-level ride transformations: segments, derived columns, overrides and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, hour, log, month, weekday

from farelens.functions import text
from farelens.functions.conditions import (
    Condition,
    first_match,
    if_else,
    indicator,
    not_in,
)
from farelens.functions.dates import (
    calendar_date,
    day_name,
    in_time_range,
    timestamp_text,
)
from farelens.functions.numeric import clip_lower, safe_divide, round_half_even
from farelens.operators.aggregate import share, summarise
from farelens.operators.columns import (
    derive_columns,
    drop_columns,
    rename_columns,
    select_columns,
    update_where,
)
from farelens.operators.filters import label_segments
from farelens.operators.missing import nan_to_null
from farelens.sources.tables import read_raw_table, read_table

# The two largest markets.
MAIN_CITY = "Brell Harbor"
SECOND_CITY = "Caldrith"

# Distance (miles) and fare (USD) thresholds shared by the segments and price tiers.
SHORTEST_TRIP_MILES = 0.3
LONG_TRIP_MILES = 10
PREMIUM_FARE = 30


def ride_filter_segments(
    spark: SparkSession,
    data_dir: str,
    short_expensive: Condition = "fare_usd > 20 AND distance_mi < 5",
) -> DataFrame:
    """Return one row per ride and matching segment; `short_expensive` may be a SQL string."""
    fare = col("fare_usd")
    distance = col("distance_mi")
    segments = {
        "short_expensive": short_expensive,
        "premium_or_long": (fare > PREMIUM_FARE) | (distance > LONG_TRIP_MILES),
        "listed_cities": col("city").isin(MAIN_CITY, SECOND_CITY),
        "other_cities": not_in("city", [MAIN_CITY]),
        "missing_fare": fare.isNull(),
    }
    labelled_df = label_segments(read_table(spark, data_dir, "rides"), segments)
    return labelled_df.select("segment", "ride_id", "city", "fare_usd", "distance_mi")


def ride_column_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of ride columns by position, name pattern and exact name."""
    rides = nan_to_null(read_raw_table(spark, data_dir, "rides"))
    selected_df = select_columns(rides, "fare_usd", like="id", positions=slice(4))
    return rename_columns(
        drop_columns(selected_df, "neighborhood_id"), {"fare_usd": "fare"}
    )


def ride_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price features per ride: fare per mile, log fare, a long-trip flag and price tiers."""
    fare = col("fare_usd")
    tiers = [(fare < 10, "cheap"), (fare < 25, "medium"), (fare >= 25, "premium")]
    features = {
        "fare_per_mile": safe_divide(fare, "distance_mi"),
        "rate_rounded": round_half_even("fare_per_mile", 2),
        "log_fare": log(fare),
        "distance_floored": clip_lower("distance_mi", SHORTEST_TRIP_MILES),
        "is_long_trip": indicator(col("distance_mi") > LONG_TRIP_MILES),
        "price_tier": if_else(fare > PREMIUM_FARE, "premium", "standard"),
        "tier": first_match(tiers, default="other"),
    }
    return derive_columns(read_table(spark, data_dir, "rides"), **features).select(
        "ride_id", *features
    )


def ride_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date parts and a formatted timestamp from each pickup time; Monday is day 0."""
    return read_table(spark, data_dir, "rides").select(
        "ride_id",
        F.year("pickup_at").alias("year"),
        month("pickup_at").alias("month"),
        hour("pickup_at").alias("hour"),
        weekday("pickup_at").alias("day_of_week"),
        day_name("pickup_at").alias("day_name"),
        calendar_date("pickup_at").alias("pickup_date"),
        timestamp_text("pickup_at").alias("pickup_text"),
    )


def fare_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a pricing scenario: zero fares in the main city and higher surge on long trips."""
    rides = read_table(spark, data_dir, "rides")
    rides = update_where(rides, col("city") == MAIN_CITY, fare_usd=0.0)
    is_long = col("distance_mi") > LONG_TRIP_MILES
    return update_where(rides, is_long, surge_mult=col("surge_mult") + 0.05)


def rider_year_labels(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Format each rider's yearly summary and percentage of five-star rides as labels."""
    in_year = in_time_range("pickup_at", f"{year}-01-01", f"{year + 1}-01-01")
    rider_stats = summarise(
        read_table(spark, data_dir, "rides").where(in_year),
        "rider_id",
        n_rides=count("*"),
        five_star=share(col("rider_rating") == 5),
    )
    label = format_string(
        "Rider %s took %s rides last year (%s/month)",
        "rider_id",
        text.format_thousands("n_rides"),
        text.fixed(col("n_rides") / 12, 1),
    )
    five_star_label = text.percent("five_star").alias("five_star_label")
    return rider_stats.select(
        "rider_id", "n_rides", label.alias("label"), five_star_label
    )
