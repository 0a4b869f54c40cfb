"""Array and map transformations on rider profiles, computed per row without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    size,
    struct,
    when,
)

from farelens.functions import lists, mappings
from farelens.functions.numeric import exact_square, floor_mod
from farelens.plans.features import MAIN_CITY
from farelens.sources.tables import read_table


def wait_list_slices(
    spark: SparkSession, data_dir: str, next_wait: int = 6
) -> DataFrame:
    """Return elements and slices of each rider's wait times, and the array plus `next_wait`."""
    return read_table(spark, data_dir, "rider_profiles").select(
        "rider_id",
        array_size("waits").alias("n_waits"),
        lists.get_item("waits", 0).alias("first_wait"),
        lists.get_item("waits", -1).alias("last_wait"),
        lists.slice_list("waits", stop=3).alias("first_three"),
        lists.slice_list("waits", 1, 3).alias("middle"),
        lists.slice_list("waits", start=-2).alias("last_two"),
        array_append("waits", next_wait).alias("appended"),
    )


def wait_list_evens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square each rider's wait times, split them by parity, and build a set and a lookup."""
    evens = lists.comprehension("waits", where=lambda wait: floor_mod(wait, 2) == 0)
    odds = lists.comprehension("waits", where=lambda wait: floor_mod(wait, 2) == 1)
    square_map = mappings.map_from_keys(lists.sorted_set("waits"), exact_square)
    entries = map_entries(square_map).cast(
        "array<struct<wait: bigint, square: bigint>>"
    )
    return read_table(spark, data_dir, "rider_profiles").select(
        "rider_id",
        lists.comprehension("waits", exact_square).alias("squares"),
        lists.sorted_set(evens).alias("distinct_evens"),
        array_size(odds).alias("n_odd"),
        lists.contains("waits", 3).alias("has_three"),
        lists.set_add("waits", 4).alias("with_four"),
        entries.alias("square_lookup"),
    )


def trip_list_city_mean(
    spark: SparkSession, data_dir: str, city: str = MAIN_CITY
) -> DataFrame:
    """Return each rider's mean fare and fare range in `city`, and their first trip in any city."""
    fares = lists.comprehension(
        "trips",
        lambda trip: trip.fare,
        lambda trip: (trip.city == city) & trip.fare.isNotNull(),
    )
    profiles = read_table(spark, data_dir, "rider_profiles").select(
        "rider_id", fares.alias("fares"), lists.get_item("trips", 0).alias("first")
    )
    fare_range = struct(
        array_min("fares").alias("low"), array_max("fares").alias("high")
    )
    return profiles.select(
        "rider_id",
        coalesce(array_size("fares"), lit(0)).alias("n_matching"),
        lists.list_mean("fares").alias("mean_fare"),
        when(array_size("fares") > 0, fare_range).alias("fare_range"),
        col("first.city").alias("first_city"),
        col("first.fare").alias("first_fare"),
    )


def saved_place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's saved place labels and zones, and their `home` zone (0 if not saved)."""
    return _read_saved_places(spark, data_dir).select(
        "rider_id",
        size("zone_of").alias("n_labels"),
        map_keys("zone_of").alias("labels"),
        map_values("zone_of").alias("zones"),
        map_contains_key("zone_of", "home").alias("has_home"),
        mappings.lookup("zone_of", "home", default=0).alias("home_zone"),
    )


def saved_place_invert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label and the label count (`n_labels`) for each rider and zone."""
    zones = inline(mappings.inverted_entries("zone_of")).alias(
        "zone", "label", "n_labels"
    )
    return _read_saved_places(spark, data_dir).select("rider_id", zones)


def _read_saved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each rider's places into the map `zone_of`, keeping the last zone for each label."""
    zone_by_label = mappings.build_map(col("places.label"), col("places.zone"))
    profiles = read_table(spark, data_dir, "rider_profiles")
    return profiles.select("rider_id", zone_by_label.alias("zone_of"))
