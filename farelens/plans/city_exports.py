"""Jobs that ingest ride exports: one CSV file per city and delivery, named after the city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    substring_index,
)

from farelens.functions.dates import calendar_date
from farelens.operators.aggregate import summarise
from farelens.operators.stacking import union_tables
from farelens.sources.csv_folder import CsvFolder
from farelens.sources.results import write_tables
from farelens.sources.text_files import get_file_stem, read_whole_files

EXPORT_SCHEMA = (
    "ride_id BIGINT, rider_id BIGINT, driver_id BIGINT, pickup_at TIMESTAMP_NTZ,"
    " distance_mi DOUBLE, surge_mult DOUBLE, rider_rating INT, duration_min DOUBLE, fare_usd DOUBLE"
)
PICKUP_SCHEMA = "pickup_at TIMESTAMP_NTZ"


def count_rides_per_day(exports: CsvFolder) -> DataFrame:
    """Count rides per city and date.

    A row is counted if its pickup time parses, even if its other fields are malformed.
    """
    pickups = exports.readable_values().select(
        _city_from_file_path(), calendar_date("pickup_at").alias("date")
    )
    return summarise(pickups, ["city", "date"], n_rides=count("*"))


def export_daily_counts(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return `daily_counts`: rides per city and date across all exports in `folder`."""
    counts = count_rides_per_day(CsvFolder(spark, folder, PICKUP_SCHEMA))
    return write_tables(spark, output_dir, {"daily_counts": counts})["daily_counts"]


def load_exports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid export rows into the typed `rides` table and rejected rows into `quarantine`.

    Returns one row per input line with its `status`: "ok" or the rejection reason.
    """
    accepted, rejected = CsvFolder(spark, folder, EXPORT_SCHEMA).accepted_and_rejected()
    tables = {
        name: df.select("file_path", _city_from_file_path(), *df.columns[1:])
        for name, df in [("rides", accepted), ("quarantine", rejected)]
    }
    written_tables = write_tables(spark, output_dir, tables)
    quarantined = written_tables["quarantine"].select(
        "file_path", "city", col("reason").alias("status")
    )
    return union_tables(
        [quarantined, written_tables["rides"].withColumn("status", lit("ok"))]
    )


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file in `folder` with its line and character counts, first line and SHA-256."""
    without_newlines = replace("content", lit("\n"), lit(""))
    newline_count = octet_length("content") - octet_length(without_newlines)
    return read_whole_files(spark, folder).select(
        "file_path",
        newline_count.cast("bigint").alias("n_lines"),
        length("content").cast("bigint").alias("n_chars"),
        substring_index("content", "\n", 1).alias("first_line"),
        sha2("content", 256).alias("sha256"),
    )


def _city_from_file_path() -> Column:
    return replace(get_file_stem("file_path"), lit("_"), lit(" ")).alias("city")
