"""Schemas and readers for the ride-sharing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.filesystem import exists, join_path
from farelens.sources.csv_files import read_csv
from farelens.sources.results import write_tables
from farelens.workspace import create_scratch_folder

SCHEMAS = {
    "rides": (
        "ride_id BIGINT, rider_id BIGINT, driver_id BIGINT, city STRING, pickup_at TIMESTAMP_NTZ,"
        " distance_mi DOUBLE, surge_mult DOUBLE, rider_rating INT, duration_min DOUBLE,"
        " fare_usd DOUBLE, neighborhood_id BIGINT"
    ),
    "drivers": "driver_id BIGINT, signup_date DATE, gender STRING, city STRING",
    "riders": "rider_id BIGINT, signup_date DATE, city STRING, is_minority INT",
    "ab_test": "user_id BIGINT, treatment INT, city STRING, spend_usd DOUBLE",
    "ride_requests": (
        "request_id BIGINT, rider_id BIGINT, driver_id BIGINT, city STRING,"
        " requested_at TIMESTAMP_NTZ, distance_mi DOUBLE, accepted INT"
    ),
    "neighborhoods": (
        "neighborhood_id BIGINT, city STRING, neighborhood_name STRING, pct_minority DOUBLE"
    ),
    "city_panel": "obs_id BIGINT, city STRING, month INT, treated INT, outcome DOUBLE",
    "city_file_lines": "line_id BIGINT, file_path STRING, line_text STRING",
    "rider_profiles": (
        "rider_id BIGINT, waits ARRAY<BIGINT>, trips ARRAY<STRUCT<city: STRING, fare: BIGINT>>,"
        " places ARRAY<STRUCT<label: STRING, zone: BIGINT>>"
    ),
}

# Columns that are filled with null if missing from a table's CSV files.
OPTIONAL_COLUMNS = {"rides": ["neighborhood_id"]}

# Session config key. By default, quoted CSV values may contain line breaks, so each file is read by
# a single task. If every record is on one line, set it to false so that large files can be split.
CSV_MULTILINE_KEY = "spark.farelens.csv.multiline"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from `<name>.parquet`, falling back to `<name>.csv`.

    Either path can be a single file or a folder of part files.
    """
    parquet_path, csv_path = (
        join_path(data_dir, f"{name}.{ext}") for ext in ("parquet", "csv")
    )
    if exists(spark, parquet_path):
        schema = StructType.fromDDL(SCHEMAS[name])
        # Select explicitly, since partition discovery can add columns or move them to the end.
        return spark.read.schema(schema).parquet(parquet_path).selectExpr(*schema.names)
    if exists(spark, csv_path):
        multiline = spark.conf.get(CSV_MULTILINE_KEY, "true").lower() == "true"
        optional = OPTIONAL_COLUMNS.get(name, ())
        return read_csv(
            spark,
            csv_path,
            schema=SCHEMAS[name],
            optional=optional,
            multiline=multiline,
        )
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def ensure_parquet_tables(
    spark: SparkSession, data_dir: str, main_table: str, *other_tables: str
) -> str:
    """Return a data folder with `main_table` as Parquet, for jobs that scan it repeatedly.

    If it is already Parquet, return `data_dir`. Otherwise, convert all the given tables to Parquet
    in a scratch folder so that the CSV is parsed only once.
    """
    if exists(spark, join_path(data_dir, f"{main_table}.parquet")):
        return data_dir
    folder = create_scratch_folder(spark, "tables")
    tables = {
        f"{name}.parquet": read_table(spark, data_dir, name)
        for name in (main_table, *other_tables)
    }
    write_tables(spark, folder, tables)
    return folder


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files instead of the declared schema."""
    parquet_path, csv_path = (
        join_path(data_dir, f"{name}.{ext}") for ext in ("parquet", "csv")
    )
    return (
        spark.read.parquet(parquet_path)
        if exists(spark, parquet_path)
        else read_csv(spark, csv_path)
    )
