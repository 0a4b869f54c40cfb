"""Data profiling and CSV import and export for the source tables."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema

from farelens.filesystem import join_path
from farelens.operators.aggregate import summarise, value_counts
from farelens.operators.ordering import head
from farelens.operators.profile import column_profile, describe
from farelens.operators.stacking import union_with_label
from farelens.sources.csv_files import read_csv, write_csv
from farelens.sources.results import create_dataframe_from_dicts, write_tables
from farelens.sources.tables import SCHEMAS, read_raw_table, read_table
from farelens.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

MAIN_TABLES = ["rides", "drivers", "riders", "ab_test"]
RIDE_MEASURES = [
    "distance_mi",
    "surge_mult",
    "rider_rating",
    "duration_min",
    "fare_usd",
]


def table_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column of the main tables, with its kind and its number of missing values."""
    profiles = {
        name: column_profile(read_raw_table(spark, data_dir, name))
        for name in MAIN_TABLES
    }
    return union_with_label(profiles, "table_name")


def rides_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each ride measure."""
    return describe(read_table(spark, data_dir, "rides"), RIDE_MEASURES)


def ride_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct ride row, listing duplicated rows first."""
    return value_counts(read_table(spark, data_dir, "rides"), count="n_copies")


def rides_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rides to `<output_dir>/rides.csv` and read them back."""
    csv_dir = join_path(
        output_dir or create_scratch_folder(spark, "export"), "rides.csv"
    )
    write_csv(read_table(spark, data_dir, "rides"), csv_dir)
    return read_csv(spark, csv_dir, schema=SCHEMAS["rides"])


def csv_city_ratings(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Compute the mean rating per city from a ride CSV, parsing only those two columns."""
    column_types = {"city": "string", "rider_rating": "double"}
    ratings = read_csv(spark, csv_dir, types=column_types, columns=list(column_types))
    return summarise(
        ratings,
        "city",
        n_ratings=count("rider_rating"),
        mean_rating=avg("rider_rating"),
    )


def first_look(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the first five rows of a ride CSV, with its row and column counts.

    The inferred column types are logged and written to `column_types`. The files are scanned
    twice: once to infer the schema, and once for both the preview and the row count.
    """
    rides = read_csv(spark, csv_dir)
    logger.info(
        "inferred types: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in rides.dtypes),
    )
    column_types = [
        {"column_name": name, "inferred_type": dtype} for name, dtype in rides.dtypes
    ]
    write_tables(
        spark,
        output_dir,
        {"column_types": create_dataframe_from_dicts(spark, column_types)},
    )

    observation = Observation()
    preview_df = head(
        rides.observe(observation, count("*").alias("n_rows")), "ride_id"
    ).select(
        col("ride_id").cast("bigint"),
        col("city").cast("string"),
        col("distance_mi").cast("double"),
        col("rider_rating").cast("int"),
        col("fare_usd").cast("double"),
    )
    # Collect so that the scan runs in the result stage, where retried tasks are counted only once.
    rows = [row.asDict() for row in preview_df.collect()]
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(preview_df.schema))
    indexed_table = arrow_table.add_column(
        0, "row_index", pa.array(range(len(rows)), pa.int32())
    )
    return spark.createDataFrame(indexed_table).select(
        "*",
        lit(observation.get["n_rows"]).cast("bigint").alias("n_rows"),
        lit(len(rides.columns)).alias("n_columns"),
    )
