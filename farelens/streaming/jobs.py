"""Streaming jobs that each watch `input_dir` and maintain one table under `output_dir`.

No job uses a watermark. Late data is always included, so results do not depend on arrival order,
batch sizes or restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farelens.filesystem import join_path
from farelens.functions.dates import hour_start
from farelens.functions.numeric import safe_divide
from farelens.inference.experiments import compare_arms
from farelens.inference.level_ols import LevelOls, level_moments
from farelens.operators.aggregate import summarise, total
from farelens.operators.joins import merge
from farelens.operators.missing import drop_missing, nan_to_null
from farelens.plans.city_exports import PICKUP_SCHEMA, count_rides_per_day
from farelens.plans.fare_models import FARE_MODEL
from farelens.plans.reporting import select_coefficients
from farelens.sources.csv_folder import CSV_PATTERN, CsvFolder
from farelens.sources.tables import read_table
from farelens.sources.text_files import stream_file_paths
from farelens.streaming.dedup import deduplicate_stream
from farelens.streaming.keyed_table import KeyedTable
from farelens.streaming.runner import (
    AVAILABLE_NOW,
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    TriggerConfig,
    StreamJob,
    read_table_stream,
    start_stream,
)
from farelens.workspace import transient


def watch_daily_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Update daily ride counts per city as complete per-city CSV exports arrive."""
    table = KeyedTable(
        join_path(output_dir, "daily_counts"),
        "city STRING, date DATE, n_rides BIGINT",
        keys=["city", "date"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: Spark already listed these paths on the driver to plan the micro-batch.
        paths = [row.path for row in batch_df.collect()]
        with transient(spark):
            exports = CsvFolder(
                batch_df.sparkSession, input_dir, PICKUP_SCHEMA, only=paths
            )
            table.add(count_rides_per_day(exports), batch_id)

    writer = stream_file_paths(pace.reader(spark), input_dir, CSV_PATTERN).writeStream
    query = start_stream(
        spark, writer.foreachBatch(process_batch), output_dir, "daily_counts", pace
    )
    return StreamJob(query, partial(table.read, spark))


def watch_hourly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Update ride counts and revenue per city and hour, deduplicating redelivered rides."""
    table = KeyedTable(
        join_path(output_dir, "hourly_revenue"),
        "city STRING, hour_start TIMESTAMP_NTZ, n_rides BIGINT, revenue DOUBLE",
        keys=["city", "hour_start"],
    )
    rides = drop_missing(
        read_table_stream(spark, input_dir, "rides", pace), ["city", "pickup_at"]
    )
    fares = rides.select(
        "ride_id", "city", hour_start("pickup_at").alias("hour_start"), "fare_usd"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = {"n_rides": count("*"), "revenue": total("fare_usd")}
        table.add(summarise(batch_df, ["city", "hour_start"], **aggregations), batch_id)

    writer = (
        deduplicate_stream(fares)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    query = start_stream(
        spark, writer, output_dir, "hourly_revenue", pace, LARGE_STATE_SETTINGS
    )
    return StreamJob(query, partial(table.read, spark))


def watch_ride_enrichment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    tables_dir: str,
) -> StreamJob:
    """Append rides enriched with driver details and neighborhood demographics from `tables_dir`."""
    rides = read_table_stream(spark, input_dir, "rides", pace)
    drivers = read_table(spark, tables_dir, "drivers")
    neighborhoods = read_table(spark, tables_dir, "neighborhoods").select(
        "neighborhood_id", "pct_minority"
    )
    suffixes = ("_ride", "_driver")
    rides = merge(
        rides, drivers, "driver_id", "left", suffixes=suffixes, match_nulls=False
    )
    rides = merge(rides, neighborhoods, "neighborhood_id", "left", match_nulls=False)
    enriched = nan_to_null(rides).select(
        "ride_id",
        "driver_id",
        "pickup_at",
        "city_ride",
        "city_driver",
        "gender",
        "pct_minority",
        safe_divide("fare_usd", "distance_mi").alias("fare_per_mile"),
    )
    # Spark's file sink keeps a metadata log, so readers only see files from committed batches.
    folder = join_path(output_dir, "enriched_rides")
    writer = enriched.writeStream.format("parquet").option("path", folder)
    query = start_stream(spark, writer, output_dir, "enriched_rides", pace)
    return StreamJob(query, lambda: spark.read.schema(enriched.schema).parquet(folder))


def watch_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Publish the arm means, treatment effect and confidence interval after each micro-batch.

    The interval is not corrected for sequential testing, so do not use it for early stopping.
    """
    table = KeyedTable(
        join_path(output_dir, "experiment_effect"),
        "n_control BIGINT, n_treated BIGINT, mean_control DOUBLE, mean_treated DOUBLE,"
        " ate DOUBLE, se DOUBLE, ci_low DOUBLE, ci_high DOUBLE",
    )
    outcomes = read_table_stream(spark, input_dir, "ab_test", pace)
    effect = compare_arms(outcomes, "spend_usd", "treatment").withColumnRenamed(
        "se_hc3", "se"
    )
    output_df = effect.select(
        "n_control",
        "n_treated",
        "mean_control",
        "mean_treated",
        "ate",
        "se",
        "ci_low",
        "ci_high",
    )
    writer = output_df.writeStream.outputMode("complete").foreachBatch(table.replace)
    query = start_stream(
        spark, writer, output_dir, "experiment_effect", pace, SMALL_STATE_SETTINGS
    )
    return StreamJob(query, partial(table.read, spark))


def watch_fare_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamJob:
    """Refit and publish the fare regression over all rides seen so far after each micro-batch.

    The state is one row of moments per city. The design matrix is rebuilt from it on each batch,
    so a new city gets its own term, or even becomes the reference level, without rereading rides.
    """
    schema = "term STRING, coef DOUBLE, se DOUBLE, n BIGINT"
    table = KeyedTable(join_path(output_dir, "fare_model"), schema)

    def fit_and_publish(moments: DataFrame, batch_id: int) -> None:
        with transient(spark):
            fit = LevelOls.from_moments(moments, FARE_MODEL)
            table.replace(
                select_coefficients(fit.terms(), ["coef", "se"], n=fit.n), batch_id
            )

    moments = level_moments(
        read_table_stream(spark, input_dir, "rides", pace), FARE_MODEL
    )
    writer = moments.writeStream.outputMode("complete").foreachBatch(fit_and_publish)
    query = start_stream(
        spark, writer, output_dir, "fare_model", pace, SMALL_STATE_SETTINGS
    )
    return StreamJob(query, partial(table.read, spark))
