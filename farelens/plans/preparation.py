"""Clean and aggregate the raw event logs into analysis-ready tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from farelens.functions.dates import calendar_date
from farelens.operators.missing import drop_missing, non_finite_to_null
from farelens.operators.resample import DAILY, balance_panel
from farelens.operators.screening import KEPT, validate_rows
from farelens.sources.results import write_tables
from farelens.sources.tables import read_table
from farelens.workspace import transient

logger = logging.getLogger(__name__)

# Ride columns required by the models, and the table that each foreign key references.
REQUIRED_COLUMNS = [
    "city",
    "pickup_at",
    "distance_mi",
    "duration_min",
    "fare_usd",
    "surge_mult",
]
FOREIGN_KEY_TABLES = {
    "driver_id": "drivers",
    "rider_id": "riders",
    "neighborhood_id": "neighborhoods",
}

# Approximate row limit per deduplication task, since each task holds its rows in memory.
_ROWS_PER_TASK = 2**19


def ride_cleaning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined rides separately; return each row's `status` and `faults`.

    Joins and models would silently drop rides with missing values or unknown foreign keys, and
    double-count duplicates. These rows are written in full to `quarantine`, marked as rejected or
    duplicate, and the rest to `clean_rides`. Zero, negative and inconsistently spelled values pass
    validation, as do missing ratings. `status_counts` and `fault_counts` summarise the results.
    A rerun overwrites all four tables.
    """
    reference_tables = {
        column: read_table(spark, data_dir, name)
        for column, name in FOREIGN_KEY_TABLES.items()
    }
    with transient(spark):
        validation = validate_rows(
            read_table(spark, data_dir, "rides"), REQUIRED_COLUMNS, reference_tables
        )
        tables = {
            "clean_rides": validation.kept,
            "quarantine": validation.quarantine,
            "status_counts": validation.status_counts,
            "fault_counts": validation.fault_counts,
        }
        outputs = write_tables(spark, output_dir, tables)
    for report in ("status_counts", "fault_counts"):
        logger.info("%s: %s", report, dict(outputs[report].collect()))
    empty_faults = array().cast("ARRAY<STRING>").alias("faults")
    valid_df = outputs["clean_rides"].select(
        "ride_id", lit(KEPT).alias("status"), empty_faults
    )
    return valid_df.union(outputs["quarantine"].select(valid_df.columns))


def city_day_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return daily demand, supply and revenue per city, including days with no events.

    The panel is balanced: every city in either log has a row for each date in the logs' combined
    date range. Duplicates are counted once, and rows missing a city or timestamp are dropped.
    `revenue` and `mean_fare` use only finite fares, and `acceptance_rate` only decided requests.
    A rerun overwrites the `city_day_panel` table.
    """
    rides, n_partitions = _prepare_daily_events(
        read_table(spark, data_dir, "rides"), "pickup_at"
    )
    supply = _distinct_per_day(
        rides, n_partitions, "ride_id", "driver_id", "rider_id", "fare_usd"
    ).agg(
        count("*").alias("n_rides"),
        F.sum("fare_usd").alias("revenue"),
        avg("fare_usd").alias("mean_fare"),
    )
    distinct_count_cols = {"n_drivers": "driver_id", "n_riders": "rider_id"}
    for name, id_col in distinct_count_cols.items():
        counts = _distinct_per_day(rides, n_partitions, id_col).agg(
            count(id_col).alias(name)
        )
        supply = supply.join(counts, ["city", "date"])
    supply = supply.select(
        "city", "date", "n_rides", *distinct_count_cols, "revenue", "mean_fare"
    )
    requests, n_partitions = _prepare_daily_events(
        read_table(spark, data_dir, "ride_requests"), "requested_at"
    )
    decision = when(col("accepted").isin(0, 1), col("accepted"))
    demand = _distinct_per_day(requests, n_partitions, "request_id", "accepted").agg(
        count("*").alias("n_requests"),
        count(decision).alias("n_decided"),
        avg(decision).alias("acceptance_rate"),
    )
    panel = balance_panel(
        supply.join(demand, ["city", "date"], "full"), "city", "date", DAILY
    )
    zero_fill_cols = [
        "n_rides",
        "n_drivers",
        "n_riders",
        "revenue",
        "n_requests",
        "n_decided",
    ]
    name = "city_day_panel"
    return write_tables(spark, output_dir, {name: panel.fillna(0, zero_fill_cols)})[
        name
    ]


def _prepare_daily_events(
    events: DataFrame, timestamp_col: str
) -> tuple[DataFrame, int]:
    """Return the events that have a city and `date`, and a partition count for deduplication."""
    valid_df = drop_missing(non_finite_to_null(events), ["city", timestamp_col])
    return (
        valid_df.withColumn("date", calendar_date(timestamp_col)),
        events.count() // _ROWS_PER_TASK + 1,
    )


def _distinct_per_day(
    events: DataFrame, n_partitions: int, *columns: str
) -> GroupedData:
    """Deduplicate `columns` within each city and date, and group by city and date.

    Large inputs are repartitioned first to bound memory per task. A plain `distinct` would hold a
    whole file split in memory, then a shuffle partition sized by the session's partition count.
    """
    keys = ["city", "date", *columns]
    keys_df = events.select(keys)
    if n_partitions > 1:
        keys_df = keys_df.repartition(
            max(n_partitions, events.sparkSession.sparkContext.defaultParallelism),
            *keys,
        )
    return keys_df.distinct().groupBy("city", "date")
