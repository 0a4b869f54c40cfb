"""Build small result tables from Python values, and write results idempotently."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.filesystem import exists, join_path, list_names
from farelens.names import quote
from farelens.workspace import run_concurrently, create_scratch_folder

# Prefixes of the files that Spark creates in a table's folder, whether or not the write completes.
_TABLE_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
)

_SPARK_TYPES = ((bool, "BOOLEAN"), (int, "BIGINT"), (float, "DOUBLE"), (str, "STRING"))


def create_dataframe_from_dicts(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | None = None
) -> DataFrame:
    """Create a small DataFrame from dicts, using `schema` or inferring it from the first row.

    NaN, infinity and missing keys become null, and keys not in the schema are ignored.
    """
    spark_schema = StructType.fromDDL(schema or infer_schema(rows[0]))
    cleaned = [
        {name: _non_finite_to_none(value) for name, value in row.items()}
        for row in rows
    ]
    arrow_table = pa.Table.from_pylist(cleaned, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def infer_schema(row: Mapping[str, bool | int | float | str]) -> str:
    """Infer a DDL schema string from a sample row."""
    return ", ".join(
        f"{quote(name)} {next(ddl for py_type, ddl in _SPARK_TYPES if isinstance(value, py_type))}"
        for name, value in row.items()
    )


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is new, empty, or contains a completed or interrupted Spark write."""
    if exists(spark, join_path(folder, "_SUCCESS")):
        return
    for name in list_names(spark, folder):
        if not name.startswith(_TABLE_FILE_PREFIXES):
            raise FileExistsError(
                f"will not write a table over {folder}, which holds {name}"
            )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous version, and read it back."""
    spark = df.sparkSession
    check_safe_to_overwrite(spark, folder)
    # Always write the `_SUCCESS` marker, which distinguishes completed from interrupted writes.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(folder, mode="overwrite")
    return spark.read.schema(df.schema).parquet(folder)


def write_tables(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write the tables concurrently to `<output_dir>/<name>` and read them back.

    A table may be passed as a callable that builds it, so that model fits also run concurrently.
    Each table overwrites its previous version, so an interrupted job is safe to rerun. Without
    `output_dir`, the tables go to a scratch folder that lasts until the application ends.
    """
    folder = output_dir or create_scratch_folder(spark, "results")

    def build_and_write(name: str) -> DataFrame:
        table = tables[name]
        df = table if isinstance(table, DataFrame) else table()
        return write_table(df, join_path(folder, name))

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in tables}
    )


def _non_finite_to_none(value: Any) -> Any:
    return None if isinstance(value, float) and not math.isfinite(value) else value
