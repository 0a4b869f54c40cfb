"""CSV as the hand-off between tools: a header, doubled quotes, and `NA` for missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.names import quote, require_columns
from farelens.operators.missing import nan_to_null
from farelens.sources.results import check_safe_to_overwrite

NULL_MARKER = "NA"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_MARKER,
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted strings.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: str | None = None,
    optional: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header. `NA` and empty fields are null.

    Args:
        schema: The columns to return and their types, matched to the header by name. A missing
            column or a value that cannot be parsed as its type is an error.
        optional: Schema columns to fill with null if they are missing from the header.
        types: Type overrides by column name, used when there is no schema. Other types are
            inferred from all values in an extra pass, with timestamps read as `TIMESTAMP_NTZ`.
        columns: The columns to select when there is no schema; the others are not converted.
        multiline: Whether quoted values may contain line breaks. If false, files can be split
            across tasks.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.options(**_CSV_OPTIONS, **strict_options, multiLine=multiline)
    if schema is not None:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        columns = list(types)
    types = dict(types or {})
    inferred_df = reader.csv(
        path, inferSchema=columns is None or not set(columns) <= set(types)
    )
    requested_columns = dict.fromkeys([*types, *(columns or ())])
    require_columns(
        inferred_df, [name for name in requested_columns if name not in optional]
    )

    ntz_overrides = {"timestamp": "timestamp_ntz"}
    types = {
        name: ntz_overrides.get(dtype, dtype) for name, dtype in inferred_df.dtypes
    } | types
    df = reader.csv(
        path, schema=", ".join(f"{quote(n)} {types[n]}" for n in inferred_df.columns)
    )

    def build_expr(name: str) -> str:
        if name not in inferred_df.columns:
            return f"CAST(NULL AS {types[name]})"
        return (
            f"nullif({quote(name)}, '')"
            if types[name].lower() == "string"
            else quote(name)
        )

    return df.selectExpr(
        *(f"{build_expr(n)} AS {quote(n)}" for n in columns or inferred_df.columns)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a folder of CSV files with headers, overwriting any previous export at that path.

    Null and NaN become `NA`, timestamps are truncated to seconds, and strings are not trimmed.
    """
    check_safe_to_overwrite(df.sparkSession, folder)
    nan_to_null(df).write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(folder, mode="overwrite")
