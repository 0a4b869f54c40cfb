"""Read a folder of CSV files that each have their own header and one record per line.

Spark's CSV reader assumes the same column order in all files, and cannot distinguish missing
fields from empty ones. The files are therefore read as text, and fields are extracted by their
position in the header. Small files are read whole, which pairs each line with its header without a
join, regardless of the file count. Large files are split across tasks and joined to their headers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from farelens.names import quote, quote_all
from farelens.sources.csv_files import NULL_MARKER
from farelens.sources.text_files import get_relative_path, read_lines, read_whole_files
from farelens.workspace import measure, stage

CSV_PATTERN = "*.csv"
# Spark would not split a file of this size anyway, so reading it whole costs no parallelism.
SMALL_FILE_BYTES = 4 * 2**20

# Rejection reasons: the field count differs from the header's, or a value is invalid for its type.
FIELD_COUNT_ERROR = "field_count"
BAD_VALUE_ERROR = "bad_value"

_BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its trailing comma: quoted with inner quotes doubled, or free of commas.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Accepted formats for each type. Spark's casts alone would also accept padding, exponents,
# "NaN", time zones and partial dates.
_TYPE_PATTERNS = (
    (IntegralType, r"-?\d+"),
    (FractionalType, r"-?\d+(\.\d+)?"),
    (DateType, r"\d{4}-\d{2}-\d{2}"),
    (TimestampNTZType, r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?"),
)


class CsvFolder:
    """Reader that parses a folder of CSV files against a declared schema.

    Declared columns missing from a file are null, and undeclared columns are ignored. `NA` and
    empty fields are null, whitespace is not trimmed, and empty lines are skipped. The first column
    of every result is `file_path`, the file's path relative to the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        only: Sequence[str] | None = None,
    ) -> None:
        """Load all `.csv` files under the folder recursively, or just those listed in `only`."""
        self._schema = StructType.fromDDL(schema)
        is_small = col("file_size") <= SMALL_FILE_BYTES
        small_files = read_whole_files(spark, folder, CSV_PATTERN, only).where(is_small)
        contents = self._with_layout(_split_header_and_body(small_files))
        # With `explode`, Spark infers a non-empty array filter that would split each file again.
        self._lines = contents.withColumn("_line", explode_outer("_rest")).drop("_rest")

        lines = read_lines(spark, folder, CSV_PATTERN, only).where(~is_small)
        headers = measure(self._with_layout(_extract_headers(lines, folder)))
        if headers.rows:
            large_file_lines = lines.selectExpr(
                "file_uri", "line AS _line", "true AS _header_included"
            )
            joined = large_file_lines.join(headers.for_join(), "file_uri").drop(
                "file_uri"
            )
            self._lines = self._lines.unionByName(joined)

    def readable_values(self) -> DataFrame:
        """Return all rows except headers and repeated headers, with unparseable values as null."""
        records = self._records().where("_line != _header")
        return records.select("file_path", *quote_all(self._schema.names))

    def accepted_and_rejected(self) -> tuple[DataFrame, DataFrame]:
        """Parse each line once and return the accepted and rejected DataFrames.

        Accepted lines match their header and the schema, and are returned as typed rows. All other
        lines are rejected, and are returned with the raw `line` and a `reason`.
        """
        output_columns = ["file_path", *quote_all(self._schema.names)]
        rejected_line = "if(_reason IS NOT NULL, _line, NULL) AS _line"
        matches_header = "_header_included AND _line = _header AS _like_header"
        parsed = stage(
            self._records().selectExpr(
                *output_columns, rejected_line, "_reason", matches_header
            )
        )
        # A large file's lines include its header. Remove one copy and treat any repeats as data.
        headers = parsed.where("_like_header")
        records = parsed.where("NOT _like_header").union(
            headers.exceptAll(headers.distinct())
        )
        accepted = records.where("_reason IS NULL").select(output_columns)
        rejected = records.where("_reason IS NOT NULL").select(
            "file_path", "_line", "_reason"
        )
        return accepted, rejected.toDF("file_path", "line", "reason")

    def _with_layout(self, files: DataFrame) -> DataFrame:
        """Add each header's field count (`_width`) and each schema column's index (`_place<i>`)."""
        layout = {"_width": array_size("_names")}
        for index, name in enumerate(self._schema.names):
            layout[f"_place{index}"] = array_position("_names", name).cast("int") - 1
        with_names = files.withColumn(
            "_names", transform(_split_fields("_header"), _unquote_field)
        )
        return with_names.withColumns(layout).drop("_names")

    def _records(self) -> DataFrame:
        """Parse each line into typed values and a rejection `_reason`, which is null if valid."""
        raw_columns = {}
        typed_columns = {}
        cast_failures = []
        for index, field in enumerate(self._schema):
            raw_col = f"_text{index}"
            raw_columns[raw_col] = _unquote_field(expr(f"get(_fields, _place{index})"))
            has_value = f"{raw_col} NOT IN ('', '{NULL_MARKER}')"
            typed_columns[field.name] = when(
                expr(has_value), _cast_field(col(raw_col), field.dataType)
            )
            cast_failures.append(f"({has_value} AND {quote(field.name)} IS NULL)")

        records = self._lines.where("_line != ''")
        for columns in (
            {"_fields": _split_fields("_line")},
            raw_columns,
            typed_columns,
        ):
            records = _add_columns_with_pushdown_barrier(records, columns)
        reason = when(expr("array_size(_fields) != _width"), FIELD_COUNT_ERROR)
        return records.withColumn(
            "_reason", reason.when(expr(" OR ".join(cast_failures)), BAD_VALUE_ERROR)
        )


def _extract_headers(lines: DataFrame, folder: str) -> DataFrame:
    """Extract the first line of each file as `_header`, given one row per line."""
    return (
        lines.where("opens_file")
        .withColumn("_order", monotonically_increasing_id())
        .groupBy("file_uri")
        .agg(min_by("line", "_order").alias("_header"))
        .withColumn(
            "file_path", get_relative_path(lines.sparkSession, folder, col("file_uri"))
        )
    )


def _split_header_and_body(files: DataFrame) -> DataFrame:
    """Split each file into `_header` and `_rest`, using the same line endings as `read_lines`."""
    lines = split(ltrim("content", lit(_BYTE_ORDER_MARK)), r"\r?\n|\r\z").alias("lines")
    return files.select("file_path", lines).selectExpr(
        "file_path",
        "lines[0] AS _header",
        "slice(lines, 2, size(lines)) AS _rest",
        "false AS _header_included",
    )


def _split_fields(line_col: str) -> Column:
    regex_fields = regexp_extract_all(concat(line_col, lit(",")), lit(_FIELD_PATTERN))
    return when(col(line_col).contains('"'), regex_fields).otherwise(
        split(line_col, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    value = raw_value.try_cast(data_type)
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(raw_value.rlike(rf"\A{pattern}\z"), value)
    return value


def _add_columns_with_pushdown_barrier(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a single-row generator, which blocks predicate pushdown on them.

    A filter pushed below a plain projection would split the line again for every field it tests.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))
