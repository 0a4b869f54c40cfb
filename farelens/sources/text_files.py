"""Read folders of text files, whole or line by line, tracking the source file of each row.

Following Spark's convention, files and folders whose names start with `_` or `.` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from farelens.filesystem import qualify_path
from farelens.names import ColumnOrName, as_column

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def stream_file_paths(reader: DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """Stream the full `path` of each new matching file under the folder, without reading it."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    return reader.load(folder, "binaryFile", _FILE_SCHEMA, **options).select("path")


def read_whole_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per file with its folder-relative `file_path`, `file_size` and `content`.

    The raw bytes are interpreted as UTF-8 and never decompressed, regardless of file extension.
    Pass full file paths in `paths` to read only those files and avoid listing the folder.
    """
    files = _load_files(spark, "binaryFile", folder, pattern, paths)
    file_path = get_relative_path(spark, folder, col("_metadata.file_path"))
    return files.select(
        file_path.alias("file_path"),
        "_metadata.file_size",
        col("content").cast("string"),
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per `line` of the files that `read_whole_files` would read.

    Large files are split across tasks. `file_uri` and `file_size` describe the source file, and
    `opens_file` is true for rows in the file's first split. Only a line feed terminates a line; a
    trailing carriage return is stripped, and any others are preserved.
    """
    lines = _load_files(spark, "text", folder, pattern, paths, lineSep="\n")
    return lines.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        "_metadata.file_path AS file_uri",
        "_metadata.file_size",
        "_metadata.file_block_start = 0 AS opens_file",
    )


def get_relative_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    """Return the URL-decoded path of a file relative to the folder."""
    depth = sum(1 for part in qualify_path(spark, folder).split("/") if part)
    encoded_path = regexp_replace(file_uri, f"^([^/]+/+){{{depth}}}", "")
    # Escape literal plus signs, which `url_decode` would otherwise convert to spaces.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def get_file_stem(file_path: ColumnOrName) -> Column:
    """Return the file name without its parent folders or final extension."""
    return regexp_replace(
        substring_index(as_column(file_path), "/", -1), r"\.[^.]*\z", ""
    )


def _load_files(
    spark: SparkSession,
    fmt: str,
    folder: str,
    pattern: str,
    paths: Sequence[str] | None,
    **options,
) -> DataFrame:
    load_paths = (
        folder
        if paths is None
        else [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    )
    return spark.read.load(
        load_paths, fmt, pathGlobFilter=pattern, recursiveFileLookup=True, **options
    )
