"""Tests for CSV I/O, export directory ingestion and result table writes."""

import hashlib
import math
from datetime import date, datetime
from itertools import product

import pytest

from farelens.catalog import FILE_JOBS
from farelens.plans import city_exports, features, inspection
from farelens.session import session_settings
from farelens.sources.csv_files import read_csv, write_csv
from farelens.sources.csv_folder import CsvFolder
from farelens.sources.results import write_table
from farelens.sources.tables import CSV_MULTILINE_KEY, read_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.exports import (
    DIRTY_FILES,
    HEADER,
    compute_expected_daily_counts,
    compute_expected_rows,
    write_files,
)
from tests.support.work import counted_work

CSV_LINES = [
    "code,day,time,x",
    "007,2025-01-02,2025-03-09 02:30:00,NA",
    "8,NA,2025-03-10,",
    "9,,,1.5",
]


@pytest.fixture
def csv_file(tmp_path):
    return write_files(tmp_path, {"table.csv": CSV_LINES}) + "/table.csv"


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "in box+1", DIRTY_FILES)


@pytest.fixture(params=[2**20, 200, 0], ids=["all small", "some large", "all large"])
def file_sizes(request, spark, monkeypatch, many_tasks):
    """Vary the small-file size threshold and force large files into many input splits."""
    monkeypatch.setattr("farelens.sources.csv_folder.SMALL_FILE_BYTES", request.param)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


def test_schema_inference_ignores_null_markers_and_uses_timestamp_ntz(spark, csv_file):
    df = read_csv(spark, csv_file)
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "date",
        "timestamp_ntz",
        "double",
    ]
    assert to_tuples(df) == [
        (7, date(2025, 1, 2), datetime(2025, 3, 9, 2, 30), None),
        (8, None, datetime(2025, 3, 10), None),
        (9, None, None, 1.5),
    ]


def test_read_csv_applies_type_overrides_and_column_subset(spark, csv_file):
    df = read_csv(spark, csv_file, types={"code": "string"}, columns=["x", "code"])
    assert to_tuples(df) == [(None, "007"), (None, "8"), (1.5, "9")]


def test_schema_columns_resolve_by_name_and_are_required_unless_optional(
    spark, csv_file
):
    schema = "x DOUBLE, area BIGINT, code INT"
    df = read_csv(spark, csv_file, schema=schema, optional=["area"])
    assert to_tuples(df) == [(None, None, 7), (None, None, 8), (1.5, None, 9)]
    with pytest.raises(KeyError, match="no such column: area"):
        read_csv(spark, csv_file, schema=schema)


def test_type_mismatch_raises(spark, csv_file):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, csv_file, schema="code INT, day INT").collect()


def test_mismatched_headers_raise_instead_of_swapping_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"one.csv": ["a,b", "1,2"], "other.csv": ["b,a", "2,1"]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, input_dir, schema="a INT, b INT").collect()


def test_write_csv_writes_null_markers_and_overwrites_output(table, tmp_path):
    rows = [(float("nan"), None, datetime(2025, 3, 9, 2, 30, 1, 999_999))]
    for _ in range(2):
        write_csv(table(rows, "x DOUBLE, s STRING, t TIMESTAMP_NTZ"), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == "x,s,t\nNA,NA,2025-03-09 02:30:01\n"


def test_csv_round_trip_preserves_special_characters_and_extreme_floats(
    spark, table, tmp_path
):
    special_chars = ['"', ",", "\n", "\r", "\\", " ", "\t", "\0", "#", "\ufeff", "a"]
    texts = [
        "".join(chars) for n in (1, 2, 3) for chars in product(special_chars, repeat=n)
    ]
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -math.inf, math.inf, 2e23]
    rows = [(index, text, numbers[index % 6]) for index, text in enumerate(texts)]
    schema = "id INT, text STRING, x DOUBLE"
    write_csv(table(rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema=schema), rows, tolerance=0)


def test_large_csv_is_split_when_multiline_is_disabled(spark, tmp_path):
    lines = [
        "driver_id,signup_date,gender,city",
        *(f"{n},2024-01-01,F,NA" for n in range(500)),
    ]
    input_dir = write_files(tmp_path, {"drivers.csv": lines})
    small_split_conf = {
        CSV_MULTILINE_KEY: "false",
        "spark.sql.files.maxPartitionBytes": "2k",
    }
    with session_settings(spark, small_split_conf):
        drivers_df = read_table(spark, input_dir, "drivers")
        assert drivers_df.rdd.getNumPartitions() > 1
        assert_same_rows(
            drivers_df, [(n, date(2024, 1, 1), "F", None) for n in range(500)]
        )
    with pytest.raises(FileNotFoundError, match="neither rides.parquet nor rides.csv"):
        read_table(spark, input_dir, "rides")


def test_partitioned_table_reads_same_as_unpartitioned(spark, datasets, tmp_path):
    drivers_df = read_table(spark, datasets["small"], "drivers")
    sample_df = drivers_df.limit(4).selectExpr("*", "1 AS load")
    sample_df.write.parquet(
        str(tmp_path / "drivers.parquet"), partitionBy=["load", "signup_date"]
    )
    assert_same_rows(read_table(spark, str(tmp_path), "drivers"), drivers_df.limit(4))


def test_selecting_missing_column_raises(spark, tmp_path):
    input_dir = write_files(tmp_path, {"rides.csv": ["ride_id,fare_usd", "1,2.5"]})
    with pytest.raises(KeyError, match="no such column: neighborhood_id"):
        features.ride_column_selection(spark, input_dir)


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path, csv_file):
    for target in (str(tmp_path), csv_file):
        with pytest.raises(FileExistsError, match="holds table.csv"):
            write_table(spark.range(1), target)


def test_first_look_reports_schema_shape_and_first_rows(spark, tmp_path, caplog):
    lines = ["ride_id,city,distance_mi,rider_rating,fare_usd"]
    lines += [f"{n}, A,2,NA,3.5" for n in range(9, 0, -1)]
    with caplog.at_level("INFO", "farelens"):
        preview_df = inspection.first_look(
            spark, write_files(tmp_path, {"rides.csv": lines})
        )
    assert_same_rows(
        preview_df, [(n, n + 1, " A", 2.0, None, 3.5, 9, 5) for n in range(5)]
    )
    assert "ride_id int, city string" in caplog.text


def test_first_look_counts_and_previews_rows_in_one_scan(spark, tmp_path):
    header = "ride_id,city,distance_mi,rider_rating,fare_usd"
    files = {
        f"{k}.csv": [header, *(f"{n},A,2,5,3.5" for n in range(k, 900, 3))]
        for k in range(3)
    }
    with counted_work(spark) as metrics:
        preview_rows = to_tuples(
            inspection.first_look(spark, write_files(tmp_path, files))
        )
    assert preview_rows == [(n, n, "A", 2.0, 5, 3.5, 900, 5) for n in range(5)]
    # The schema inference pass reports one input record per file, not per row.
    assert 900 <= metrics["rows_read"] < 2 * 900
    assert metrics["bytes_shuffled"] == 0


@pytest.mark.parametrize(
    "lines, expected",
    [
        ([], []),
        (
            ["7,A,1,5,2,x"] * 6 + ["3,B,1,5,2,x"],
            [(3, "B", 1, 5, 2)] + [(7, "A", 1, 5, 2)] * 4,
        ),
        (
            [
                "NA,NA,NA,NA,NA,NA",
                '10,"",Inf,4,-Inf,',
                '9,"two\nlines",1,NA,2,"and\nmore"',
            ],
            [
                (9, "two\nlines", 1, None, 2),
                (10, None, math.inf, 4, -math.inf),
                (None,) * 5,
            ],
        ),
    ],
    ids=["no rows", "repeated rows", "odd values"],
)
def test_first_look_preserves_duplicates_nulls_and_infinities(
    spark, tmp_path, lines, expected
):
    header = "ride_id,city,distance_mi,rider_rating,fare_usd,note"
    input_dir = write_files(
        tmp_path, {"rides.csv": [header, *lines, ""], "none.csv": [header]}
    )
    rows = [(index, *row, len(lines), 6) for index, row in enumerate(expected)]
    assert_same_rows(inspection.first_look(spark, input_dir), rows, ordered=True)


def test_load_exports_uses_per_file_headers(spark, exports, tmp_path, file_sizes):
    output_dir = tmp_path / "out"
    loaded_df = city_exports.load_exports(spark, exports, str(output_dir))
    assert_same_rows(loaded_df, compute_expected_rows(DIRTY_FILES))
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).where(
        f"line IN (' ', '{HEADER}')"
    )
    source = ("drop_1/Brell_Harbor.csv", "Brell Harbor")
    assert_same_rows(
        quarantine_df, [(*source, " ", "field_count"), (*source, HEADER, "bad_value")]
    )


def test_load_exports_handles_crlf_and_bom(spark, tmp_path, file_sizes):
    bom_files = {
        path: ["\ufeff" + header, *rest]
        for path, (header, *rest) in DIRTY_FILES.items()
    }
    loaded_df = city_exports.load_exports(
        spark, write_files(tmp_path, bom_files, "\r\n")
    )
    assert_same_rows(loaded_df, compute_expected_rows(DIRTY_FILES))


def test_small_files_are_parsed_without_join_or_shuffle(spark, exports, capsys):
    CsvFolder(spark, exports, city_exports.PICKUP_SCHEMA).readable_values().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_export_daily_counts_is_idempotent(spark, exports, tmp_path):
    for _ in range(2):
        counts_df = city_exports.export_daily_counts(
            spark, exports, str(tmp_path / "out")
        )
        assert_same_rows(counts_df, compute_expected_daily_counts(DIRTY_FILES))


@pytest.mark.parametrize(
    "job", ["load_exports", "export_daily_counts", "list_export_files"]
)
def test_empty_input_directory_returns_empty_dataframe(spark, tmp_path, job):
    assert FILE_JOBS[job](spark, str(tmp_path)).isEmpty()


def test_list_export_files_includes_every_file(spark, exports):
    expected = []
    for file_path, lines in DIRTY_FILES.items():
        content = "".join(f"{line}\n" for line in lines)
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.append((file_path, len(lines), len(content), lines[0], digest))
    assert_same_rows(city_exports.list_export_files(spark, exports), expected)
