"""Sample ride export files and a line-by-line reference parser built on Python's csv module.

The files are synthetic, and many of their lines are intentionally malformed.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import Path

LinesByFile = Mapping[str, Sequence[str]]

HEADER = "ride_id,rider_id,driver_id,pickup_at,distance_mi,surge_mult,rider_rating,duration_min,fare_usd"
_VALID_LINE = "1,2,5000000003,2025-03-09 02:30:00,1.5,1,5,-3.2,9.99"
_INVALID_TIMESTAMPS = [
    "2025-02-30",
    "2025-3-9",
    "2025-03-09T02:30:00",
    "2025-03-09 24:00:00",
]

DIRTY_FILES: LinesByFile = {
    "drop_1/Brell_Harbor.csv": [
        HEADER,
        _VALID_LINE,
        _VALID_LINE,
        "",
        " ",
        '2,NA,,"2025-03-09",NA,"",4,"10",0',
        HEADER,
        "3,2,3,2025-03-10 08:00:00,1.5",
        _VALID_LINE + ",",
        *(
            _VALID_LINE.replace("9.99", fare)
            for fare in ["free", "1e3", " 9", "9 ", "NaN", "+9", "na"]
        ),
        *(
            _VALID_LINE.replace(",5,", f",{rating},")
            for rating in ["4.0", "3000000000"]
        ),
        *(
            _VALID_LINE.replace("2025-03-09 02:30:00", time)
            for time in [*_INVALID_TIMESTAMPS, "NA"]
        ),
    ],
    "drop_1/St._Gault+Merrin 100%.csv": [
        'note,"pickup_at",city,fare_usd,ride_id',
        '"late, ""very"" late, café",2024-02-29 23:59:59,XX,12,7',
        '"' + 'long, ""note"" ' * 2000 + '",2024-02-29,XX,-1.25,8',
        'say "hi",2024-03-01,,NA,9',
        '"one\rline",2024-03-02,,3,13',
    ],
    "drop 2/Brell_Harbor.csv": [
        "pickup_at,ride_id",
        "2025-03-09 23:00:00,10",
        "1999-01-01,11",
    ],
    "drop [3]/Any*{where}?\\.csv": [HEADER, _VALID_LINE],
    "drop 2/Header_Only.csv": [HEADER],
    "drop 2/Unknown_Columns.csv": ["a,b", "1,2", "a,b", *["3,4"] * 60, "a,b"],
    "drop 2/No_Times.csv": ["ride_id,PICKUP_AT", "12,2025-01-01"],
    "drop 2/Brell_Harbor.csv.bak": [HEADER, _VALID_LINE],
    "drop 2/LOUD.CSV": [HEADER, _VALID_LINE],
    "drop 2/Not_Packed.csv.gz": [HEADER, _VALID_LINE],
    "notes.txt": ["", "Export \U0001f695"],
}


def write_files(folder: Path, files: LinesByFile, line_end: str = "\n") -> str:
    for file_path, lines in files.items():
        (folder / file_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / file_path).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(folder)


def compute_expected_rows(files: LinesByFile) -> list[tuple]:
    """Return the file path, city, parse status and typed values for each data line."""
    rows = []
    for file_path, city, header, fields in _records(files):
        record = dict(zip(header, fields))
        status, values = "field_count", [None] * 9
        if len(fields) == len(header):
            try:
                values = [
                    _parse_field(name, record.get(name, ""))
                    for name in HEADER.split(",")
                ]
                status = "ok"
            except ValueError:
                status = "bad_value"
        rows.append((file_path, city, status, *values))
    return rows


def compute_expected_daily_counts(files: LinesByFile) -> list[tuple]:
    counts: Counter = Counter()
    for _, city, header, fields in _records(files):
        try:
            pickup_at = _parse_field(
                "pickup_at", dict(zip(header, fields)).get("pickup_at", "")
            )
        except ValueError:
            continue
        if pickup_at is not None:
            counts[city, pickup_at.date()] += 1
    return [(*key, n) for key, n in counts.items()]


def _records(files: LinesByFile) -> Iterator[tuple[str, str, list[str], list[str]]]:
    for file_path, lines in files.items():
        if file_path.endswith(".csv"):
            header, *records = (next(csv.reader([line])) for line in lines)
            city = Path(file_path).name.removesuffix(".csv").replace("_", " ")
            yield from (
                (file_path, city, header, fields) for fields in records if fields
            )


def _parse_field(name: str, text: str):
    if text in ("", "NA"):
        return None
    if name == "pickup_at":
        if re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text):
            return datetime.strptime((text + " 00:00:00")[:19], "%Y-%m-%d %H:%M:%S")
    elif name.endswith(("_id", "_rating")):
        bits = 63 if name.endswith("_id") else 31
        if re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**bits:
            return int(text)
    elif re.fullmatch(r"-?\d+(\.\d+)?", text):
        return float(text)
    raise ValueError(text)
