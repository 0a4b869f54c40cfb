"""Small synthetic tables containing edge-case values that break naive implementations."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
DATE, TIME = pa.date32(), pa.timestamp("us")

TABLE_COLUMNS = {
    "rides": {
        "ride_id": LONG,
        "rider_id": LONG,
        "driver_id": LONG,
        "city": TEXT,
        "pickup_at": TIME,
        "distance_mi": DOUBLE,
        "surge_mult": DOUBLE,
        "rider_rating": INT,
        "duration_min": DOUBLE,
        "fare_usd": DOUBLE,
        "neighborhood_id": LONG,
    },
    "drivers": {"driver_id": LONG, "signup_date": DATE, "gender": TEXT, "city": TEXT},
    "riders": {"rider_id": LONG, "signup_date": DATE, "city": TEXT, "is_minority": INT},
    "ab_test": {"user_id": LONG, "treatment": INT, "city": TEXT, "spend_usd": DOUBLE},
    "ride_requests": {
        "request_id": LONG,
        "rider_id": LONG,
        "driver_id": LONG,
        "city": TEXT,
        "requested_at": TIME,
        "distance_mi": DOUBLE,
        "accepted": INT,
    },
    "neighborhoods": {
        "neighborhood_id": LONG,
        "city": TEXT,
        "neighborhood_name": TEXT,
        "pct_minority": DOUBLE,
    },
    "city_panel": {
        "obs_id": LONG,
        "city": TEXT,
        "month": INT,
        "treated": INT,
        "outcome": DOUBLE,
    },
    "city_file_lines": {"line_id": LONG, "file_path": TEXT, "line_text": TEXT},
    "rider_profiles": {
        "rider_id": LONG,
        "waits": pa.list_(LONG),
        "trips": pa.list_(pa.struct({"city": TEXT, "fare": LONG})),
        "places": pa.list_(pa.struct({"label": TEXT, "zone": LONG})),
    },
}

CITIES = [
    "Brell Harbor",
    "brell harbor",
    "Caldrith",
    "Caldrith ",
    "Vörnholt",
    "Vörnholt",
    ' Outer, "ring"\nroad\\',
    "two\r\nlines\rhere",
    "NA",
    "",
    # The first sorts before the second by code point, but after it in UTF-16.
    "～",
    "\U0001f695",
]
# These IDs collide when cast to double.
HUGE_IDS = [2**62 + 1, 2**62 + 2]
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 6, 1, 23, 0),
    datetime(2025, 6, 2, 0, 0),
    datetime(2025, 6, 2, 8, 59, 59, 999_999),
    datetime(2025, 6, 2, 9, 0),
    datetime(2025, 12, 1),
    datetime(2025, 12, 2),
    datetime(2025, 12, 8),
    datetime(2026, 1, 1),
]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf]


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write every table as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, columns in TABLE_COLUMNS.items():
        table = pa.Table.from_pylist(list(rows.get(name, [])), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write tables of up to about a thousand rows, with many edge cases and duplicates."""
    generator = _RowGenerator(seed)
    return write_tables(
        data_dir,
        rides=generator.with_copies([generator.ride(index) for index in range(900)]),
        drivers=[
            generator.person("driver_id", key) for key in [*range(3, 45), *HUGE_IDS]
        ],
        riders=generator.with_copies(
            [generator.person("rider_id", key % 70) for key in range(80)]
        ),
        ab_test=generator.with_copies([generator.user(key) for key in range(300)]),
        ride_requests=generator.with_copies(
            [generator.request(index) for index in range(500)]
        ),
        neighborhoods=[generator.neighborhood(key) for key in range(30)],
        city_panel=generator.with_copies(
            [generator.observation(index) for index in range(400)]
        ),
        rider_profiles=[generator.profile(key) for key in range(120)],
    )


class _RowGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def city(self) -> str | None:
        return self.rarely(self.choice(CITIES), None, "Brell Harbor")

    def time(self) -> datetime:
        timestamp = datetime(2025, 11, 27) + timedelta(hours=self.randrange(300))
        return self.rarely(timestamp, *EDGE_CASE_TIMESTAMPS)

    def ride(self, index: int) -> dict:
        miles = round(self.lognormvariate(1.5, 0.7), 2)
        return {
            "ride_id": 3 * index + 2**33 * (index > 500),
            "rider_id": self.rarely(self.randrange(60), None, 7, *HUGE_IDS),
            "driver_id": self.rarely(
                self.choice([17, self.randrange(40)]), None, 900 + index
            ),
            "city": self.city(),
            "pickup_at": self.rarely(self.time(), None, *EDGE_CASE_TIMESTAMPS),
            "distance_mi": self.rarely(
                miles, 0.0, 5.0, 10.0, 0.1, *NULL_AND_NON_FINITE_VALUES
            ),
            "surge_mult": self.rarely(
                round(self.uniform(1, 2), 2), 1.0, *NULL_AND_NON_FINITE_VALUES
            ),
            "rider_rating": self.rarely(self.randint(3, 5), None, 0, 1),
            "duration_min": self.rarely(
                round(3 * miles + self.gauss(0, 6), 1), 0.0, *NULL_AND_NON_FINITE_VALUES
            ),
            "fare_usd": self.rarely(
                round(2.5 + 2 * miles + self.gauss(0, 2), 2),
                0.0,
                -7.5,
                25.0,
                58.0,
                None,
                math.nan,
            ),
            "neighborhood_id": self.rarely(self.randrange(30), None, 99),
        }

    def person(self, key_column: str, key: int) -> dict:
        return {
            key_column: key,
            "signup_date": self.rarely(date(self.randint(2022, 2025), 1, 1), None),
            "gender": self.choice(["M", "F", " f", "", None]),
            "city": self.choice([*CITIES[:3], None]),
            "is_minority": self.rarely(self.randint(0, 1), None, 2),
        }

    def user(self, key: int) -> dict:
        arm = self.randint(0, 1)
        spend = round(20 + 2 * arm + self.gauss(0, 4 + 3 * arm), 2)
        return {
            "user_id": key,
            "treatment": self.rarely(arm, None, -1),
            "city": f"Hamlet {key}" if key < 4 else self.city(),
            "spend_usd": self.rarely(
                spend, 0.0, 300.0, -math.inf, *NULL_AND_NON_FINITE_VALUES
            ),
        }

    def request(self, index: int) -> dict:
        miles = round(self.lognormvariate(1.3, 0.7), 2)
        accepted = self.rarely(int(self.random() < 1 / (1 + miles / 6)), None, 2)
        return {
            "request_id": index,
            "rider_id": self.rarely(self.randrange(60), 7, *HUGE_IDS),
            "driver_id": self.rarely(self.randrange(40), None),
            "city": "Not Yet Served" if accepted is None and index % 2 else self.city(),
            "requested_at": self.time(),
            "distance_mi": self.rarely(miles, *NULL_AND_NON_FINITE_VALUES),
            "accepted": accepted,
        }

    def neighborhood(self, key: int) -> dict:
        edge_cases = [0.0, 0.5, 1.0, *NULL_AND_NON_FINITE_VALUES]
        return {
            "neighborhood_id": key,
            "city": self.city(),
            "neighborhood_name": self.choice(["Docks", "Old Town", None]),
            "pct_minority": (
                edge_cases[key] if key < len(edge_cases) else round(self.random(), 3)
            ),
        }

    def observation(self, index: int) -> dict:
        city_index = self.randrange(len(CITIES))
        month = self.randint(1, 12)
        treated = city_index % 2
        outcome = city_index + month / 3 + 5 * treated * (month >= 7) + self.gauss(0, 2)
        return {
            "obs_id": index,
            "city": self.rarely(CITIES[city_index], None),
            "month": self.rarely(month, None),
            "treated": self.rarely(treated, None),
            "outcome": self.rarely(outcome, *NULL_AND_NON_FINITE_VALUES),
        }

    def profile(self, key: int) -> dict:
        def make_nullable_array(make_element) -> list | None:
            return self.rarely(
                [self.rarely(make_element(), None) for _ in range(self.randrange(9))],
                None,
            )

        labels = ["home", "Home", "home ", "work", "café", None]
        return {
            "rider_id": key,
            "waits": make_nullable_array(
                lambda: self.rarely(self.randint(-5, 6), 3_037_000_499, -(2**63))
            ),
            "trips": make_nullable_array(
                lambda: {
                    "city": self.choice(CITIES[:2]),
                    "fare": self.rarely(key, None, 9),
                }
            ),
            "places": make_nullable_array(
                lambda: {
                    "label": self.choice(labels),
                    "zone": self.choice([0, 1, 2, None]),
                }
            ),
        }
