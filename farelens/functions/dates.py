"""Date and time helpers for timezone-naive timestamps.

`date_format` and `date_trunc` first convert to the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    get,
    hour,
    last_day,
    lit,
    make_dt_interval,
    next_day,
    substring_index,
    weekday,
)

from farelens.names import ColumnOrName, as_column

# English day names indexed by `weekday`, where Monday is 0.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`."""
    return lit(text).cast("timestamp_ntz")


def in_time_range(
    time: ColumnOrName, start: str | None = None, end: str | None = None
) -> Column:
    """Build a `start <= time < end` filter that supports predicate pushdown; bounds are optional."""
    time = as_column(time)
    predicate = time.isNotNull()
    if start is not None:
        predicate &= time >= timestamp_ntz_literal(start)
    if end is not None:
        predicate &= time < timestamp_ntz_literal(end)
    return predicate


def day_name(time: ColumnOrName) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return get(lit(DAY_NAMES), weekday(as_column(time)))


def timestamp_text(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(as_column(time).cast("string"), ".", 1)


def calendar_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = calendar_date(time).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(as_column(time)))


def week_end(time: ColumnOrName) -> Column:
    """Return the last date of the timestamp's Monday-to-Sunday week."""
    return next_day(date_sub(calendar_date(time), 1), "Sunday")


def month_end(time: ColumnOrName) -> Column:
    """Return the last date of the timestamp's month."""
    return last_day(calendar_date(time))
