"""Calendar parts of timestamps and fixed dates used by the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity range.
OPEN_END = dt.datetime(2099, 12, 31)
# Rows at or before this time are ignored by default (the initial cursor).
DEFAULT_START = dt.datetime(2022, 1, 1)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so no zone shifts it)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def literal(value) -> Column:
    """A literal for comparisons: datetimes become zone-free timestamps."""
    return ts_literal(value) if isinstance(value, dt.datetime) else F.lit(value)


def time_of_day(ts: Column) -> Column:
    """Time of day as 'HH:mm:ss.SSSSSS'."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def calendar_parts(ts: Column) -> list[Column]:
    """year, month, day (smallint), date and time of day of ``ts``."""
    return [F.year(ts).cast("smallint").alias("year"),
            F.month(ts).cast("smallint").alias("month"),
            F.dayofmonth(ts).cast("smallint").alias("day"),
            F.to_date(ts).alias("date"),
            time_of_day(ts).alias("time")]


def format_cursor_ts(ts: dt.datetime) -> str:
    """Cursor text of a timestamp: 'yyyy-MM-dd HH:mm:ss.SSSSSS'."""
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f")


def parse_cursor_ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
