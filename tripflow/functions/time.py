"""Calendar and epoch arithmetic on trip and message times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two times (00:00:50 to 00:01:10 is 1); negative when end < start."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    ).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Difference in whole seconds divided by 3600, as double."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double") / F.lit(3600.0)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a time, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def shift_years(ts: Column | str, years: int) -> Column:
    """Move a time by whole calendar years keeping the time of day; 29 February becomes the 28th."""
    return _col(ts) + F.make_interval(F.lit(years))


def to_epoch_millis(ts: Column | str) -> Column:
    """Wall-clock time read as UTC, to epoch milliseconds."""
    return F.unix_millis(F.to_utc_timestamp(_col(ts).cast("timestamp"), "UTC"))


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def from_epoch_seconds_floor(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp with the sub-second part dropped."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def file_period(filename: Column | str) -> Column:
    """The 'YYYY-MM' period named in a monthly file name such as yellow_tripdata_2019-03.csv."""
    return F.regexp_extract(_col(filename), r"(\d{4}-\d{2})", 1)
