"""Date and time arithmetic that does not depend on the session time zone or locale."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def midnight_epoch(date: Column) -> Column:
    """Return the Unix time in seconds at midnight UTC on the given date."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY


def utc_midnight(day: dt.date) -> Column:
    """Return the timestamp at the start of a UTC day, as a constant that allows predicate pushdown."""
    return F.timestamp_seconds(midnight_epoch(F.lit(day)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_micros(time: Column, time_type: str) -> Column:
    """Convert a column of one of ``TIME_TYPES`` to epoch microseconds. Dates and ``timestamp_ntz`` are read as UTC."""
    if time_type == "timestamp":
        return F.unix_micros(time)
    elapsed = time.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def elapsed_days(end_micros: Column, start_micros: Column) -> Column:
    """Count the full 24-hour periods between two instants, ignoring calendar day boundaries."""
    return F.call_function(
        "div", end_micros - start_micros, F.lit(MICROS_PER_DAY)
    ).cast("int")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    seconds = F.unix_micros(timestamp).cast("decimal(19,0)") * Decimal("0.000001")
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + seconds.cast("interval second")


def days_between(end: Column, start: Column) -> Column:
    """Count the days between two dates, or the full 24-hour periods between two ``timestamp_ntz`` values."""
    return F.extract(F.lit("DAY"), end - start)


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600
    ).cast("int")


def day_name(date: Column) -> Column:
    """Return the English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(
        F.make_date(
            F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
        )
    )
