"""Date arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit returned by ``epoch_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(value: datetime | date) -> Column:
    """Return a timestamp literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def midnight(date_col: str) -> Column:
    return F.col(date_col).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def month_number(timestamp: Column) -> Column:
    """Return the month of a date or timestamp as a yyyyMM integer, such as 202405."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_start_on_or_after(date_col: str) -> Column:
    """Return the earliest month start on or after ``date_col``."""
    return F.date_add(F.last_day(F.date_sub(date_col, 1)), 1)


def month_range(start: Column, end: Column) -> Column:
    """Return an array of the month starts in ``[start, end)``, or of just ``start`` if ``end`` is null."""
    n_months = F.coalesce(F.months_between(end, start).cast("int"), F.lit(1))
    return F.transform(
        F.sequence(F.lit(0), n_months - 1), lambda offset: F.add_months(start, offset)
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
    )


def period_number(timestamp_col: str, length: int) -> Column:
    """Floor-divide epoch time into periods of ``length`` microseconds. The index is negative before 1970."""
    return F.call_function(
        "div",
        epoch_micros(timestamp_col)
        - F.pmod(epoch_micros(timestamp_col), F.lit(length)),
        F.lit(length),
    )
