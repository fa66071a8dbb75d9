"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


class InvalidDateRangeError(ValueError):
    """Raised when a range's start date is after its end date."""


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def date_filter(col_name: str, dates: Iterable[date] | None) -> Column:
    """Build a date predicate that can be pushed down to the scan; ``None`` keeps every date."""
    return lit(True) if dates is None else col(col_name).isin(list(dates))


def date_range_filter(col_name: str, start: date | None, end: date | None) -> Column:
    """Build an inclusive date range predicate. A ``None`` bound leaves that side unbounded."""
    _validate_date_range(start, end)
    predicate = lit(True)
    if start is not None:
        predicate &= col(col_name) >= start
    if end is not None:
        predicate &= col(col_name) <= end
    return predicate


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    _validate_date_range(start, end)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _validate_date_range(start: date | None, end: date | None) -> None:
    if start is not None and end is not None and start > end:
        raise InvalidDateRangeError(
            f"the range starts on {start}, after its end on {end}"
        )
