"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``datetime`` literals all convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = str | date | datetime

EPOCH = "1970-01-01"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def as_datetime(value: TimestampLike) -> datetime:
    """Convert a date, datetime or ISO string to a naive ``datetime``. Dates map to midnight.

    Timezone-aware values are converted to UTC first.
    """
    parsed = datetime.fromisoformat(str(value))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(str(as_datetime(value))).cast("timestamp_ntz")


def run_timestamp(value: TimestampLike | None = None) -> Column:
    """Return a constant, second-precision run timestamp: ``value``, or the current UTC time."""
    run_at = datetime.now(timezone.utc) if value is None else as_datetime(value)
    return timestamp_literal(run_at.replace(microsecond=0, tzinfo=None))


def within(time: Column, start: TimestampLike, end: TimestampLike) -> Column:
    """Check whether ``start <= time < end``, in a form that supports predicate pushdown."""
    return (time >= timestamp_literal(start)) & (time < timestamp_literal(end))


def is_on_days(time: Column, days: Sequence[date]) -> Column:
    """Check whether ``time`` falls on one of the given days.

    Only range predicates are pushed down to the file scan, so one range per year is added. With a
    single range, one outlier date from a reset clock would force a full table scan.
    """
    days_by_year = [
        list(group) for _, group in groupby(sorted(days), key=lambda day: day.year)
    ]
    range_filters = [
        day_of(time).between(year_days[0], year_days[-1]) for year_days in days_by_year
    ]
    return reduce(or_, range_filters, F.lit(False)) & day_of(time).isin(days)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_literal(EPOCH), time)


def add_hours(time: Column, hours: Column) -> Column:
    """Add the given number of hours to ``time``."""
    return time + F.make_dt_interval(hours=hours.cast("int"))


def day_of(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast("date")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(day_of(time).cast("timestamp_ntz"), F.hour(time))


def week_start(time: Column) -> Column:
    """Return the Monday of the week as a date."""
    return F.trunc(day_of(time), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(day_of(time), "month")
