"""UTC day and month expressions for timestamps, independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def in_utc_month(timestamp: str, month: date) -> Column:
    """Check whether the timestamp is in the month, using a range filter that allows predicate pushdown."""
    start = calendar.timegm(month.replace(day=1).timetuple())
    end = start + calendar.monthrange(month.year, month.month)[1] * SECONDS_PER_DAY
    return expr(
        f"{timestamp} >= timestamp_seconds({start}) AND {timestamp} < timestamp_seconds({end})"
    )
