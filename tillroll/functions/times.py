"""Timestamp and UTC calendar helpers that use epoch arithmetic to be time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    date_trunc,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tillroll.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
# The first millisecond of year 1 and the last of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def epoch_millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1 to 9999."""
    millis = as_column(millis)
    return when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )


def round_to_second(instant: ColumnOrName) -> Column:
    """Round a timestamp to the nearest second, with ties going to the later second."""
    return date_trunc("second", timestamp_micros(unix_micros(instant) + 500_000))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def day_bucket(instant: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_bucket(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(day_bucket(instant), "week")


def month_bucket(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(day_bucket(instant), "month")


def calendar_months_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def subtract_months(instant: ColumnOrName, months: int) -> Column:
    """Subtract calendar months, preserving the UTC time of day and clamping to the month end."""
    epoch_day = unix_date(add_months(day_bucket(instant), -months))
    time_of_day = pmod(unix_micros(instant), lit(_MICROS_PER_DAY))
    return timestamp_micros(epoch_day * _MICROS_PER_DAY + time_of_day)
