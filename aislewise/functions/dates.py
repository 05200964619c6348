"""UTC calendar fields derived from Unix timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    unix_seconds,
    year,
)

from aislewise.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Epoch day 0 (1970-01-01) was a Thursday, so day 4 was a Monday.
_FIRST_MONDAY_EPOCH_DAY = 4


def has_time(epoch_seconds: ColumnOrName = "unixReviewTime") -> Column:
    """Check whether the timestamp is set. Collectors write null or 0 when it is missing."""
    return as_column(epoch_seconds) > 0


def utc_day(epoch_seconds: ColumnOrName = "unixReviewTime") -> Column:
    """Return the number of whole days since 1970-01-01."""
    return floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")


def utc_date(epoch_seconds: ColumnOrName = "unixReviewTime") -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(utc_day(epoch_seconds))


def utc_year(epoch_seconds: ColumnOrName = "unixReviewTime") -> Column:
    """Return the UTC calendar year."""
    return year(utc_date(epoch_seconds)).cast("bigint")


def month_number(epoch_seconds: ColumnOrName = "unixReviewTime") -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    date = utc_date(epoch_seconds)
    return year(date) * 12 + month(date) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    month_index = as_column(month_index)
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def next_monday(timestamp: ColumnOrName) -> Column:
    """Return the date of the first Monday 00:00 UTC strictly after the timestamp."""
    epoch_day = utc_day(unix_seconds(timestamp))
    return date_from_unix_date(
        epoch_day + 7 - pmod(epoch_day - _FIRST_MONDAY_EPOCH_DAY, lit(7))
    )
