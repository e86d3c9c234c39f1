"""Date parsing and arithmetic that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_date,
    unix_seconds,
    when,
)

from marketloom.functions.numeric import ColumnOrName, column

SECONDS_PER_DAY = 86_400


def local_trade_date(text: ColumnOrName) -> Column:
    """Parse the leading yyyy-MM-dd date of a string; null if invalid.

    Any trailing time or offset is ignored: time zone conversion would shift an exchange's midnight to the
    previous day.
    """
    date_str = substring(text, 1, 10)
    return when(date_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"), date_str.try_cast("date"))


def parse_publish_date(number: ColumnOrName) -> Column:
    """Parse an eight-digit integer as a yyyyMMdd date; null if invalid."""
    number, zero = column(number), lit(0)
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    midnight = try_make_timestamp_ntz(year, month, number % 100, zero, zero, zero)
    return when(year.between(1000, 9999), midnight.cast("date"))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a string of exactly eight digits as a yyyyMMdd date; null if invalid."""
    digits = column(text)
    date_str = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(digits.rlike(r"\A(?!0000)\d{8}\z"), date_str.try_cast("date"))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def forecast_date(last_date: ColumnOrName) -> Column:
    """Return the forecast date: the next calendar day, even if it is not a trading day."""
    return date_add(last_date, 1)
