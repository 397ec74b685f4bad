"""Date and time arithmetic.

Instants are represented as epoch minutes (whole minutes since 1970-01-01 UTC) and converted to timestamps only for
output. This keeps sorts and range frames on plain integers, and makes results independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from gateclock.functions.measures import as_column, to_long

MINUTES_PER_DAY = 1440


def day_start_minute(day: Column | str) -> Column:
    """Return midnight UTC of a date in epoch minutes."""
    return to_long(unix_date(day)) * MINUTES_PER_DAY


def scheduled_minute_of_day() -> Column:
    """Convert crsdeptime to minutes after midnight, or null if it is not a valid hhmm time."""
    hhmm = col("crsdeptime")
    return when(
        hhmm.between(0, 2359) & (hhmm % 100 < 60), floor(hhmm / 100) * 60 + hhmm % 100
    )


def scheduled_hour() -> Column:
    """Return the scheduled departure hour, from 0 to 23."""
    return floor(scheduled_minute_of_day() / 60).cast("int")


def scheduled_departure() -> Column:
    """Return the scheduled departure in epoch minutes, or null if the date is missing or the time is invalid."""
    return day_start_minute("flightdate") + scheduled_minute_of_day()


def actual_departure() -> Column:
    """Return the actual gate departure in epoch minutes."""
    return scheduled_departure() + col("depdelay")


def actual_arrival() -> Column:
    """Return the actual gate arrival in epoch minutes."""
    return scheduled_departure() + col("crselapsedtime") + col("arrdelay")


def minute_to_timestamp(epoch_minute: Column | str) -> Column:
    """Convert an epoch minute to a timestamp."""
    return timestamp_seconds(as_column(epoch_minute) * 60)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / (60 * MINUTES_PER_DAY)))


def time_bucket(
    epoch_minute: Column | str, bucket_minutes: int = MINUTES_PER_DAY
) -> Column:
    """Return the index of the fixed-width bucket containing an epoch minute. Buckets default to UTC days."""
    return floor(as_column(epoch_minute) / bucket_minutes)


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + month(day)


def flight_month() -> Column:
    """Truncate flightdate to the first day of its month, aliased as flight_month."""
    return trunc("flightdate", "month").alias("flight_month")
