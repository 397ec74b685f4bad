"""Shared punctuality metrics: predicates for cancelled and late flights, and common aggregates."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from gateclock.schema import FLIGHT_KEY

LATE_MINUTES = 15


def as_column(value: Column | str) -> Column:
    """Return a Column for either a column or a column name."""
    return col(value) if isinstance(value, str) else value


def truncate_to_int(number: Column | str) -> Column:
    """Truncate toward zero to a 32-bit integer. NaN and out-of-range values become null."""
    number = as_column(number)
    return when((number > -(2**31) - 1) & (number < 2**31), number.cast("int"))


def to_long(number: Column | str) -> Column:
    """Cast an integer to 64 bits to avoid overflow in arithmetic on extreme values."""
    return as_column(number).cast("long")


def clamp(number: Column | str, low: float, high: float) -> Column:
    """Clamp a number to [low, high], preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is 0."""
    return try_divide(numerator, denominator)


def has_flight_key() -> Column:
    """Check whether date, airline, flight number, origin and dest are all non-null."""
    return functools.reduce(
        operator.and_, (col(name).isNotNull() for name in FLIGHT_KEY)
    )


def is_cancelled() -> Column:
    """Check whether the cancelled flag is exactly 1. Never returns null, so it is safe to negate."""
    return col("cancelled").eqNullSafe(1)


def is_late(delay: Column | str = "arrdelay") -> Column:
    """Check whether a delay reaches the industry-standard 15-minute threshold."""
    return as_column(delay) >= LATE_MINUTES


def row_count() -> Column:
    """Count all rows, including duplicates."""
    return count(lit(1))


def cancelled_count() -> Column:
    """Count the rows flagged as cancelled."""
    return count_if(is_cancelled())


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(number), lit(0))


def arrival_totals() -> list[Column]:
    """Return additive aggregates that can be rolled up into KPIs across any set of groups."""
    return [
        row_count().alias("num_flights"),
        cancelled_count().alias("cancelled_flights"),
        count("arrdelay").alias("timed_flights"),
        F.sum("arrdelay").alias("total_arr_delay"),
    ]


def kpis_from_totals() -> list[Column]:
    """Return aggregates that roll up `arrival_totals` rows into the three KPIs."""
    return [
        total("num_flights").alias("total_flights"),
        total("cancelled_flights").alias("cancelled_flights"),
        safe_divide(F.sum("total_arr_delay"), F.sum("timed_flights")).alias(
            "avg_arr_delay"
        ),
    ]
