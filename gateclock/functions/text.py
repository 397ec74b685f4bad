"""Normalize and validate user-entered codes, and format values for display on a dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, upper

from gateclock.functions.measures import as_column


def normalize_code(code: Column | str) -> Column:
    """Upper-case a user-entered airport or airline code. Whitespace is preserved."""
    return upper(code)


def is_airport_code(code: Column | str) -> Column:
    """Check whether a code is exactly three letters from A to Z."""
    return as_column(code).rlike(r"\A[A-Z]{3}\z")


def iso_date(day: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(day).cast("date").cast("string")


def format_metric(
    number: Column | str, decimals: int = 0, unit: str | None = None
) -> Column:
    """Format a count as `1,234` or a mean as `5.18 min`. Uses half-even rounding and preserves nulls."""
    pattern = "0." + "0" * decimals if decimals else "#,##0"
    text = call_function("format_number", as_column(number), lit(pattern))
    return concat(text, lit(f" {unit}")) if unit else text
