"""Search flights by up to five criteria. Each criterion is a simple predicate that is pushed down to the file scan."""

import datetime
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType

from gateclock.functions.measures import row_count
from gateclock.operators.ranking import PREVIEW_ROWS, preview
from gateclock.schema import AIRLINE, FLIGHT_NUMBER

# Output columns of a search, which are also its sort keys, in order.
RESULT_COLUMNS = (
    "flightdate",
    AIRLINE,
    "origin",
    "dest",
    "depdelay",
    "arrdelay",
    "cancelled",
)

Criterion = datetime.date | str | None

_PLAIN_INTEGER = re.compile(r"0|-?[1-9][0-9]{0,18}")


def filter_date(flights: DataFrame, day: datetime.date) -> DataFrame:
    """Filter flights by date. The flightdate column may hold dates or yyyy-MM-dd strings."""
    return flights.filter(col("flightdate") == day.isoformat())


def filter_origin(flights: DataFrame, code: str) -> DataFrame:
    """Filter flights by origin airport. `code` is upper-cased; stored values are not, and neither is trimmed."""
    return flights.filter(col("origin") == code.upper())


def filter_dest(flights: DataFrame, code: str) -> DataFrame:
    """Filter flights by destination airport, using the same matching rules as `filter_origin`."""
    return flights.filter(col("dest") == code.upper())


def filter_airline(flights: DataFrame, code: str) -> DataFrame:
    """Filter flights by airline, using the same matching rules as `filter_origin`."""
    return flights.filter(col(AIRLINE) == code.upper())


def filter_flight_number(flights: DataFrame, number: str) -> DataFrame:
    """Filter flights by exact string match on the flight number: '12' matches flight 12, but '012' does not."""
    number_col = col(FLIGHT_NUMBER)
    if not isinstance(flights.select(number_col).schema[0].dataType, IntegralType):
        return flights.filter(number_col.cast("string") == number)
    # Casting the column to a string would prevent predicate pushdown, so cast the input to a number instead.
    valid_number = number if _PLAIN_INTEGER.fullmatch(number) else None
    return flights.filter(number_col == lit(valid_number).try_cast("long"))


def filter_by_criteria(
    flights: DataFrame,
    day: datetime.date | None = None,
    origin: str | None = None,
    dest: str | None = None,
    airline: str | None = None,
    flight_number: str | None = None,
) -> DataFrame:
    """Return the flights that match all criteria, ignoring any criterion that is None or empty."""
    filters = (
        (filter_date, day),
        (filter_origin, origin),
        (filter_dest, dest),
        (filter_airline, airline),
        (filter_flight_number, flight_number),
    )
    for apply_filter, value in filters:
        if value:
            flights = apply_filter(flights, value)
    return flights


def select_search_columns(flights: DataFrame) -> DataFrame:
    """Select the search result columns."""
    return flights.select(*RESULT_COLUMNS)


def export_matches(flights: DataFrame, **criteria: Criterion) -> DataFrame:
    """Return the result columns for all matching flights."""
    return select_search_columns(filter_by_criteria(flights, **criteria))


def count_matches(flights: DataFrame, **criteria: Criterion) -> DataFrame:
    """Return a single row with the match count, even when it is 0."""
    return filter_by_criteria(flights, **criteria).agg(row_count().alias("num_matches"))


def search_flights(
    flights: DataFrame, limit: int = PREVIEW_ROWS, **criteria: Criterion
) -> DataFrame:
    """Return the first `limit` matches, each with the total match count. Use `run_search` to report zero matches."""
    preview_df = preview(export_matches(flights, **criteria), limit)
    return preview_df.withColumn(
        "num_matches", count_matches(flights, **criteria).scalar()
    )


@dataclass(frozen=True)
class SearchResult:
    """The match count and preview rows for a search."""

    num_matches: int
    preview: DataFrame

    @property
    def message(self) -> str:
        """A user-facing summary of the result."""
        if not self.num_matches:
            return "No flight matches these criteria. Try leaving one out."
        return f"Matching flights: {self.num_matches:,}"


def run_search(flights: DataFrame, **criteria: Criterion) -> SearchResult:
    """Count matches eagerly and return a lazy preview, which skips the scan if there are no matches."""
    matches = export_matches(flights, **criteria)
    num_matches = matches.count()
    return SearchResult(
        num_matches, preview(matches) if num_matches else matches.limit(0)
    )
