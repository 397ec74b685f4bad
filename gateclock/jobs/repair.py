"""Normalize codes, impute missing airlines and incorrect distances from other records, and log each change."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from gateclock.functions.measures import to_long
from gateclock.functions.rows import array_of_structs
from gateclock.operators.ranking import most_frequent
from gateclock.schema import AIRLINE, FLIGHT_NUMBER, FLIGHTS, ROUTE, struct_of, types_of
from gateclock.sources.scratch import materialize
from gateclock.sources.store import Store, Table

_CODE_COLUMNS = [AIRLINE, *ROUTE]
_REPAIRABLE_COLUMNS = [*_CODE_COLUMNS, "distance"]
_ID_COLUMNS = ["flightdate", FLIGHT_NUMBER, "tail_number"]
_CHANGE_SCHEMA = struct_of(
    column_name=StringType(), old_value=StringType(), new_value=StringType()
)

REPAIRED_FLIGHTS = Table(
    "repaired_flights",
    struct_of(**types_of(FLIGHTS), repairs=ArrayType(_CHANGE_SCHEMA)),
)
CHANGE_LOG = Table(
    "change_log",
    struct_of(**types_of(FLIGHTS, _ID_COLUMNS), **types_of(_CHANGE_SCHEMA)),
)


def _normalize_code(column: str) -> Column:
    return nullif(
        translate(trim(column), string.ascii_lowercase, string.ascii_uppercase), lit("")
    )


def with_repairs(flights: DataFrame, tolerance_miles: int = 10) -> DataFrame:
    """Repair each flight and list its changes in a `repairs` column. Each step uses the output of the previous one.

    1. Trim spaces from codes, uppercase a-z, and convert empty codes to null.
    2. Fill a missing airline with the most frequent airline for the same tail number.
    3. Replace a distance with the route's most frequent one if it is missing or off by more than `tolerance_miles`.
    """
    normalized = flights.withColumn("old", struct(*_REPAIRABLE_COLUMNS)).withColumns(
        {name: _normalize_code(name) for name in _CODE_COLUMNS}
    )
    airline_by_tail = most_frequent(
        normalized.filter(col("tail_number") != ""), ["tail_number"], AIRLINE, "owner"
    )
    distance_by_route = most_frequent(
        normalized.filter(col("distance") > 0), ROUTE, "distance", "usual"
    )
    is_plausible = col("usual").isNull() | (
        F.abs(to_long("distance") - col("usual")) <= tolerance_miles
    )
    comparisons = array_of_structs(
        {
            "column_name": name,
            "old_value": col("old")[name].cast("string"),
            "new_value": col(name).cast("string"),
        }
        for name in _REPAIRABLE_COLUMNS
    )
    repairs = F.filter(
        comparisons, lambda change: ~change["old_value"].eqNullSafe(change["new_value"])
    )
    return (
        normalized.join(materialize(airline_by_tail), "tail_number", "left")
        .join(materialize(distance_by_route), list(ROUTE), "left")
        .withColumn(AIRLINE, coalesce(AIRLINE, "owner"))
        .withColumn(
            "distance", when(is_plausible, col("distance")).otherwise(col("usual"))
        )
        .select(*flights.columns, repairs.alias("repairs"))
    )


def repair_flights(flights: DataFrame, store: Store) -> DataFrame:
    """Write `REPAIRED_FLIGHTS` and `CHANGE_LOG` in one commit, and return the change log."""
    with store.commit() as version:
        repaired = version.write(REPAIRED_FLIGHTS, with_repairs(flights))
        version.write(CHANGE_LOG, repaired.select(*_ID_COLUMNS, inline("repairs")))
    return store.read(CHANGE_LOG)
