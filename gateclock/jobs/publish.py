"""Publish cleaned flights as tables for downstream queries."""

import datetime
import functools
import operator
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit
from pyspark.sql.types import LongType

from gateclock.functions.clock import flight_month
from gateclock.functions.measures import arrival_totals
from gateclock.operators.quality import (
    deduplicate_with_counts,
    find_duplicate_candidates,
    with_version_counts,
)
from gateclock.schema import FLIGHT_KEY, FLIGHTS, struct_of, types_of
from gateclock.sources.store import Store, Table, by_month, month_partition

MONTHLY_FLIGHTS = Table("monthly_flights", FLIGHTS, divided_by=by_month)
DISTINCT_FLIGHTS = Table(
    "distinct_flights", struct_of(**types_of(FLIGHTS), num_copies=LongType())
)


def _rebalance_by_month(flights: DataFrame) -> DataFrame:
    """Rebalance by month to avoid writing small files. Spark splits a large month across multiple tasks."""
    return (
        flights.withColumn("_month", flight_month())
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _month_predicate(month: datetime.date | None) -> Column:
    """Build a date range predicate, which can be pushed down to the source scan, unlike one on a derived month."""
    flight_date = col("flightdate")
    return (
        flight_date.between(month.replace(day=1), last_day(lit(month)))
        if month
        else flight_date.isNull()
    )


def publish_months(
    flights: DataFrame,
    store: Store,
    months: Collection[datetime.date | None] | None = None,
) -> None:
    """Overwrite the given `months` of `MONTHLY_FLIGHTS`, or the whole table. A None month selects null dates."""
    if months is None:
        partitions = store.parts(MONTHLY_FLIGHTS)
    else:
        partitions = [month_partition(month) for month in months]
        flights = flights.filter(
            functools.reduce(operator.or_, map(_month_predicate, months), lit(False))
        )
    with store.commit() as version:
        version.write(MONTHLY_FLIGHTS, _rebalance_by_month(flights), partitions)


def read_months(
    store: Store, months: Collection[datetime.date | None] | None = None
) -> DataFrame:
    """Read the published flights. If `months` is given, files in other partitions are neither listed nor opened."""
    return store.read(
        MONTHLY_FLIGHTS,
        None if months is None else [month_partition(month) for month in months],
    )


def control_totals(store: Store) -> DataFrame:
    """Compute monthly totals from the published table for reconciliation against the source."""
    return (
        read_months(store)
        .groupBy(flight_month())
        .agg(*arrival_totals(), F.sum("distance").alias("total_distance"))
    )


def deduplicate_flights(flights: DataFrame, store: Store) -> DataFrame:
    """Write deduplicated rows to `DISTINCT_FLIGHTS`, and report each row's copy count and its key's version count."""
    duplicate_candidates = find_duplicate_candidates(flights)
    with store.commit() as version:
        version.write(
            DISTINCT_FLIGHTS, deduplicate_with_counts(flights, duplicate_candidates)
        )
    report = store.read(DISTINCT_FLIGHTS).select(
        *FLIGHT_KEY, "depdelay", "arrdelay", "cancelled", "num_copies"
    )
    return with_version_counts(report, duplicate_candidates)
