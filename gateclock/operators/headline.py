"""Headline KPIs: flight counts, cancellations, mean arrival delay and delay causes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, grouping_id, unix_date, year

from gateclock.functions.clock import flight_month
from gateclock.functions.measures import (
    arrival_totals,
    cancelled_count,
    kpis_from_totals,
    safe_divide,
    row_count,
)
from gateclock.operators.cleaning import cast_measures
from gateclock.schema import AIRLINE, CAUSES, FLIGHT_KEY


def headline_figures() -> list[Column]:
    """Return the aggregate expressions for total_flights, cancelled_flights and avg_arr_delay."""
    return [
        row_count().alias("total_flights"),
        cancelled_count().alias("cancelled_flights"),
        avg("arrdelay").alias("avg_arr_delay"),
    ]


def kpi_summary(flights: DataFrame) -> DataFrame:
    """Compute the three headline KPIs as one row in a single scan."""
    return flights.agg(*headline_figures())


def count_flights(flights: DataFrame) -> DataFrame:
    """Return one row with the number of flights, including cancelled flights."""
    return flights.agg(row_count().alias("total_flights"))


def count_cancelled(flights: DataFrame) -> DataFrame:
    """Return one row with the number of cancelled flights."""
    return flights.agg(cancelled_count().alias("cancelled_flights"))


def mean_arrival_delay(flights: DataFrame) -> DataFrame:
    """Return one row with the mean of the non-null arrival delays, including early arrivals."""
    return flights.agg(avg("arrdelay").alias("avg_arr_delay"))


def filter_cancelled(flights: DataFrame) -> DataFrame:
    """Filter to cancelled flights, using a range predicate that also works, with pushdown, on raw flights."""
    return flights.filter((col("cancelled") >= 1) & (col("cancelled") < 2))


def list_cancelled_flights(flights: DataFrame) -> DataFrame:
    """Return cancelled flights with their tail number and cancellation code. Accepts raw or cleaned flights."""
    return cast_measures(
        filter_cancelled(flights).select(
            *FLIGHT_KEY, "tail_number", "cancellationcode", "depdelay"
        )
    )


def cause_means(
    flights: DataFrame, causes: Mapping[str, str] = CAUSES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each cause's mean delay minutes, overall or per group. Nulls are ignored, not counted as zero."""
    return flights.groupBy(*by).agg(
        *(avg(column).alias(label) for label, column in causes.items())
    )


def unpivot_causes(means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each row of `cause_means` into one row per cause, keeping null means."""
    return means.unpivot(list(by), None, "cause", "avg_minutes")


def delay_causes(flights: DataFrame) -> DataFrame:
    """Return the mean delay minutes for each of the five causes."""
    return unpivot_causes(cause_means(flights))


def kpi_subtotals(flights: DataFrame) -> DataFrame:
    """Compute the headline KPIs by month, airline and origin, with all subtotals.

    grouping_level is a bitmask: 4, 2 and 1 are set when month, airline and origin are rolled up. The cube is built
    from totals pre-aggregated at the finest grain, so flight rows are not replicated across its eight grouping sets.
    """
    dimensions = ["flight_month", AIRLINE, "origin"]
    base_totals = flights.groupBy(flight_month(), AIRLINE, "origin").agg(
        *arrival_totals()
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"), *kpis_from_totals()
    )
    return cube.select(
        "grouping_level",
        *dimensions,
        "total_flights",
        "cancelled_flights",
        "avg_arr_delay"
    )


def daily_kpi_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's daily KPIs, rolling KPIs over seven calendar days, and year-to-date cancellations."""
    daily = (
        flights.dropna(subset=["flightdate"])
        .groupBy(AIRLINE, "flightdate")
        .agg(*arrival_totals())
    )
    window_7d = (
        Window.partitionBy(AIRLINE).orderBy(unix_date("flightdate")).rangeBetween(-6, 0)
    )
    window_ytd = Window.partitionBy(AIRLINE, year("flightdate")).orderBy("flightdate")
    return daily.select(
        AIRLINE,
        "flightdate",
        "num_flights",
        "cancelled_flights",
        safe_divide("total_arr_delay", "timed_flights").alias("avg_arr_delay"),
        F.sum("num_flights").over(window_7d).alias("flights_7d"),
        safe_divide(
            F.sum("total_arr_delay").over(window_7d),
            F.sum("timed_flights").over(window_7d),
        ).alias("avg_arr_delay_7d"),
        F.sum("cancelled_flights").over(window_ytd).alias("cancelled_ytd"),
    )
