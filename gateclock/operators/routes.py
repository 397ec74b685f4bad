"""Metrics per route (a directed airport pair). Window functions run on aggregates, never on individual flights."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    make_date,
    when,
)

from gateclock.functions.clock import flight_month, month_index
from gateclock.functions.measures import (
    arrival_totals,
    cancelled_count,
    kpis_from_totals,
    safe_divide,
    row_count,
)
from gateclock.functions.text import format_metric
from gateclock.operators.ranking import (
    top_k_per_group,
    descending_with_tie_break,
    top_k,
)
from gateclock.schema import AIRLINE, ROUTE

# A route needs more flights than this for its mean delay to be considered reliable.
BUSY_ROUTE_THRESHOLD = 100


def _delay_and_traffic_aggs() -> list[Column]:
    return [avg("arrdelay").alias("avg_arr_delay"), row_count().alias("num_flights")]


def route_stats(flights: DataFrame) -> DataFrame:
    """Compute flight count, cancellation count and mean delays per route."""
    return flights.groupBy(*ROUTE).agg(
        row_count().alias("num_flights"),
        cancelled_count().alias("cancelled_flights"),
        avg("depdelay").alias("avg_dep_delay"),
        avg("arrdelay").alias("avg_arr_delay"),
    )


def route_delays(flights: DataFrame) -> DataFrame:
    """Compute mean arrival delay and flight count per route."""
    return flights.groupBy(*ROUTE).agg(*_delay_and_traffic_aggs())


def filter_busy_routes(
    stats: DataFrame, threshold: int = BUSY_ROUTE_THRESHOLD
) -> DataFrame:
    """Keep rows whose num_flights is strictly greater than `threshold`."""
    return stats.filter(col("num_flights") > threshold)


def top_delayed_routes(
    flights: DataFrame, threshold: int = BUSY_ROUTE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return the `k` busy routes with the highest mean arrival delay, in descending order."""
    return top_k(
        filter_busy_routes(route_delays(flights), threshold), "avg_arr_delay", k, ROUTE
    )


def worst_routes_per_airline(
    flights: DataFrame, threshold: int = BUSY_ROUTE_THRESHOLD, k: int = 10
) -> DataFrame:
    """Return each airline's `k` most delayed routes among those where it has more than `threshold` flights."""
    busy = filter_busy_routes(
        flights.groupBy(AIRLINE, *ROUTE).agg(*_delay_and_traffic_aggs()), threshold
    )
    ranked = top_k_per_group(
        busy,
        [AIRLINE],
        descending_with_tie_break("avg_arr_delay", ROUTE),
        k,
        "route_rank",
    )
    return ranked.select(AIRLINE, "route_rank", *ROUTE, "avg_arr_delay", "num_flights")


def formatted_route_report(
    flights: DataFrame, threshold: int = BUSY_ROUTE_THRESHOLD
) -> DataFrame:
    """Build display labels for the whole network (scope 'all') and for each busy route (scope 'route')."""

    def format_labels(count_col: str, delay: Column, decimals: int) -> list[Column]:
        return [
            format_metric(count_col).alias("flights_label"),
            format_metric("cancelled_flights").alias("cancelled_label"),
            format_metric(delay, decimals, "min").alias("delay_label"),
        ]

    totals = flights.groupBy(*ROUTE).agg(*arrival_totals())
    network = totals.agg(*kpis_from_totals()).select(
        lit("all").alias("scope"),
        *(lit(None).cast("string").alias(name) for name in ROUTE),
        *format_labels("total_flights", col("avg_arr_delay"), 2),
    )
    routes = filter_busy_routes(totals, threshold).select(
        lit("route").alias("scope"),
        *ROUTE,
        *format_labels(
            "num_flights", safe_divide("total_arr_delay", "timed_flights"), 1
        ),
    )
    return network.unionByName(routes)


def route_monthly_change(flights: DataFrame) -> DataFrame:
    """Compare each route's monthly flight count and mean delay with the previous calendar month."""
    monthly = (
        flights.dropna(subset=["flightdate"])
        .groupBy(*ROUTE, flight_month())
        .agg(*_delay_and_traffic_aggs())
    )
    prev_month_window = (
        Window.partitionBy(*ROUTE)
        .orderBy(month_index("flight_month"))
        .rangeBetween(-1, -1)
    )
    return monthly.select(
        *ROUTE,
        "flight_month",
        "num_flights",
        "avg_arr_delay",
        coalesce(first("num_flights").over(prev_month_window), lit(0)).alias(
            "prev_flights"
        ),
        first("avg_arr_delay").over(prev_month_window).alias("prev_avg_arr_delay"),
    ).withColumn("delay_change", col("avg_arr_delay") - col("prev_avg_arr_delay"))


def route_direction_gap(
    flights: DataFrame, threshold: int = BUSY_ROUTE_THRESHOLD
) -> DataFrame:
    """Compare mean arrival delay by direction for airport pairs with more than `threshold` flights each way."""
    is_a_to_b = col("origin") < col("dest")
    pairs = (
        flights.filter(col("origin") != col("dest"))
        .groupBy(least(*ROUTE).alias("airport_a"), greatest(*ROUTE).alias("airport_b"))
        .agg(
            count_if(is_a_to_b).alias("flights_ab"),
            count_if(~is_a_to_b).alias("flights_ba"),
            avg(when(is_a_to_b, col("arrdelay"))).alias("avg_arr_delay_ab"),
            avg(when(~is_a_to_b, col("arrdelay"))).alias("avg_arr_delay_ba"),
        )
    )
    busy = pairs.filter(least("flights_ab", "flights_ba") > threshold)
    return busy.withColumn(
        "delay_gap", col("avg_arr_delay_ab") - col("avg_arr_delay_ba")
    )


def route_competition(flights: DataFrame) -> DataFrame:
    """Compute each route's Herfindahl index, and each airline's market share and mean delay versus competitors."""
    totals = (
        flights.dropna(subset=[*ROUTE, AIRLINE])
        .groupBy(*ROUTE, AIRLINE)
        .agg(*arrival_totals())
    )
    route_window = Window.partitionBy(*ROUTE)

    def sum_competitors(name: str) -> Column:
        return F.sum(name).over(route_window) - coalesce(name, lit(0))

    shares = totals.withColumn(
        "market_share", col("num_flights") / F.sum("num_flights").over(route_window)
    )
    return shares.select(
        *ROUTE,
        AIRLINE,
        "num_flights",
        "market_share",
        F.sum(col("market_share") ** 2).over(route_window).alias("concentration"),
        safe_divide("total_arr_delay", "timed_flights").alias("avg_arr_delay"),
        safe_divide(
            sum_competitors("total_arr_delay"), sum_competitors("timed_flights")
        ).alias("rivals_avg_arr_delay"),
    )


def route_launches_and_drops(flights: DataFrame, year: int) -> DataFrame:
    """Find the routes that each airline launched or dropped month over month in `year`.

    January has no previous month within the year, so changes run from February to December.
    """
    monthly = (
        flights.filter(
            col("flightdate").between(
                datetime.date(year, 1, 1), datetime.date(year, 12, 31)
            )
        )
        .dropna(subset=[AIRLINE, *ROUTE])
        .groupBy(AIRLINE, *ROUTE, F.month("flightdate").alias("month"))
        .agg(row_count().alias("num_flights"))
    )
    month = col("month")
    route_window = Window.partitionBy(AIRLINE, *ROUTE).orderBy(month)
    transitions = monthly.withColumns(
        {
            "launch": when(lag(month, default=0).over(route_window) < month - 1, month),
            "drop": when(
                lead(month, default=13).over(route_window) > month + 1, month + 1
            ),
        }
    )
    changes = transitions.unpivot(
        [AIRLINE, *ROUTE, "num_flights"],
        ["launch", "drop"],
        "change_kind",
        "changed_in",
    )
    return changes.dropna(subset=["changed_in"]).select(
        AIRLINE,
        *ROUTE,
        make_date(lit(year), "changed_in", lit(1)).alias("flight_month"),
        "change_kind",
        "num_flights",
    )
