"""Airport performance metrics: traffic, cancellations, hourly delays and disrupted days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    unix_date,
    weekday,
    when,
)

from gateclock.functions.clock import flight_month, scheduled_departure, scheduled_hour
from gateclock.functions.measures import (
    cancelled_count,
    is_cancelled,
    is_late,
    safe_divide,
    row_count,
    total,
)
from gateclock.functions.rows import explode_rows
from gateclock.schema import AIRLINE, ROUTE

# Cancellation codes used in the US on-time reports.
CANCELLATION_CODES = {"carrier": "A", "weather": "B", "nas": "C", "security": "D"}


def explode_route_endpoints(routes: DataFrame) -> DataFrame:
    """Explode each row into two, with origin and dest as `airport`. `departs` is true for the origin row."""
    return routes.select(
        "*",
        explode_rows(
            {"airport": col(endpoint), "departs": endpoint == "origin"}
            for endpoint in ROUTE
        ),
    )


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Return departure, arrival, destination and airline counts and mean delays for every origin or dest code."""

    def if_departure(name: str) -> Column:
        return when(col("departs"), col(name))

    def if_arrival(name: str) -> Column:
        return when(~col("departs"), col(name))

    totals = flights.groupBy(*ROUTE, AIRLINE).agg(
        row_count().alias("flights"),
        F.sum("depdelay").alias("dep_minutes"),
        F.count("depdelay").alias("dep_values"),
        F.sum("arrdelay").alias("arr_minutes"),
        F.count("arrdelay").alias("arr_values"),
    )
    return (
        explode_route_endpoints(totals)
        .groupBy("airport")
        .agg(
            total(if_departure("flights")).alias("departures"),
            total(if_arrival("flights")).alias("arrivals"),
            count_distinct(if_departure("dest")).alias("num_destinations"),
            count_distinct(if_departure(AIRLINE)).alias("num_airlines"),
            safe_divide(
                F.sum(if_departure("dep_minutes")), F.sum(if_departure("dep_values"))
            ).alias("avg_dep_delay"),
            safe_divide(
                F.sum(if_arrival("arr_minutes")), F.sum(if_arrival("arr_values"))
            ).alias("avg_arr_delay"),
        )
    )


def cancellation_reasons(flights: DataFrame) -> DataFrame:
    """Return the cancellation rate and cancellation counts by reason, per origin and month."""
    reason_counts = {
        f"by_{reason}": count_if(is_cancelled() & (col("cancellationcode") == code))
        for reason, code in CANCELLATION_CODES.items()
    }
    return flights.groupBy("origin", flight_month()).agg(
        row_count().alias("num_flights"),
        cancelled_count().alias("cancelled_flights"),
        (cancelled_count() / row_count()).alias("cancel_rate"),
        *(count.alias(name) for name, count in reason_counts.items()),
        (cancelled_count() - sum(reason_counts.values())).alias("by_unknown"),
    )


def hourly_delay_profile(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by origin, day of week (1 is Monday) and scheduled hour."""
    return (
        flights.filter(scheduled_departure().isNotNull())
        .groupBy(
            "origin",
            (weekday("flightdate") + 1).alias("day_of_week"),
            scheduled_hour().alias("dep_hour"),
        )
        .agg(
            row_count().alias("num_flights"),
            avg("depdelay").alias("avg_dep_delay"),
            safe_divide(count_if(is_late("depdelay")), F.count("depdelay")).alias(
                "late_share"
            ),
        )
    )


def disrupted_airport_days(
    flights: DataFrame,
    baseline_days: int = 28,
    min_disrupted_flights: int = 3,
    min_baseline_flights: int = 20,
    factor: int = 2,
) -> DataFrame:
    """Return the days when an origin's share of late or cancelled flights exceeded `factor` times its trailing baseline."""
    daily_counts = (
        flights.dropna(subset=["origin", "flightdate"])
        .groupBy("origin", "flightdate")
        .agg(
            row_count().alias("num_flights"),
            count_if(is_cancelled() | is_late()).alias("bad_flights"),
        )
    )
    baseline_window = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flightdate"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_with_baseline = daily_counts.withColumns(
        {
            "baseline_flights": F.sum("num_flights").over(baseline_window),
            "baseline_bad": F.sum("bad_flights").over(baseline_window),
        }
    )
    # Compare shares by cross-multiplying. Decimals keep the products exact where 64-bit integers would overflow.
    daily_disrupted = col("bad_flights").cast("decimal(19)")
    baseline_disrupted = col("baseline_bad").cast("decimal(19)")
    exceeds_threshold = (
        daily_disrupted * col("baseline_flights")
        > baseline_disrupted * col("num_flights") * factor
    )
    meets_min_counts = (col("bad_flights") >= min_disrupted_flights) & (
        col("baseline_flights") >= min_baseline_flights
    )
    return (
        daily_with_baseline.filter(meets_min_counts & exceeds_threshold)
        .withColumn(
            "baseline_bad_share", safe_divide("baseline_bad", "baseline_flights")
        )
        .drop("baseline_bad")
    )
