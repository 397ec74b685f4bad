"""Performance metrics for airlines and their scheduled services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    least,
    lit,
    rank,
    row_number,
    sqrt,
    weekday,
    when,
)

from gateclock.functions.clock import flight_month, month_index, scheduled_departure
from gateclock.functions.measures import (
    cancelled_count,
    has_flight_key,
    is_cancelled,
    is_late,
    safe_divide,
    row_count,
    total,
    to_long,
)
from gateclock.functions.rows import array_of_structs
from gateclock.operators.ranking import top_k_per_group, descending_with_tie_break
from gateclock.schema import AIRLINE, CAUSES, FLIGHT_NUMBER, ROUTE, SERVICE


def _on_time_rate() -> Column:
    """Return an aggregate for the share of flights that were not cancelled, late or missing an arrival delay."""
    return (count_if(~is_late() & ~is_cancelled()) / row_count()).alias("on_time_rate")


def airline_scorecard(flights: DataFrame) -> DataFrame:
    """Summarize volume, cancellations, diversions and delays per airline, ranked by on-time rate."""
    scorecards = flights.groupBy(AIRLINE).agg(
        row_count().alias("num_flights"),
        cancelled_count().alias("cancelled_flights"),
        count_if(col("diverted") == 1).alias("diverted_flights"),
        avg("depdelay").alias("avg_dep_delay"),
        avg("arrdelay").alias("avg_arr_delay"),
        _on_time_rate(),
    )
    # The unpartitioned window is safe: it has one row per two-character airline code, regardless of flight volume.
    return scorecards.withColumn(
        "on_time_rank", rank().over(Window.orderBy(desc("on_time_rate")))
    )


def airline_cause_shares(flights: DataFrame) -> DataFrame:
    """Return affected flights, delay minutes and share of total delay minutes per airline, month and cause."""
    cause_stats = array_of_structs(
        {
            "cause": label,
            "affected_flights": count_if(col(column) > 0),
            "total_minutes": F.sum(column),
            "avg_minutes": avg(column),
        }
        for label, column in CAUSES.items()
    )
    all_minutes = sum(total(column) for column in CAUSES.values())
    return (
        flights.groupBy(AIRLINE, flight_month())
        .agg(cause_stats.alias("causes"), all_minutes.alias("all_minutes"))
        .select(AIRLINE, "flight_month", inline("causes"), "all_minutes")
        .withColumn("cause_share", safe_divide("total_minutes", "all_minutes"))
        .drop("all_minutes")
    )


def delay_recovery_by_distance(
    flights: DataFrame, band_miles: int = 250, last_band_start: int = 2500
) -> DataFrame:
    """Measure how much delay late departures recover en route, per airline and distance band."""
    band_start = least(
        col("distance") - col("distance") % band_miles, lit(last_band_start)
    )
    return (
        flights.filter(
            is_late("depdelay") & col("arrdelay").isNotNull() & (col("distance") > 0)
        )
        .groupBy(AIRLINE, band_start.alias("band_start"))
        .agg(
            row_count().alias("num_flights"),
            avg("depdelay").alias("avg_dep_delay"),
            avg(to_long("depdelay") - col("arrdelay")).alias("avg_minutes_recovered"),
            (count_if(~is_late()) / row_count()).alias("recovered_share"),
        )
    )


def delay_change_attribution(flights: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in mean arrival delay into per-airline effects, in minutes.

    performance_effect comes from a change in the airline's own mean delay, and mix_effect from a change in its share
    of flights while its mean differs from the network's. Each month's effects sum exactly to its network_change.
    """
    valid_flights = flights.dropna(subset=["flightdate", "arrdelay"])
    monthly_stats = valid_flights.groupBy(flight_month(), AIRLINE).agg(
        row_count().alias("flights"), avg("arrdelay").alias("mean")
    )
    month_window = Window.partitionBy("flight_month")
    month_offsets = {"then": 1, "now": 0}

    def pivot_by_period(name: str) -> list[Column]:
        return [
            F.max(when(col("age") == offset, col(name))).alias(f"{name}_{period}")
            for period, offset in month_offsets.items()
        ]

    month_over_month = (
        monthly_stats.withColumn(
            "share", col("flights") / F.sum("flights").over(month_window)
        )
        .withColumn("age", explode(lit(list(month_offsets.values()))))
        .groupBy(add_months("flight_month", "age").alias("flight_month"), AIRLINE)
        .agg(*pivot_by_period("share"), *pivot_by_period("mean"))
        .fillna(0.0, ["share_then", "share_now"])
        .withColumns(
            {
                f"network_{period}": expr(f"sum(share_{period} * mean_{period})").over(
                    month_window
                )
                for period in month_offsets
            }
        )
        .dropna(subset=["network_then", "network_now"])
    )
    # If an airline flew in only one of the two months, use that month's mean for both.
    previous_mean = coalesce("mean_then", "mean_now")
    current_mean = coalesce("mean_now", "mean_then")
    excess_delay = (
        previous_mean + current_mean - col("network_then") - col("network_now")
    ) / 2
    return month_over_month.select(
        "flight_month",
        AIRLINE,
        (col("network_now") - col("network_then")).alias("network_change"),
        (
            (col("share_then") + col("share_now")) / 2 * (current_mean - previous_mean)
        ).alias("performance_effect"),
        ((col("share_now") - col("share_then")) * excess_delay).alias("mix_effect"),
    )


def most_reliable_flights(flights: DataFrame, k: int = 3, z: float = 1.96) -> DataFrame:
    """Return the top `k` services per route by on-time reliability.

    reliability is the lower bound of the Wilson score interval for the on-time rate at `z` standard errors, so a
    good rate over many flights outranks a perfect rate over only a few.
    """
    n = col("num_flights")
    rate = col("on_time_rate")
    lower_bound = (
        rate + z**2 / (2 * n) - z * sqrt((rate * (1 - rate) + z**2 / (4 * n)) / n)
    ) / (1 + z**2 / n)
    services = (
        flights.dropna(subset=list(SERVICE))
        .groupBy(*ROUTE, AIRLINE, FLIGHT_NUMBER)
        .agg(row_count().alias("num_flights"), _on_time_rate())
        .withColumn("reliability", when(rate > 0, lower_bound).otherwise(0.0))
    )
    return top_k_per_group(
        services,
        ROUTE,
        descending_with_tie_break("reliability", [AIRLINE, FLIGHT_NUMBER]),
        k,
        "choice",
    )


def derive_timetable(flights: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Derive a timetable with one row per service, departure time and operating period, including its weekdays.

    A period ends when the departure time is unused for more than `max_gap_days`. weekdays uses standard timetable
    notation, such as '1234567' for daily or '1...5..' for Mondays and Fridays.
    """
    slot_cols = [*SERVICE, "crsdeptime"]
    slot_window = Window.partitionBy(*slot_cols).orderBy("flightdate")
    is_new_period = (
        datediff("flightdate", lag("flightdate").over(slot_window)) > max_gap_days + 1
    )
    weekdays = [
        when(bool_or(weekday("flightdate") == day), str(day + 1)).otherwise(".")
        for day in range(7)
    ]
    return (
        flights.filter(has_flight_key() & scheduled_departure().isNotNull())
        .groupBy(*slot_cols, "flightdate")
        .count()
        .withColumn("resumes", is_new_period)
        .withColumn("period", count_if("resumes").over(slot_window))
        .groupBy(*slot_cols, "period")
        .agg(
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
            concat(*weekdays).alias("weekdays"),
            F.sum("count").alias("num_flights"),
        )
        .drop("period")
    )


def chronically_delayed_flights(
    flights: DataFrame, min_flights: int = 10, delay_threshold: int = 30
) -> DataFrame:
    """Return the months in which most of a service's flights were cancelled or over `delay_threshold` minutes late.

    streak_months is the running count of consecutive qualifying months for the service.
    """
    is_disrupted = is_cancelled() | (col("arrdelay") > delay_threshold)
    chronic_months = (
        flights.dropna(subset=[*SERVICE, "flightdate"])
        .groupBy(*SERVICE, flight_month())
        .agg(
            row_count().alias("num_flights"),
            count_if(is_disrupted).alias("bad_flights"),
        )
        .filter(
            (col("num_flights") >= min_flights)
            & (col("bad_flights") * 2 > col("num_flights"))
        )
    )
    # Gaps and islands: month index minus row number is constant across consecutive months, so it identifies a streak.
    streak_id = month_index("flight_month") - row_number().over(
        Window.partitionBy(*SERVICE).orderBy("flight_month")
    )
    streak_window = Window.partitionBy(*SERVICE, "streak").orderBy("flight_month")
    streaks = chronic_months.withColumn("streak", streak_id)
    return streaks.withColumn("streak_months", row_number().over(streak_window)).drop(
        "streak"
    )
