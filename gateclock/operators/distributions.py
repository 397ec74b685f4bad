"""Delay distribution statistics: percentiles, histograms and confidence intervals.

Delays are whole minutes, so each group is pre-aggregated into a histogram of a few thousand bins before the shuffle,
regardless of its number of flights. Exact quantiles and moments are then computed from the histogram.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    try_element_at,
    when,
)

from gateclock.functions.measures import clamp, safe_divide, row_count, to_long
from gateclock.operators.routes import BUSY_ROUTE_THRESHOLD, filter_busy_routes
from gateclock.schema import AIRLINE, ROUTE


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's running sum of `count`, ordered by `value_col`, as `reached`, and its total as `size`."""
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy(value_col)),
            "size": F.sum("count").over(group_window),
        }
    )


def percentile_of(value_col: str, percentile: int) -> Column:
    """Aggregate `with_cumulative_counts` rows to the value at rank ceil(size * percentile / 100), uninterpolated."""
    return F.min(when(col("reached") * 100 >= col("size") * percentile, col(value_col)))


def route_delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the maximum of each route's arrival delays."""
    histogram = flights.dropna(subset=["arrdelay"]).groupBy(*ROUTE, "arrdelay").count()
    return (
        with_cumulative_counts(histogram, ROUTE, "arrdelay")
        .groupBy(*ROUTE)
        .agg(
            F.sum("count").alias("num_values"),
            *(
                percentile_of("arrdelay", percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max("arrdelay").alias("max_delay"),
        )
    )


def delay_histogram(
    flights: DataFrame, bin_width: int = 15, first_bin: int = -60, last_bin: int = 180
) -> DataFrame:
    """Bin each airline's arrival delays, keeping empty bins. Out-of-range delays are clamped to the outer bins."""
    delay = clamp("arrdelay", first_bin, last_bin)
    dense_histogram = (
        flights.dropna(subset=["arrdelay"])
        .groupBy(
            AIRLINE, (delay - pmod(delay - first_bin, bin_width)).alias("bin_start")
        )
        .count()
        .groupBy(AIRLINE)
        .agg(map_from_entries(collect_list(struct("bin_start", "count"))).alias("bins"))
        .withColumn(
            "bin_start", explode(lit(list(range(first_bin, last_bin + 1, bin_width))))
        )
        .withColumn("count", coalesce(try_element_at("bins", "bin_start"), lit(0)))
    )
    return with_cumulative_counts(dense_histogram, [AIRLINE], "bin_start").select(
        AIRLINE,
        "bin_start",
        col("count").alias("num_flights"),
        safe_divide("reached", "size").alias("cumulative_share"),
    )


def schedule_padding(flights: DataFrame, unimpeded_percentile: int = 10) -> DataFrame:
    """Compute the minutes each airline schedules beyond a route's unimpeded time.

    The unimpeded time is the `unimpeded_percentile` of actual elapsed times across all airlines on the route.
    """
    scheduled_minutes = to_long("crselapsedtime")
    actual_minutes = scheduled_minutes + col("arrdelay") - col("depdelay")
    histogram = (
        flights.dropna(subset=[*ROUTE, AIRLINE])
        .filter((scheduled_minutes > 0) & (actual_minutes > 0))
        .groupBy(*ROUTE, AIRLINE, actual_minutes.alias("actual"))
        .agg(
            row_count().alias("count"),
            F.sum(scheduled_minutes).alias("planned"),
            count_if(actual_minutes > scheduled_minutes).alias("overruns"),
        )
    )
    unimpeded_minutes = percentile_of("actual", unimpeded_percentile).over(
        Window.partitionBy(*ROUTE)
    )
    num_flights = F.sum("count")
    return (
        with_cumulative_counts(histogram, ROUTE, "actual")
        .withColumn("unimpeded", unimpeded_minutes)
        .groupBy(*ROUTE, AIRLINE)
        .agg(
            num_flights.alias("num_flights"),
            F.max("unimpeded").alias("unimpeded_minutes"),
            (
                F.sum(col("planned") - col("unimpeded") * col("count")) / num_flights
            ).alias("avg_padding"),
            (F.sum("overruns") / num_flights).alias("overrun_share"),
        )
    )


def _bootstrap_percentile(z: float) -> Column:
    """Approximate the bootstrap mean's percentile at z-score `z` using the Cornish-Fisher expansion (1937)."""
    n = col("num_values")
    variance = col("moment_2")
    skewness = safe_divide("moment_3", variance**1.5) / sqrt(n)
    excess_kurtosis = (safe_divide("moment_4", variance**2) - 3) / n
    adjusted_z = (
        z
        + skewness * (z**2 - 1) / 6
        + excess_kurtosis * (z**3 - 3 * z) / 24
        - skewness**2 * (2 * z**3 - 5 * z) / 36
    )
    estimate = col("avg_arr_delay") + coalesce(adjusted_z, lit(0)) * sqrt(variance / n)
    return least(greatest(estimate, col("least")), col("most"))


def route_delay_intervals(
    flights: DataFrame,
    confidence: float = 0.95,
    busy_threshold: int = BUSY_ROUTE_THRESHOLD,
    min_values: int = 30,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each busy route's mean arrival delay.

    The cumulants of a resampled mean follow exactly from the sample moments, so its percentiles come from a series
    expansion instead of simulation. This takes one pass, needs no random sampling and preserves the skewness
    caused by a long tail of delays.
    """
    delay, count = col("arrdelay"), col("count")
    # Sum in delay order so the floating-point moments are deterministic across runs.
    route_window = (
        Window.partitionBy(*ROUTE)
        .orderBy(delay)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    moments = {
        f"moment_{power}": safe_divide(
            F.sum(count * (delay - col("avg_arr_delay")) ** power).over(route_window),
            "num_values",
        )
        for power in (2, 3, 4)
    }
    route_stats = (
        flights.groupBy(*ROUTE, delay)
        .count()
        .withColumn(
            "num_values", F.sum(when(delay.isNotNull(), count)).over(route_window)
        )
        .withColumn(
            "avg_arr_delay",
            safe_divide(F.sum(count * delay).over(route_window), "num_values"),
        )
        .withColumns(moments)
        .groupBy(*ROUTE, "num_values", "avg_arr_delay", *moments)
        .agg(
            F.sum(count).alias("num_flights"),
            F.min(delay).alias("least"),
            F.max(delay).alias("most"),
        )
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        filter_busy_routes(route_stats, busy_threshold)
        .filter(col("num_values") >= min_values)
        .select(
            *ROUTE,
            "num_values",
            "avg_arr_delay",
            _bootstrap_percentile(-z).alias("ci_low"),
            _bootstrap_percentile(z).alias("ci_high"),
        )
    )
