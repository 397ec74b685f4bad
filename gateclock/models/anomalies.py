"""Rank flight records by how far their time metrics deviate from the route baseline.

The baseline is the median. Deviations are scaled by the spread from the median to the 5th percentile for values
below it, or to the 95th for values above it. This keeps the long tail of ordinary delays from masking outliers such
as an impossibly early arrival.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from gateclock.functions.measures import to_long
from gateclock.operators.distributions import with_cumulative_counts, percentile_of
from gateclock.schema import FLIGHT_KEY, ROUTE
from gateclock.sources.scratch import materialize

SIGNALS = ("depdelay", "arrdelay", "taxiout", "airtime", "crselapsedtime", "taxi_in")

_MIN_SPREAD_MINUTES = 5


def _compute_baselines(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's value count and a `norm` struct with its median and its lower and upper spreads."""
    p5, median, p95 = (percentile_of("value", percent) for percent in (5, 50, 95))
    min_spread = lit(_MIN_SPREAD_MINUTES)
    baseline = struct(
        median.alias("middle"),
        greatest(median - p5, min_spread).alias("below"),
        greatest(p95 - median, min_spread).alias("above"),
    )
    return (
        with_cumulative_counts(histogram, group_cols, "value")
        .groupBy(*group_cols)
        .agg(F.max("size").alias("size"), baseline.alias("norm"))
    )


def _compute_route_baselines(
    flight_signals: DataFrame, min_route_values: int
) -> DataFrame:
    """Return one row per `route` with <signal>_middle, <signal>_below and <signal>_above columns.

    Falls back to the network baseline when a route has fewer than `min_route_values` values for a signal.
    """
    histogram = materialize(
        flight_signals.unpivot("route", list(SIGNALS), "signal", "value")
        .dropna(subset=["value"])
        .groupBy("route", "signal", "value")
        .count()
    )
    network_histogram = histogram.groupBy("signal", "value").agg(
        F.sum("count").alias("count")
    )
    network_baselines = _compute_baselines(network_histogram, ["signal"]).select(
        "signal", col("norm").alias("network_norm")
    )
    baseline = when(col("size") >= min_route_values, col("norm")).otherwise(
        col("network_norm")
    )
    return (
        _compute_baselines(histogram, ["route", "signal"])
        .join(broadcast(network_baselines), "signal")
        .select("route", "signal", baseline.alias("norm"))
        .groupBy("route")
        .pivot("signal", list(SIGNALS))
        .agg(
            *(
                F.max(f"norm.{field}").alias(field)
                for field in ("middle", "below", "above")
            )
        )
    )


def _scaled_deviation(signal: str) -> Column:
    deviation = col(signal) - col(f"{signal}_middle")
    return greatest(
        deviation / col(f"{signal}_above"), -deviation / col(f"{signal}_below")
    )


def score_flight_anomalies(flights: DataFrame, min_route_values: int = 30) -> DataFrame:
    """Return every record with its anomaly_rank, anomaly_score and most anomalous signal.

    The score is log2(1 + scaled deviation): 1 is the edge of the normal range, and each additional point roughly
    doubles the deviation. taxi_in is derived as gate-to-gate time minus taxi-out and air time, so it exposes
    inconsistent time fields.
    """
    taxi_in = (
        to_long("crselapsedtime")
        + col("arrdelay")
        - col("depdelay")
        - col("taxiout")
        - col("airtime")
    )
    # Hash the route into a single key for fast, null-safe grouping and joins.
    route_key = xxhash64(*ROUTE, isnull("dest")).alias("route")
    signal_cols = (to_long(name).alias(name) for name in SIGNALS)
    flight_signals = flights.withColumn("taxi_in", taxi_in).select(
        *FLIGHT_KEY, route_key, *signal_cols
    )
    max_deviation = array_max("distances")
    top_signal_index = (array_position("distances", max_deviation) - 1).cast("int")
    scored = (
        flight_signals.join(
            materialize(_compute_route_baselines(flight_signals, min_route_values)),
            "route",
            "left",
        )
        .withColumn("distances", array(*map(_scaled_deviation, SIGNALS)))
        .withColumns(
            {
                "points": floor(log2(1 + coalesce(max_deviation, lit(0))) * 1000),
                "oddest": top_signal_index,
            }
        )
    )
    anomaly_details = materialize(
        scored.select(
            "points",
            *FLIGHT_KEY,
            get(lit(list(SIGNALS)), "oddest").alias("oddest_signal"),
            get(array(*SIGNALS), "oddest").alias("observed_minutes"),
            get(array(*(f"{signal}_middle" for signal in SIGNALS)), "oddest").alias(
                "normal_minutes"
            ),
        )
    )
    # Scores are below 36 and have three decimals, so there are at most 36,000 distinct values to rank and broadcast.
    rank = F.sum("count").over(Window.orderBy(desc("points"))) - col("count") + 1
    score = (col("points") / 1000).alias("anomaly_score")
    ranks = (
        anomaly_details.groupBy("points")
        .count()
        .select("points", rank.alias("anomaly_rank"), score)
    )
    return broadcast(ranks).join(anomaly_details, "points").drop("points")
