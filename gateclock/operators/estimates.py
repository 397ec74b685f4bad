"""Single-pass approximate aggregations that keep little state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from gateclock.functions.clock import flight_month
from gateclock.functions.measures import row_count
from gateclock.schema import ROUTE


def approx_delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate arrival delay percentiles per origin and month, with a relative rank error of at most 1/`accuracy`."""
    quantiles = percentile_approx(
        "arrdelay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        flights.dropna(subset=["arrdelay"])
        .groupBy("origin", flight_month())
        .agg(row_count().alias("num_values"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def approx_active_aircraft(flights: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate the distinct aircraft count per origin and month, plus a total per origin with a null month.

    The total merges the monthly HyperLogLog sketches. The default precision gives an error of about 1%.
    """
    monthly = (
        flights.dropna(subset=["origin", "flightdate"])
        .filter(col("tail_number") != "")
        .groupBy("origin", flight_month())
        .agg(
            row_count().alias("flights"),
            hll_sketch_agg("tail_number", precision_bits).alias("aircraft"),
        )
    )
    return monthly.groupingSets(
        [["origin", "flight_month"], ["origin"]], "origin", "flight_month"
    ).agg(
        F.sum("flights").alias("num_flights"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("num_aircraft"),
    )


def busiest_routes(flights: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the routes that account for at least 1/`share_denominator` of all flights.

    A task's per-route counters use no more memory than a frequent-items sketch of the required accuracy would, and
    they merge in parallel, so est_flights is an exact count.
    """
    route_counts = (
        flights.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(row_count().alias("est_flights"))
    )
    with_total = route_counts.withColumn(
        "total_flights", route_counts.agg(F.sum("est_flights")).scalar()
    )
    return with_total.filter(
        col("est_flights") * share_denominator >= col("total_flights")
    )
