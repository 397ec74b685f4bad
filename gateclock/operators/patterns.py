"""Frequent pattern mining for flight attributes associated with a high late-arrival rate.

A pattern is a row of attribute values, with null as a wildcard. Flights are aggregated by all attributes, then cubed
in two stages: by airline and route, then by time. Groups with too little support are pruned before the second stage.
"""

import functools
import operator
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count_if,
    explode,
    floor,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from gateclock.functions.clock import scheduled_hour
from gateclock.functions.measures import is_late, row_count
from gateclock.operators.sieve import sieved
from gateclock.schema import AIRLINE, ROUTE
from gateclock.sources.scratch import materialize, materialize_with_metric

_SERVICE_ATTRIBUTES = [AIRLINE, *ROUTE]
_TIME_ATTRIBUTES = ["month_no", "day_of_week", "day_part"]
ATTRIBUTES = [*_SERVICE_ATTRIBUTES, *_TIME_ATTRIBUTES]


def _expand_grouping_sets(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of its non-null `attributes`, setting the others to null."""
    in_subset = {
        name: bit_get("subset", lit(bit)) == 1 for bit, name in enumerate(attributes)
    }
    is_valid = functools.reduce(
        operator.and_,
        (~included | col(name).isNotNull() for name, included in in_subset.items()),
    )
    return (
        df.withColumn(
            "subset", explode(sequence(lit(0), lit(2 ** len(attributes) - 1)))
        )
        .filter(is_valid)
        .withColumns(
            {name: when(included, col(name)) for name, included in in_subset.items()}
        )
    )


def _cube_counts(counts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("num_flights", "late_flights"))
    return _expand_grouping_sets(counts, attributes).groupBy(*ATTRIBUTES).agg(*sums)


def _as_decimal(column: str) -> Column:
    return col(column).cast("decimal(19)")


def late_flight_patterns(
    flights: DataFrame,
    support_threshold: int = 100,
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find patterns with over `support_threshold` flights and at least `min_lift` times the overall late rate.

    Redundant patterns are pruned: a pattern is returned only if its late rate is strictly higher than that of every
    proper subset of its values. Flights without a scheduled departure or an arrival delay are ignored.
    """
    time_exprs = (
        month("flightdate"),
        weekday("flightdate") + 1,
        floor(scheduled_hour() / 6).cast("int"),
    )
    base_counts = (
        flights.withColumns(dict(zip(_TIME_ATTRIBUTES, time_exprs)))
        .dropna(subset=[*_TIME_ATTRIBUTES, "arrdelay"])
        .groupBy(*ATTRIBUTES)
        .agg(
            row_count().alias("num_flights"), count_if(is_late()).alias("late_flights")
        )
    )
    service_cube = _cube_counts(base_counts, _SERVICE_ATTRIBUTES).withColumn(
        "ever", F.sum("num_flights").over(Window.partitionBy(*_SERVICE_ATTRIBUTES))
    )
    frequent = _cube_counts(
        service_cube.filter(col("ever") > support_threshold), _TIME_ATTRIBUTES
    ).filter(col("num_flights") > support_threshold)
    # The all-wildcard pattern matches every flight, so the maximum counts are the grand totals.
    max_counts = struct(F.max("num_flights"), F.max("late_flights"))
    frequent, (total_flights, total_late) = materialize_with_metric(
        frequent, max_counts
    )

    numerator = _as_decimal("late_flights") * (total_flights or 0)
    denominator = _as_decimal("num_flights") * (total_late or 0)
    meets_min_lift = (denominator > 0) & (
        numerator * min_lift.denominator >= denominator * min_lift.numerator
    )
    lift = try_divide(numerator.cast("double"), denominator.cast("double"))
    candidates = materialize(
        frequent.filter(meets_min_lift).withColumns(
            {"lift": lift, "pattern": struct(*ATTRIBUTES)}
        )
    )
    # An ancestor with an equal or higher late rate also meets `min_lift`, so comparing candidates is sufficient.
    ancestors = candidates.select("pattern", "num_flights", "late_flights").toDF(
        "rival", "its_num", "its_late"
    )
    subpatterns = _expand_grouping_sets(candidates, ATTRIBUTES).withColumn(
        "rival", struct(*ATTRIBUTES)
    )
    # Force sort-merge joins: Spark sizes the up to 64 rows per pattern by the compressed file and would broadcast them.
    redundant = (
        sieved(subpatterns, ancestors, ["rival"])
        .filter(col("rival") != col("pattern"))
        .join(ancestors.hint("merge"), "rival")
        .filter(
            _as_decimal("its_late") * col("num_flights")
            >= _as_decimal("late_flights") * col("its_num")
        )
    )
    return candidates.join(
        redundant.select("pattern").hint("merge"), "pattern", "left_anti"
    ).drop("pattern")
