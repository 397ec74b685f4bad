"""Aircraft rotation analysis: turnarounds and delay propagation between consecutive legs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
)

from gateclock.functions.clock import (
    minute_to_timestamp,
    scheduled_departure,
    time_bucket,
)
from gateclock.functions.measures import is_cancelled, row_count
from gateclock.operators.ranking import ascending, top_k_per_group
from gateclock.operators.sequences import with_previous
from gateclock.operators.sieve import sieved
from gateclock.sources.scratch import materialize_with_metric

_AIRCRAFT_DAY_KEY = ["tail_number", "day"]

# Far above a real aircraft's daily record count, and the highest window group limit Spark applies before a shuffle.
_SKEWED_DAY_THRESHOLD = 1000


def operated_legs(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights that have a tail number, with their scheduled departure as `minute`."""
    operated = flights.filter((col("tail_number") != "") & ~is_cancelled())
    return operated.withColumn("minute", scheduled_departure()).dropna(
        subset=["minute"]
    )


def _deduplicate_legs(legs: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Keep the first leg by `tie_break` per aircraft and departure minute, leaving at most 1,440 per aircraft-day."""
    return top_k_per_group(
        legs, [*_AIRCRAFT_DAY_KEY, "minute"], ascending(*tie_break), hashed=False
    )


def _with_inbound_leg(flights: DataFrame) -> DataFrame:
    tie_break = ["arrdelay", "depdelay", "origin", "dest", "crselapsedtime"]
    legs = operated_legs(flights).select("tail_number", "minute", *tie_break)
    return with_previous(legs, ["tail_number"], "minute", tie_break)


def _scheduled_ground_minutes() -> Column:
    return col("minute") - col("previous.minute") - col("previous.crselapsedtime")


def _actual_ground_minutes() -> Column:
    return _scheduled_ground_minutes() + col("depdelay") - col("previous.arrdelay")


def _turnaround_legs(flights: DataFrame) -> DataFrame:
    return _with_inbound_leg(flights).filter(col("origin") == col("previous.dest"))


def ground_intervals(flights: DataFrame) -> DataFrame:
    """Return the airport and the actual start and end minute of each turnaround."""
    departed_at = col("minute") + col("depdelay")
    return _turnaround_legs(flights).select(
        col("origin").alias("airport"),
        (departed_at - _actual_ground_minutes()).alias("start"),
        departed_at.alias("end"),
    )


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute scheduled and actual ground time before each leg departing from the aircraft's previous destination."""
    return _turnaround_legs(flights).select(
        "tail_number",
        minute_to_timestamp("minute").alias("dep_time"),
        col("origin").alias("airport"),
        col("previous.arrdelay").alias("inbound_arr_delay"),
        "depdelay",
        _scheduled_ground_minutes().alias("scheduled_ground_minutes"),
        _actual_ground_minutes().alias("actual_ground_minutes"),
    )


def rotation_breaks(flights: DataFrame) -> DataFrame:
    """Find legs that are inconsistent with the aircraft's previous leg.

    'overlap' means the leg departs before the previous one arrives, suggesting a wrong tail number or time.
    'elsewhere' means it departs from a different airport, so an intermediate flight was not reported.
    """
    airport_mismatch = col("origin") != col("previous.dest")
    problem = when(_actual_ground_minutes() < 0, "overlap").when(
        airport_mismatch, "elsewhere"
    )
    classified = _with_inbound_leg(flights).select(
        "tail_number",
        minute_to_timestamp("minute").alias("dep_time"),
        problem.alias("problem"),
        col("previous.dest").alias("last_landed_at"),
        "origin",
        _actual_ground_minutes().alias("actual_ground_minutes"),
    )
    return classified.dropna(subset=["problem"])


def _with_delay_chain_roots(distinct_legs: DataFrame) -> DataFrame:
    """Add `inherits`, which flags delay propagated from the day's previous leg, and `root`, the chain's first leg."""
    rotation_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY).orderBy("minute")
    inherits_delay = (col("lateaircraftdelay") > 0) & (
        col("origin") == lag("dest").over(rotation_window)
    )
    latest_root = last(
        when(~col("inherits"), struct("minute", "origin", "arrdelay")), ignorenulls=True
    )
    flagged = distinct_legs.withColumn("inherits", coalesce(inherits_delay, lit(False)))
    return flagged.withColumn(
        "root",
        latest_root.over(rotation_window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _late_aircraft_day_reports(legs: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Return records for aircraft-days with late-aircraft delay, partitioned and sorted for downstream windows.

    A skewed aircraft-day shuffles only enough records to be detected, and is reduced to one row flagged `is_crowded`.
    """
    day_window = Window.partitionBy(*_AIRCRAFT_DAY_KEY)
    is_skewed = row_count().over(day_window) == _SKEWED_DAY_THRESHOLD
    return (
        legs.withColumn(
            "report_no",
            row_number().over(day_window.orderBy("minute", *ascending(*tie_break))),
        )
        .filter(col("report_no") <= _SKEWED_DAY_THRESHOLD)
        .withColumns(
            {
                "is_crowded": is_skewed,
                "most_inherited": F.max("lateaircraftdelay").over(day_window),
            }
        )
        .filter(
            when(col("is_crowded"), col("report_no") == 1).otherwise(
                col("most_inherited") > 0
            )
        )
    )


def _legs_with_inherited_delay(flights: DataFrame) -> DataFrame:
    """Return the legs that inherit delay, each with the `root` leg of its chain.

    Non-skewed aircraft-days take one scan and one shuffle. Skewed ones, such as those with a placeholder tail number,
    are rescanned in full and deduplicated in parallel to one record per departure before their chains are built.
    """
    tie_break = ["arrdelay", "lateaircraftdelay", "origin", "dest"]
    output_cols = [*_AIRCRAFT_DAY_KEY, "root", "lateaircraftdelay"]
    legs = operated_legs(flights).select(
        "tail_number", time_bucket("minute").alias("day"), "minute", *tie_break
    )
    chains = _with_delay_chain_roots(
        _deduplicate_legs(_late_aircraft_day_reports(legs, tie_break), tie_break)
    )
    first_pass = chains.filter("inherits OR is_crowded").select(
        *output_cols, "is_crowded"
    )
    first_pass, has_skew = materialize_with_metric(first_pass, bool_or("is_crowded"))
    non_skewed = first_pass.filter("NOT is_crowded").select(*output_cols)
    if not has_skew:
        return non_skewed
    skewed_keys = first_pass.filter("is_crowded").select(*_AIRCRAFT_DAY_KEY)
    skewed_chains = _with_delay_chain_roots(
        _deduplicate_legs(sieved(legs, skewed_keys, _AIRCRAFT_DAY_KEY), tie_break)
    )
    # Use an inner join: Spark would push a semi join below the windows, sending a whole skewed day to one task.
    return non_skewed.unionByName(
        skewed_chains.filter("inherits")
        .join(skewed_keys, _AIRCRAFT_DAY_KEY)
        .select(*output_cols)
    )


def knock_on_delay_chains(flights: DataFrame) -> DataFrame:
    """Return the root leg of each late-aircraft delay chain, with its downstream leg count and total delay minutes.

    Chains do not span days, so each aircraft-day is processed independently.
    """
    return (
        _legs_with_inherited_delay(flights)
        .groupBy(
            "tail_number",
            minute_to_timestamp("root.minute").alias("root_dep_time"),
            col("root.origin").alias("root_origin"),
            col("root.arrdelay").alias("root_arr_delay"),
        )
        .agg(
            row_count().alias("knock_on_legs"),
            F.sum("lateaircraftdelay").alias("knock_on_minutes"),
        )
    )


def aircraft_status(flights: DataFrame) -> DataFrame:
    """Return each aircraft's leg count, air time, and latest destination and delay. Supports streaming input."""
    status = (
        operated_legs(flights)
        .groupBy("tail_number")
        .agg(
            row_count().alias("num_legs"),
            F.sum("airtime").alias("air_minutes"),
            F.max(struct("minute", "dest", "arrdelay")).alias("last"),
        )
    )
    return status.select(
        "tail_number",
        "num_legs",
        "air_minutes",
        minute_to_timestamp("last.minute").alias("last_dep_time"),
        col("last.dest").alias("last_dest"),
        col("last.arrdelay").alias("last_arr_delay"),
    )
