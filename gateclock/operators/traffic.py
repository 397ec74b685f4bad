"""Flight concurrency metrics. Flights are pre-aggregated per minute to avoid a self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    sequence,
    struct,
    when,
)

from gateclock.functions.clock import (
    MINUTES_PER_DAY,
    actual_arrival,
    actual_departure,
    minute_to_timestamp,
    time_bucket,
)
from gateclock.functions.measures import is_cancelled, safe_divide, row_count, total
from gateclock.functions.rows import explode_rows
from gateclock.operators.rotations import ground_intervals
from gateclock.operators.sequences import with_centered_rolling_sum
from gateclock.schema import AIRLINE


def airport_congestion(flights: DataFrame, radius_minutes: int = 15) -> DataFrame:
    """Return mean taxi-out time by origin and number of other departures up to `radius_minutes` before or after."""
    per_minute = (
        flights.filter(~is_cancelled())
        .withColumn("minute", actual_departure())
        .dropna(subset=["origin", "minute"])
        .groupBy("origin", "minute")
        .agg(
            row_count().alias("flights"),
            F.sum("taxiout").alias("taxi_minutes"),
            count("taxiout").alias("taxied"),
        )
    )
    return (
        with_centered_rolling_sum(
            per_minute, ["origin"], "minute", "flights", radius_minutes
        )
        .groupBy("origin", (col("nearby_total") - 1).alias("nearby_departures"))
        .agg(
            F.sum("flights").alias("num_flights"),
            safe_divide(F.sum("taxi_minutes"), F.sum("taxied")).alias("avg_taxi_out"),
        )
    )


def daily_peaks(
    intervals: DataFrame, group_key: str, from_midnight: bool = False
) -> DataFrame:
    """Return peak concurrency at interval start times, and when it first occurs, per `group_key` and UTC date.

    Intervals are half-open, [`start`, `end`), in minutes. A sweep line adds one at each start and subtracts one at
    each end. The running sum is computed within each day, and intervals still open at midnight are then carried over
    from the previous days' totals. With `from_midnight`, midnight is also a candidate for the peak, even on days
    when no interval starts or ends.
    """
    events = explode_rows(
        [{"minute": col("start"), "step": 1}, {"minute": col("end"), "step": -1}]
    )
    per_minute = (
        intervals.filter(col("end") > col("start"))
        .select(group_key, events)
        .groupBy(group_key, "minute")
        .agg(F.sum("step").alias("change"), bool_or(col("step") > 0).alias("has_start"))
        .withColumn("day", time_bucket("minute"))
    )
    running_sum = F.sum("change").over(
        Window.partitionBy("day", group_key).orderBy("minute")
    )
    peak_candidate = struct("level", (-col("minute")).alias("earliness"))
    per_day = (
        per_minute.withColumn("level", running_sum)
        .groupBy("day", group_key)
        .agg(
            F.sum("change").alias("change"),
            F.max(when(col("has_start"), peak_candidate)).alias("peak"),
            total(when(col("minute") % MINUTES_PER_DAY == 0, col("change"))).alias(
                "first_change"
            ),
        )
    )
    cross_day_window = Window.partitionBy(group_key).orderBy("day")
    days = per_day.withColumn(
        "at_midnight", F.sum("change").over(cross_day_window) - col("change")
    )
    if from_midnight:
        days = _with_midnight_carryover(
            days.withColumn("next_day", lead("day").over(cross_day_window))
        )
    return days.select(
        group_key,
        date_from_unix_date("day").alias("date"),
        (col("at_midnight") + col("peak.level")).alias("peak"),
        minute_to_timestamp(-col("peak.earliness")).alias("peak_time"),
    ).filter("peak > 0")


def _with_midnight_carryover(days: DataFrame) -> DataFrame:
    """Fill in days that have open intervals but no events, and include midnight as a candidate for each day's peak."""
    day = col("day")
    end_of_day_count = col("at_midnight") + col("change")
    covered_day = explode(
        sequence(day, when(end_of_day_count > 0, col("next_day") - 1).otherwise(day))
    )
    has_events = col("covered") == day
    midnight_delta = when(has_events, col("first_change")).otherwise(0)
    midnight_candidate = struct(
        midnight_delta.alias("level"),
        (-col("covered") * MINUTES_PER_DAY).alias("earliness"),
    )
    return days.withColumn("covered", covered_day).withColumns(
        {
            "day": col("covered"),
            "at_midnight": when(has_events, col("at_midnight")).otherwise(
                end_of_day_count
            ),
            "peak": greatest(when(has_events, col("peak")), midnight_candidate),
        }
    )


def peak_flights_under_way(flights: DataFrame) -> DataFrame:
    """Return each airline's `daily_peaks` of concurrent flights, measured gate to gate."""
    intervals = flights.filter(~is_cancelled()).withColumns(
        {"start": actual_departure(), "end": actual_arrival()}
    )
    return daily_peaks(intervals, AIRLINE).withColumnsRenamed(
        {"date": "start_date", "peak": "peak_flights"}
    )


def peak_aircraft_on_ground(flights: DataFrame) -> DataFrame:
    """Return each airport's `daily_peaks` of aircraft on the ground between flights, including overnight stays."""
    peaks = daily_peaks(ground_intervals(flights), "airport", from_midnight=True)
    return peaks.withColumnsRenamed({"date": "ground_date", "peak": "peak_aircraft"})
