"""Cluster weather-affected airport-days into regional weather events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_add,
    explode,
)

from gateclock.functions.measures import is_cancelled, row_count
from gateclock.graph.components import connected_components
from gateclock.graph.edges import to_bidirectional_edges
from gateclock.operators.airports import CANCELLATION_CODES
from gateclock.operators.maps import airports_within
from gateclock.sources.scratch import materialize


def _node_id(day: Column | str, airport: str) -> Column:
    return concat_ws(" ", day, airport)


def find_weather_days(
    flights: DataFrame, min_affected: int = 2, rate_denominator: int = 5
) -> DataFrame:
    """Find airport-days with at least `min_affected` weather-affected departures, at a rate >= 1 / `rate_denominator`."""
    is_weather_cancellation = is_cancelled() & (
        col("cancellationcode") == CANCELLATION_CODES["weather"]
    )
    return (
        flights.dropna(subset=["origin", "flightdate"])
        .groupBy(col("origin").alias("airport"), "flightdate")
        .agg(
            row_count().alias("flights"),
            count_if(is_weather_cancellation | (col("weatherdelay") > 0)).alias("hit"),
            count_if(is_weather_cancellation).alias("grounded"),
        )
        .filter(
            (col("hit") >= min_affected)
            & (col("hit") * rate_denominator >= col("flights"))
        )
    )


def weather_events(
    flights: DataFrame, airports: DataFrame, max_miles: float = 250
) -> DataFrame:
    """Return one row per weather event with its date range, airport count, and affected and cancelled flight counts.

    Each event is labelled by its first day and airport. Two airport-days from `find_weather_days` belong to the same
    event if they are at most one day and `max_miles` apart, so a moving front is tracked as one event. An airport
    without coordinates connects only to its own days.
    """
    weather_days = materialize(
        find_weather_days(flights).withColumn("node", _node_id("flightdate", "airport"))
    )
    self_pairs = weather_days.select(
        "airport", col("airport").alias("alternate")
    ).distinct()
    nearby_pairs = (
        airports_within(airports, max_miles).drop("miles_apart").unionByName(self_pairs)
    )
    edges = (
        weather_days.join(nearby_pairs, "airport")
        .withColumn("day", explode(array("flightdate", date_add("flightdate", 1))))
        .select(col("node").alias("origin"), _node_id("day", "alternate").alias("dest"))
        .join(weather_days.select(col("node").alias("dest")), "dest", "left_semi")
    )
    return (
        weather_days.join(connected_components(to_bidirectional_edges(edges)), "node")
        .groupBy(col("component").alias("event"))
        .agg(
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
            count_distinct("airport").alias("num_airports"),
            F.sum("hit").alias("affected_flights"),
            F.sum("grounded").alias("cancelled_flights"),
        )
    )
