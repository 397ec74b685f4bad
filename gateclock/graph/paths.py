"""Shortest paths between airports, by hop count or earliest arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from gateclock.functions.clock import (
    actual_arrival,
    actual_departure,
    minute_to_timestamp,
)
from gateclock.graph.edges import filter_operated_flights
from gateclock.schema import AIRLINE, ROUTE
from gateclock.sources.scratch import materialize, materialize_with_metric


def fewest_hops(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of flights between each reachable pair of airports, per airline.

    Runs a breadth-first search from all airports at once. After the first few levels, the frontier is extended by
    known shortest paths instead of single routes, so a long chain takes a logarithmic number of iterations.
    """
    path_key = [AIRLINE, *ROUTE]
    routes = (
        filter_operated_flights(flights)
        .dropna(subset=[AIRLINE])
        .select(*path_key)
        .distinct()
        .withColumn("hops", lit(1))
    )
    frontier, max_hops = materialize_with_metric(routes, F.max("hops"))
    shortest_paths, depth = frontier, 1
    while max_hops == depth:
        stride = max(1, depth // 2)
        extensions = shortest_paths.filter(col("hops") <= stride).withColumnRenamed(
            "origin", "via"
        )
        new_paths = (
            frontier.filter(col("hops") == depth)
            .select(AIRLINE, "origin", col("dest").alias("via"))
            .join(extensions, [AIRLINE, "via"])
            .filter(col("origin") != col("dest"))
            .groupBy(*path_key)
            .agg((F.min("hops") + depth).alias("hops"))
            .join(shortest_paths, path_key, "left_anti")
        )
        frontier, max_hops = materialize_with_metric(new_paths, F.max("hops"))
        shortest_paths = shortest_paths.unionByName(frontier)
        depth += stride
    return shortest_paths


def earliest_arrival(
    flights: DataFrame, source_airport: str, min_connection_minutes: int = 45
) -> DataFrame:
    """Compute the earliest arrival at each airport from `source_airport` per day, using actual flight times.

    An itinerary may use any number of that day's flights. Each iteration expands only the airports whose arrival
    time just improved, until there are no further improvements.
    """
    legs = materialize(
        filter_operated_flights(flights)
        .select(
            "flightdate",
            *ROUTE,
            actual_departure().alias("leaves"),
            actual_arrival().alias("lands"),
        )
        .filter((col("lands") > col("leaves")) & (col("dest") != source_airport))
        .groupBy("flightdate", *ROUTE, "leaves")
        .agg(F.min("lands").alias("lands"))
    )
    arrival_key = ["flightdate", "dest"]
    direct_arrivals = (
        legs.filter(col("origin") == source_airport)
        .groupBy(*arrival_key)
        .agg(F.min("lands").alias("best"))
    )
    arrivals = materialize(direct_arrivals.withColumn("improved", lit(True)))
    while not (frontier := arrivals.filter("improved")).isEmpty():
        inbound = frontier.withColumnRenamed("dest", "origin")
        connections = legs.join(inbound, ["flightdate", "origin"]).filter(
            col("leaves") >= col("best") + min_connection_minutes
        )
        best_arrival = least(F.min("best"), F.min("lands"))
        arrivals = materialize(
            arrivals.unionByName(
                connections.select(*arrival_key, "lands"), allowMissingColumns=True
            )
            .groupBy(*arrival_key)
            .agg(
                best_arrival.alias("best"),
                (~best_arrival.eqNullSafe(F.min("best"))).alias("improved"),
            )
        )
    return arrivals.select(
        "flightdate",
        col("dest").alias("airport"),
        minute_to_timestamp("best").alias("arrival_time"),
    )
