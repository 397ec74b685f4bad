"""Query plans for graph analysis of the route network."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.graph import communities, components, pagerank, paths, storms
from gateclock.plans.fragments import (
    HAVERSINE_MILES,
    POSITIONS_CTE,
    SCHEDULED_CTE,
    TYPED_CTE,
    minutes_to_timestamp_sql,
)
from gateclock.plans.settings import MAIN_HUB
from gateclock.sources import tables

_OPERATED = "origin <> dest AND cancelled IS DISTINCT FROM 1"


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of operated flights.

    Unlike a departure count, PageRank gives more weight to inbound flights from important airports.
    """
    return pagerank.airport_pagerank(tables.flights(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to a community based on flight traffic.

    Most flights stay within a community, so disruptions tend to be contained there too.
    """
    return communities.airport_communities(tables.flights(spark, data_dir))


def fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in flights, between airports within each airline's network.

    This measures how well connected each network is.
    """
    return paths.fewest_hops(tables.flights(spark, data_dir))


FEWEST_HOPS_SQL = f"""
WITH RECURSIVE {TYPED_CTE},
edges AS (
    SELECT DISTINCT reporting_airline, origin, dest FROM typed WHERE {_OPERATED} AND reporting_airline IS NOT NULL
),
paths(reporting_airline, origin, dest, hops) USING KEY (reporting_airline, origin, dest) AS (
    SELECT *, 1 FROM edges
    UNION
    SELECT * FROM (
        SELECT DISTINCT paths.reporting_airline, paths.origin, edges.dest, hops + 1
        FROM paths JOIN edges ON paths.reporting_airline = edges.reporting_airline AND paths.dest = edges.origin
        WHERE paths.origin <> edges.dest
    ) ANTI JOIN recurring.paths USING (reporting_airline, origin, dest)
)
SELECT * FROM paths
"""


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of operated flights, per airline and day.

    Aircraft and crews cannot move between components on that day.
    """
    return components.daily_network_components(tables.flights(spark, data_dir))


DAILY_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {TYPED_CTE},
links AS (
    SELECT DISTINCT reporting_airline, flightdate, unnest([origin, dest]) AS airport, unnest([dest, origin]) AS other
    FROM typed WHERE {_OPERATED} AND reporting_airline IS NOT NULL AND flightdate IS NOT NULL
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reporting_airline, flightdate, reachable.airport, links.other
    FROM reachable JOIN links USING (reporting_airline, flightdate) WHERE reachable.other = links.airport
)
SELECT reporting_airline, flightdate, airport, min(other) AS component, count(*) AS component_size
FROM reachable GROUP BY ALL
"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival time at each airport from the main hub, per day.

    Uses actual flight times, so delays and cancellations reduce reachability.
    """
    return paths.earliest_arrival(tables.flights(spark, data_dir), MAIN_HUB)


EARLIEST_ARRIVAL_SQL = f"""
WITH RECURSIVE {SCHEDULED_CTE},
legs AS (
    SELECT flightdate, origin, dest, due + depdelay AS leaves, due + crselapsedtime + arrdelay AS lands
    FROM scheduled WHERE {_OPERATED} AND lands > leaves
),
journeys AS (
    SELECT flightdate, dest, lands FROM legs WHERE origin = '{MAIN_HUB}'
    UNION
    SELECT flightdate, legs.dest, legs.lands FROM journeys JOIN legs USING (flightdate)
    WHERE journeys.dest = legs.origin AND legs.leaves >= journeys.lands + 45
)
SELECT flightdate, dest AS airport, {minutes_to_timestamp_sql("min(lands)")} AS arrival_time
FROM journeys WHERE dest <> '{MAIN_HUB}' GROUP BY ALL
"""


def weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect storms by clustering weather-affected airport-days that are close in space and time."""
    return storms.weather_events(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir)
    )


WEATHER_EVENTS_SQL = f"""
WITH RECURSIVE {TYPED_CTE}, {POSITIONS_CTE},
bad AS (
    SELECT flightdate || ' ' || origin AS node, origin, flightdate, lat, lon,
           count(*) FILTER (cancelled = 1 AND cancellationcode = 'B' OR weatherdelay > 0) AS hit,
           count(*) FILTER (cancelled = 1 AND cancellationcode = 'B') AS grounded
    FROM typed LEFT JOIN positions ON origin = code WHERE node IS NOT NULL
    GROUP BY ALL HAVING hit >= 2 AND 5 * hit >= count(*)
),
links AS (
    SELECT a.node, b.node AS other FROM bad a JOIN bad b ON b.flightdate BETWEEN a.flightdate - 1 AND a.flightdate + 1
    WHERE a.origin = b.origin OR (a.lat + b.lat IS NOT NULL AND {HAVERSINE_MILES} <= 250)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.node, links.other FROM reachable JOIN links ON reachable.other = links.node
)
SELECT event, min(flightdate) AS first_day, max(flightdate) AS last_day, count(DISTINCT origin) AS num_airports,
       sum(hit)::BIGINT AS affected_flights, sum(grounded)::BIGINT AS cancelled_flights
FROM bad JOIN (SELECT node, min(other) AS event FROM reachable GROUP BY node) USING (node) GROUP BY event
"""
