"""Query plans for maps, joining flights to the airport coordinate lookup table."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.models import positions
from gateclock.operators import maps, routes
from gateclock.plans.fragments import (
    CANCELLED_COUNT,
    HAVERSINE_MILES,
    POSITIONS_CTE,
    TYPED_CTE,
)
from gateclock.sources import tables


def count_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per origin, including origins missing from the lookup table."""
    return maps.count_by_origin(tables.read_raw_flights(spark, data_dir))


COUNT_BY_ORIGIN_SQL = (
    "SELECT origin, count(*) AS num_flights FROM flights GROUP BY origin"
)


def with_marker_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a map marker radius column to the per-origin flight counts."""
    return maps.with_marker_radius(count_by_origin(spark, data_dir))


WITH_MARKER_RADIUS_SQL = (
    f"SELECT *, num_flights AS radius_scaled FROM ({COUNT_BY_ORIGIN_SQL})"
)


def join_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each route's mean delay and flight count to its destination coordinates."""
    return maps.join_coordinates(
        routes.route_delays(tables.flights(spark, data_dir)),
        tables.airports(spark, data_dir),
        key="dest",
    )


JOIN_COORDINATES_SQL = f"""
WITH {TYPED_CTE}
SELECT * FROM (SELECT origin, dest, avg(arrdelay) AS avg_arr_delay, count(*) AS num_flights FROM typed GROUP BY ALL)
JOIN airports ON dest = iata_code
"""


def departure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker for each origin, sized by departure count.

    Origins missing from the lookup table are dropped. The result is empty if the lookup table does not exist.
    """
    return maps.departure_map(
        tables.read_raw_flights(spark, data_dir),
        tables.read_optional_airports(spark, data_dir),
    )


DEPARTURE_MAP_SQL = f"""
SELECT *, num_flights AS radius_scaled FROM ({COUNT_BY_ORIGIN_SQL}) JOIN airports ON origin = iata_code
"""


def departure_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure counts and delays into two-degree grid cells.

    Cells show regional totals where markers for neighbouring airports would overlap.
    """
    return maps.departure_heat_grid(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir)
    )


DEPARTURE_HEAT_GRID_SQL = f"""
WITH {TYPED_CTE}, {POSITIONS_CTE}
SELECT (floor(lat / 2) * 2)::INTEGER AS cell_lat, (floor(lon / 2) * 2)::INTEGER AS cell_lon,
       count(DISTINCT origin) AS num_airports, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
       avg(depdelay) AS avg_dep_delay
FROM typed JOIN positions ON origin = code GROUP BY ALL
"""


def route_map_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map arc for each route, with its endpoint coordinates and great-circle distance.

    A high wrong_distances count indicates an error in either the reported distances or the lookup table.
    """
    return maps.route_map_arcs(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir)
    )


ROUTE_MAP_ARCS_SQL = f"""
WITH {TYPED_CTE}, {POSITIONS_CTE}
SELECT origin, dest, a.lat AS origin_lat, a.lon AS origin_lon, b.lat AS dest_lat, b.lon AS dest_lon,
       {HAVERSINE_MILES} AS great_circle_miles, count(*) AS num_flights, avg(arrdelay) AS avg_arr_delay,
       count(*) FILTER (abs(distance - {HAVERSINE_MILES}) > 10) AS wrong_distances
FROM typed JOIN positions a ON origin = a.code JOIN positions b ON dest = b.code WHERE origin <> dest GROUP BY ALL
"""


def alternate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of origins within 100 miles, with their shared destination count and mean departure delays.

    This shows travellers whether a nearby airport has better on-time performance.
    """
    return maps.alternate_airports(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir)
    )


ALTERNATE_AIRPORTS_SQL = f"""
WITH {TYPED_CTE}, {POSITIONS_CTE},
origins AS (
    SELECT code, lat, lon, avg(depdelay) AS delay, list(DISTINCT dest) AS served
    FROM typed JOIN positions ON origin = code GROUP BY ALL
)
SELECT a.code AS airport, b.code AS alternate, {HAVERSINE_MILES} AS miles_apart,
       list_count(list_intersect(a.served, b.served)) AS shared_destinations,
       a.delay AS avg_dep_delay, b.delay AS alternate_avg_dep_delay
FROM origins a JOIN origins b ON a.code <> b.code WHERE miles_apart <= 100
"""


def locate_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing airport coordinates from reported flight distances."""
    return positions.locate_missing_airports(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir)
    )
