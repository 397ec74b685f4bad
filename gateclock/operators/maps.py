"""Geospatial flight aggregations for maps.

Flights are always aggregated by airport or route before joining the airport lookup. There are no broadcast hints:
Spark broadcasts the lookup automatically when it is small enough.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, struct, when

from gateclock.functions.geo import great_circle_miles, is_position, spatial_grid_cell
from gateclock.functions.measures import (
    arrival_totals,
    cancelled_count,
    safe_divide,
    row_count,
    total,
)
from gateclock.schema import AIRPORTS, ROUTE, empty_dataframe, require_columns
from gateclock.sources.scratch import materialize


def count_by_origin(flights: DataFrame) -> DataFrame:
    """Count flights per origin, including cancelled flights."""
    return flights.groupBy("origin").agg(row_count().alias("num_flights"))


def join_coordinates(
    df: DataFrame, airports: DataFrame, key: str = "origin"
) -> DataFrame:
    """Inner join to the airport lookup, giving one row per matching entry. Unmatched rows are dropped."""
    require_columns(airports.columns, AIRPORTS.names, "The airport lookup")
    return df.join(airports.select(*AIRPORTS.names), col(key) == col("iata_code"))


def with_marker_radius(points: DataFrame) -> DataFrame:
    """Add each point's marker radius, equal to its flight count."""
    return points.withColumn("radius_scaled", col("num_flights"))


def departure_map(flights: DataFrame, airports: DataFrame | None) -> DataFrame:
    """Return a point per origin with its departure count and coordinates, or no rows if `airports` is None."""
    if airports is None:
        airports = empty_dataframe(flights.sparkSession, AIRPORTS)
    return with_marker_radius(join_coordinates(count_by_origin(flights), airports))


def airport_positions(airports: DataFrame, prefix: str) -> DataFrame:
    """Deduplicate the lookup to the minimum valid position per code, as `prefix`, `prefix`_lat and `prefix`_lon."""
    require_columns(airports.columns, AIRPORTS.names, "The airport lookup")
    return (
        airports.filter(col("iata_code").isNotNull() & is_position())
        .groupBy(col("iata_code").alias(prefix))
        .agg(F.min(struct("latitude", "longitude")).alias("lowest"))
        .select(
            prefix,
            col("lowest.latitude").alias(f"{prefix}_lat"),
            col("lowest.longitude").alias(f"{prefix}_lon"),
        )
    )


def departure_heat_grid(
    flights: DataFrame, airports: DataFrame, cell_degrees: int = 2
) -> DataFrame:
    """Aggregate departures and their delays into square grid cells, each keyed by its south-west corner."""
    origin_totals = flights.groupBy("origin").agg(
        row_count().alias("flights"),
        cancelled_count().alias("cancellations"),
        F.sum("depdelay").alias("dep_minutes"),
        count("depdelay").alias("dep_values"),
    )
    cell_corner = [
        (floor(floor(f"origin_{axis}") / cell_degrees) * cell_degrees)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        origin_totals.join(airport_positions(airports, "origin"), "origin")
        .groupBy(*cell_corner)
        .agg(
            row_count().alias("num_airports"),
            F.sum("flights").alias("num_flights"),
            F.sum("cancellations").alias("cancelled_flights"),
            safe_divide(F.sum("dep_minutes"), F.sum("dep_values")).alias(
                "avg_dep_delay"
            ),
        )
    )


def route_map_arcs(
    flights: DataFrame, airports: DataFrame, tolerance_miles: float = 10
) -> DataFrame:
    """Return each route's endpoints and count flights whose distance deviates from the great-circle distance."""
    coordinate_cols = ["origin_lat", "origin_lon", "dest_lat", "dest_lon"]
    totals_by_distance = (
        flights.filter(col("origin") != col("dest"))
        .groupBy(*ROUTE, "distance")
        .agg(*arrival_totals())
    )
    exceeds_tolerance = (
        F.abs(col("distance") - col("great_circle_miles")) > tolerance_miles
    )
    return (
        totals_by_distance.join(airport_positions(airports, "origin"), "origin")
        .join(airport_positions(airports, "dest"), "dest")
        .withColumn("great_circle_miles", great_circle_miles(*coordinate_cols))
        .groupBy(*ROUTE, *coordinate_cols, "great_circle_miles")
        .agg(
            F.sum("num_flights").alias("num_flights"),
            safe_divide(F.sum("total_arr_delay"), F.sum("timed_flights")).alias(
                "avg_arr_delay"
            ),
            total(when(exceeds_tolerance, col("num_flights"))).alias("wrong_distances"),
        )
    )


def airports_within(airports: DataFrame, max_miles: float) -> DataFrame:
    """Pair each `airport` with every `alternate` within `max_miles`, searching only its own and adjacent grid cells."""
    cell_cols = ["x", "y", "z"]
    airport_cell = spatial_grid_cell("airport_lat", "airport_lon", max_miles)
    offsets = lit([list(offset) for offset in itertools.product((-1, 0, 1), repeat=3)])
    search_cells = (
        airport_positions(airports, "airport")
        .withColumn("step", explode(offsets))
        .withColumns(
            {axis: airport_cell[i] + col("step")[i] for i, axis in enumerate(cell_cols)}
        )
    )
    alternate_cells = airport_positions(airports, "alternate").withColumns(
        dict(
            zip(
                cell_cols,
                spatial_grid_cell("alternate_lat", "alternate_lon", max_miles),
            )
        )
    )
    distance = great_circle_miles(
        "airport_lat", "airport_lon", "alternate_lat", "alternate_lon"
    )
    pairs = search_cells.join(alternate_cells, cell_cols).select(
        "airport", "alternate", distance.alias("miles_apart")
    )
    return pairs.filter(
        (col("airport") != col("alternate")) & (col("miles_apart") <= max_miles)
    )


def alternate_airports(
    flights: DataFrame, airports: DataFrame, max_miles: float = 100
) -> DataFrame:
    """Return pairs of nearby origins with their shared destination count and each one's mean departure delay."""
    routes = materialize(
        flights.groupBy(col("origin").alias("airport"), "dest").agg(
            F.sum("depdelay").alias("dep_minutes"),
            count("depdelay").alias("dep_values"),
        )
    )
    mean_delay = safe_divide(F.sum("dep_minutes"), F.sum("dep_values"))
    alternate_routes = routes.withColumnRenamed("airport", "alternate")
    alternate_delays = alternate_routes.groupBy("alternate").agg(
        mean_delay.alias("alternate_avg_dep_delay")
    )
    pair_stats = (
        airports_within(airports, max_miles)
        .join(routes, "airport")
        .join(
            alternate_routes.select("alternate", "dest", lit(True).alias("shared")),
            ["alternate", "dest"],
            "left",
        )
        .groupBy("airport", "alternate", "miles_apart")
        .agg(
            count("shared").alias("shared_destinations"),
            mean_delay.alias("avg_dep_delay"),
        )
    )
    return pair_stats.join(alternate_delays, "alternate").select(
        *pair_stats.columns, "alternate_avg_dep_delay"
    )
