"""Estimate coordinates missing from the airport lookup by trilateration from reported flight distances.

A distance d to an airport with unit vector u gives u . x = cos(d / R) for the unknown position x. This is linear
in x, so the least-squares position has a closed-form solution from nine sums per airport.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, atan2, avg, col, cos, degrees, hypot, sqrt

from gateclock.functions.geo import EARTH_RADIUS_MILES, great_circle_miles, unit_vector
from gateclock.functions.measures import row_count
from gateclock.functions.text import is_airport_code
from gateclock.graph.edges import to_bidirectional_edges
from gateclock.operators.distributions import with_cumulative_counts, percentile_of
from gateclock.operators.maps import airport_positions
from gateclock.schema import ROUTE
from gateclock.sources.scratch import materialize

# Below this determinant the known airports lie on one great circle, so the position could be on either side of it.
_SINGULARITY_TOLERANCE = 1e-12


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _median_neighbour_distances(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the median reported distance from each `node` without coordinates to each `neighbour` with them."""
    distance_counts = (
        flights.filter(col("distance") > 0).groupBy(*ROUTE, "distance").count()
    )
    unmatched_edges = to_bidirectional_edges(
        distance_counts, ["distance", "count"]
    ).join(airport_positions(airports, "node"), "node", "left_anti")
    return (
        with_cumulative_counts(
            unmatched_edges.filter(is_airport_code("node")),
            ["node", "neighbour"],
            "distance",
        )
        .groupBy("node", "neighbour")
        .agg(percentile_of("distance", 50).alias("miles"))
        .join(airport_positions(airports, "neighbour"), "neighbour")
    )


def locate_missing_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Estimate missing coordinates for well-formed codes with flights to or from at least three located airports.

    misfit_miles is the RMSE between the reported distances and those implied by the estimate. A large value means
    that the reported distances are inconsistent or that a neighbour has incorrect coordinates in the lookup.
    """
    distances = materialize(_median_neighbour_distances(flights, airports))
    neighbour_vector = unit_vector("neighbour_lat", "neighbour_lon")
    cosine = cos(col("miles") / EARTH_RADIUS_MILES)
    normal_equations = distances.groupBy("node").agg(
        array(
            *(array(*(avg(a * b) for b in neighbour_vector)) for a in neighbour_vector)
        ).alias("matrix"),
        array(*(avg(a * cosine) for a in neighbour_vector)).alias("target"),
    )
    matrix = [[col("matrix")[i][j] for j in range(3)] for i in range(3)]
    target = [col("target")[i] for i in range(3)]
    # Solve with Cramer's rule. Only the direction matters, so skip dividing by the positive determinant.
    direction = {
        axis: _determinant([*matrix[:i], target, *matrix[i + 1 :]])
        for i, axis in enumerate("xyz")
    }
    estimated_positions = (
        normal_equations.filter(_determinant(matrix) > _SINGULARITY_TOLERANCE)
        .withColumns(direction)
        .select(
            "node",
            degrees(atan2("z", hypot("x", "y"))).alias("latitude"),
            degrees(atan2("y", "x")).alias("longitude"),
        )
    )
    residual = great_circle_miles(
        "latitude", "longitude", "neighbour_lat", "neighbour_lon"
    ) - col("miles")
    return (
        estimated_positions.join(distances, "node")
        .groupBy(col("node").alias("iata_code"), "latitude", "longitude")
        .agg(
            row_count().alias("num_neighbours"),
            sqrt(avg(residual**2)).alias("misfit_miles"),
        )
    )
