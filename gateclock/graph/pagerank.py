"""Weighted PageRank of airports.

Dangling nodes (airports without departures) distribute their score uniformly, as teleportation does, so they only
scale the result. It is therefore enough to solve x = 1 + damping * (weighted sum of x over incoming edges) and
normalize at the end, which avoids a global sum in every iteration. Convergence is accelerated by reduced rank
extrapolation (Sidi, 2008), which needs only a small Gram matrix.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gateclock.functions.measures import total
from gateclock.graph.edges import filter_operated_flights
from gateclock.operators.airports import explode_route_endpoints
from gateclock.schema import ROUTE
from gateclock.sources.scratch import materialize

_STEPS_PER_CYCLE = 8


def _run_power_iteration(scores: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Add the iterate x<step + 1>. Previous iterates are carried forward on each airport's zero-weight self-loop."""
    is_self_loop = col("origin") == col("dest")
    previous_iterates = [
        F.max(when(is_self_loop, col(f"x{i}"))).alias(f"x{i}") for i in range(step + 1)
    ]
    next_iterate = (1 + F.sum(col("share") * col(f"x{step}"))).alias(f"x{step + 1}")
    return (
        edges.join(scores, "origin")
        .groupBy(col("dest").alias("origin"))
        .agg(*previous_iterates, next_iterate)
    )


def _extrapolate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the weighted combination of iterates that minimizes the residual, and the relative residual norm."""
    steps = range(_STEPS_PER_CYCLE)
    pairs = list(itertools.combinations_with_replacement(steps, 2))
    scale = f"greatest(x{_STEPS_PER_CYCLE}, 1)"
    product_exprs = [
        f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}) / {scale})" for i, j in pairs
    ]
    total_mass, *inner_products = iterates.selectExpr(
        f"sum({scale})", *product_exprs
    ).first()
    gram = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    for (i, j), value in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = value or 0.0
    if not gram.diagonal().all():
        return col(f"x{_STEPS_PER_CYCLE}"), 0.0

    # The differences are nearly collinear. A small ridge term avoids a singular system and an understated residual.
    gram += 1e-13 * np.diag(gram.diagonal())
    weights = np.linalg.solve(gram, np.ones(_STEPS_PER_CYCLE))
    weights /= weights.sum()
    extrapolated = sum(col(f"x{i + 1}") * float(weights[i]) for i in steps)
    return extrapolated, float(np.sqrt(abs(weights @ gram @ weights) / total_mass))


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each airport's departure count and PageRank, weighting edges by operated flights. Scores sum to 1."""
    routes = materialize(filter_operated_flights(flights).groupBy(*ROUTE).count())
    airports = (
        explode_route_endpoints(routes)
        .groupBy(col("airport").alias("origin"))
        .agg(total(when(col("departs"), col("count"))).alias("departures"))
    )
    edge_weight = damping * col("count") / col("departures")
    weighted_edges = routes.join(airports, "origin").select(
        *ROUTE, edge_weight.alias("share")
    )
    self_loops = airports.select(
        "origin", col("origin").alias("dest"), lit(0.0).alias("share")
    )
    edges = materialize(weighted_edges.unionByName(self_loops))

    scores = airports.select("origin", lit(1 / (1 - damping)).alias("x0"))
    residual = float("inf")
    while residual > tolerance:
        for step in range(_STEPS_PER_CYCLE):
            scores = _run_power_iteration(scores, edges, step)
        iterates = materialize(scores)
        extrapolated, residual = _extrapolate(iterates)
        scores = iterates.select("origin", extrapolated.alias("x0"))

    score = col("x0") / scores.agg(F.sum("x0")).scalar()
    return airports.join(scores, "origin").select(
        col("origin").alias("airport"), "departures", score.alias("score")
    )
