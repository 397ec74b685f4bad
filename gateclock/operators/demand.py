"""Search log analysis: airport code suggestions and demand for unserved routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    least,
    length,
    lit,
    overlay,
    substring_index,
    trim,
    when,
)

from gateclock.functions.measures import row_count
from gateclock.functions.rows import explode_rows
from gateclock.functions.text import is_airport_code, normalize_code
from gateclock.graph.edges import filter_operated_flights
from gateclock.operators.airports import explode_route_endpoints
from gateclock.operators.ranking import top_k_per_group, descending_with_tie_break
from gateclock.schema import ROUTE
from gateclock.sources.scratch import materialize

# The ways search text can match an airport, from highest to lowest confidence.
_MATCH_TYPES = ["spaces", "city", "typo"]


def _searched_routes(requests: DataFrame) -> DataFrame:
    return requests.select(
        *(normalize_code(f"search_{endpoint}").alias(endpoint) for endpoint in ROUTE)
    )


def _blocking_keys(code: Column, city: Column) -> Column:
    """Explode into (clue, key) rows. Codes one letter apart share a 'typo' key, which avoids pairwise comparison."""
    wildcard_patterns = [overlay(code, lit("?"), position) for position in (1, 2, 3)]
    keys = {
        "spaces": [code],
        "city": [trim(substring_index(normalize_code(city), ",", 1))],
        "typo": [when(length(code) == 3, pattern) for pattern in wildcard_patterns],
    }
    return explode_rows(
        {"clue": match_type, "key": key}
        for match_type in _MATCH_TYPES
        for key in keys[match_type]
    )


def suggest_airport_codes(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each search term that is not a served airport code, with its frequency and the most likely code.

    The clue column holds the match type: extra 'spaces', a 'city' name or a one-letter 'typo'. Ties go to the
    busiest airport.
    """
    routes = flights.groupBy(*ROUTE, "origincityname").count()
    served_airports = materialize(
        explode_route_endpoints(routes).filter(is_airport_code("airport"))
    )
    candidates = (
        served_airports.select(
            "airport",
            "count",
            _blocking_keys(col("airport"), when(col("departs"), col("origincityname"))),
        )
        .groupBy("clue", "key", col("airport").alias("suggested_code"))
        .agg(F.sum("count").alias("flights"))
    )
    busiest_per_key = top_k_per_group(
        candidates,
        ["clue", "key"],
        descending_with_tie_break("flights", ["suggested_code"]),
    )
    unknown_terms = (
        explode_route_endpoints(_searched_routes(requests))
        .filter(col("airport") != "")
        .groupBy(col("airport").alias("typed_text"))
        .agg(row_count().alias("times_typed"))
        .join(served_airports, col("typed_text") == col("airport"), "left_anti")
    )
    term_keys = unknown_terms.select(
        "*", _blocking_keys(trim("typed_text"), col("typed_text"))
    )
    matches = term_keys.join(
        busiest_per_key.filter(col("key") != ""), ["clue", "key"], "left"
    )
    match_priority = [
        col("suggested_code").isNull(),
        array_position(lit(_MATCH_TYPES), col("clue")),
    ]
    best_matches = top_k_per_group(
        matches,
        ["typed_text"],
        [*match_priority, *descending_with_tie_break("flights", ["suggested_code"])],
    )
    match_type = when(col("suggested_code").isNotNull(), col("clue"))
    return best_matches.select(
        "typed_text", "times_typed", "suggested_code", match_type.alias("clue")
    )


def unserved_route_demand(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return searched routes between served airports that have no operated flight, with the best connection, if any.

    The best connecting airport maximizes via_flights, the smaller of its two legs' operated flight counts. An
    airport counts as served if any flight was scheduled from or to it.
    """
    flights = flights.filter(is_airport_code("origin") & is_airport_code("dest"))
    served_airports = materialize(
        explode_route_endpoints(flights.select(*ROUTE).distinct())
        .select("airport")
        .distinct()
    )
    routes = materialize(filter_operated_flights(flights).groupBy(*ROUTE).count())
    unserved_routes = (
        _searched_routes(requests)
        .filter(col("origin") != col("dest"))
        .groupBy(*ROUTE)
        .agg(row_count().alias("num_requests"))
        .join(served_airports.toDF("dest"), "dest", "left_semi")
        .join(served_airports.toDF("origin"), "origin", "left_semi")
        .join(routes, list(ROUTE), "left_anti")
    )
    has_onward_leg = col("onward").isNotNull()
    connections = (
        unserved_routes.join(routes.toDF("origin", "stop", "outward"), "origin", "left")
        .join(routes.toDF("stop", "dest", "onward"), ["stop", "dest"], "left")
        .select(
            *ROUTE,
            "num_requests",
            when(has_onward_leg, col("stop")).alias("via"),
            when(has_onward_leg, least("outward", "onward")).alias("via_flights"),
        )
    )
    return top_k_per_group(
        connections, ROUTE, descending_with_tie_break("via_flights", ["via"])
    )
