"""Streaming jobs that update the dashboard's tables as flight records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg
from pyspark.sql.streaming import StreamingQuery

from gateclock.functions.measures import cancelled_count, row_count
from gateclock.operators.headline import headline_figures
from gateclock.operators.maps import join_coordinates
from gateclock.operators.ranking import top_k
from gateclock.operators.routes import (
    BUSY_ROUTE_THRESHOLD,
    filter_busy_routes,
    route_delays,
)
from gateclock.schema import CAUSES, ROUTE, empty_dataframe
from gateclock.sources.scratch import materialize
from gateclock.sources.store import Store, Table, Version, by_month
from gateclock.streaming.runner import FIRST_BATCH_VERSION, start_stream, upsert

KPIS = Table(
    "kpis",
    "total_flights long, cancelled_flights long, avg_arr_delay double, "
    + ", ".join(f"avg_{cause} double" for cause in CAUSES),
)
RANKING = Table(
    "ranking",
    "route_rank int, origin string, dest string, avg_arr_delay double, num_flights long",
)
MAP_POINTS = Table(
    "map_points",
    "flightdate date, origin string, latitude double, longitude double, num_flights long, cancelled_flights long",
    divided_by=by_month,
)


def track_kpis(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Write the headline metrics and average delay per cause to `KPIS` before the first batch and after each batch."""
    aggregates = [
        *headline_figures(),
        *(avg(column).alias(f"avg_{cause}") for cause, column in CAUSES.items()),
    ]

    def write_kpis(kpis: DataFrame, version: Version) -> None:
        version.write(KPIS, kpis)

    if store.is_new():
        with store.commit(FIRST_BATCH_VERSION - 1) as initial_version:
            write_kpis(
                empty_dataframe(store.spark, flights.schema).agg(*aggregates),
                initial_version,
            )
    return start_stream(flights.agg(*aggregates), store, write_kpis, "complete", every)


def track_top_delayed_routes(
    flights: DataFrame,
    store: Store,
    busy_threshold: int = BUSY_ROUTE_THRESHOLD,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Replace the `RANKING` of the most delayed busy routes after each batch. State is kept for every route."""

    def write_ranking(routes: DataFrame, version: Version) -> None:
        version.write(
            RANKING,
            top_k(
                filter_busy_routes(routes, busy_threshold),
                "avg_arr_delay",
                k,
                ROUTE,
                "route_rank",
            ),
        )

    return start_stream(route_delays(flights), store, write_ranking, "complete", every)


def track_daily_departures(
    flights: DataFrame, airports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily departure counts per airport in `MAP_POINTS`, upserting the rows that each batch changes."""
    key_cols = ["flightdate", "origin"]
    daily_counts = (
        flights.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            row_count().alias("num_flights"),
            cancelled_count().alias("cancelled_flights"),
        )
    )

    def upsert_batch(updates: DataFrame, version: Version) -> None:
        points = join_coordinates(materialize(updates, store.spark), airports).drop(
            "iata_code"
        )
        upsert(points, key_cols, MAP_POINTS, store, version)

    return start_stream(daily_counts, store, upsert_batch, "update", every)
