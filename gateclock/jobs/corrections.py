"""Apply airline corrections to the stored tables. All jobs in this module are idempotent.

Flights use a merge-on-read layout: `FILED_FLIGHTS` is the base table, written once, and `CHANGES` is the log of applied
corrections. A correction therefore writes one row, and `read_current_flights` merges the two tables.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, struct, when
from pyspark.sql.types import BooleanType, IntegerType, StringType, TimestampType

from gateclock.functions.measures import safe_divide, row_count, total
from gateclock.operators import corrections as rules
from gateclock.operators.sieve import sieved
from gateclock.schema import (
    FLIGHT_KEY,
    FLIGHTS,
    MEASURES,
    RAW_CORRECTIONS,
    ROUTE,
    struct_of,
    types_of,
)
from gateclock.sources.scratch import materialize, small_splits
from gateclock.sources.store import (
    Store,
    Table,
    Version,
    by_month,
    collect_date_partitions,
)

FILED_FLIGHTS = Table(
    "filed_flights", FLIGHTS, divided_by=by_month, sorted_by=("flightdate",)
)
CHANGES = Table(
    "changes",
    struct_of(
        **types_of(RAW_CORRECTIONS, [*FLIGHT_KEY, *rules.PRECEDENCE]),
        is_deleted=BooleanType(),
        **types_of(FLIGHTS, MEASURES),
    ),
    append=True,
    divided_by=by_month,
)
REJECTED = Table(
    "rejected", struct_of(**types_of(RAW_CORRECTIONS), reason=StringType()), append=True
)
HISTORY = Table(
    "history",
    struct_of(
        **types_of(RAW_CORRECTIONS, ["correction_id", *FLIGHT_KEY]),
        version_no=IntegerType(),
        valid_from=TimestampType(),
        valid_to=TimestampType(),
        is_current=BooleanType(),
        is_deleted=BooleanType(),
        **types_of(FLIGHTS, ["arrdelay", "cancelled"]),
    ),
)

_ROUTE_SUM_COLUMNS = ["num_flights", "timed_flights", "total_arr_delay"]
_ROUTE_STATS_SCHEMA = "origin string, dest string, num_flights long, timed_flights long, total_arr_delay long"
FILED_ROUTES = Table("filed_routes", _ROUTE_STATS_SCHEMA)
CURRENT_ROUTES = Table("routes", _ROUTE_STATS_SCHEMA)


def write_filed_flights(flights: DataFrame, version: Version) -> DataFrame:
    """Write flights to `FILED_FLIGHTS` and return the stored rows."""
    with small_splits(flights.sparkSession):
        return version.write(FILED_FLIGHTS, flights.to(FLIGHTS))


def merge_into_flights(
    corrections: DataFrame, store: Store, version: Version
) -> tuple[DataFrame, DataFrame]:
    """Append valid corrections that supersede the stored ones to `CHANGES`, reading only the affected dates.

    Returns the flight rows for the changed keys before and after the merge.
    """
    key_cols = list(FLIGHT_KEY)
    incoming = materialize(
        rules.latest_corrections(rules.valid_corrections(corrections)), store.spark
    )
    affected_dates = collect_date_partitions(incoming)
    existing = materialize(
        rules.latest_corrections(
            store.read_days(CHANGES, affected_dates).join(
                incoming, key_cols, "left_semi"
            )
        )
    )
    precedence = struct(*rules.PRECEDENCE)
    candidates = incoming.join(
        existing.select(*key_cols, precedence.alias("to_beat")), key_cols, "left"
    )
    supersedes_existing = col("to_beat").isNull() | (precedence > col("to_beat"))
    applied = version.write(
        CHANGES, candidates.filter(supersedes_existing).drop("to_beat")
    )
    prefiltered_flights = sieved(
        store.read_days(FILED_FLIGHTS, affected_dates), applied, key_cols
    )
    before = rules.merge_corrections(prefiltered_flights, existing).join(
        applied, key_cols, "left_semi"
    )
    return before, applied.filter(~col("is_deleted"))


def read_current_flights(
    store: Store, months: Collection[str] | None = None
) -> DataFrame:
    """Read the corrected flights, optionally limited to `months`, each with the correction_id that last changed it."""
    return rules.merge_corrections_with_bloom_filter(
        store.read(FILED_FLIGHTS, months),
        materialize(rules.latest_corrections(store.read(CHANGES, months))),
    )


def apply_corrections(
    flights: DataFrame, corrections: DataFrame, store: Store
) -> DataFrame:
    """Merge corrections into the stored flights, quarantine invalid ones in `REJECTED`, and return the current flights.

    `flights` is read only to initialize a new store. Later runs ignore it and may supply any additional corrections.
    """
    if not store.parts(FILED_FLIGHTS):
        with store.commit() as version:
            write_filed_flights(flights, version)
    with store.commit() as version:
        merge_into_flights(corrections, store, version)
        rejected = rules.rejected_corrections(corrections)
        version.write(
            REJECTED, rejected.join(store.read(REJECTED), "correction_id", "left_anti")
        )
    return read_current_flights(store)


def write_history(corrections: DataFrame, store: Store) -> DataFrame:
    """Write the full correction history to `HISTORY` and return it."""
    with store.commit() as version:
        version.write(HISTORY, rules.correction_history(corrections))
    return store.read(HISTORY)


def refresh_route_stats(
    flights: DataFrame, corrections: DataFrame, store: Store
) -> DataFrame:
    """Refresh `CURRENT_ROUTES` from all corrections to date, and return the changed routes.

    The first run stores baseline aggregates in `FILED_ROUTES`. Each refresh applies deltas from only the corrected
    flights to that baseline, so it neither re-aggregates the other flights nor double-counts a correction. Changed
    and new routes are upserted, and routes with no remaining flights are deleted.
    """
    if not store.current_folders(FILED_ROUTES):
        aggregates = [row_count(), count("arrdelay"), total("arrdelay")]
        with store.commit() as version:
            version.write(
                FILED_ROUTES,
                flights.groupBy(*ROUTE)
                .agg(*aggregates)
                .toDF(*ROUTE, *_ROUTE_SUM_COLUMNS),
            )

    baseline = store.read(FILED_ROUTES).withColumn("is_filed", lit(True))
    adjustments = rules.route_adjustments(flights, corrections).withColumn(
        "is_filed", lit(False)
    )
    routes = materialize(
        baseline.unionByName(adjustments)
        .groupBy(*ROUTE)
        .agg(
            *(total(name).alias(name) for name in _ROUTE_SUM_COLUMNS),
            *(
                total(when(col("is_filed"), col(name))).alias(f"filed_{name}")
                for name in _ROUTE_SUM_COLUMNS
            ),
            bool_or(~col("is_filed")).alias("is_changed"),
        )
    )
    with store.commit() as version:
        version.write(
            CURRENT_ROUTES,
            routes.filter(col("num_flights") > 0).select(*ROUTE, *_ROUTE_SUM_COLUMNS),
        )
    return routes.filter("is_changed").select(
        *ROUTE,
        col("filed_num_flights").alias("old_flights"),
        col("num_flights").alias("new_flights"),
        safe_divide("filed_total_arr_delay", "filed_timed_flights").alias(
            "old_avg_arr_delay"
        ),
        safe_divide("total_arr_delay", "timed_flights").alias("new_avg_arr_delay"),
    )
