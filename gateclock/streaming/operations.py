"""Streaming jobs for airline operations: delay alerts, cancellation waves, aircraft status and flight notifications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    pmod,
    unix_seconds,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from gateclock.functions.clock import (
    minute_to_timestamp,
    scheduled_departure,
    time_bucket,
)
from gateclock.functions.measures import is_cancelled, is_late, row_count
from gateclock.operators.airports import CANCELLATION_CODES
from gateclock.operators.rotations import aircraft_status
from gateclock.operators.search_log import (
    flight_subscriptions,
    subscription_notifications,
)
from gateclock.schema import FLIGHT_KEY, FLIGHTS, struct_of, types_of
from gateclock.sources.scratch import materialize
from gateclock.sources.store import Store, Table, Version, month_partitioner
from gateclock.streaming.runner import start_stream, upsert

_NUM_AIRCRAFT_PARTITIONS = 4


def _aircraft_partition() -> Column:
    return pmod(xxhash64("tail_number"), _NUM_AIRCRAFT_PARTITIONS).cast("string")


ALERTS = Table(
    "alerts",
    "origin string, window_start timestamp, window_end timestamp, num_flights long, late_flights long, "
    "max_dep_delay int",
    divided_by=month_partitioner("window_start"),
)
_CANCELLATION_RUNS = Table(
    "cancellation_runs",
    "origin string, wave_start timestamp, wave_end timestamp, cancelled_flights long, weather_flights long",
    divided_by=month_partitioner("wave_start"),
)
AIRCRAFT = Table(
    "aircraft",
    "tail_number string, num_legs long, air_minutes long, last_dep_time timestamp, last_dest string, "
    "last_arr_delay int",
    divided_by=_aircraft_partition,
)
NOTIFICATIONS = Table(
    "notices",
    struct_of(
        request_id=LongType(),
        **types_of(FLIGHTS, [*FLIGHT_KEY, "arrdelay"]),
        notice=StringType(),
    ),
    append=True,
)


def _departures(flights: DataFrame) -> DataFrame:
    return flights.withColumn("minute", scheduled_departure()).dropna(
        subset=["origin", "minute"]
    )


def track_delay_alerts(
    flights: DataFrame,
    store: Store,
    window_hours: int = 6,
    min_late: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `ALERTS` for the hourly sliding windows in which at least half of an origin's departures are late.

    Each batch re-evaluates the windows it updates, so late-arriving records of on-time flights can retract an alert.
    """
    window_stats = (
        _departures(flights)
        .withColumn("dep_time", minute_to_timestamp("minute"))
        .groupBy("origin", window("dep_time", f"{window_hours} hours", "1 hour"))
        .agg(
            row_count().alias("num_flights"),
            count_if(is_late("depdelay")).alias("late_flights"),
            F.max("depdelay").alias("max_dep_delay"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window")
    )
    is_alert = (col("late_flights") >= min_late) & (
        col("late_flights") * 2 >= col("num_flights")
    )

    def upsert_batch(updates: DataFrame, version: Version) -> None:
        upsert(
            materialize(updates, store.spark),
            ["origin", "window_start"],
            ALERTS,
            store,
            version,
            keep=is_alert,
        )

    return start_stream(window_stats, store, upsert_batch, "update", every)


def _merge_runs(runs: DataFrame, wave_col: Column | str) -> DataFrame:
    return (
        runs.groupBy("origin", wave_col)
        .agg(
            F.min("wave_start").alias("wave_start"),
            F.max("wave_end").alias("wave_end"),
            F.sum("cancelled_flights").alias("cancelled_flights"),
            F.sum("weather_flights").alias("weather_flights"),
        )
        .drop("wave")
    )


def _runs_in_affected_waves(runs: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Sessionize runs into waves and return the runs of each `wave` that has at least one `is_new` row."""
    origin_window = Window.partitionBy("origin").orderBy("wave_start")
    prev_max_end = F.max("wave_end").over(
        origin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "starts_wave",
            unix_seconds("wave_start") - unix_seconds(prev_max_end)
            > 60 * max_gap_minutes,
        )
        .withColumn("wave", count_if("starts_wave").over(origin_window))
        .withColumn(
            "has_changed", bool_or("is_new").over(Window.partitionBy("origin", "wave"))
        )
        .filter("has_changed")
    )


def read_cancellation_waves(store: Store, min_flights: int = 2) -> DataFrame:
    """Read the waves found so far by `track_cancellation_waves` that have at least `min_flights` cancellations."""
    return store.read(_CANCELLATION_RUNS).filter(
        col("cancelled_flights") >= min_flights
    )


def track_cancellation_waves(
    flights: DataFrame,
    store: Store,
    max_gap_minutes: int = 360,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each origin's cancellations into waves with gaps of at most `max_gap_minutes`.

    Cancellations in the same time bucket of that length always belong to one wave, so each batch is pre-aggregated by
    origin and bucket before the shuffle. This avoids the skew of a session window, which would send all of a hub's rows
    to one task. Waves only grow or merge, so only those adjacent to these buckets are rebuilt from their stored totals.
    """
    cancellations = _departures(flights.filter(is_cancelled())).select(
        "origin",
        "minute",
        minute_to_timestamp("minute").alias("wave_start"),
        minute_to_timestamp("minute").alias("wave_end"),
        lit(1).alias("cancelled_flights"),
        col("cancellationcode")
        .eqNullSafe(CANCELLATION_CODES["weather"])
        .cast("int")
        .alias("weather_flights"),
    )

    def merge_batch(batch: DataFrame, version: Version) -> None:
        new_runs = materialize(
            _merge_runs(batch, time_bucket("minute", max_gap_minutes).alias("wave")),
            store.spark,
        )
        stored_runs = (
            store.read(_CANCELLATION_RUNS)
            .join(new_runs, "origin", "left_semi")
            .withColumn("is_new", lit(False))
        )
        runs = stored_runs.unionByName(new_runs.withColumn("is_new", lit(True)))
        affected_runs = materialize(_runs_in_affected_waves(runs, max_gap_minutes))
        partitions = _CANCELLATION_RUNS.parts_of(affected_runs)
        unchanged = store.read(_CANCELLATION_RUNS, partitions).join(
            affected_runs, ["origin", "wave_start"], "left_anti"
        )
        version.write(
            _CANCELLATION_RUNS,
            unchanged.unionByName(_merge_runs(affected_runs, "wave")),
            partitions,
        )

    return start_stream(cancellations, store, merge_batch, every=every)


def track_aircraft(
    flights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each aircraft's utilization totals and latest destination in `AIRCRAFT`."""

    def upsert_batch(updates: DataFrame, version: Version) -> None:
        upsert(
            materialize(updates, store.spark), ["tail_number"], AIRCRAFT, store, version
        )

    return start_stream(aircraft_status(flights), store, upsert_batch, "update", every)


def notify_subscribers(
    flights: DataFrame, requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append to `NOTIFICATIONS` every late or cancelled flight that matches a logged search for its flight number."""
    subscriptions = materialize(flight_subscriptions(requests))

    def append_batch(batch: DataFrame, version: Version) -> None:
        version.write(NOTIFICATIONS, subscription_notifications(batch, subscriptions))

    return start_stream(
        flights.select(*FLIGHT_KEY, "arrdelay", "cancelled"),
        store,
        append_batch,
        every=every,
    )
