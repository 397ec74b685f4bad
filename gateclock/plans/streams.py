"""Streaming plans. Each consumes the input not yet processed into its store and returns the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.plans.fragments import (
    CANCELLED_COUNT,
    CORRECTED_CTE,
    FORMS_CTE,
    HAS_KEY,
    HEADLINE_AGGS,
    FLIGHT_KEY_SQL,
    FORM_PREDICATE,
    SCHEDULED_CTE,
    TYPED_CTE,
    to_utc_sql,
    minutes_to_timestamp_sql,
)
from gateclock.plans.routes import TOP_DELAYED_ROUTES_SQL
from gateclock.schema import CAUSES
from gateclock.sources import tables
from gateclock.sources.scratch import open_store
from gateclock.streaming import corrections, dashboard, operations


def stream_kpi_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the three headline KPIs and the five delay-cause averages on each micro-batch of flights.

    State holds only running sums, so updates never rescan earlier flights.
    """
    store = open_store(spark, store_dir)
    dashboard.track_kpis(
        tables.read_flight_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(dashboard.KPIS)


_CAUSE_MEANS = ", ".join(
    f"avg({column}) AS avg_{cause}" for cause, column in CAUSES.items()
)
STREAM_KPI_SUMMARY_SQL = (
    f"WITH {TYPED_CTE} SELECT {HEADLINE_AGGS}, {_CAUSE_MEANS} FROM typed"
)


def stream_top_delayed_routes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the ranking of the ten most delayed busy routes on each micro-batch of flights.

    State is kept for all routes, since any of them may enter the top ten later.
    """
    store = open_store(spark, store_dir)
    dashboard.track_top_delayed_routes(
        tables.read_flight_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(dashboard.RANKING)


STREAM_TOP_DELAYED_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY avg_arr_delay DESC, origin, dest)::INTEGER AS route_rank, *
FROM ({TOP_DELAYED_ROUTES_SQL})
"""


def stream_daily_departure_map(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update departure map points per airport and date on each micro-batch of flights.

    Late-arriving records update the counts for their original flight date.
    """
    store = open_store(spark, store_dir)
    airports_df = tables.airports(spark, data_dir)
    dashboard.track_daily_departures(
        tables.read_flight_stream(spark, data_dir), airports_df, store
    ).awaitTermination()
    return store.read(dashboard.MAP_POINTS)


STREAM_DAILY_DEPARTURE_MAP_SQL = f"""
WITH {TYPED_CTE}
SELECT flightdate, origin, latitude, longitude, num_flights, cancelled_flights
FROM (SELECT flightdate, origin, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights FROM typed GROUP BY ALL)
JOIN airports ON origin = iata_code WHERE flightdate IS NOT NULL
"""


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Alert on six-hour sliding windows in which at least half of an airport's departures were delayed.

    An alert is retracted if later records bring the window below the threshold.
    """
    store = open_store(spark, store_dir)
    operations.track_delay_alerts(
        tables.read_flight_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(operations.ALERTS)


STREAM_DELAY_ALERTS_SQL = f"""
WITH {SCHEDULED_CTE}
SELECT origin, {minutes_to_timestamp_sql("opens")} AS window_start, {minutes_to_timestamp_sql("opens + 360")} AS window_end, count(*) AS num_flights,
       count(*) FILTER (depdelay >= 15) AS late_flights, max(depdelay) AS max_dep_delay
FROM (SELECT *, due - crsdeptime % 100 - 60 * unnest(range(6)) AS opens FROM scheduled WHERE origin IS NOT NULL)
GROUP BY origin, opens HAVING late_flights >= 2 AND 2 * late_flights >= num_flights
"""


def stream_cancellation_waves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each airport's cancellations into waves, with a maximum gap of six hours.

    Each wave counts as one incident, regardless of how many flights it affects or when their records arrive.
    """
    store = open_store(spark, store_dir)
    operations.track_cancellation_waves(
        tables.read_flight_stream(spark, data_dir), store
    ).awaitTermination()
    return operations.read_cancellation_waves(store)


STREAM_CANCELLATION_WAVES_SQL = f"""
WITH {SCHEDULED_CTE},
paused AS (
    SELECT *, due - lag(due) OVER (PARTITION BY origin ORDER BY due) AS pause
    FROM scheduled WHERE cancelled = 1 AND origin IS NOT NULL
)
SELECT origin, {minutes_to_timestamp_sql("min(due)")} AS wave_start, {minutes_to_timestamp_sql("max(due)")} AS wave_end, count(*) AS cancelled_flights,
       count(*) FILTER (cancellationcode = 'B') AS weather_flights
FROM (SELECT *, count(*) FILTER (pause > 360) OVER (PARTITION BY origin ORDER BY due) AS wave FROM paused)
GROUP BY origin, wave HAVING count(*) >= 2
"""


def stream_aircraft_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each aircraft's latest leg, with its cumulative leg count and air time.

    Legs are ordered by scheduled departure, so an out-of-order record cannot overwrite a newer leg.
    """
    store = open_store(spark, store_dir)
    operations.track_aircraft(
        tables.read_flight_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(operations.AIRCRAFT)


STREAM_AIRCRAFT_STATUS_SQL = f"""
WITH {SCHEDULED_CTE}
SELECT tail_number, count(*) OVER aircraft AS num_legs, (sum(airtime) OVER aircraft)::BIGINT AS air_minutes,
       {minutes_to_timestamp_sql("due")} AS last_dep_time, dest AS last_dest, arrdelay AS last_arr_delay
FROM scheduled WHERE tail_number <> '' AND cancelled IS DISTINCT FROM 1
WINDOW aircraft AS (PARTITION BY tail_number)
QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY due DESC, dest DESC, arrdelay DESC) = 1
"""


def stream_watched_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Generate delay and cancellation notifications for users who searched by flight number.

    Such a search is treated as a subscription, since the user is probably waiting for that flight.
    """
    store = open_store(spark, store_dir)
    requests_df = tables.search_requests(spark, data_dir)
    operations.notify_subscribers(
        tables.read_flight_stream(spark, data_dir), requests_df, store
    ).awaitTermination()
    return store.read(operations.NOTIFICATIONS)


STREAM_WATCHED_FLIGHTS_SQL = f"""
WITH {TYPED_CTE}, {FORMS_CTE}
SELECT request_id, {FLIGHT_KEY_SQL}, arrdelay, CASE WHEN cancelled = 1 THEN 'cancelled' ELSE 'late' END AS notice
FROM forms JOIN typed ON by_flight_number = flight_number_reporting_airline::VARCHAR
WHERE {FORM_PREDICATE} AND (cancelled = 1 OR arrdelay >= 15)
"""


def stream_correction_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate correction messages and classify each as accepted, late or rejected.

    Downstream jobs can then rely on a feed without duplicates or invalid messages.
    """
    store = open_store(spark, store_dir)
    corrections.ingest_corrections(
        tables.read_correction_stream(spark, data_dir), store
    ).awaitTermination()
    return corrections.read_dispositions(store)


STREAM_CORRECTION_INTAKE_SQL = f"""
SELECT DISTINCT correction_id,
       CASE WHEN NOT ({HAS_KEY}) THEN 'bad_key' WHEN issued_at IS NULL THEN 'no_time'
            WHEN coalesce(change_kind, '') NOT IN ('upsert', 'delete') THEN 'bad_kind'
            WHEN micros > 86400000000 THEN 'late' ELSE 'accepted' END AS disposition,
       micros // 1000000 - (micros % 1000000 < 0)::INTEGER AS lag_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(issued_at) AS micros FROM flight_corrections)
"""


def stream_corrected_kpis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each airline's headline KPIs as corrections are merged.

    Flights and KPIs are committed atomically, so they always stay consistent.
    """
    store = open_store(spark, store_dir)
    correction_stream = tables.read_correction_stream(spark, data_dir)
    corrections.track_corrected_kpis(
        tables.flights(spark, data_dir), correction_stream, store
    ).awaitTermination()
    return store.read(corrections.AIRLINE_KPIS)


STREAM_CORRECTED_KPIS_SQL = f"WITH {CORRECTED_CTE} SELECT reporting_airline, {HEADLINE_AGGS} FROM corrected GROUP BY ALL"


def stream_correction_matches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each restatement issued within 30 days of the flight to the originally reported delay.

    Delays that are consistently restated downward warrant investigation.
    """
    store = open_store(spark, store_dir)
    correction_stream = tables.read_correction_stream(spark, data_dir)
    corrections.join_restatement_streams(
        tables.read_flight_stream(spark, data_dir), correction_stream, store
    ).awaitTermination()
    return corrections.read_restatement_matches(store)


STREAM_CORRECTION_MATCHES_SQL = f"""
WITH {TYPED_CTE},
timely AS (
    SELECT DISTINCT correction_id, {FLIGHT_KEY_SQL}, TRY_CAST(trunc(arrdelay) AS INTEGER) AS new_arr_delay FROM flight_corrections
    WHERE change_kind = 'upsert' AND {to_utc_sql("issued_at")}::DATE - flightdate BETWEEN 0 AND 29
)
SELECT correction_id, typed.origin IS NOT NULL AS is_matched, arrdelay AS filed_arr_delay, new_arr_delay,
       new_arr_delay::BIGINT - arrdelay AS delay_change
FROM timely LEFT JOIN typed USING ({FLIGHT_KEY_SQL})
"""
