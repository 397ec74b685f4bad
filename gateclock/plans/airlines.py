"""Plans that compare airlines and their services."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import airlines
from gateclock.plans.fragments import (
    CANCELLED_COUNT,
    HAS_KEY,
    MONTH,
    SCHEDULED_CTE,
    TYPED_CTE,
)
from gateclock.schema import CAUSES, SERVICE
from gateclock.sources import tables


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time rate.

    Cancelled flights count as not on time, so an airline cannot improve its rank by cancelling late flights.
    """
    return airlines.airline_scorecard(tables.flights(spark, data_dir))


AIRLINE_SCORECARD_SQL = f"""
WITH {TYPED_CTE}
SELECT *, rank() OVER (ORDER BY on_time_rate DESC)::INTEGER AS on_time_rank FROM (
    SELECT reporting_airline, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
           count(*) FILTER (diverted = 1) AS diverted_flights,
           avg(depdelay) AS avg_dep_delay, avg(arrdelay) AS avg_arr_delay,
           count(*) FILTER (arrdelay < 15 AND cancelled IS DISTINCT FROM 1) / count(*) AS on_time_rate
    FROM typed GROUP BY reporting_airline
)
"""


def airline_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly delay minutes by the five delay causes.

    This separates delays within the airline's control from those due to weather and air traffic control.
    """
    return airlines.airline_cause_shares(tables.flights(spark, data_dir))


_PER_CAUSE = " UNION ALL ".join(
    f"SELECT reporting_airline, {MONTH} AS flight_month, '{cause}' AS cause, {column} AS lost FROM typed"
    for cause, column in CAUSES.items()
)
AIRLINE_CAUSE_SHARES_SQL = f"""
WITH {TYPED_CTE}
SELECT reporting_airline, flight_month, cause, count(*) FILTER (lost > 0) AS affected_flights,
       sum(lost)::BIGINT AS total_minutes, avg(lost) AS avg_minutes,
       sum(lost) / nullif(sum(sum(lost)) OVER (PARTITION BY reporting_airline, flight_month), 0) AS cause_share
FROM ({_PER_CAUSE}) GROUP BY reporting_airline, flight_month, cause
"""


def delay_recovery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes that late departures recover in flight, by airline and distance band.

    This shows which delays are absorbed before arrival and which propagate to the next leg.
    """
    return airlines.delay_recovery_by_distance(tables.flights(spark, data_dir))


DELAY_RECOVERY_BY_DISTANCE_SQL = f"""
WITH {TYPED_CTE}
SELECT reporting_airline, least(distance // 250 * 250, 2500) AS band_start, count(*) AS num_flights,
       avg(depdelay) AS avg_dep_delay, avg(depdelay::BIGINT - arrdelay) AS avg_minutes_recovered,
       count(*) FILTER (arrdelay < 15) / count(*) AS recovered_share
FROM typed WHERE depdelay >= 15 AND arrdelay IS NOT NULL AND distance > 0 GROUP BY ALL
"""


def chronically_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with more than half of their flights in a month severely delayed or cancelled.

    A streak of such months suggests an unrealistic schedule.
    """
    return airlines.chronically_delayed_flights(tables.flights(spark, data_dir))


_SERVICE = ", ".join(SERVICE)
CHRONICALLY_DELAYED_FLIGHTS_SQL = f"""
WITH RECURSIVE {TYPED_CTE},
chronic AS (
    SELECT {_SERVICE}, {MONTH} AS flight_month, count(*) AS num_flights,
           count(*) FILTER (cancelled = 1 OR arrdelay > 30) AS bad_flights
    FROM typed WHERE {HAS_KEY} GROUP BY ALL HAVING num_flights >= 10 AND 2 * bad_flights > num_flights
),
streaks AS (
    SELECT *, 1 AS running FROM chronic
    UNION ALL
    SELECT chronic.*, running + 1 FROM chronic JOIN streaks USING ({_SERVICE})
    WHERE chronic.flight_month = streaks.flight_month + INTERVAL 1 MONTH
)
SELECT * EXCLUDE (running), max(running) AS streak_months FROM streaks GROUP BY ALL
"""


def delay_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in mean arrival delay into each airline's performance and traffic mix effects."""
    return airlines.delay_change_attribution(tables.flights(spark, data_dir))


def derive_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each service's timetable from its flights: departure times with their date ranges and weekdays."""
    return airlines.derive_timetable(tables.read_raw_flights(spark, data_dir))


_WEEKDAYS = " || ".join(
    f"CASE WHEN bool_or(isodow(flightdate) = {n}) THEN '{n}' ELSE '.' END"
    for n in range(1, 8)
)
DERIVE_TIMETABLE_SQL = f"""
WITH {SCHEDULED_CTE},
paused AS (
    SELECT *, flightdate - lag(flightdate) OVER (PARTITION BY {_SERVICE}, crsdeptime ORDER BY flightdate) - 1 AS pause
    FROM scheduled WHERE {HAS_KEY}
)
SELECT {_SERVICE}, crsdeptime, min(flightdate) AS first_day, max(flightdate) AS last_day, {_WEEKDAYS} AS weekdays,
       count(*) AS num_flights
FROM (SELECT *, count(*) FILTER (pause > 14) OVER (PARTITION BY {_SERVICE}, crsdeptime ORDER BY flightdate) AS season
      FROM paused)
GROUP BY {_SERVICE}, crsdeptime, season
"""


def most_reliable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reliably on-time services on each route.

    The Wilson score lower bound penalizes small samples, so the ranking is suitable for booking recommendations.
    """
    return airlines.most_reliable_flights(tables.flights(spark, data_dir))


MOST_RELIABLE_FLIGHTS_SQL = f"""
WITH {TYPED_CTE},
services AS (
    SELECT {_SERVICE}, count(*) AS n, count(*) FILTER (arrdelay < 15 AND cancelled IS DISTINCT FROM 1) AS hits,
           1.96::DOUBLE AS z
    FROM typed WHERE {" AND ".join(f"{name} IS NOT NULL" for name in SERVICE)} GROUP BY ALL
)
SELECT origin, dest, reporting_airline, flight_number_reporting_airline, n AS num_flights, hits / n AS on_time_rate,
       sign(hits) * (2 * hits + z * z - z * sqrt(z * z + 4 * hits * (n - hits) / n)) / (2 * (n + z * z)) AS reliability,
       row_number() OVER (PARTITION BY origin, dest ORDER BY reliability DESC, {_SERVICE})::INTEGER AS choice
FROM services QUALIFY choice <= 3
"""
