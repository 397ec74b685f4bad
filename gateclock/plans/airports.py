"""Plans that compare airports."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import airports, correlation
from gateclock.plans.fragments import CANCELLED_COUNT, MONTH, SCHEDULED_CTE, TYPED_CTE
from gateclock.sources import tables


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's arrivals, departures, destinations and delays.

    No lookup table is required, so the result includes airports that are missing from the map.
    """
    return airports.airport_traffic(tables.flights(spark, data_dir))


AIRPORT_TRAFFIC_SQL = f"""
WITH {TYPED_CTE}
SELECT airport, count(departs) AS departures, count(arrives) AS arrivals, count(DISTINCT dest) AS num_destinations,
       count(DISTINCT reporting_airline) AS num_airlines, avg(depdelay) AS avg_dep_delay, avg(arrdelay) AS avg_arr_delay
FROM (SELECT origin AS airport, 1 AS departs, dest, reporting_airline, depdelay FROM typed
      UNION ALL BY NAME SELECT dest AS airport, 1 AS arrives, arrdelay FROM typed)
GROUP BY airport
"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate and counts by reason for each origin airport and month.

    This distinguishes weather events such as winter storms from carrier problems such as crew shortages.
    """
    return airports.cancellation_reasons(tables.flights(spark, data_dir))


CANCELLATION_REASONS_SQL = f"""
WITH {TYPED_CTE}
SELECT origin, {MONTH} AS flight_month, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
       {CANCELLED_COUNT} / count(*) AS cancel_rate,
       count(*) FILTER (reason = 'A') AS by_carrier, count(*) FILTER (reason = 'B') AS by_weather,
       count(*) FILTER (reason = 'C') AS by_nas, count(*) FILTER (reason = 'D') AS by_security,
       count(*) FILTER (reason NOT IN ('A', 'B', 'C', 'D')) AS by_unknown
FROM (SELECT *, CASE WHEN cancelled = 1 THEN coalesce(cancellationcode, '') END AS reason FROM typed) GROUP BY ALL
"""


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each airport's departure delays by weekday and hour.

    Delays accumulate through the day, so this shows which departure times are the most reliable to book.
    """
    return airports.hourly_delay_profile(tables.flights(spark, data_dir))


HOURLY_DELAY_PROFILE_SQL = f"""
WITH {SCHEDULED_CTE}
SELECT origin, isodow(flightdate)::INTEGER AS day_of_week, crsdeptime // 100 AS dep_hour, count(*) AS num_flights,
       avg(depdelay) AS avg_dep_delay, avg((depdelay >= 15)::INTEGER) AS late_share
FROM scheduled GROUP BY ALL
"""


def disrupted_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an airport's share of late or cancelled flights was more than twice its baseline.

    The baseline is the airport's own trailing four weeks, so a consistently delayed airport is not flagged daily.
    """
    return airports.disrupted_airport_days(tables.flights(spark, data_dir))


DISRUPTED_AIRPORT_DAYS_SQL = f"""
WITH {TYPED_CTE},
daily AS (
    SELECT origin, flightdate, count(*) AS num_flights, count(*) FILTER (cancelled = 1 OR arrdelay >= 15) AS bad_flights
    FROM typed GROUP BY ALL
)
SELECT today.*, sum(past.num_flights)::BIGINT AS baseline_flights,
       sum(past.bad_flights) / sum(past.num_flights) AS baseline_bad_share
FROM daily today JOIN daily past ON today.origin = past.origin AND today.flightdate - past.flightdate BETWEEN 1 AND 28
GROUP BY today.origin, today.flightdate, today.num_flights, today.bad_flights
HAVING today.bad_flights >= 3 AND baseline_flights >= 20
   AND today.bad_flights * sum(past.num_flights) > 2 * sum(past.bad_flights) * today.num_flights
"""


def airport_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily mean departure delays between pairs of airports.

    A high correlation suggests shared weather or delays propagating from one airport to the other.
    """
    return correlation.airport_delay_correlation(tables.flights(spark, data_dir))


AIRPORT_DELAY_CORRELATION_SQL = f"""
WITH {TYPED_CTE},
daily AS (SELECT origin, flightdate, avg(depdelay) AS delay FROM typed WHERE depdelay IS NOT NULL GROUP BY ALL)
SELECT a.origin AS airport_a, b.origin AS airport_b, count(*) AS shared_days,
       CASE WHEN min(a.delay) < max(a.delay) AND min(b.delay) < max(b.delay) THEN corr(a.delay, b.delay) END
           AS correlation
FROM daily a JOIN daily b ON a.flightdate = b.flightdate AND a.origin < b.origin GROUP BY ALL HAVING count(*) >= 30
"""
