"""Query plans for distribution statistics, approximate aggregates, sampling and pattern mining."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import distributions, estimates, patterns, sampling
from gateclock.plans.fragments import SCHEDULED_CTE, TYPED_CTE
from gateclock.sources import tables


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 arrival delay for each route.

    Routes with the same mean delay can have very different tail delays.
    """
    return distributions.route_delay_percentiles(tables.flights(spark, data_dir))


ROUTE_DELAY_PERCENTILES_SQL = f"""
WITH {TYPED_CTE}
SELECT origin, dest, len(delays) AS num_values, delays[(50 * num_values + 99) // 100] AS p50,
       delays[(90 * num_values + 99) // 100] AS p90, delays[(99 * num_values + 99) // 100] AS p99,
       delays[num_values] AS max_delay
FROM (SELECT origin, dest, list_sort(list(arrdelay)) AS delays FROM typed WHERE arrdelay IS NOT NULL GROUP BY ALL)
"""


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an arrival delay histogram per airline, with 15-minute bins and the cumulative share.

    Empty bins are included so that charts align across airlines.
    """
    return distributions.delay_histogram(tables.flights(spark, data_dir))


DELAY_HISTOGRAM_SQL = f"""
WITH {TYPED_CTE}
SELECT reporting_airline, bin_start, count(*) FILTER (own_bin = bin_start) AS num_flights,
       count(*) FILTER (own_bin <= bin_start) / count(*) AS cumulative_share
FROM (SELECT reporting_airline, least(greatest(floor(arrdelay / 15) * 15, -60), 180) AS own_bin,
             unnest(range(-60, 181, 15))::INTEGER AS bin_start
      FROM typed WHERE arrdelay IS NOT NULL)
GROUP BY ALL
"""


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled minutes in excess of the unimpeded trip time, per airline and route.

    Schedule padding can inflate an airline's on-time rate.
    """
    return distributions.schedule_padding(tables.flights(spark, data_dir))


SCHEDULE_PADDING_SQL = f"""
WITH {TYPED_CTE},
timed AS (
    SELECT origin, dest, reporting_airline, crselapsedtime::BIGINT AS planned, planned + arrdelay - depdelay AS actual
    FROM typed WHERE reporting_airline IS NOT NULL AND planned > 0 AND actual > 0
),
quickest AS (
    SELECT origin, dest, list_sort(list(actual))[(count(*) + 9) // 10] AS unimpeded_minutes FROM timed GROUP BY ALL
)
SELECT origin, dest, reporting_airline, count(*) AS num_flights, unimpeded_minutes,
       avg(planned - unimpeded_minutes) AS avg_padding, count(*) FILTER (actual > planned) / count(*) AS overrun_share
FROM timed JOIN quickest USING (origin, dest) GROUP BY ALL
"""


def route_delay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the mean delay of each high-volume route.

    The relative ranking of routes with overlapping intervals is uncertain.
    """
    return distributions.route_delay_intervals(tables.flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival delay percentiles per airport and month.

    Per-group quantile sketches need only one shuffle, which suits exploratory analysis.
    """
    return estimates.approx_delay_percentiles(tables.flights(spark, data_dir))


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct aircraft count at each airport, per month and overall.

    This distinguishes airports served repeatedly by a few aircraft from those served by large fleets.
    """
    return estimates.approx_active_aircraft(tables.read_raw_flights(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.2% of all flights.

    These few routes have the largest effect on network-wide metrics.
    """
    return estimates.busiest_routes(tables.read_raw_flights(spark, data_dir))


APPROX_BUSIEST_ROUTES_SQL = """
SELECT origin, dest, count(*) AS est_flights, (sum(count(*)) OVER ())::BIGINT AS total_flights
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest QUALIFY count(*) * 500 >= total_flights
"""


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% stratified sample that covers every airline and month.

    Weight sums by sample_weight to estimate totals for the full table.
    """
    return sampling.stratified_flight_sample(tables.flights(spark, data_dir))


def late_flight_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of airline, airports, month, weekday and time of day with a late-arrival lift of at least 1.5.

    To prune redundant patterns, a combination is kept only if its late rate exceeds that of every proper subset.
    """
    return patterns.late_flight_patterns(tables.flights(spark, data_dir))


_ATTRIBUTES = ", ".join(patterns.ATTRIBUTES)
LATE_FLIGHT_PATTERNS_SQL = f"""
WITH {SCHEDULED_CTE},
used AS (
    SELECT *, month(flightdate)::INTEGER AS month_no, isodow(flightdate)::INTEGER AS day_of_week,
           crsdeptime // 600 AS day_part
    FROM scheduled WHERE arrdelay IS NOT NULL
),
frequent AS (
    SELECT {_ATTRIBUTES}, count(*) AS num_flights, count(*) FILTER (arrdelay >= 15) AS late_flights,
           grouping({_ATTRIBUTES}) AS open
    FROM used GROUP BY CUBE ({_ATTRIBUTES})
    HAVING count(*) > 100 AND {" AND ".join(f"(grouping({attr}) = 1 OR {attr} IS NOT NULL)" for attr in patterns.ATTRIBUTES)}
),
lifted AS (
    SELECT frequent.*, late_flights * everyone / (num_flights * all_late) AS lift
    FROM frequent, (SELECT count(*) AS everyone, count(*) FILTER (arrdelay >= 15) AS all_late FROM used)
    WHERE all_late > 0 AND 2 * late_flights * everyone >= 3 * num_flights * all_late
)
SELECT * EXCLUDE (open) FROM lifted a ANTI JOIN frequent b
ON b.open <> a.open AND {" AND ".join(f"(b.{attr} IS NULL OR b.{attr} = a.{attr})" for attr in patterns.ATTRIBUTES)}
   AND b.late_flights * a.num_flights >= a.late_flights * b.num_flights
"""
