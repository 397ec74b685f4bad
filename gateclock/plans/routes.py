"""Query plans for route-level traffic and delay metrics."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import ranking, routes
from gateclock.plans.fragments import CANCELLED_COUNT, MONTH, TYPED_CTE
from gateclock.plans.settings import REPORTING_YEAR
from gateclock.schema import ROUTE
from gateclock.sources import tables


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts, cancellations and average delays by origin and destination.

    No minimum flight count applies, so the counts sum to the table's row count.
    """
    return routes.route_stats(tables.flights(spark, data_dir))


ROUTE_STATS_SQL = f"""
WITH {TYPED_CTE}
SELECT origin, dest, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
       avg(depdelay) AS avg_dep_delay, avg(arrdelay) AS avg_arr_delay
FROM typed GROUP BY origin, dest
"""


def filter_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for routes with more than 100 flights."""
    return routes.filter_busy_routes(route_stats(spark, data_dir))


FILTER_BUSY_ROUTES_SQL = f"SELECT * FROM ({ROUTE_STATS_SQL}) WHERE num_flights > 100"


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for the top ten routes by flight count."""
    return ranking.top_k(route_stats(spark, data_dir), "num_flights", tie_break=ROUTE)


TOP_K_SQL = f"SELECT * FROM ({ROUTE_STATS_SQL}) ORDER BY num_flights DESC, origin, dest LIMIT 10"


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by average arrival delay, in descending order.

    Only routes with more than 100 flights qualify, so a single outlier does not dominate the ranking.
    """
    return routes.top_delayed_routes(tables.flights(spark, data_dir))


TOP_DELAYED_ROUTES_SQL = f"""
WITH {TYPED_CTE}
SELECT origin, dest, avg(arrdelay) AS avg_arr_delay, count(*) AS num_flights
FROM typed GROUP BY origin, dest HAVING count(*) > 100
ORDER BY avg_arr_delay DESC NULLS LAST, origin NULLS LAST, dest NULLS LAST LIMIT 10
"""


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's ten most delayed routes among those it flies more than 100 times.

    This surfaces small airlines' delayed routes, which do not appear in the network-wide ranking.
    """
    return routes.worst_routes_per_airline(tables.flights(spark, data_dir))


WORST_ROUTES_PER_AIRLINE_SQL = f"""
WITH {TYPED_CTE}
SELECT reporting_airline,
       row_number() OVER (PARTITION BY reporting_airline ORDER BY avg(arrdelay) DESC, origin, dest)::INT AS route_rank,
       origin, dest, avg(arrdelay) AS avg_arr_delay, count(*) AS num_flights
FROM typed GROUP BY reporting_airline, origin, dest HAVING count(*) > 100 QUALIFY route_rank <= 10
"""


def formatted_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format metrics for the network and each busy route as strings, such as '1,234' and '5.2 min'.

    Centralizing the formatting keeps all views and exports consistent.
    """
    return routes.formatted_route_report(tables.flights(spark, data_dir))


_COUNT_LABELS = f"printf('%,d', count(*)) AS flights_label, printf('%,d', {CANCELLED_COUNT}) AS cancelled_label"
FORMATTED_ROUTE_REPORT_SQL = f"""
WITH {TYPED_CTE}
SELECT 'route' AS scope, origin, dest, {_COUNT_LABELS}, printf('%.1f min', avg(arrdelay::DOUBLE)) AS delay_label
FROM typed GROUP BY origin, dest HAVING count(*) > 100
UNION ALL
SELECT 'all', NULL, NULL, {_COUNT_LABELS}, printf('%.2f min', avg(arrdelay::DOUBLE)) FROM typed
"""


def route_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly metrics with the previous calendar month.

    Sort by delay_change to find routes with increasing delays.
    """
    return routes.route_monthly_change(tables.flights(spark, data_dir))


ROUTE_MONTHLY_CHANGE_SQL = f"""
WITH {TYPED_CTE},
monthly AS (
    SELECT origin, dest, {MONTH} AS flight_month, count(*) AS num_flights, avg(arrdelay) AS avg_arr_delay
    FROM typed WHERE flightdate IS NOT NULL GROUP BY ALL
)
SELECT this.*, coalesce(prev.num_flights, 0) AS prev_flights, prev.avg_arr_delay AS prev_avg_arr_delay,
       this.avg_arr_delay - prev.avg_arr_delay AS delay_change
FROM monthly this LEFT JOIN monthly prev
  ON this.origin IS NOT DISTINCT FROM prev.origin AND this.dest IS NOT DISTINCT FROM prev.dest
 AND this.flight_month = prev.flight_month + INTERVAL 1 MONTH
"""


def route_direction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic and delays between the two directions of each busy airport pair.

    A large delay gap suggests congestion at one airport or a schedule that ignores prevailing winds.
    """
    return routes.route_direction_gap(tables.flights(spark, data_dir))


ROUTE_DIRECTION_GAP_SQL = f"""
WITH busy AS ({FILTER_BUSY_ROUTES_SQL})
SELECT ab.origin AS airport_a, ab.dest AS airport_b, ab.num_flights AS flights_ab, ba.num_flights AS flights_ba,
       ab.avg_arr_delay AS avg_arr_delay_ab, ba.avg_arr_delay AS avg_arr_delay_ba,
       ab.avg_arr_delay - ba.avg_arr_delay AS delay_gap
FROM busy ab JOIN busy ba ON ab.origin = ba.dest AND ab.dest = ba.origin WHERE ab.origin < ab.dest
"""


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's market share per route, with its own and its competitors' average delay.

    Airlines on the same route share airports and weather, which makes this the fairest direct comparison.
    """
    return routes.route_competition(tables.flights(spark, data_dir))


ROUTE_COMPETITION_SQL = f"""
WITH {TYPED_CTE},
shares AS (
    SELECT origin, dest, reporting_airline, count(*) AS num_flights, avg(arrdelay) AS avg_arr_delay,
           count(*) / sum(count(*)) OVER (PARTITION BY origin, dest) AS market_share
    FROM typed WHERE origin IS NOT NULL AND dest IS NOT NULL AND reporting_airline IS NOT NULL
    GROUP BY origin, dest, reporting_airline
)
SELECT origin, dest, reporting_airline, num_flights, market_share,
       sum(market_share * market_share) OVER (PARTITION BY origin, dest) AS concentration, avg_arr_delay,
       (SELECT avg(arrdelay) FROM typed rival
        WHERE rival.origin = own.origin AND rival.dest = own.dest AND rival.reporting_airline <> own.reporting_airline
       ) AS rivals_avg_arr_delay
FROM shares own
"""


def route_launches_and_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which an airline launched or dropped a route.

    These changes explain shifts in traffic and delay that are unrelated to performance.
    """
    return routes.route_launches_and_drops(
        tables.flights(spark, data_dir), REPORTING_YEAR
    )


ROUTE_LAUNCHES_AND_DROPS_SQL = f"""
WITH served AS (
    SELECT reporting_airline, origin, dest, {MONTH} AS flight_month, count(*) AS flown
    FROM flights WHERE reporting_airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((flight_month + INTERVAL 1 MONTH)::DATE AS flight_month) FROM served)
SELECT reporting_airline, origin, dest, flight_month,
       CASE WHEN earlier.flown IS NULL THEN 'launch' ELSE 'drop' END AS change_kind,
       coalesce(served.flown, earlier.flown) AS num_flights
FROM served FULL JOIN earlier USING (reporting_airline, origin, dest, flight_month)
WHERE (served.flown IS NULL OR earlier.flown IS NULL)
  AND flight_month BETWEEN '{REPORTING_YEAR}-02-01' AND '{REPORTING_YEAR}-12-01'
"""
