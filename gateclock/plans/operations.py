"""Query plans for aircraft rotations, congestion and passenger connections."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.operators import passengers, rotations, traffic
from gateclock.plans.fragments import SCHEDULED_CTE, minutes_to_timestamp_sql
from gateclock.sources import tables


def _legs_cte(order_by: str) -> str:
    return f"""legs AS (
    SELECT * FROM scheduled WHERE tail_number <> '' AND cancelled IS DISTINCT FROM 1
    QUALIFY row_number() OVER (PARTITION BY tail_number, due ORDER BY {order_by}) = 1
)"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled and actual ground time between each aircraft's consecutive legs.

    Together with the inbound delay, this shows how much buffer a turnaround needs.
    """
    return rotations.aircraft_turnarounds(tables.flights(spark, data_dir))


AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH {SCHEDULED_CTE}, {_legs_cte("arrdelay, depdelay, origin, dest, crselapsedtime")}
SELECT tail_number, {minutes_to_timestamp_sql("due")} AS dep_time, origin AS airport, lag(arrdelay) OVER rotation AS inbound_arr_delay,
       depdelay, due - lag(due + crselapsedtime) OVER rotation AS scheduled_ground_minutes,
       scheduled_ground_minutes + depdelay - inbound_arr_delay AS actual_ground_minutes
FROM legs WINDOW rotation AS (PARTITION BY tail_number ORDER BY due) QUALIFY origin = lag(dest) OVER rotation
"""


def rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that overlap the aircraft's previous leg or do not depart from that leg's destination."""
    return rotations.rotation_breaks(tables.flights(spark, data_dir))


ROTATION_BREAKS_SQL = f"""
WITH {SCHEDULED_CTE}, {_legs_cte("arrdelay, depdelay, origin, dest, crselapsedtime")},
paired AS (
    SELECT *, lag(dest) OVER rotation AS last_landed_at,
           due + depdelay - lag(due + crselapsedtime + arrdelay) OVER rotation AS actual_ground_minutes
    FROM legs WINDOW rotation AS (PARTITION BY tail_number ORDER BY due)
)
SELECT tail_number, {minutes_to_timestamp_sql("due")} AS dep_time,
       CASE WHEN actual_ground_minutes < 0 THEN 'overlap' WHEN origin <> last_landed_at THEN 'elsewhere' END AS problem,
       last_landed_at, origin, actual_ground_minutes
FROM paired WHERE problem IS NOT NULL
"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose delay propagated to the same aircraft's later legs that day.

    knock_on_minutes is the downstream delay attributable to the root delay.
    """
    return rotations.knock_on_delay_chains(tables.flights(spark, data_dir))


KNOCK_ON_DELAY_CHAINS_SQL = f"""
WITH {SCHEDULED_CTE}, {_legs_cte("arrdelay, lateaircraftdelay, origin, dest")},
marked AS (
    SELECT *, (lateaircraftdelay > 0 AND flightdate = lag(flightdate) OVER rotation
               AND origin = lag(dest) OVER rotation) IS NOT TRUE AS is_root
    FROM legs WINDOW rotation AS (PARTITION BY tail_number ORDER BY due)
),
traced AS (SELECT *, max(due) FILTER (is_root) OVER (PARTITION BY tail_number ORDER BY due) AS root_due FROM marked)
SELECT root.tail_number, {minutes_to_timestamp_sql("root.due")} AS root_dep_time, root.origin AS root_origin,
       root.arrdelay AS root_arr_delay, count(*) AS knock_on_legs,
       sum(later.lateaircraftdelay)::BIGINT AS knock_on_minutes
FROM legs root JOIN traced later ON later.tail_number = root.tail_number AND later.root_due = root.due
WHERE NOT later.is_root GROUP BY ALL
"""


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time by origin and number of other gate departures within 15 minutes.

    The point at which taxi-out time starts to increase indicates the airport's practical capacity.
    """
    return traffic.airport_congestion(tables.flights(spark, data_dir))


AIRPORT_CONGESTION_SQL = f"""
WITH {SCHEDULED_CTE}
SELECT origin, nearby_departures, count(*) AS num_flights, avg(taxiout) AS avg_taxi_out FROM (
    SELECT *, count(*) OVER around - 1 AS nearby_departures
    FROM scheduled WHERE origin IS NOT NULL AND depdelay IS NOT NULL AND cancelled IS DISTINCT FROM 1
    WINDOW around AS (PARTITION BY origin ORDER BY due + depdelay RANGE BETWEEN 15 PRECEDING AND 15 FOLLOWING)
) GROUP BY ALL
"""


def peak_flights_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent flights (gate to gate) and the peak time, per airline and day.

    This is the load that the airline's operations centre must be staffed for.
    """
    return traffic.peak_flights_under_way(tables.flights(spark, data_dir))


_PEAKS = f"""levels AS (
    SELECT probe.code, {minutes_to_timestamp_sql("probe.opens")} AS peak_time, count(*) AS peak
    FROM (SELECT DISTINCT code, opens FROM spans WHERE closes > opens) probe
    JOIN spans ON probe.code IS NOT DISTINCT FROM spans.code AND spans.opens <= probe.opens AND probe.opens < closes
    GROUP BY ALL
),
peaks AS (
    SELECT * FROM levels
    QUALIFY row_number() OVER (PARTITION BY code, peak_time::DATE ORDER BY peak DESC, peak_time) = 1
)"""
PEAK_FLIGHTS_UNDER_WAY_SQL = f"""
WITH {SCHEDULED_CTE},
spans AS (
    SELECT reporting_airline AS code, due + depdelay AS opens, due + crselapsedtime + arrdelay AS closes
    FROM scheduled WHERE cancelled IS DISTINCT FROM 1
), {_PEAKS}
SELECT code AS reporting_airline, peak_time::DATE AS start_date, peak AS peak_flights, peak_time FROM peaks
"""


def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of aircraft on the ground and the peak time, per airport and day.

    This is the number of gates and stands that the airport needed.
    """
    return traffic.peak_aircraft_on_ground(tables.flights(spark, data_dir))


PEAK_AIRCRAFT_ON_GROUND_SQL = f"""
WITH {SCHEDULED_CTE}, {_legs_cte("arrdelay, depdelay, origin, dest, crselapsedtime")},
stays AS (
    SELECT origin AS code, lag(due + crselapsedtime + arrdelay) OVER rotation AS opens, due + depdelay AS closes
    FROM legs WINDOW rotation AS (PARTITION BY tail_number ORDER BY due) QUALIFY origin = lag(dest) OVER rotation
),
spans AS (
    SELECT code, greatest(opens, midnight) AS opens, least(closes, midnight + 1440) AS closes
    FROM (SELECT *, unnest(range(floor(opens / 1440)::BIGINT * 1440, closes, 1440)) AS midnight FROM stays)
), {_PEAKS}
SELECT code AS airport, peak_time::DATE AS ground_date, peak AS peak_aircraft, peak_time FROM peaks
"""


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and compute the miss rate, per airline and hub.

    For connecting passengers, this matters more than the mean delay.
    """
    return passengers.missed_connections(tables.flights(spark, data_dir))


MISSED_CONNECTIONS_SQL = f"""
WITH {SCHEDULED_CTE},
connections AS (
    SELECT reporting_airline, inbound.dest AS airport, outbound.due - inbound.due - inbound.crselapsedtime AS layover,
           inbound.cancelled = 1 OR outbound.cancelled = 1
               OR layover + outbound.depdelay - inbound.arrdelay < 30 AS is_missed
    FROM scheduled inbound JOIN scheduled outbound USING (flightdate, reporting_airline)
    WHERE inbound.dest = outbound.origin AND inbound.origin <> outbound.dest
      AND inbound.crselapsedtime > 0 AND layover BETWEEN 45 AND 180
)
SELECT reporting_airline, airport, count(*) AS num_connections, count(*) FILTER (is_missed) AS num_missed,
       num_missed / num_connections AS miss_rate
FROM connections GROUP BY reporting_airline, airport
"""


def rebooking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each cancelled flight to the next operated flight on the same route.

    The wait can range from an hour on a high-frequency route to days on a low-frequency one.
    """
    return passengers.rebooking_waits(tables.flights(spark, data_dir))


REBOOKING_WAITS_SQL = f"""
WITH {SCHEDULED_CTE},
stranded AS (
    SELECT *, row_number() OVER () AS id FROM scheduled WHERE cancelled = 1 AND origin IS NOT NULL AND dest IS NOT NULL
)
SELECT stranded.reporting_airline, stranded.flight_number_reporting_airline, stranded.origin, stranded.dest,
       {minutes_to_timestamp_sql("stranded.due")} AS dep_time, {minutes_to_timestamp_sql("later.due")} AS next_dep_time,
       later.reporting_airline AS next_airline, (later.due - stranded.due)::INTEGER AS wait_minutes
FROM stranded LEFT JOIN (SELECT * FROM scheduled WHERE cancelled = 0) later
  ON later.origin = stranded.origin AND later.dest = stranded.dest
 AND later.due > stranded.due AND later.due <= stranded.due + 48 * 60
QUALIFY row_number() OVER (PARTITION BY id ORDER BY later.due, later.reporting_airline) = 1
"""
