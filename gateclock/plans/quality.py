"""Query plans for data quality checks and repairs on the flights and airport lookup tables."""

import string

from pyspark.sql import DataFrame, SparkSession

from gateclock.jobs import publish, repair
from gateclock.operators import quality
from gateclock.plans.fragments import HAS_KEY, FLIGHT_KEY_SQL, TYPED_CTE
from gateclock.plans.settings import REPORTING_YEAR
from gateclock.schema import CAUSES, MEASURES
from gateclock.sources import tables
from gateclock.sources.scratch import open_store


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure column with summary statistics and counts of null, fractional and uncastable values.

    This shows whether cleaning discards enough data to bias the metrics.
    """
    return quality.measure_profile(tables.read_raw_flights(spark, data_dir))


MEASURE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) - count(reported) AS num_null,
       count(reported) - count(whole) AS num_uncastable, count(*) FILTER (reported <> whole) AS num_fractional,
       count(whole) AS num_values, count(DISTINCT whole) AS num_distinct,
       min(whole) AS min_value, max(whole) AS max_value, avg(whole) AS mean_value, stddev_samp(whole) AS stddev_value
FROM (SELECT {column} AS reported, TRY_CAST(trunc({column}) AS INTEGER) AS whole FROM flights)"""
    for column in MEASURES
)


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the nine data quality rules per airline.

    Errors concentrated in one airline can be fixed at the source.
    """
    return quality.flight_quality_report(
        tables.flights(spark, data_dir), REPORTING_YEAR
    )


_EXPLAINED = " + ".join(f"coalesce({column}::BIGINT, 0)" for column in CAUSES.values())
_RULES = {
    "missing_key": f"NOT ({HAS_KEY})",
    "bad_code": "NOT regexp_full_match(origin, '[A-Z]{3}') OR NOT regexp_full_match(dest, '[A-Z]{3}')",
    "same_airport": "origin = dest",
    f"outside_{REPORTING_YEAR}": f"year(flightdate) <> {REPORTING_YEAR}",
    "bad_cancelled": "cancelled IS NULL OR cancelled NOT IN (0, 1)",
    "cancelled_but_arrived": "cancelled = 1 AND arrdelay IS NOT NULL",
    "missing_arrival": "cancelled = 0 AND diverted = 0 AND arrdelay IS NULL",
    "causes_mismatch": f"arrdelay >= 15 AND arrdelay <> {_EXPLAINED}",
    "bad_distance": "distance <= 0",
}
FLIGHT_QUALITY_REPORT_SQL = f"WITH {TYPED_CTE} " + " UNION ALL ".join(
    f"SELECT reporting_airline, '{rule_name}' AS rule_name, count(*) FILTER ({violation_predicate}) AS violations,"
    " count(*) AS num_flights FROM typed GROUP BY reporting_airline"
    for rule_name, violation_predicate in _RULES.items()
)


def deduplicate_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each distinct record with its occurrence count and the number of versions sharing its key.

    Exact duplicates are safe to drop. Conflicting versions are all kept for manual review.
    """
    return publish.deduplicate_flights(
        tables.flights(spark, data_dir), open_store(spark, store_dir)
    )


DEDUPLICATE_FLIGHTS_SQL = f"""
WITH {TYPED_CTE}
SELECT {FLIGHT_KEY_SQL}, depdelay, arrdelay, cancelled, num_copies,
       CASE WHEN {HAS_KEY} THEN count(*) OVER (PARTITION BY {FLIGHT_KEY_SQL}) END AS num_versions
FROM (SELECT *, count(*) AS num_copies FROM typed GROUP BY ALL)
"""


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each airport code for missing entries, duplicates or invalid coordinates in the lookup table.

    The departure count shows how much traffic the map drops or double-counts until the entry is fixed.
    """
    return quality.lookup_coverage(
        tables.read_raw_flights(spark, data_dir), tables.airports(spark, data_dir)
    )


LOOKUP_COVERAGE_SQL = """
WITH codes AS (SELECT origin AS code FROM flights UNION SELECT dest FROM flights UNION SELECT iata_code FROM airports),
counted AS (
    SELECT code, (SELECT count(*) FROM flights WHERE origin = code) AS departures,
           (SELECT count(*) FROM flights WHERE dest = code) AS arrivals,
           (SELECT count(*) FROM airports WHERE iata_code = code) AS lookup_rows
    FROM codes WHERE code IS NOT NULL
)
SELECT *,
       CASE WHEN lookup_rows = 0 THEN 'missing' WHEN departures + arrivals = 0 THEN 'unused'
            WHEN lookup_rows > 1 THEN 'repeated'
            WHEN code IN (SELECT iata_code FROM airports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) THEN 'ok'
            ELSE 'no_position' END AS status,
       (SELECT min(iata_code) FROM airports WHERE lookup_rows = 0 AND iata_code = upper(trim(code, ' ')))
           AS suggested_code
FROM counted
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which an airline has no records.

    Normal traffic before and after a gap indicates a missing data delivery rather than suspended operations.
    """
    return quality.reporting_gaps(tables.read_raw_flights(spark, data_dir))


REPORTING_GAPS_SQL = """
WITH daily AS (
    SELECT reporting_airline, flightdate, count(*) AS flown FROM flights
    WHERE reporting_airline IS NOT NULL AND flightdate IS NOT NULL GROUP BY ALL
)
SELECT reporting_airline, lag(flightdate) OVER in_order + 1 AS gap_start, flightdate - 1 AS gap_end,
       (flightdate - gap_start)::INTEGER AS missing_days,
       lag(flown) OVER in_order AS flights_before, flown AS flights_after
FROM daily WINDOW in_order AS (PARTITION BY reporting_airline ORDER BY flightdate) QUALIFY missing_days > 0
"""


def repair_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize codes, impute missing airlines, correct distances and return an audit log of changed values.

    Replacements are inferred from other records for the same aircraft or route. Writes repaired flights to the store.
    """
    return repair.repair_flights(
        tables.flights(spark, data_dir), open_store(spark, store_dir)
    )


_TIDY_CODES = ", ".join(
    f"nullif(translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '') AS new_{column}"
    for column in ("reporting_airline", "origin", "dest")
)
REPAIR_FLIGHTS_SQL = f"""
WITH {TYPED_CTE}, tidy AS (SELECT *, {_TIDY_CODES} FROM typed),
owners AS (
    SELECT tail_number, new_reporting_airline AS owner FROM tidy WHERE tail_number <> '' AND owner IS NOT NULL
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY count(*) DESC, owner) = 1
),
distances AS (
    SELECT new_origin, new_dest, distance AS usual FROM tidy WHERE distance > 0
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY new_origin, new_dest ORDER BY count(*) DESC, usual) = 1
),
compared AS (
    SELECT flightdate, flight_number_reporting_airline, tail_number,
           unnest(['reporting_airline', 'origin', 'dest', 'distance']) AS column_name,
           unnest([reporting_airline, origin, dest, distance::VARCHAR]) AS old_value,
           unnest([coalesce(new_reporting_airline, owner), new_origin, new_dest,
                   (CASE WHEN distance IS NULL OR abs(distance::BIGINT - usual) > 10 THEN usual
                         ELSE distance END)::VARCHAR]) AS new_value
    FROM tidy LEFT JOIN owners USING (tail_number) LEFT JOIN distances USING (new_origin, new_dest)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
"""
