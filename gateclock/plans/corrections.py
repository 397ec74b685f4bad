"""Plans for batch processing of airline corrections."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.jobs import corrections as jobs
from gateclock.operators import corrections, orphans
from gateclock.plans.fragments import (
    CORRECTED_CTE,
    HEADLINE_AGGS,
    FLIGHT_KEY_SQL,
    TYPED_CTE,
    VALID_CTE,
    to_utc_sql,
)
from gateclock.plans.settings import RESTATEMENT_DAYS
from gateclock.schema import FLIGHT_KEY, MEASURES
from gateclock.sources import tables
from gateclock.sources.scratch import open_store


def apply_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge all corrections into the stored flights and return the result.

    The most recently issued message for each flight takes precedence. Invalid messages go to a quarantine table.
    """
    flights = tables.flights(spark, data_dir)
    messages = tables.read_corrections(spark, data_dir)
    corrected = jobs.apply_corrections(flights, messages, open_store(spark, store_dir))
    return corrected.select(*FLIGHT_KEY, *MEASURES, "correction_id")


APPLY_CORRECTIONS_SQL = f"WITH {CORRECTED_CTE} SELECT * FROM corrected"


def correction_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each flight's corrections, with a validity period for each version.

    This supports point-in-time queries of what an airline reported for a flight.
    """
    return jobs.write_history(
        tables.read_corrections(spark, data_dir), open_store(spark, store_dir)
    )


CORRECTION_HISTORY_SQL = f"""
WITH {VALID_CTE}
SELECT correction_id, {FLIGHT_KEY_SQL}, (row_number() OVER in_order)::INTEGER AS version_no, {to_utc_sql("issued_at")} AS valid_from,
       {to_utc_sql("lead(issued_at) OVER in_order")} AS valid_to, valid_to IS NULL AS is_current,
       change_kind = 'delete' AS is_deleted,
       CASE WHEN change_kind = 'upsert' THEN arrdelay END AS arrdelay,
       CASE WHEN change_kind = 'upsert' THEN cancelled END AS cancelled
FROM valid WINDOW in_order AS (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY issued_at, correction_id)
"""


def refresh_route_stats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh stored route statistics from corrections and return old and new values for the changed routes.

    The refresh is incremental: only corrected flights are re-aggregated.
    """
    flights = tables.flights(spark, data_dir)
    messages = tables.read_corrections(spark, data_dir)
    return jobs.refresh_route_stats(flights, messages, open_store(spark, store_dir))


REFRESH_ROUTE_STATS_SQL = f"""
WITH {CORRECTED_CTE}
SELECT origin, dest, count(*) FILTER (is_old) AS old_flights, count(*) FILTER (NOT is_old) AS new_flights,
       avg(arrdelay) FILTER (is_old) AS old_avg_arr_delay, avg(arrdelay) FILTER (NOT is_old) AS new_avg_arr_delay
FROM (SELECT origin, dest, arrdelay, true AS is_old FROM typed
      UNION ALL SELECT origin, dest, arrdelay, false FROM corrected)
GROUP BY origin, dest
HAVING old_flights <> new_flights OR count(arrdelay) FILTER (is_old) <> count(arrdelay) FILTER (NOT is_old)
    OR sum(arrdelay) FILTER (is_old) <> sum(arrdelay) FILTER (NOT is_old)
"""


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs as of the first day of each month.

    Only corrections received before each date are applied, which shows how long the KPIs take to stabilize.
    """
    flights = tables.flights(spark, data_dir)
    messages = tables.read_corrections(spark, data_dir)
    return corrections.kpi_restatements(flights, messages, RESTATEMENT_DAYS)


KPI_RESTATEMENTS_SQL = f"WITH {TYPED_CTE}, {VALID_CTE} " + " UNION ALL ".join(
    f"""(
WITH winners AS (
    SELECT * FROM valid WHERE {to_utc_sql("received_at")} < '{day}'
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT DATE '{day}' AS as_of, (SELECT count(*) FROM winners) AS corrected_keys, {HEADLINE_AGGS}
FROM (SELECT cancelled, arrdelay FROM typed ANTI JOIN winners USING ({FLIGHT_KEY_SQL})
      UNION ALL SELECT cancelled, arrdelay FROM winners WHERE change_kind = 'upsert'))"""
    for day in RESTATEMENT_DAYS
)


def correction_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each airline's corrections change a flight from late to on time, and vice versa.

    Unbiased errors occur in both directions, so a large imbalance warrants an audit.
    """
    return corrections.correction_bias(
        tables.flights(spark, data_dir), tables.read_corrections(spark, data_dir)
    )


CORRECTION_BIAS_SQL = f"""
WITH {CORRECTED_CTE}
SELECT reporting_airline, count(*) AS restated_flights, avg(arrdelay - filed) AS avg_delay_change,
       count(*) FILTER (filed >= 15 AND arrdelay < 15) AS made_on_time,
       count(*) FILTER (filed < 15 AND arrdelay >= 15) AS made_late,
       (made_on_time - made_late) / nullif(sqrt(made_on_time + made_late), 0) AS bias_score
FROM winners JOIN (SELECT {FLIGHT_KEY_SQL}, avg(arrdelay) AS filed FROM typed GROUP BY ALL) USING ({FLIGHT_KEY_SQL})
WHERE change_kind = 'upsert' AND arrdelay IS NOT NULL AND filed IS NOT NULL GROUP BY reporting_airline
"""


def link_orphan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely flight for each correction whose key matches no reported flight.

    If applied unchanged, a correction with a typo in its key would insert a spurious flight.
    """
    return orphans.link_orphan_corrections(
        tables.flights(spark, data_dir), tables.read_corrections(spark, data_dir)
    )


def _near_matches_sql(differing: str) -> str:
    join_condition = " AND ".join(
        f"orphans.{name} = typed.{name}" for name in FLIGHT_KEY if name != differing
    )
    return f"""SELECT correction_id, {", ".join(f"typed.{name}" for name in FLIGHT_KEY)},
           '{differing}' AS differing_column, abs(typed.arrdelay::BIGINT - orphans.arrdelay) AS delay_gap
    FROM orphans JOIN typed ON {join_condition} WHERE coalesce(abs(typed.flightdate - orphans.flightdate), 0) <= 1"""


LINK_ORPHAN_CORRECTIONS_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE},
orphans AS (SELECT * FROM valid ANTI JOIN typed USING ({FLIGHT_KEY_SQL})),
candidates AS ({" UNION ALL ".join(map(_near_matches_sql, FLIGHT_KEY))}),
best AS (
    SELECT *, count(DISTINCT ({FLIGHT_KEY_SQL})) OVER (PARTITION BY correction_id) AS found FROM candidates
    QUALIFY row_number() OVER (PARTITION BY correction_id ORDER BY delay_gap, {FLIGHT_KEY_SQL}) = 1
)
SELECT correction_id, coalesce(found, 0) AS num_candidates, {FLIGHT_KEY_SQL}, differing_column, delay_gap
FROM (SELECT correction_id FROM orphans) LEFT JOIN best USING (correction_id)
"""
