"""Query plans for the cleaned flights table and the dashboard's headline KPIs."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.functions import text
from gateclock.jobs import mart, publish
from gateclock.operators import cleaning, headline
from gateclock.operators.search import RESULT_COLUMNS
from gateclock.plans.fragments import (
    CANCELLED_COUNT,
    HEADLINE_AGGS,
    FLIGHT_KEY_SQL,
    MONTH,
    POSITIONS_CTE,
    RESULT_COLUMNS_SQL,
    TYPED_CTE,
)
from gateclock.schema import CAUSES
from gateclock.sources import tables
from gateclock.sources.scratch import open_store


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with the nine measure columns truncated to integers."""
    return cleaning.cast_measures(tables.read_raw_flights(spark, data_dir))


CAST_MEASURES_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"


def cache_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the dashboard panels and cache them for repeated queries."""
    return cleaning.cache_table(
        tables.flights(spark, data_dir), [*RESULT_COLUMNS, *CAUSES.values()]
    )


CACHE_TABLE_SQL = f"WITH {TYPED_CTE} SELECT {RESULT_COLUMNS_SQL}, {', '.join(CAUSES.values())} FROM typed"


def publish_monthly_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the cleaned flights partitioned by month and read back monthly control totals.

    Reconcile the totals against the source to verify that no data was lost.
    """
    store = open_store(spark, store_dir)
    publish.publish_months(tables.flights(spark, data_dir), store)
    return publish.control_totals(store)


PUBLISH_MONTHLY_TABLE_SQL = f"""
WITH {TYPED_CTE}
SELECT {MONTH} AS flight_month, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
       count(arrdelay) AS timed_flights, sum(arrdelay)::BIGINT AS total_arr_delay,
       sum(distance)::BIGINT AS total_distance
FROM typed GROUP BY ALL
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three dashboard KPIs: flight count, cancellation count and mean arrival delay.

    The mean includes negative delays (early arrivals) and ignores nulls.
    """
    return headline.kpi_summary(tables.flights(spark, data_dir))


KPI_SUMMARY_SQL = f"WITH {TYPED_CTE} SELECT {HEADLINE_AGGS} FROM typed"


def count_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all flights without reading any columns."""
    return headline.count_flights(tables.flights(spark, data_dir))


COUNT_FLIGHTS_SQL = "SELECT count(*) AS total_flights FROM flights"


def count_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled flights."""
    return headline.count_cancelled(tables.flights(spark, data_dir))


COUNT_CANCELLED_SQL = (
    f"WITH {TYPED_CTE} SELECT {CANCELLED_COUNT} AS cancelled_flights FROM typed"
)


def mean_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay, ignoring nulls."""
    return headline.mean_arrival_delay(tables.flights(spark, data_dir))


MEAN_ARRIVAL_DELAY_SQL = (
    f"WITH {TYPED_CTE} SELECT avg(arrdelay) AS avg_arr_delay FROM typed"
)


def format_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three KPIs as labels for the dashboard tiles."""
    return kpi_summary(spark, data_dir).select(
        text.format_metric("total_flights").alias("flights_label"),
        text.format_metric("cancelled_flights").alias("cancelled_label"),
        text.format_metric("avg_arr_delay", 2, "min").alias("delay_label"),
    )


FORMAT_METRIC_SQL = f"""
SELECT printf('%,d', total_flights) AS flights_label, printf('%,d', cancelled_flights) AS cancelled_label,
       printf('%.2f min', avg_arr_delay) AS delay_label
FROM ({KPI_SUMMARY_SQL})
"""


def filter_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled flights with all columns."""
    return cleaning.cast_measures(
        headline.filter_cancelled(tables.read_raw_flights(spark, data_dir))
    )


FILTER_CANCELLED_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE cancelled = 1"


def list_cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cancelled flights with their tail number and cancellation code.

    These are the detail records for the cancellations KPI, used for refunds and follow-up.
    """
    return headline.list_cancelled_flights(tables.read_raw_flights(spark, data_dir))


LIST_CANCELLED_FLIGHTS_SQL = f"SELECT {FLIGHT_KEY_SQL}, tail_number, cancellationcode, depdelay FROM ({FILTER_CANCELLED_SQL})"


def cause_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay minutes for the five causes as a single wide-format row."""
    return headline.cause_means(tables.flights(spark, data_dir))


_MEANS = ", ".join(f"avg({column}) AS {cause}" for cause, column in CAUSES.items())
CAUSE_MEANS_SQL = f"WITH {TYPED_CTE} SELECT {_MEANS} FROM typed"


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay minutes for the five causes, one row per cause, for the bar chart.

    Causes are normally reported only for late flights, so these are effectively means per late flight.
    """
    return headline.delay_causes(tables.flights(spark, data_dir))


DELAY_CAUSES_SQL = f"""
SELECT cause, avg_minutes
FROM ({CAUSE_MEANS_SQL}) UNPIVOT INCLUDE NULLS (avg_minutes FOR cause IN ({", ".join(CAUSES)}))
"""


def unpivot_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each origin's five delay cause means to long format for per-airport bar charts."""
    return headline.unpivot_causes(
        headline.cause_means(tables.flights(spark, data_dir), by=["origin"]),
        by=["origin"],
    )


UNPIVOT_CAUSES_SQL = f"""
WITH {TYPED_CTE}
SELECT origin, cause, avg_minutes
FROM (SELECT origin, {_MEANS} FROM typed GROUP BY origin)
UNPIVOT INCLUDE NULLS (avg_minutes FOR cause IN ({", ".join(CAUSES)}))
"""


def kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over month, airline and origin.

    Pre-aggregating lets a dashboard drill down without rescanning the flights table.
    """
    return headline.kpi_subtotals(tables.flights(spark, data_dir))


KPI_SUBTOTALS_SQL = f"""
WITH {TYPED_CTE}
SELECT grouping(flight_month, reporting_airline, origin)::INTEGER AS grouping_level,
       flight_month, reporting_airline, origin, {HEADLINE_AGGS}
FROM (SELECT *, {MONTH} AS flight_month FROM typed)
GROUP BY CUBE (flight_month, reporting_airline, origin) HAVING count(*) > 0
"""


def daily_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs per airline, with rolling 7-day and year-to-date metrics.

    The rolling window smooths day-of-week seasonality, separating sustained declines from one-day outliers.
    """
    return headline.daily_kpi_trend(tables.flights(spark, data_dir))


DAILY_KPI_TREND_SQL = f"""
WITH {TYPED_CTE}
SELECT DISTINCT reporting_airline, flightdate,
       count(*) OVER today AS num_flights, {CANCELLED_COUNT} OVER today AS cancelled_flights,
       avg(arrdelay) OVER today AS avg_arr_delay,
       count(*) OVER recent AS flights_7d, avg(arrdelay) OVER recent AS avg_arr_delay_7d,
       {CANCELLED_COUNT} OVER (PARTITION BY reporting_airline, year(flightdate) ORDER BY flightdate) AS cancelled_ytd
FROM typed WHERE flightdate IS NOT NULL
WINDOW today AS (PARTITION BY reporting_airline, flightdate),
       recent AS (PARTITION BY reporting_airline ORDER BY flightdate RANGE INTERVAL 6 DAYS PRECEDING)
"""


def build_flight_mart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the fact and dimension tables, then query them for quarterly traffic between regions.

    Reporting tools connect to the star schema written to the store.
    """
    store = open_store(spark, store_dir)
    mart.publish_mart(
        tables.flights(spark, data_dir), tables.airports(spark, data_dir), store
    )
    return mart.regional_traffic(store)


BUILD_FLIGHT_MART_SQL = f"""
WITH {TYPED_CTE}, {POSITIONS_CTE},
regions AS (
    SELECT origin AS code, nullif(trim(regexp_extract(origincityname, ',([^,]*)$', 1), ' '), '') AS region
    FROM typed WHERE origincityname <> '' GROUP BY origin, origincityname
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, origincityname) = 1
)
SELECT date_trunc('quarter', flightdate)::DATE AS flight_quarter, coalesce(a.region, 'unknown') AS origin_region,
       coalesce(b.region, 'unknown') AS dest_region, count(*) AS num_flights, {CANCELLED_COUNT} AS cancelled_flights,
       count(*) FILTER (origin IN (SELECT code FROM positions) AND dest IN (SELECT code FROM positions))
           AS mapped_flights,
       avg(arrdelay) AS avg_arr_delay
FROM typed LEFT JOIN regions a ON origin = a.code LEFT JOIN regions b ON dest = b.code GROUP BY 1, 2, 3
"""
