"""Query plans for individual flight searches and batch analysis of the search log."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.functions import text
from gateclock.operators import demand, ranking, search, search_log
from gateclock.plans.fragments import (
    FORMS_CTE,
    CRITERION_PREDICATES,
    FORM_PREDICATE,
    RESULT_COLUMNS_SQL,
    TYPED_CTE,
    to_utc_sql,
)
from gateclock.plans.settings import OPENING_DAY, EXAMPLE_SEARCH
from gateclock.sources import tables

_TYPED_CODES = ("search_origin", "search_dest", "search_airline")

_IS_OPENING_DAY = f"flightdate = '{OPENING_DAY}'"
_IS_ORIGIN = f"origin = upper('{EXAMPLE_SEARCH['origin']}')"
_IS_DEST = f"dest = upper('{EXAMPLE_SEARCH['dest']}')"
_IS_AIRLINE = f"reporting_airline = upper('{EXAMPLE_SEARCH['airline']}')"
_IS_NUMBER = (
    f"flight_number_reporting_airline::VARCHAR = '{EXAMPLE_SEARCH['flight_number']}'"
)


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default search, returning the first 100 flights on `OPENING_DAY` and the total match count.

    The preview is sorted so that results are deterministic.
    """
    return search.search_flights(tables.flights(spark, data_dir), day=OPENING_DAY)


SEARCH_FLIGHTS_SQL = f"""
WITH {TYPED_CTE} SELECT {RESULT_COLUMNS_SQL}, count(*) OVER () AS num_matches FROM typed WHERE {_IS_OPENING_DAY} ORDER BY ALL LIMIT 100
"""


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flights by the default search date, `OPENING_DAY`."""
    return search.filter_date(tables.flights(spark, data_dir), OPENING_DAY)


FILTER_DATE_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_OPENING_DAY}"


def filter_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flights by the example search's origin."""
    return search.filter_origin(
        tables.flights(spark, data_dir), EXAMPLE_SEARCH["origin"]
    )


FILTER_ORIGIN_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_ORIGIN}"


def filter_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flights by the example search's destination."""
    return search.filter_dest(tables.flights(spark, data_dir), EXAMPLE_SEARCH["dest"])


FILTER_DEST_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_DEST}"


def filter_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flights by the example search's airline."""
    return search.filter_airline(
        tables.flights(spark, data_dir), EXAMPLE_SEARCH["airline"]
    )


FILTER_AIRLINE_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_AIRLINE}"


def filter_flight_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter flights by the example search's flight number."""
    return search.filter_flight_number(
        tables.flights(spark, data_dir), EXAMPLE_SEARCH["flight_number"]
    )


FILTER_FLIGHT_NUMBER_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_NUMBER}"


def filter_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full flight records matching all four criteria of the example search."""
    return search.filter_by_criteria(tables.flights(spark, data_dir), **EXAMPLE_SEARCH)


FILTER_BY_CRITERIA_SQL = f"""
WITH {TYPED_CTE} SELECT * FROM typed WHERE {_IS_ORIGIN} AND {_IS_DEST} AND {_IS_AIRLINE} AND {_IS_NUMBER}
"""


def export_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights matching the example search, for export.

    Applies the same criteria as the search form, without the preview's row limit.
    """
    return search.export_matches(tables.flights(spark, data_dir), **EXAMPLE_SEARCH)


EXPORT_SEARCH_MATCHES_SQL = (
    f"SELECT {RESULT_COLUMNS_SQL} FROM ({FILTER_BY_CRITERIA_SQL})"
)


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights matching the example search."""
    return search.count_matches(tables.flights(spark, data_dir), **EXAMPLE_SEARCH)


COUNT_MATCHES_SQL = f"SELECT count(*) AS num_matches FROM ({FILTER_BY_CRITERIA_SQL})"


def select_search_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven search result columns for all flights."""
    return search.select_search_columns(tables.flights(spark, data_dir))


SELECT_SEARCH_COLUMNS_SQL = f"WITH {TYPED_CTE} SELECT {RESULT_COLUMNS_SQL} FROM typed"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 flights in search result order, without filtering."""
    return ranking.preview(select_search_columns(spark, data_dir))


PREVIEW_SQL = f"{SELECT_SEARCH_COLUMNS_SQL} ORDER BY ALL LIMIT 100"


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each search request's airport and airline codes, as the search form does."""
    normalized_cols = (text.normalize_code(name).alias(name) for name in _TYPED_CODES)
    return tables.search_requests(spark, data_dir).select(
        "request_id", *normalized_cols
    )


_UPPER_CODES = ", ".join(
    f"upper(replace({name}, 'ß', 'ss')) AS {name}" for name in _TYPED_CODES
)
NORMALIZE_CODE_SQL = f"SELECT request_id, {_UPPER_CODES} FROM search_requests"


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request's search date as a yyyy-MM-dd string."""
    return tables.search_requests(spark, data_dir).select(
        "request_id", text.iso_date("search_date").alias("date_text")
    )


ISO_DATE_SQL = "SELECT request_id, strftime(search_date, '%Y-%m-%d') AS date_text FROM search_requests"


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching flights for each search request.

    The flights table is scanned once for the whole log rather than once per request.
    """
    return search_log.search_match_counts(
        tables.search_requests(spark, data_dir), tables.flights(spark, data_dir)
    )


_SUPPLIED = " + ".join(
    f"(by_{name} IS NOT NULL)::INTEGER" for name in CRITERION_PREDICATES
)
SEARCH_MATCH_COUNTS_SQL = f"""
WITH {FORMS_CTE}
SELECT request_id, {_SUPPLIED} AS num_criteria, (SELECT count(*) FROM flights WHERE {FORM_PREDICATE}) AS num_matches
FROM forms
"""


def search_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 matches for each search request, with row numbers.

    Useful for reproducing the results users saw or for warming a cache.
    """
    return search_log.search_previews(
        tables.search_requests(spark, data_dir), tables.flights(spark, data_dir)
    )


SEARCH_PREVIEWS_SQL = f"""
WITH {TYPED_CTE}, {FORMS_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {RESULT_COLUMNS_SQL})::INTEGER AS row_no, {RESULT_COLUMNS_SQL}
FROM forms JOIN typed ON {FORM_PREDICATE} QUALIFY row_no <= 100
"""


def relax_empty_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For searches with no results, count the matches when each criterion is dropped in turn.

    This lets the search form suggest a field to clear instead of only reporting an empty result.
    """
    return search_log.relax_empty_searches(
        tables.search_requests(spark, data_dir), tables.flights(spark, data_dir)
    )


_WITHOUT = {
    dropped: " AND ".join(
        predicate for name, predicate in CRITERION_PREDICATES.items() if name != dropped
    )
    for dropped in CRITERION_PREDICATES
}
_RELAXED = " UNION ALL ".join(
    f"SELECT request_id, '{dropped}' AS dropped_criterion, (SELECT count(*) FROM flights WHERE {predicate}) AS num_matches"
    f" FROM fruitless WHERE by_{dropped} IS NOT NULL"
    for dropped, predicate in _WITHOUT.items()
)
RELAX_EMPTY_SEARCHES_SQL = f"""
WITH {FORMS_CTE}, fruitless AS (SELECT * FROM forms WHERE NOT EXISTS (SELECT 1 FROM flights WHERE {FORM_PREDICATE}))
{_RELAXED}
"""


def popular_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent combinations of search criteria.

    Grouping is case-insensitive, like the search itself, so these are the best candidates for caching.
    """
    return search_log.popular_searches(tables.search_requests(spark, data_dir))


POPULAR_SEARCHES_SQL = f"""
WITH {FORMS_CTE},
counted AS (
    SELECT coalesce(by_date::VARCHAR, '') AS date_text, coalesce(by_origin, '') AS origin,
           coalesce(by_dest, '') AS dest, coalesce(by_airline, '') AS airline,
           coalesce(by_flight_number, '') AS flight_number,
           count(*) AS num_requests, {to_utc_sql("max(submitted_at)")} AS last_submitted_at
    FROM forms GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY num_requests DESC, date_text, origin, dest, airline, flight_number)::INTEGER
           AS popularity_rank, *
FROM counted QUALIFY popularity_rank <= 100
"""


def suggest_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely code for each airport search term that does not match a served airport code."""
    return demand.suggest_airport_codes(
        tables.search_requests(spark, data_dir),
        tables.read_raw_flights(spark, data_dir),
    )


def unserved_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searched routes that have no direct flights, with the best connecting airport for each."""
    return demand.unserved_route_demand(
        tables.search_requests(spark, data_dir), tables.flights(spark, data_dir)
    )


UNSERVED_ROUTE_DEMAND_SQL = f"""
WITH {FORMS_CTE}, {TYPED_CTE},
coded AS (SELECT * FROM typed WHERE regexp_full_match(origin, '[A-Z]{{3}}') AND regexp_full_match(dest, '[A-Z]{{3}}')),
served AS (SELECT origin FROM coded UNION SELECT dest FROM coded),
routes AS (
    SELECT origin, dest, count(*) AS flown FROM coded WHERE cancelled IS DISTINCT FROM 1 AND origin <> dest GROUP BY ALL
),
wanted AS (
    SELECT by_origin AS origin, by_dest AS dest, count(*) AS num_requests FROM forms
    WHERE by_origin <> by_dest AND by_origin IN (FROM served) AND by_dest IN (FROM served)
    GROUP BY ALL
),
one_stop AS (
    SELECT a.origin, b.dest, a.dest AS via, least(a.flown, b.flown) AS via_flights
    FROM routes a JOIN routes b ON a.dest = b.origin
    QUALIFY row_number() OVER (PARTITION BY a.origin, b.dest ORDER BY via_flights DESC, via) = 1
)
SELECT * FROM wanted ANTI JOIN routes USING (origin, dest) LEFT JOIN one_stop USING (origin, dest)
"""
