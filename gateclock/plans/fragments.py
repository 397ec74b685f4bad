"""DuckDB expressions and CTEs shared by the plans' SQL queries."""

from gateclock.schema import FLIGHT_KEY, MEASURES

FLIGHT_KEY_SQL = ", ".join(FLIGHT_KEY)
HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in FLIGHT_KEY)
RESULT_COLUMNS_SQL = (
    "flightdate, reporting_airline, origin, dest, depdelay, arrdelay, cancelled"
)
MONTH = "date_trunc('month', flightdate)::DATE"
CANCELLED_COUNT = "count(*) FILTER (cancelled = 1)"
HEADLINE_AGGS = f"count(*) AS total_flights, {CANCELLED_COUNT} AS cancelled_flights, avg(arrdelay) AS avg_arr_delay"

_INTEGER_MEASURES = ", ".join(
    f"TRY_CAST(trunc({column}) AS INTEGER) AS {column}" for column in MEASURES
)

TYPED_CTE = f"typed AS (SELECT * REPLACE ({_INTEGER_MEASURES}) FROM flights)"

# `due` is the scheduled departure time in minutes since the Unix epoch.
SCHEDULED_CTE = f"""{TYPED_CTE},
scheduled AS (
    SELECT *, (flightdate - DATE '1970-01-01') * 1440 + crsdeptime // 100 * 60 + crsdeptime % 100 AS due
    FROM typed
    WHERE flightdate IS NOT NULL AND crsdeptime BETWEEN 0 AND 2359 AND crsdeptime % 100 < 60
)"""

VALID_CTE = f"""valid AS (
    SELECT DISTINCT * REPLACE ({_INTEGER_MEASURES}) FROM flight_corrections
    WHERE {HAS_KEY} AND issued_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
)"""

CORRECTED_CTE = f"""{TYPED_CTE}, {VALID_CTE},
winners AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_SQL} ORDER BY issued_at DESC, correction_id DESC) = 1
),
corrected AS (
    SELECT {FLIGHT_KEY_SQL}, {", ".join(MEASURES)}, NULL::BIGINT AS correction_id FROM typed ANTI JOIN winners USING ({FLIGHT_KEY_SQL})
    UNION ALL
    SELECT {FLIGHT_KEY_SQL}, {", ".join(MEASURES)}, correction_id FROM winners WHERE change_kind = 'upsert'
)"""

POSITIONS_CTE = """positions AS (
    SELECT iata_code AS code, latitude AS lat, longitude AS lon FROM airports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY latitude, longitude) = 1
)"""

# Great-circle distance between two `positions` rows aliased as `a` and `b`.
HAVERSINE_MILES = """2 * 3958.8 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
)))"""

# DuckDB's upper() maps characters one-to-one, so replace the sharp s (U+00DF) with "ss" first.
FORMS_CTE = """forms AS (
    SELECT request_id, submitted_at, search_date AS by_date,
           nullif(upper(replace(search_origin, 'ß', 'ss')), '') AS by_origin,
           nullif(upper(replace(search_dest, 'ß', 'ss')), '') AS by_dest,
           nullif(upper(replace(search_airline, 'ß', 'ss')), '') AS by_airline,
           nullif(search_flight_num, '') AS by_flight_number
    FROM search_requests
)"""

CRITERION_PREDICATES = {
    "date": "(by_date IS NULL OR by_date = flightdate)",
    "origin": "(by_origin IS NULL OR by_origin = origin)",
    "dest": "(by_dest IS NULL OR by_dest = dest)",
    "airline": "(by_airline IS NULL OR by_airline = reporting_airline)",
    "flight_number": "(by_flight_number IS NULL OR by_flight_number = flight_number_reporting_airline::VARCHAR)",
}
FORM_PREDICATE = " AND ".join(CRITERION_PREDICATES.values())


def minutes_to_timestamp_sql(minutes_expr: str) -> str:
    """Return SQL that converts minutes since the Unix epoch to a UTC timestamp."""
    return f"make_timestamp(({minutes_expr}) * 60000000)"


def to_utc_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"
