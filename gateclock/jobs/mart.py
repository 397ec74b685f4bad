"""Publish the flights as a star schema: one fact row per flight, with airport, airline and date dimensions.

Each surrogate key is a hash of its natural key, even when that is null. The fact table is therefore written without
joins, and republishing produces the same keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    substring_index,
    trim,
    trunc,
    when,
)
from pyspark.sql.types import LongType

from gateclock.errors import IntegrityError
from gateclock.functions.measures import arrival_totals, safe_divide, row_count, total
from gateclock.functions.rows import content_hash, explode_rows
from gateclock.operators.maps import airport_positions
from gateclock.operators.ranking import most_frequent
from gateclock.schema import (
    AIRLINE,
    FLIGHT_NUMBER,
    FLIGHTS,
    MEASURES,
    ROUTE,
    struct_of,
    types_of,
)
from gateclock.sources.store import Store, Table

DIM_AIRPORT = Table(
    "dim_airport",
    "key long, code string, city string, region string, latitude double, longitude double",
)
DIM_AIRLINE = Table("dim_airline", "key long, code string")
DIM_DATE = Table(
    "dim_date",
    "key long, flightdate date, flight_month date, flight_quarter date, day_of_week int",
)

# Maps each foreign key in the fact table to its natural key column and dimension table.
_FOREIGN_KEYS = {
    "date_key": ("flightdate", DIM_DATE),
    "airline_key": (AIRLINE, DIM_AIRLINE),
    "origin_key": ("origin", DIM_AIRPORT),
    "dest_key": ("dest", DIM_AIRPORT),
}
_FACT_DETAIL_COLUMNS = [FLIGHT_NUMBER, *MEASURES]
FACT_FLIGHT = Table(
    "fact_flight",
    struct_of(
        **dict.fromkeys(_FOREIGN_KEYS, LongType()),
        **types_of(FLIGHTS, _FACT_DETAIL_COLUMNS),
    ),
)


def _build_airport_dim(flights: DataFrame, airports: DataFrame) -> DataFrame:
    codes = flights.select(explode(array(*ROUTE)).alias("origin")).distinct()
    cities = most_frequent(
        flights.filter(col("origincityname") != ""),
        ["origin"],
        "origincityname",
        "city",
    )
    city_suffix = when(
        col("city").contains(","), trim(substring_index("city", ",", -1))
    )
    region = coalesce(nullif(city_suffix, lit("")), lit("unknown"))
    return (
        codes.join(cities, "origin", "left")
        .join(airport_positions(airports, "origin"), "origin", "left")
        .select(
            content_hash("origin"), "origin", "city", region, "origin_lat", "origin_lon"
        )
        .toDF("key", "code", "city", "region", "latitude", "longitude")
    )


def _build_airline_dim(flights: DataFrame) -> DataFrame:
    return (
        flights.select(AIRLINE)
        .distinct()
        .select(content_hash(AIRLINE), AIRLINE)
        .toDF("key", "code")
    )


def _build_date_dim(flights: DataFrame) -> DataFrame:
    periods = (
        trunc("flightdate", period).alias(f"flight_{period}")
        for period in ("month", "quarter")
    )
    weekday = (F.weekday("flightdate") + 1).alias("day_of_week")
    dates = flights.select("flightdate").distinct()
    return dates.select(content_hash("flightdate").alias("key"), "*", *periods, weekday)


def validate_foreign_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise `IntegrityError` unless each foreign key matches exactly one row of its dimension, given by table name."""
    key_refs = explode_rows(
        {"dimension": table.name, "key": col(key)}
        for key, (_, table) in _FOREIGN_KEYS.items()
    )
    all_keys = facts.select(key_refs).distinct().withColumn("entries", lit(0))
    for name, dim_df in dimensions.items():
        all_keys = all_keys.union(dim_df.select(lit(name), "key", lit(1)))
    key_counts = all_keys.groupBy("dimension", "key").agg(
        total("entries").alias("entries"), row_count().alias("rows")
    )
    if violation := key_counts.filter("rows > entries AND entries != 1").first():
        raise IntegrityError(
            f"Key {violation.key} has {violation.entries} entries in {violation.dimension}."
        )


def publish_mart(flights: DataFrame, airports: DataFrame, store: Store) -> None:
    """Overwrite `FACT_FLIGHT` and its dimensions in one commit, after validating the written foreign keys.

    An airport's city is the most frequent city name among its departures. Its region is the text after the last comma.
    """
    foreign_keys = (
        content_hash(column).alias(key) for key, (column, _) in _FOREIGN_KEYS.items()
    )
    dim_dfs = {
        DIM_AIRPORT: _build_airport_dim(flights, airports),
        DIM_AIRLINE: _build_airline_dim(flights),
        DIM_DATE: _build_date_dim(flights),
    }
    with store.commit() as version:
        dimensions = {
            table.name: version.write(table, df) for table, df in dim_dfs.items()
        }
        validate_foreign_keys(
            version.write(
                FACT_FLIGHT, flights.select(*foreign_keys, *_FACT_DETAIL_COLUMNS)
            ),
            dimensions,
        )


def regional_traffic(store: Store) -> DataFrame:
    """Aggregate published flights by quarter and region pair, also counting those with coordinates at both ends."""
    traffic = (
        store.read(FACT_FLIGHT)
        .groupBy("date_key", "origin_key", "dest_key")
        .agg(*arrival_totals())
    )
    traffic = traffic.join(
        store.read(DIM_DATE).withColumnRenamed("key", "date_key"), "date_key"
    )
    airports = store.read(DIM_AIRPORT).select(
        "key", "region", col("latitude").isNotNull()
    )
    for role in ROUTE:
        traffic = traffic.join(
            airports.toDF(f"{role}_key", f"{role}_region", f"{role}_is_placed"),
            f"{role}_key",
        )
    has_coordinates = col("origin_is_placed") & col("dest_is_placed")
    return traffic.groupBy("flight_quarter", "origin_region", "dest_region").agg(
        total("num_flights").alias("num_flights"),
        total("cancelled_flights").alias("cancelled_flights"),
        total(when(has_coordinates, col("num_flights"))).alias("mapped_flights"),
        safe_divide(F.sum("total_arr_delay"), F.sum("timed_flights")).alias(
            "avg_arr_delay"
        ),
    )
