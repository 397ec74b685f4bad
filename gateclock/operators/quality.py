"""Data quality checks that catch problems in stored flights and the airport lookup before they affect metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    posexplode,
    sqrt,
    trim,
    upper,
    when,
    xxhash64,
)

from gateclock.functions.fields import quoted_col
from gateclock.functions.geo import is_position
from gateclock.functions.measures import (
    has_flight_key,
    is_cancelled,
    is_late,
    safe_divide,
    row_count,
    total,
    truncate_to_int,
    to_long,
)
from gateclock.functions.rows import array_of_structs
from gateclock.functions.text import is_airport_code
from gateclock.operators.airports import explode_route_endpoints
from gateclock.operators.sieve import BloomFilter, split_by_bloom_filter
from gateclock.schema import AIRLINE, CAUSES, FLIGHT_KEY, MEASURES, ROUTE
from gateclock.sources.scratch import materialize, small_tasks


def column_totals(df: DataFrame) -> DataFrame:
    """Compute control totals per column: data type, exact non-null, null and distinct counts, and the sum for ints.

    All metrics are derived from per-column value counts, which take a single scan.
    """
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    string_cols = [
        (quoted_col(name) + 0.0 if dtype == "double" else quoted_col(name)).cast(
            "string"
        )
        for name, dtype in df.dtypes
    ]
    values = df.select(
        posexplode(array(*string_cols).cast("array<string>")).alias("place", "value")
    )
    schema_fields = posexplode(
        lit([list(column) for column in df.dtypes]).cast("array<array<string>>")
    )
    columns = df.sparkSession.range(1).select(schema_fields.alias("place", "column"))
    value, count = col("value"), col("count")
    is_int = col("place").isin(
        [index for index, (_, dtype) in enumerate(df.dtypes) if dtype == "int"]
    )
    counts = {
        "num_values": F.sum(when(value.isNotNull(), count)),
        "num_null": F.sum(when(value.isNull(), count)),
        "num_distinct": F.count(value),
    }
    metrics = counts | {"total": F.sum(when(is_int, to_long(value) * count))}
    by_column = values.groupBy("place", "value").count().groupBy("place")
    return (
        columns.selectExpr(
            "place", "column[0] AS column_name", "column[1] AS data_type"
        )
        .join(
            by_column.agg(*(metric.alias(name) for name, metric in metrics.items())),
            "place",
            "left",
        )
        .fillna(0, list(counts))
        .drop("place")
    )


def measure_profile(raw_flights: DataFrame) -> DataFrame:
    """Profile each measure: data loss from truncation to a 32-bit integer, and summary statistics of the result.

    All metrics are derived from counts per measure and truncated value, which take a single scan.
    """
    reported = col("reported")
    value = col("value")
    count = col("count")
    counts = (
        raw_flights.unpivot([], list(MEASURES), "column_name", "reported")
        .withColumn("value", truncate_to_int(reported))
        .groupBy(
            "column_name",
            value,
            reported.isNull().alias("is_null"),
            (reported != value).alias("is_fractional"),
        )
        .count()
    )
    measures = raw_flights.sparkSession.range(1).select(
        explode(lit(list(MEASURES))).alias("column_name")
    )
    decimal_count = count.cast("decimal(18)")
    sums = (
        counts.unionByName(measures, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(when(col("is_null"), count)).alias("num_null"),
            total(when(~col("is_null") & value.isNull(), count)).alias(
                "num_uncastable"
            ),
            total(when(col("is_fractional"), count)).alias("num_fractional"),
            total(when(value.isNotNull(), count)).alias("num_values"),
            count_distinct(value).alias("num_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(decimal_count * value).alias("sum"),
            F.sum(decimal_count * (to_long(value) * value)).alias("squares"),
        )
    )
    n = col("num_values")
    mean = safe_divide(col("sum").cast("double"), n)
    # Centre on the rounded mean using decimals to avoid catastrophic cancellation of large values in doubles.
    centre = F.round(mean).cast("decimal(10)")
    centred_sum = col("sum") - centre * n
    centred_squares = (col("squares") - centre * (col("sum") + centred_sum)).cast(
        "double"
    )
    variance = safe_divide(
        centred_squares - safe_divide(centred_sum.cast("double") ** 2, n), n - 1
    )
    return sums.withColumns({"mean_value": mean, "stddev_value": sqrt(variance)}).drop(
        "sum", "squares"
    )


def plausibility_rules(year: int) -> dict[str, Column]:
    """Map each rule name to its violation condition for flights reported for `year`."""
    attributed_delay = sum(
        coalesce(to_long(column), lit(0)) for column in CAUSES.values()
    )
    cancelled = col("cancelled")
    arrdelay = col("arrdelay")
    return {
        "missing_key": ~has_flight_key(),
        "bad_code": ~is_airport_code("origin") | ~is_airport_code("dest"),
        "same_airport": col("origin") == col("dest"),
        f"outside_{year}": F.year("flightdate") != year,
        "bad_cancelled": cancelled.isNull() | ~cancelled.isin(0, 1),
        "cancelled_but_arrived": is_cancelled() & arrdelay.isNotNull(),
        "missing_arrival": (cancelled == 0)
        & (col("diverted") == 0)
        & arrdelay.isNull(),
        "causes_mismatch": is_late() & (arrdelay != attributed_delay),
        "bad_distance": col("distance") <= 0,
    }


def flight_quality_report(flights: DataFrame, year: int) -> DataFrame:
    """Count violations per airline and plausibility rule."""
    rules = plausibility_rules(year)
    per_rule = array_of_structs(
        {"rule_name": name, "violations": count_if(violated)}
        for name, violated in rules.items()
    )
    counts = flights.groupBy(AIRLINE).agg(
        per_rule.alias("rules"), row_count().alias("num_flights")
    )
    return counts.select(AIRLINE, inline("rules"), "num_flights")


def _build_duplicate_filter(df: DataFrame, columns: Sequence[str]) -> BloomFilter:
    """Build a Bloom filter for the values of `columns` that occur more than once. Only hashes are shuffled."""
    duplicate_hashes = (
        df.groupBy(xxhash64(*columns).alias("_hash")).count().filter("count > 1")
    )
    return BloomFilter(duplicate_hashes, ["_hash"])


def _split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], bloom_filter: BloomFilter
) -> tuple[DataFrame, ...]:
    """Split rows into possible duplicates and known unique rows on `columns`, using a `_build_duplicate_filter` result."""
    hashed = df.withColumn("_hash", xxhash64(*columns))
    return tuple(
        part.drop("_hash")
        for part in split_by_bloom_filter(hashed, bloom_filter, ["_hash"])
    )


@dataclass(frozen=True)
class DuplicateCandidates:
    """A Bloom filter for possible duplicates on `columns`, and the matching rows, deduplicated with num_copies."""

    columns: Sequence[str]
    sieve: BloomFilter
    collapsed: DataFrame


def find_duplicate_candidates(
    flights: DataFrame, columns: Sequence[str] = FLIGHT_KEY
) -> DuplicateCandidates:
    """Find possible duplicates on `columns`. Only these rows are shuffled in full for exact comparison.

    Exact duplicates and conflicting versions both share a flight key, so one search on that key finds both.
    """
    with small_tasks(flights):
        bloom_filter = _build_duplicate_filter(flights, columns)
        candidate_rows, _ = _split_duplicate_candidates(flights, columns, bloom_filter)
        deduplicated = materialize(
            candidate_rows.groupBy(*flights.columns).agg(
                row_count().alias("num_copies")
            )
        )
    return DuplicateCandidates(columns, bloom_filter, deduplicated)


def deduplicate_with_counts(
    flights: DataFrame, candidates: DuplicateCandidates | None = None
) -> DataFrame:
    """Remove exact duplicates and add num_copies, the number of times each row occurs in the input.

    Duplicate `candidates` are computed from `flights` if not provided.
    """
    candidates = candidates or find_duplicate_candidates(flights, flights.columns)
    _, unique_rows = _split_duplicate_candidates(
        flights, candidates.columns, candidates.sieve
    )
    return candidates.collapsed.unionByName(
        unique_rows.withColumn("num_copies", lit(1))
    )


def with_version_counts(
    distinct_flights: DataFrame, candidates: DuplicateCandidates | None = None
) -> DataFrame:
    """Add num_versions, the number of distinct rows with the same flight key, or null if the key is incomplete.

    Only the rare keys with multiple versions are joined back, and only to candidate rows. If the flights were
    deduplicated with `candidates` found by flight key, those are reused instead of recomputed.
    """
    if candidates and tuple(candidates.columns) == FLIGHT_KEY:
        candidate_rows = candidates.collapsed.select(*distinct_flights.columns)
        _, unique_rows = _split_duplicate_candidates(
            distinct_flights, FLIGHT_KEY, candidates.sieve
        )
    else:
        with small_tasks(distinct_flights):
            bloom_filter = _build_duplicate_filter(distinct_flights, FLIGHT_KEY)
        candidate_rows, unique_rows = _split_duplicate_candidates(
            distinct_flights, FLIGHT_KEY, bloom_filter
        )
    versions = (
        candidate_rows.filter(has_flight_key())
        .groupBy(*FLIGHT_KEY)
        .agg(row_count().alias("num_versions"))
    )
    conflicts = materialize(versions.filter(col("num_versions") > 1))
    with_counts = candidate_rows.join(conflicts, list(FLIGHT_KEY), "left").unionByName(
        unique_rows, allowMissingColumns=True
    )
    return with_counts.withColumn(
        "num_versions", when(has_flight_key(), coalesce("num_versions", lit(1)))
    )


def lookup_coverage(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Report whether each airport code's lookup entry is missing, unused, duplicated or lacks valid coordinates.

    A missing code gets a suggested match if its trimmed, upper-cased form is in the lookup.
    """
    traffic = (
        explode_route_endpoints(flights.groupBy(*ROUTE).count())
        .groupBy(col("airport").alias("code"))
        .agg(
            F.sum(when(col("departs"), col("count"))).alias("departures"),
            F.sum(when(~col("departs"), col("count"))).alias("arrivals"),
        )
    )
    lookup_stats = airports.groupBy(col("iata_code").alias("code")).agg(
        row_count().alias("lookup_rows"), bool_and(is_position()).alias("is_placed")
    )
    count_cols = ["departures", "arrivals", "lookup_rows"]
    status = (
        when(col("lookup_rows") == 0, "missing")
        .when(col("departures") + col("arrivals") == 0, "unused")
        .when(col("lookup_rows") > 1, "repeated")
        .when(~col("is_placed"), "no_position")
        .otherwise("ok")
    )
    codes = (
        traffic.join(lookup_stats, "code", "full")
        .dropna(subset=["code"])
        .fillna(0, count_cols)
    )
    suggestions = airports.select(col("iata_code").alias("suggested_code")).distinct()
    join_condition = (col("status") == "missing") & (
        upper(trim("code")) == col("suggested_code")
    )
    return codes.select("code", *count_cols, status.alias("status")).join(
        suggestions, join_condition, "left"
    )


def reporting_gaps(flights: DataFrame) -> DataFrame:
    """Find date ranges with no records between each airline's first and last reported dates."""
    daily = (
        flights.dropna(subset=[AIRLINE, "flightdate"])
        .groupBy(AIRLINE, "flightdate")
        .count()
    )
    airline_window = Window.partitionBy(AIRLINE).orderBy("flightdate")
    next_date = lead("flightdate").over(airline_window)
    return daily.select(
        AIRLINE,
        date_add("flightdate", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "flightdate") - 1).alias("missing_days"),
        col("count").alias("flights_before"),
        lead("count").over(airline_window).alias("flights_after"),
    ).filter(col("missing_days") > 0)
