"""Flight corrections: messages an airline sends to update, insert or delete a flight.

For each flight key, the latest valid message by issued_at takes precedence, with ties broken by the highest id. It
replaces every original row with that key, so results do not depend on arrival order or redelivery.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    unix_micros,
    when,
)

from gateclock.functions.clock import (
    MINUTES_PER_DAY,
    minute_to_timestamp,
    day_start_minute,
)
from gateclock.functions.measures import (
    arrival_totals,
    has_flight_key,
    kpis_from_totals,
    is_late,
    safe_divide,
    row_count,
    total,
    to_long,
)
from gateclock.operators.cleaning import cast_measures
from gateclock.operators.ranking import top_k_per_group
from gateclock.operators.sequences import with_row_number_and_lead
from gateclock.operators.sieve import split_by_bloom_filter
from gateclock.schema import AIRLINE, FLIGHT_KEY, MEASURES, ROUTE
from gateclock.sources.scratch import materialize

PRECEDENCE = ["issued_at", "correction_id"]

_KEY = list(FLIGHT_KEY)
_MICROS_PER_SECOND = 1_000_000


def rejection_reason() -> Column:
    """Return a correction's rejection reason: 'bad_key', 'no_time' or 'bad_kind', or null if it is valid."""
    return (
        when(~has_flight_key(), "bad_key")
        .when(col("issued_at").isNull(), "no_time")
        .when(
            col("change_kind").isNull() | ~col("change_kind").isin("upsert", "delete"),
            "bad_kind",
        )
    )


def with_disposition(corrections: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Add lag_seconds (from issue to receipt) and disposition (a rejection reason, 'late' or 'accepted')."""
    lag_micros = unix_micros("received_at") - unix_micros("issued_at")
    timeliness = when(
        lag_micros > late_after_hours * 3600 * _MICROS_PER_SECOND, "late"
    ).otherwise("accepted")
    return corrections.withColumns(
        {
            "disposition": coalesce(rejection_reason(), timeliness),
            "lag_seconds": to_long(
                floor(lag_micros.cast("decimal(19)") / _MICROS_PER_SECOND)
            ),
        }
    )


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the deduplicated invalid corrections with their rejection reason."""
    return (
        corrections.withColumn("reason", rejection_reason())
        .dropna(subset=["reason"])
        .distinct()
    )


def valid_corrections(corrections: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid corrections with their key, precedence, is_deleted and integer measures (null for deletes)."""
    is_deleted = col("change_kind") == "delete"
    measures = [when(~is_deleted, col(name)).alias(name) for name in MEASURES]
    valid = cast_measures(corrections.filter(rejection_reason().isNull()))
    return valid.select(
        *_KEY, *PRECEDENCE, is_deleted.alias("is_deleted"), *measures, *extra_cols
    )


def latest_corrections(corrections: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate the output of `valid_corrections` to the latest correction per flight key and `extra_keys`."""
    return top_k_per_group(
        corrections, [*_KEY, *extra_keys], [desc(name) for name in PRECEDENCE]
    )


def merge_corrections(flights: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `latest_corrections` to flights, setting correction_id on corrected rows.

    A corrected row contains only the values from its correction; all other columns are null.
    """
    upserts = latest.filter(~col("is_deleted")).drop("is_deleted", "issued_at")
    merged = flights.join(latest, _KEY, "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )
    return merged.select(*flights.columns, "correction_id")


def merge_corrections_with_bloom_filter(
    flights: DataFrame, latest: DataFrame
) -> DataFrame:
    """Run `merge_corrections` on a full table. Flights ruled out by a Bloom filter skip the join and its shuffle."""
    keys = latest.select(
        *(
            col(name).try_cast(dtype).alias(name)
            for name, dtype in flights.select(*_KEY).dtypes
        )
    )
    candidates, unaffected = split_by_bloom_filter(flights, keys, _KEY)
    return merge_corrections(candidates, latest).unionByName(
        unaffected, allowMissingColumns=True
    )


def correction_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's corrections, with versions numbered from 1 and validity periods."""
    value_cols = ["is_deleted", "arrdelay", "cancelled"]
    versions = (
        valid_corrections(corrections)
        .select(*_KEY, *PRECEDENCE, *value_cols)
        .distinct()
    )
    return with_row_number_and_lead(versions, _KEY, PRECEDENCE).select(
        "correction_id",
        *_KEY,
        col("number").cast("int").alias("version_no"),
        col("issued_at").alias("valid_from"),
        col("successor").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        *value_cols,
    )


def route_adjustments(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute the deltas to num_flights, timed_flights and total_arr_delay for each route the corrections change."""
    latest = materialize(
        latest_corrections(valid_corrections(corrections)).select(
            *_KEY, "is_deleted", "arrdelay"
        )
    )
    removed = flights.join(latest, _KEY, "left_semi").select(
        *ROUTE, "arrdelay", lit(-1).alias("sign")
    )
    added = latest.filter(~col("is_deleted")).select(
        *ROUTE, "arrdelay", lit(1).alias("sign")
    )
    deltas = (
        removed.unionByName(added)
        .groupBy(*ROUTE)
        .agg(
            total("sign").alias("num_flights"),
            total(when(col("arrdelay").isNotNull(), col("sign"))).alias(
                "timed_flights"
            ),
            total(to_long("arrdelay") * col("sign")).alias("total_arr_delay"),
        )
    )
    return deltas.filter(
        "num_flights != 0 OR timed_flights != 0 OR total_arr_delay != 0"
    )


def correction_bias(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Measure how each airline's latest corrections shift its originally reported arrival delays.

    Duplicate rows for a flight count once, using their mean delay. bias_score is McNemar's statistic for
    made_on_time versus made_late; an absolute value above about 2 is unlikely to be due to chance.
    """
    latest = latest_corrections(valid_corrections(corrections)).select(
        *_KEY, col("arrdelay").alias("restated")
    )
    restated = materialize(latest.dropna(subset=["restated"]))
    original = (
        flights.dropna(subset=["arrdelay"])
        .groupBy(*_KEY)
        .agg(avg("arrdelay").alias("filed"))
    )
    made_on_time, made_late = (
        count_if(is_late(a) & ~is_late(b))
        for a, b in (("filed", "restated"), ("restated", "filed"))
    )
    # The semi join does not affect the result, but Spark pushes it below the aggregation when it can be broadcast.
    return (
        original.join(restated, _KEY, "left_semi")
        .join(restated, _KEY)
        .groupBy(AIRLINE)
        .agg(
            row_count().alias("restated_flights"),
            avg(col("restated") - col("filed")).alias("avg_delay_change"),
            made_on_time.alias("made_on_time"),
            made_late.alias("made_late"),
            safe_divide(made_on_time - made_late, sqrt(made_on_time + made_late)).alias(
                "bias_score"
            ),
        )
    )


def kpi_restatements(
    flights: DataFrame, corrections: DataFrame, dates: list[datetime.date]
) -> DataFrame:
    """Compute the headline KPIs as of each of `dates`, applying the corrections received before that day.

    Each original or corrected row is valid for a range of the dates. Rows are aggregated per range and only the
    aggregates are exploded by date, so flights are scanned once regardless of the number of dates.
    """
    dates = sorted(set(dates))
    num_dates = len(dates)
    start_index = sum(
        (col("received_at") >= minute_to_timestamp(day_start_minute(lit(day)))).cast(
            "int"
        )
        for day in dates
    )
    received = (
        valid_corrections(corrections, "received_at")
        .withColumn("since", start_index)
        .filter(f"since < {num_dates}")
    )

    # Keep at most one correction per key and date. Drop out-of-order ones already superseded by an earlier arrival.
    arrival_window = Window.partitionBy(*_KEY).orderBy("since")
    validity_ranges = materialize(
        latest_corrections(received, "since")
        .withColumn("best", F.max(struct(*PRECEDENCE)).over(arrival_window))
        .filter(col("best.correction_id") == col("correction_id"))
        .select(
            *_KEY,
            "since",
            lead("since", default=num_dates).over(arrival_window).alias("until"),
            lag("since").over(arrival_window).isNull().alias("is_first"),
            "is_deleted",
            "arrdelay",
            "cancelled",
        )
    )
    first_corrections = validity_ranges.filter("is_first").select(
        *_KEY, col("since").alias("until")
    )
    original_totals = (
        flights.join(first_corrections, _KEY, "left")
        .groupBy(coalesce("until", lit(num_dates)).alias("until"))
        .agg(lit(0).alias("since"), *arrival_totals())
    )
    corrected_totals = (
        validity_ranges.groupBy("since", "until", "is_deleted")
        .agg(*arrival_totals())
        .withColumn("corrected_keys", col("num_flights"))
        .withColumn("num_flights", when(~col("is_deleted"), col("num_flights")))
    )
    full_range = flights.sparkSession.range(1).select(
        lit(0).alias("since"), lit(num_dates).alias("until")
    )
    dates_in_range = F.slice(lit(dates), col("since") + 1, col("until") - col("since"))
    return (
        corrected_totals.unionByName(original_totals, allowMissingColumns=True)
        .unionByName(full_range, allowMissingColumns=True)
        .withColumn("as_of", explode(dates_in_range))
        .groupBy("as_of")
        .agg(total("corrected_keys").alias("corrected_keys"), *kpis_from_totals())
    )


def timely_restatements(corrections: DataFrame, within_days: int = 30) -> DataFrame:
    """Return the id, key and new_arr_delay of upserts issued within `within_days` from the start of the flight date."""
    day_start = day_start_minute("flightdate")
    issued_at = col("issued_at")
    is_timely = (issued_at >= minute_to_timestamp(day_start)) & (
        issued_at < minute_to_timestamp(day_start + within_days * MINUTES_PER_DAY)
    )
    timely_upserts = cast_measures(
        corrections.filter((col("change_kind") == "upsert") & is_timely)
    )
    return timely_upserts.select(
        "correction_id", *_KEY, col("arrdelay").alias("new_arr_delay")
    )


def join_restatements_to_flights(
    restatements: DataFrame, flights: DataFrame
) -> DataFrame:
    """Join `timely_restatements` to flights on the flight key, returning correction_id and both delays per match."""
    original = flights.select(*_KEY, col("arrdelay").alias("filed_arr_delay"))
    return restatements.join(original, _KEY).select(
        "correction_id", "filed_arr_delay", "new_arr_delay"
    )


def with_unmatched(pairs: DataFrame, restatements: DataFrame) -> DataFrame:
    """Add delay_change to the output of `join_restatements_to_flights` and append a row per unmatched restatement.

    This avoids an outer join, in which Spark could not split the skewed partition of a heavily duplicated flight key.
    """
    unmatched = restatements.join(
        pairs.select("correction_id").distinct(), "correction_id", "left_anti"
    )
    matched = pairs.withColumn("is_matched", lit(True))
    return matched.unionByName(
        unmatched.withColumn("is_matched", lit(False)), allowMissingColumns=True
    ).select(
        "correction_id",
        "is_matched",
        "filed_arr_delay",
        "new_arr_delay",
        (to_long("new_arr_delay") - col("filed_arr_delay")).alias("delay_change"),
    )
