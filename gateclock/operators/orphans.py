"""Link orphan corrections, whose key matches no flight, to the most likely flight.

Keys that match on four columns are equal once the fifth is set to null, so candidates come from an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    date_add,
    date_sub,
    isnull,
    lit,
    struct,
    transform,
)

from gateclock.functions.measures import row_count, to_long
from gateclock.functions.rows import explode_rows
from gateclock.operators.cleaning import cast_measures
from gateclock.operators.corrections import rejection_reason
from gateclock.schema import FLIGHT_KEY, FLIGHTS, SERVICE
from gateclock.sources.scratch import materialize


def _key_variant(column: str, value: Column) -> dict:
    fields = (
        (value.cast(FLIGHTS[name].dataType) if name == column else col(name)).alias(
            name
        )
        for name in FLIGHT_KEY
    )
    return {"differing_column": column, "variant": struct(*fields)}


def _explode_key_variants(*dates: Column) -> Column:
    masked_variants = [_key_variant(name, lit(None)) for name in SERVICE]
    return explode_rows(
        [*masked_variants, *(_key_variant("flightdate", date) for date in dates)]
    )


def link_orphan_corrections(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return num_candidates and the best candidate's key, if any, for each valid correction with an unmatched key.

    A candidate differs in exactly one key column, which may be null. A differing non-null date must be one day off.
    Candidates are ranked by absolute arrival delay difference (delay_gap), then by key, with nulls always last.
    """
    key_cols = list(FLIGHT_KEY)
    flight_date = col("flightdate")
    delays_by_key = materialize(
        flights.groupBy(*key_cols).agg(collect_set("arrdelay").alias("delays"))
    )
    valid = cast_measures(corrections.filter(rejection_reason().isNull()))
    deduplicated = valid.select("correction_id", *key_cols, "arrdelay").distinct()
    payload = struct(*key_cols, "arrdelay").alias("claim")
    orphans = materialize(
        deduplicated.join(delays_by_key, key_cols, "left_anti").select(
            "correction_id", payload
        )
    )

    payloads = orphans.select("claim", "claim.*").distinct()
    orphan_variants = materialize(
        payloads.select(
            "claim",
            _explode_key_variants(
                date_sub(flight_date, 1), date_add(flight_date, 1), lit(None)
            ),
        )
    )
    delay_gap = array_min(
        transform("delays", lambda delay: F.abs(to_long(delay) - col("claim.arrdelay")))
    )
    nulls_last_order = [
        expr for name in ("delay_gap", *key_cols) for expr in (isnull(name), col(name))
    ]
    best_matches = (
        delays_by_key.select("*", _explode_key_variants(flight_date))
        .join(orphan_variants, ["differing_column", "variant"])
        .withColumn("delay_gap", delay_gap)
        .groupBy("claim")
        .agg(
            row_count().alias("num_candidates"),
            F.min(struct(*nulls_last_order, "differing_column")).alias("best"),
        )
    )
    match_cols = (
        f"best.{name}" for name in (*key_cols, "differing_column", "delay_gap")
    )
    linked_orphans = orphans.join(materialize(best_matches), "claim", "left").select(
        "correction_id", "num_candidates", *match_cols
    )
    return linked_orphans.fillna(0, ["num_candidates"])
