"""Deterministic stratified sampling with an exact sample size per stratum.

Each row gets a score (`ticket`) between 0 and 1 from its content hash, and the lowest scores per stratum are selected,
so the sample is independent of row order and file layout. To avoid sorting whole strata, rows are prefiltered by score
and counted in buckets (`band`). Only the cutoff bucket, where the target sample size is reached, is ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from gateclock.functions.clock import flight_month
from gateclock.functions.measures import row_count
from gateclock.functions.rows import content_hash
from gateclock.operators.search import select_search_columns
from gateclock.schema import AIRLINE
from gateclock.sources.scratch import materialize, materialize_with_metric

COPIES_PER_CHUNK = 10_000
_MAX_BROADCAST_STRATA = 100_000


def with_duplicate_index(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Add `copy`, a zero-based index among identical rows. Frequent rows are split across tasks to avoid skew."""
    counts = df.groupBy(*df.columns).agg((row_count() - 1).alias("_last"))
    last_idx = col("_last")
    first_idx = col("_first")
    rare = counts.filter(last_idx < chunk).withColumn("_first", lit(0))
    frequent = (
        counts.filter(last_idx >= chunk)
        .withColumn("_first", explode(sequence(lit(0), last_idx, lit(chunk))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, first_idx, *df.columns
        )
    )
    indices = sequence(first_idx, least(first_idx + chunk - 1, last_idx))
    return rare.unionByName(frequent).select(
        *df.columns, explode(indices).alias("copy")
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[Column | str],
    one_in: int,
    seed: int = 0,
    margin: float = 8.0,
) -> DataFrame:
    """Uniformly sample ceil(n / `one_in`) rows from each stratum of size n, adding a sample_weight that sums to n.

    Candidates are oversampled by about `margin` standard deviations. If a stratum still has too few, sampling is
    retried with a wider margin, so the result does not depend on `margin`.
    """
    size = col("size")
    quota = floor((col("size") + one_in - 1) / one_in)
    sizes = df.groupBy(struct(*strata).alias("stratum")).agg(row_count().alias("size"))
    sizes, num_strata = materialize_with_metric(sizes, row_count())
    score = content_hash(lit(seed), "copy", *df.columns) / 2.0**64 + 0.5
    # Buckets narrow near the sampling rate, which the cutoff approaches as a stratum grows, keeping its bucket small.
    bucket = floor(8 * asinh((score - 1 / one_in) * 1e9))
    scored = with_duplicate_index(df).withColumns(
        {"stratum": struct(*strata), "ticket": score, "band": bucket}
    )
    scored = scored.join(
        broadcast(sizes) if num_strata <= _MAX_BROADCAST_STRATA else sizes, "stratum"
    )

    stratum_window = Window.partitionBy("stratum")
    remaining_quota = (
        quota - F.sum("count").over(stratum_window.orderBy("band")) + col("count")
    )
    num_filled_strata = None
    while num_filled_strata != num_strata:
        candidates = materialize(
            scored.filter(
                col("ticket") * size <= quota + margin * (sqrt(quota) + margin / 2)
            )
        )
        cutoff_buckets = (
            candidates.groupBy("stratum", "size", "band")
            .count()
            .withColumns(
                {"places_left": remaining_quota, "sample_weight": size / quota}
            )
            .filter(col("places_left").between(1, col("count")))
            .select("stratum", col("band").alias("cut"), "places_left", "sample_weight")
        )
        cutoffs, num_filled_strata = materialize_with_metric(
            cutoff_buckets, row_count()
        )
        margin = 2 * margin + 2

    joined = candidates.join(cutoffs, "stratum")
    cutoff_sample = (
        joined.filter(col("band") == col("cut"))
        .withColumn(
            "place", row_number().over(stratum_window.orderBy("ticket", *df.columns))
        )
        .filter(col("place") <= col("places_left"))
    )
    output_cols = [*df.columns, "sample_weight"]
    return (
        joined.filter(col("band") < col("cut"))
        .select(*output_cols)
        .unionByName(cutoff_sample.select(*output_cols))
    )


def stratified_flight_sample(
    flights: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of flights, stratified by airline and month."""
    return stratified_sample(
        select_search_columns(flights), [AIRLINE, flight_month()], one_in, seed
    )
