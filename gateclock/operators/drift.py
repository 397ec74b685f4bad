"""Detect distribution drift between data deliveries, such as seconds instead of minutes under a valid header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    signum,
    when,
)

from gateclock.functions.measures import safe_divide, total, to_long
from gateclock.schema import MEASURES
from gateclock.sources.scratch import materialize


def measure_drift(
    flights: DataFrame, source_col: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compare each measure's distribution in each source with its distribution in all other sources combined.

    drift is the total variation distance, from 0 to 1: the share of the source's records that would have to change
    bin to match the other sources. It is null if there is no other source. Bins double in width on both sides of
    zero, and nulls have a separate bin.
    """
    value, count = to_long("value"), col("count")
    log_bin = (signum(value) * length(F.bin(F.abs(value)))).cast("int")
    histogram = materialize(
        flights.unpivot(source_col, list(measures), "column_name", "value")
        .groupBy(
            source_col,
            "column_name",
            value.isNull().alias("is_null"),
            coalesce(log_bin, lit(0)).alias("bin"),
        )
        .count()
    )
    bin_key = ["column_name", "is_null", "bin"]
    # A 32-bit measure has at most 65 bins, which bounds the size of this broadcast.
    global_histogram = broadcast(
        histogram.groupBy(*bin_key)
        .agg(F.sum(count).alias("all_in_bin"))
        .withColumn(
            "all_records", F.sum("all_in_bin").over(Window.partitionBy("column_name"))
        )
    )
    source_share = count / col("num_records")
    baseline_share = safe_divide(
        col("all_in_bin") - count, col("all_records") - col("num_records")
    )
    excess_share = when(
        baseline_share.isNotNull(), greatest(source_share - baseline_share, lit(0.0))
    )
    return (
        histogram.withColumn(
            "num_records",
            F.sum(count).over(Window.partitionBy(source_col, "column_name")),
        )
        .join(global_histogram, bin_key)
        .groupBy(source_col, "column_name", "num_records")
        .agg(
            total(when(col("is_null"), source_share)).alias("null_share"),
            F.sum(excess_share).alias("drift"),
        )
    )
