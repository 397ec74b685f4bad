"""Pairwise correlation of daily departure delays between airports.

The correlation matrix is computed like a blocked matrix product: each airport's daily series is one row, airports
are hash-partitioned into tiles, and each task handles one pair of tiles. This avoids materializing a row per airport
pair and day, and a task holds only two tiles of daily series regardless of the number of flights.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from gateclock.sources.scratch import materialize

_CORRELATION_SCHEMA = (
    "airport_a string, airport_b string, shared_days long, correlation double"
)


def _make_tile_correlator(min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that correlates a pair of tiles, as a closure so executors need not import this package."""

    def pearson(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        x, y = np.where(np.isnan(x + y), np.nan, (x, y))
        has_variance = (np.nanmax(x, 1) > np.nanmin(x, 1)) & (
            np.nanmax(y, 1) > np.nanmin(y, 1)
        )
        x, y = (values - np.nanmean(values, 1, keepdims=True) for values in (x, y))
        denominator = np.sqrt(np.nansum(x * x, 1) * np.nansum(y * y, 1))
        return np.clip(
            np.nansum(x * y, 1) / np.where(has_variance, denominator, np.nan), -1, 1
        )

    def correlate(series: pd.DataFrame) -> pd.DataFrame:
        codes = series["origin"].to_numpy()
        tiles = series["tile"].to_numpy()
        all_days = np.unique(np.concatenate(series["days"].to_numpy()))
        delay_matrix = np.full((len(series), len(all_days)), np.nan)
        for row, days, delays in zip(delay_matrix, series["days"], series["delays"]):
            row[np.searchsorted(all_days, days)] = delays

        has_value = ~np.isnan(delay_matrix)
        shared_days = (has_value.astype(float) @ has_value.T).astype(np.int64)
        in_this_task = series["partner"].to_numpy()[:, None] == tiles
        a, b = np.nonzero(
            in_this_task & (codes[:, None] < codes) & (shared_days >= max(min_days, 1))
        )
        # Process pairs in tile-sized batches so the intermediate arrays are no larger than the tiles.
        batches = zip(np.array_split(a, len(series)), np.array_split(b, len(series)))
        correlation = np.concatenate(
            [
                pearson(delay_matrix[left], delay_matrix[right])
                for left, right in batches
            ]
        )
        return pd.DataFrame(
            {
                "airport_a": codes[a],
                "airport_b": codes[b],
                "shared_days": shared_days[a, b],
                "correlation": correlation,
            }
        )

    return correlate


def airport_delay_correlation(
    flights: DataFrame, min_days: int = 30, tile_size: int = 48
) -> DataFrame:
    """Compute the Pearson correlation of daily mean departure delays for origins sharing at least `min_days` dates.

    The correlation is null if either airport's delay is constant across the shared dates.
    """
    series = materialize(
        flights.dropna(subset=["origin", "flightdate", "depdelay"])
        .groupBy("origin", unix_date("flightdate").alias("day"))
        .agg(avg("depdelay").alias("delay"))
        .groupBy("origin")
        .agg(collect_list(struct("day", "delay")).alias("series"))
        .where(size("series") >= min_days)
        .select(
            "origin",
            col("series.day").alias("days"),
            col("series.delay").alias("delays"),
        )
    )
    num_tiles = max(1, math.ceil(series.count() / tile_size))
    return (
        series.withColumn("tile", pmod(xxhash64("origin"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumn(
            "task", least("tile", "partner") * num_tiles + greatest("tile", "partner")
        )
        .groupBy("task")
        .applyInPandas(_make_tile_correlator(min_days), _CORRELATION_SCHEMA)
    )
