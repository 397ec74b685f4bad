"""Passenger impact of delays and cancellations: missed connections and rebooking wait times."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from gateclock.functions.clock import (
    MINUTES_PER_DAY,
    minute_to_timestamp,
    scheduled_departure,
    scheduled_minute_of_day,
)
from gateclock.functions.measures import is_cancelled, to_long
from gateclock.functions.rows import explode_rows
from gateclock.operators.sequences import asof_join_forward
from gateclock.schema import AIRLINE, ROUTE, SERVICE
from gateclock.shipping import ship_package
from gateclock.sources.scratch import shuffle_partitions_for

_TRANSFER = ["day", AIRLINE, "airport"]
_MOVEMENT = ["airport", "far_end", "is_inbound", "planned", "actual"]
_ROWS_AT_ONCE = 100_000
# Sentinel time in minutes, larger than any value reachable with 32-bit delays.
_NEVER = 2**40


def _rebatch_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `slot` at slot boundaries, incrementally aggregating duplicates in large slots."""
    buffered = []
    new_row_count = 0
    flush_threshold = _ROWS_AT_ONCE
    for batch in batches:
        buffered.append(pa.table(batch))
        if (new_row_count := new_row_count + len(batch)) >= flush_threshold:
            rows = pa.concat_tables(buffered)
            if split_idx := np.searchsorted(
                rows["slot"].to_numpy(), rows["slot"][-1].as_py()
            ):
                yield rows[:split_idx]
            merged = (
                rows[split_idx:]
                .group_by(rows.column_names[:-1], use_threads=False)
                .aggregate([("flights", "sum")])
            )
            buffered = [pa.table(merged.columns, schema=rows.schema)]
            new_row_count = 0
            flush_threshold = max(_ROWS_AT_ONCE, len(merged))
    if buffered:
        yield pa.concat_tables(buffered)


def _subgroup_ids(groups: np.ndarray, *columns: pa.ChunkedArray) -> np.ndarray:
    """Assign a zero-based ID to each distinct combination of group and `columns` values."""
    for column in columns:
        codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        groups = (
            pa.array(groups << 32 | codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return groups


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _range_weight_below(
    values: np.ndarray, weights: np.ndarray, ranges: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """For each index range, sum the weights of the values below the corresponding bound.

    `ranges` holds one row of start indices and one of end indices. This is a wavelet matrix query: value ranks are
    stably partitioned by each bit (most significant first, zeros in front), and each range follows its bound's bit.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    bounds, totals = np.searchsorted(distinct, bounds), np.zeros(len(bounds), np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        rank_bit_zero = (ranks >> bit) & 1 == 0
        bound_bit_set = (bounds >> bit) & 1 == 1
        start_sums, end_sums = _prefix_sums(weights * rank_bit_zero)[ranges]
        totals += (end_sums - start_sums) * bound_bit_set
        zero_ranges = _prefix_sums(rank_bit_zero)[ranges]
        ranges = np.where(
            bound_bit_set,
            np.count_nonzero(rank_bit_zero) + ranges - zero_ranges,
            zero_ranges,
        )
        order = np.argsort(~rank_bit_zero, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return totals


def _count_connections(rows: pa.Table, min_layover: int, max_layover: int) -> pa.Table:
    """Count scheduled and missed connections per airline and airport, excluding flights back to the origin."""
    planned, actual, flights = (
        rows[name].to_numpy() for name in ("planned", "actual", "flights")
    )
    inbound, outbound = (
        np.flatnonzero(rows["is_inbound"].to_numpy() == flag) for flag in (True, False)
    )
    dep_window = np.clip(
        planned[inbound] + [[min_layover], [max(min_layover, max_layover + 1)]],
        0,
        MINUTES_PER_DAY,
    )

    def count_within(groups: np.ndarray) -> np.ndarray:
        sort_keys = groups * MINUTES_PER_DAY + planned
        dep_idx = outbound[np.argsort(sort_keys[outbound])]
        ranges = np.searchsorted(
            sort_keys[dep_idx], groups[inbound] * MINUTES_PER_DAY + dep_window
        )
        start_sums, end_sums = _prefix_sums(flights[dep_idx])[ranges]
        return np.stack(
            [
                end_sums - start_sums,
                _range_weight_below(
                    actual[dep_idx], flights[dep_idx], ranges, actual[inbound]
                ),
            ]
        )

    group_ids = _subgroup_ids(
        np.zeros(len(rows), np.int64), *rows.select(_TRANSFER).columns
    )
    offered, missed = (
        count_within(group_ids)
        - count_within(_subgroup_ids(group_ids, rows["far_end"]))
    ) * flights[inbound]
    key_cols = {name: rows[name].take(inbound) for name in (AIRLINE, "airport")}
    counts = pa.table(key_cols | {"offered": offered, "missed": missed}).group_by(
        list(key_cols), use_threads=False
    )
    return counts.aggregate([("offered", "sum"), ("missed", "sum")])


def missed_connections(
    flights: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    min_transfer: int = 30,
) -> DataFrame:
    """Count scheduled and missed same-day connections per airline and airport.

    A connection has a scheduled layover in the given range and does not return to the inbound flight's origin. It is
    missed if either flight is cancelled or delays leave less than `min_transfer` minutes.

    Connections grow quadratically with hub traffic, so they are counted without materializing the pairs. Each flight
    is shuffled once as an arrival and once as a departure, by day, airline and airport. Within a group, an arrival's
    connections are a range of the sorted departures, and those that leave before passengers can transfer are missed.
    Each task buffers `_ROWS_AT_ONCE` movements, or the distinct movements of one day, airline and airport.
    """
    dep_minute = col("leaves")
    scheduled = flights.withColumn("leaves", scheduled_minute_of_day())
    scheduled = scheduled.dropna(subset=["flightdate", AIRLINE, *ROUTE, "leaves"])
    arr_minute = when(col("crselapsedtime") > 0, dep_minute + col("crselapsedtime"))
    # A cancellation always counts as a missed connection. Otherwise, a null delay never does.
    ready_at = coalesce(
        when(is_cancelled(), _NEVER + 1),
        arr_minute + to_long("arrdelay") + min_transfer,
        lit(-_NEVER),
    )
    departed_at = coalesce(
        when(is_cancelled(), -_NEVER - 1), dep_minute + to_long("depdelay"), lit(_NEVER)
    )
    origin, dest = map(col, ROUTE)
    endpoints = (dest, origin, True, arr_minute, ready_at), (
        origin,
        dest,
        False,
        dep_minute,
        departed_at,
    )
    day = unix_date(col("flightdate").cast("date")).alias("day")
    movements = scheduled.select(
        day,
        AIRLINE,
        explode_rows(dict(zip(_MOVEMENT, endpoint)) for endpoint in endpoints),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_slot(batches):
            yield from _count_connections(rows, min_layover, max_layover).to_batches()

    ship_package(flights.sparkSession)
    return (
        movements.dropna(subset=["planned"])
        .repartition(shuffle_partitions_for(flights), *_TRANSFER)
        .withColumn("slot", F.hash(*_TRANSFER))
        .sortWithinPartitions("slot")
        .withColumn("flights", lit(1).cast("long"))
        .mapInArrow(
            count_partition,
            f"{AIRLINE} string, airport string, offered_sum long, missed_sum long",
        )
        .groupBy(AIRLINE, "airport")
        .agg(
            F.sum("offered_sum").alias("num_connections"),
            F.sum("missed_sum").alias("num_missed"),
        )
        .filter(col("num_connections") > 0)
        .withColumn("miss_rate", col("num_missed") / col("num_connections"))
    )


def rebooking_waits(flights: DataFrame, max_wait_hours: int = 48) -> DataFrame:
    """For each cancelled flight, find the next operated flight on its route, on any airline, and the wait time."""
    scheduled = flights.withColumn("minute", scheduled_departure()).dropna(
        subset=[*ROUTE, "minute"]
    )
    cancelled = scheduled.filter(is_cancelled()).select(*SERVICE, "minute")
    operated = scheduled.filter(col("cancelled") == 0)
    return asof_join_forward(
        cancelled, operated, ROUTE, "minute", [AIRLINE], max_wait_hours * 60
    ).select(
        *SERVICE,
        minute_to_timestamp("minute").alias("dep_time"),
        minute_to_timestamp("next.minute").alias("next_dep_time"),
        col("next")[AIRLINE].alias("next_airline"),
        (col("next.minute") - col("minute")).cast("int").alias("wait_minutes"),
    )
