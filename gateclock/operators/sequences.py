"""Window operations over ordered groups that avoid shuffling an entire group into one task.

Each operator splits a group into blocks of consecutive rows, processes the blocks in parallel, and passes only
boundary values between adjacent blocks. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
)

from gateclock.functions.clock import MINUTES_PER_DAY, time_bucket
from gateclock.functions.measures import row_count
from gateclock.operators.ranking import ascending, top_k_per_group
from gateclock.operators.sieve import split_by_bloom_filter
from gateclock.sources.scratch import materialize, small_splits

_BLOCK_MINUTES = 30 * MINUTES_PER_DAY


def _last_row_per_block(
    df: DataFrame, group_keys: Sequence[str], minute_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the `_size` and latest row of each `_block`, breaking ties by `columns` ascending, nulls last."""
    block = time_bucket(minute_col, _BLOCK_MINUTES)
    tiebreakers = [expr for name in columns for expr in (isnull(name), name)]
    last_row = min_by(
        struct(minute_col, *columns), struct(-col(minute_col), *tiebreakers)
    )
    # Pre-sort for the aggregate. Its own sort would use more memory, because it stores the block ID with every row.
    by_block = df.sortWithinPartitions(*group_keys, block).groupBy(
        *group_keys, block.alias("_block")
    )
    blocks = by_block.agg(row_count().alias("_size"), last_row.alias("_closing"))
    with small_splits(df.sparkSession):
        return materialize(blocks.select(*group_keys, "_block", "_size", "_closing.*"))


def with_previous(
    df: DataFrame, group_keys: Sequence[str], minute_col: str, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by group and minute, keeping the first row by `columns` (nulls last), and add `previous`.

    `previous` is a struct of the preceding row's `minute_col` and `columns`, regardless of the time gap, or null for
    a group's first row. An aggregate finds each block's last row, which is copied into the group's next block, so the
    lag needs only one shuffle and one sort. Only skewed blocks, with more rows than minutes, are deduplicated
    beforehand, which caps the rows a task receives per block at that number of minutes.
    """
    block_keys = [*group_keys, "_block"]
    source_block = time_bucket(minute_col, _BLOCK_MINUTES)
    valid_rows = df.filter(col(minute_col).isNotNull())
    bucketed = valid_rows.withColumn("_block", source_block)
    last_rows = _last_row_per_block(valid_rows, group_keys, minute_col, columns)
    next_block = lead("_block").over(Window.partitionBy(*group_keys).orderBy("_block"))
    boundary_rows = last_rows.select(
        *group_keys, minute_col, *columns, next_block.alias("_block")
    ).dropna(subset=block_keys)
    skewed, non_skewed = split_by_bloom_filter(
        bucketed, last_rows.filter(col("_size") > _BLOCK_MINUTES), block_keys
    )
    deduplicated = top_k_per_group(
        skewed, [*group_keys, minute_col], ascending(*columns)
    )
    # The next window's partition keys are a prefix of this one's, so it can reuse the shuffle and sort order.
    row_number = F.row_number().over(
        Window.partitionBy(*block_keys, minute_col).orderBy(*ascending(*columns))
    )
    block_window = Window.partitionBy(*block_keys).orderBy(minute_col)
    return (
        non_skewed.unionByName(deduplicated)
        .unionByName(boundary_rows, allowMissingColumns=True)
        .repartition(*block_keys)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .withColumn("previous", lag(struct(minute_col, *columns)).over(block_window))
        .filter(col("_block") == source_block)
        .select(*df.columns, "previous")
    )


def with_centered_rolling_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    minute_col: str,
    value_col: str,
    radius: int,
) -> DataFrame:
    """Add `nearby_total`, the group's sum of `value_col` within `radius` minutes of each row, including that row.

    Each group must have at most one row per minute. Rows near midnight are replicated into the adjacent day.
    """
    minute = col(minute_col)
    replicated = df.withColumn(
        "_day",
        explode(sequence(time_bucket(minute - radius), time_bucket(minute + radius))),
    )
    rolling_window = (
        Window.partitionBy(*group_keys, "_day")
        .orderBy(minute_col)
        .rangeBetween(-radius, radius)
    )
    summed = replicated.withColumn(
        "nearby_total", F.sum(value_col).over(rolling_window)
    )
    return summed.filter(col("_day") == time_bucket(minute)).drop("_day")


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    group_keys: Sequence[str],
    minute_col: str,
    columns: Sequence[str],
    tolerance: int,
) -> DataFrame:
    """Add `next`, the group's earliest strictly later event within `tolerance` minutes, using a forward as-of join.

    `next` is a struct of the event's `minute_col` and `columns`, or null. Ties are broken by `columns` ascending,
    nulls last. Each distinct minute is looked up once, in its own block of `tolerance` minutes and the next block.
    """
    block = time_bucket(minute_col, tolerance)
    lookups = (
        df.select(*group_keys, minute_col)
        .distinct()
        .withColumn("_block", explode(array(block, block + 1)))
    )
    candidates = (
        events.select(*group_keys, minute_col, *columns)
        .distinct()
        .select(
            *group_keys,
            minute_col,
            block.alias("_block"),
            struct(minute_col, *columns).alias("_event"),
        )
    )
    descending_window = Window.partitionBy(*group_keys, "_block").orderBy(
        desc(minute_col),
        col("_event").isNotNull(),
        *(col("_event")[name].desc_nulls_first() for name in columns),
    )
    next_event = last("_event", ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidates.unionByName(lookups, allowMissingColumns=True)
        .withColumn("next", next_event)
        .filter(
            col("_event").isNull()
            & (col("next")[minute_col] <= col(minute_col) + tolerance)
        )
        .groupBy(*group_keys, minute_col)
        .agg(F.min("next").alias("next"))
    )
    return df.join(materialize(matches), [*group_keys, minute_col], "left")


def with_row_number_and_lead(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `number`, the 1-based row number within the group, and `successor`, the next row's first `order_by` value.

    `order_by` must be unique within a group. Range partitioning keeps block sizes balanced regardless of the value
    distribution, and only the few groups that span a partition boundary need values from another block.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    blocks = partitioned.groupBy(*group_keys, "_block").agg(
        row_count().alias("_size"), F.min(order_by[0]).alias("_start")
    )
    cross_block_window = Window.partitionBy(*group_keys).orderBy("_block")
    boundaries = blocks.select(
        *group_keys,
        "_block",
        (F.sum("_size").over(cross_block_window) - col("_size")).alias("_before"),
        lead("_start").over(cross_block_window).alias("_after"),
    ).filter((col("_before") > 0) | col("_after").isNotNull())
    block_window = Window.partitionBy(*group_keys, "_block").orderBy(*order_by)
    row_number = F.row_number().over(block_window) + coalesce("_before", lit(0))
    return (
        partitioned.join(boundaries, [*group_keys, "_block"], "left")
        .withColumns(
            {
                "number": row_number,
                "successor": coalesce(lead(order_by[0]).over(block_window), "_after"),
            }
        )
        .drop("_block", "_before", "_after")
    )
