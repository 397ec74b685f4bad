"""Shared DataFrame transformations. All use native Spark functions, and none shuffles a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from gateclock.sources.scratch import materialize

MAX_STRATA = 1000
_MAX_BITMAP_WORDS = 2**20


def is_held_out(folds: int = 5) -> Column:
    """Flag holdout rows: those whose `doc_id` is null or, cast to string, has a CRC-32 divisible by `folds`."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == 0, lit(True)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row whose text sorts last. All rows with a null ID are kept.

    The IDs are checked first to avoid shuffling the text when they are already unique.
    """
    if (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs
    keyed = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    deduplicated = keyed.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return (
        materialize(deduplicated.select("row"))
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, dropping most others before the shuffle.

    A bitmap of the ID hashes, capped at `_MAX_BITMAP_WORDS` longs regardless of the number of IDs, is broadcast to
    prefilter the documents. An exact semi join then removes the false positives.
    """
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), lit(_MAX_BITMAP_WORDS))
    bit_index = pmod(id_hash, lit(64)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_flags")
    )
    in_bitmap = (word_index == bitmap["_word"]) & (
        bit_get(bitmap["_flags"], bit_index) == 1
    )
    return docs.join(broadcast(bitmap), in_bitmap, "left_semi").join(
        ids.distinct(), "doc_id", "left_semi"
    )


def hash_range_bucket(df: DataFrame, hash_column: str) -> Column:
    """Bucket a column of 64-bit hashes into ascending ranges, a few per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_column, 62 - num_partitions.bit_length())


def with_exclusive_cumsum(
    df: DataFrame,
    name: str,
    amount: Column,
    group_by: Sequence[str],
    block: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `name`: the exclusive cumulative sum of `amount` within each group, ordered by `block`, then `order_by`.

    Each window partition holds one block of a group, or one total per block. Keys must not be null; `df` is read twice.
    """
    keys = [*group_by, "_block"]
    df = df.withColumns({"_block": block, "_amount": amount})
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    block_totals = df.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
    block_offsets = block_totals.select(
        *keys, (F.sum("_total").over(group_window) - col("_total")).alias("_carried")
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsum = col("_carried") + F.sum("_amount").over(block_window) - col("_amount")
    return (
        df.join(materialize(block_offsets), keys)
        .withColumn(name, cumsum)
        .drop("_block", "_amount", "_carried")
    )


def bounded_sample(
    df: DataFrame, stratum: Column, size: Column, budget: int
) -> list[Row]:
    """Collect a stratified sample of distinct rows, selected by content hash, with a total size of at most `budget`.

    The strata (at most `MAX_STRATA`, none null) get equal quotas. A row larger than the quota is never selected.
    """
    df = df.withColumns(
        {"_stratum": stratum, "_size": size, "_luck": xxhash64("*") / 2.0**64 + 0.5}
    )
    stratum_stats = (
        df.filter(col("_size") <= budget)
        .groupBy("_stratum")
        .agg(F.sum("_size"), F.min("_luck"))
    )
    stratum_stats = stratum_stats.take(MAX_STRATA + 1)
    if len(stratum_stats) > MAX_STRATA:
        raise ValueError(f"A sample can cover at most {MAX_STRATA} classes.")
    if not stratum_stats:
        return []
    quota = budget // len(stratum_stats)
    # Downsample to a few times the quota first, so that the exact cutoff has very little data to sort.
    rates = [
        lit(value)
        for key, total, min_hash in stratum_stats
        for value in (key, max(4 * quota / total, min_hash))
    ]
    candidates = df.filter(
        (col("_luck") <= create_map(*rates)[col("_stratum")]) & (col("_size") <= quota)
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy("_stratum").orderBy("_luck")
    )
    sample = (
        candidates.distinct()
        .withColumn("_filled", cumulative_size)
        .filter(col("_filled") <= quota)
        .collect()
    )
    return sorted(sample, key=lambda row: (row["_stratum"], row["_luck"]))
