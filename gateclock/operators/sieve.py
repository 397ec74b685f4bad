"""Pre-filter a large table by the keys of another, so that only candidate matches are shuffled.

Uses a broadcast Bloom filter of at most `_NUM_WORDS` longs, regardless of the number of keys. There are no false
negatives, and null is treated as a value. The false positive rate is about 1% at five million keys and grows beyond
that, so an exact match must follow. The key columns must have the same types in both tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gateclock.sources.scratch import materialize

_NUM_WORDS = 2**20


def _word_index(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 18), lit(_NUM_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    bits = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    return keys.groupBy(_word_index(key_hash).alias("_word")).agg(
        bit_or(_bit_mask(key_hash)).alias("_flags")
    )


def _might_contain(key_hash: Column) -> Column:
    return (_word_index(key_hash) == col("_word")) & (
        _bit_mask(key_hash).bitwiseAND(bitwise_not("_flags")) == 0
    )


def sieved(df: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply a Bloom filter to keep the rows whose `columns` may occur in `keys`."""
    key_hash = xxhash64(*columns)
    return df.join(
        broadcast(_build_bloom_filter(keys, key_hash)),
        _might_contain(key_hash),
        "left_semi",
    )


class BloomFilter:
    """A Bloom filter over the `columns` of `keys`, materialized so that it is built once and can be reused."""

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        self.words = broadcast(
            materialize(_build_bloom_filter(keys, xxhash64(*columns)))
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame | BloomFilter, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `columns` may occur in `keys` and definite non-matches. Each result scans `df`."""
    key_hash = xxhash64(*columns)
    bloom_filter = keys if isinstance(keys, BloomFilter) else BloomFilter(keys, columns)
    return df.join(bloom_filter.words, _might_contain(key_hash), "left_semi"), df.join(
        bloom_filter.words, _might_contain(key_hash), "left_anti"
    )
