"""Compute order-sensitive file fingerprints in a single parallel scan.

The digest is a polynomial hash whose coefficients are the line hashes. Each split computes a partial sum using its
row IDs as exponents. The IDs start at an arbitrary value, so one multiplication then shifts the partial sum to the
split's actual line offset in the file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gateclock.functions.measures import row_count

# A Mersenne prime, and four of its primitive roots at which the polynomial is evaluated.
_MODULUS = 2**31 - 1
_PRIMITIVE_ROOTS = (16807, 48271, 69621, 630360016)


def _multiply_by_power_mod(value: Column, root: int, exponent_col: str) -> Column:
    """Compute `value * root ** exponent_col` modulo `_MODULUS`, with one table lookup per hex digit of the exponent."""
    product = pmod(value, _MODULUS)
    for shift in range(0, 32, 4):
        powers = tuple(pow(root, digit << shift, _MODULUS) for digit in range(16))
        product = (
            product
            * expr(f"array{powers}[shiftright({exponent_col}, {shift}) % 16]")
            % _MODULUS
        )
    return product


def file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a `fingerprint` (line count and 124-bit digest) for each file_name in `Delivery.lines`."""
    terms = [
        _multiply_by_power_mod(xxhash64(lit(root), "line_text"), root, "exponent")
        for root in _PRIMITIVE_ROOTS
    ]
    split_sums_df = (
        lines_df.withColumn("row", monotonically_increasing_id())
        .withColumn("exponent", col("row") % (_MODULUS - 1))
        .groupBy("file_name", "piece", "offset")
        .agg(
            row_count().alias("size"),
            F.min("row").alias("first_row"),
            array(*map(F.sum, terms)).alias("sums"),
        )
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("piece", "offset")
    ) - col("size")
    digest_parts = [
        F.sum(_multiply_by_power_mod(col("sums")[i], root, "shift")) % _MODULUS
        for i, root in enumerate(_PRIMITIVE_ROOTS)
    ]
    return (
        split_sums_df.withColumn(
            "shift", pmod(line_offset - col("first_row"), _MODULUS - 1)
        )
        .groupBy("file_name")
        .agg(
            concat_ws("-", F.sum("size"), *map(F.hex, digest_parts)).alias(
                "fingerprint"
            )
        )
    )
