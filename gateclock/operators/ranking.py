"""Top-k operators that avoid a global sort: each task keeps only its top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

# Number of search result rows shown in the dashboard.
PREVIEW_ROWS = 100


def ascending(*columns: str) -> list[Column]:
    """Build an ascending sort order with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def descending_with_tie_break(by: str, tie_break: Sequence[str] = ()) -> list[Column]:
    """Build a sort order of `by` descending, then `tie_break` ascending, with nulls always last."""
    return [desc_nulls_last(by), *ascending(*tie_break)]


def top_k(
    df: DataFrame,
    by: str,
    k: int = 10,
    tie_break: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """Return the top `k` rows in descending order of `by`. If `rank` is set, prepend a 1-based rank with that name."""
    order = descending_with_tie_break(by, tie_break)
    top_rows = df.orderBy(*order).limit(k)
    return (
        top_rows.select(row_number().over(Window.orderBy(*order)).alias(rank), "*")
        if rank
        else top_rows
    )


def group_window(group_cols: Sequence[str], hashed: bool = True) -> WindowSpec:
    """Build a window partitioned by `group_cols`. A leading hash lets the sort compare one int instead of every column.

    With `hashed=False`, the window can instead share its sort with other windows on the same leading columns.
    """
    return (
        Window.partitionBy(F.hash(*group_cols), *group_cols)
        if hashed
        else Window.partitionBy(*group_cols)
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank: str | None = None,
    hashed: bool = True,
) -> DataFrame:
    """Return the first `k` rows per `group_window` partition. If `rank` is set, append a 1-based rank with that name.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most `k` rows for a skewed key.
    """
    rank_col = rank or "_place"
    ranked = df.withColumn(
        rank_col, row_number().over(group_window(group_cols, hashed).orderBy(*order))
    )
    top_rows = ranked.filter(col(rank_col) <= k)
    return top_rows if rank else top_rows.drop(rank_col)


def most_frequent(
    df: DataFrame, group_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the non-null mode of `column` per group as `output_col`, breaking ties by the lowest value."""
    counts = (
        df.dropna(subset=[column])
        .groupBy(*group_cols, col(column).alias(output_col))
        .count()
    )
    return top_k_per_group(
        counts, group_cols, descending_with_tie_break("count", [output_col])
    ).drop("count")


def preview(df: DataFrame, n: int = PREVIEW_ROWS, ordered: bool = True) -> DataFrame:
    """Return the first `n` rows sorted by all columns, or any `n` rows if not `ordered` so the scan can stop early."""
    return (df.orderBy(*ascending(*df.columns)) if ordered else df).limit(n)
