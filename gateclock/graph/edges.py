"""Build and relabel the edges of the airport graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from gateclock.functions.measures import is_cancelled
from gateclock.functions.rows import explode_rows
from gateclock.schema import ROUTE


def filter_operated_flights(flights: DataFrame) -> DataFrame:
    """Keep non-cancelled flights whose origin and dest are non-null and different."""
    return flights.filter((col("origin") != col("dest")) & ~is_cancelled())


def to_bidirectional_edges(
    routes: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each route into two (`node`, `neighbour`) rows, one per direction."""
    directions = explode_rows(
        {"node": col(src), "neighbour": col(dst)}
        for src, dst in (ROUTE, reversed(ROUTE))
    )
    return routes.select(*keep_cols, directions)


def relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each node in `column` with its `leader` from `mapping`, per `group_cols`. Unmapped nodes are unchanged."""
    lookup = mapping.select(
        *group_cols, col("node").alias(column), col("leader").alias("_new")
    )
    joined = df.join(lookup, [*group_cols, column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def relabel_edges(
    edges: DataFrame, mapping: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of each edge with their representatives from `mapping`."""
    return relabel_nodes(
        relabel_nodes(edges, "node", mapping, group_cols),
        "neighbour",
        mapping,
        group_cols,
    )
