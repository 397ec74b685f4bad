"""Connected components by iterative graph contraction (based on Bögeholz, Brand and Todor, 2020).

Each node picks the highest-degree node among itself and its neighbours as its representative, and the edges between
different representatives form the next, much smaller graph. A hub and all its spokes contract in one iteration.
Ties are broken by a hash with a new salt in each iteration, which shrinks a long chain by a constant factor.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, xxhash64

from gateclock.functions.measures import row_count
from gateclock.graph.edges import (
    to_bidirectional_edges,
    filter_operated_flights,
    relabel_edges,
    relabel_nodes,
)
from gateclock.schema import AIRLINE
from gateclock.sources.scratch import materialize


def _choose_representatives(
    edges: DataFrame, group_cols: Sequence[str], salt: int
) -> DataFrame:
    degree = row_count().over(Window.partitionBy(*group_cols, "node"))
    priority = struct(
        "degree", xxhash64(lit(salt), "node").alias("luck"), col("node").alias("code")
    )
    return (
        edges.withColumn("degree", degree)
        .select(
            *group_cols,
            priority.alias("standing"),
            explode(array("node", "neighbour")).alias("node"),
        )
        .groupBy(*group_cols, "node")
        .agg(F.max("standing")["code"].alias("leader"))
    )


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each node with its `component` (labelled by its lowest node id) and `component_size`.

    `edges` must contain every edge in both directions, as `node` and `neighbour`. Each distinct value of
    `group_cols` defines an independent graph, and all graphs are processed together.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.distinct())
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, group_cols, salt=len(mappings)))
        )
        edges = materialize(
            relabel_edges(edges, mappings[-1], group_cols)
            .filter(col("node") != col("neighbour"))
            .distinct()
        )

    representatives = mappings.pop()
    for mapping in reversed(mappings):
        representatives = relabel_nodes(mapping, "leader", representatives, group_cols)
    component_window = Window.partitionBy(*group_cols, "leader")
    return representatives.select(
        *group_cols,
        "node",
        F.min("node").over(component_window).alias("component"),
        row_count().over(component_window).alias("component_size"),
    )


def daily_network_components(flights: DataFrame) -> DataFrame:
    """Compute the connected components of the operated route network per airline and day."""
    group_cols = [AIRLINE, "flightdate"]
    edges = to_bidirectional_edges(
        filter_operated_flights(flights).dropna(subset=group_cols), group_cols
    )
    return connected_components(edges, group_cols).withColumnRenamed("node", "airport")
