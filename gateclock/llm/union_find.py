"""Compute connected components by running union-find on blocks of edges.

Each task reduces its edges to a forest. A node in several forests connects their roots, and those edges form the next
level's smaller graph. Roots are chosen by a hash reseeded at every level, so chains contract as fast as stars.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateclock.llm.arrays import mix64
from gateclock.llm.tasks import map_batches
from gateclock.sources.scratch import materialize, materialized

EDGES_PER_BLOCK = 250_000


def _build_forest(links: list[pa.RecordBatch], level: int) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in ("left", "right") for batch in links]
    )
    _, first_indices, hash_ranks = np.unique(
        mix64(endpoints, level), return_index=True, return_inverse=True
    )
    parents = list(range(len(first_indices)))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for left, right in zip(*hash_ranks.reshape(2, -1).tolist()):
        left, right = find(left), find(right)
        parents[max(left, right)] = min(left, right)
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "root": nodes[[find(node) for node in range(len(nodes))]]}
    )


def _build_forests(
    batches: Iterator[pa.RecordBatch], level: int, most_links: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_links:
            yield _build_forest(buffer, level)
            buffer = []
    if buffer:
        yield _build_forest(buffer, level)


@materialized
def components(links: DataFrame, links_per_block: int = EDGES_PER_BLOCK) -> DataFrame:
    """Label each `node` in the edge list (`left`, `right`: non-null longs) with the smallest id in its `component`."""
    levels: list[DataFrame] = []
    while True:
        build_forests = functools.partial(
            _build_forests, level=len(levels), most_links=2 * links_per_block
        )
        forests = materialize(
            map_batches(
                links.select("left", "right"), build_forests, "node long, root long"
            )
        )
        roots = forests.groupBy("node").agg(
            F.min("root").alias("leader"), F.max("root").alias("rival")
        )
        levels.append(materialize(roots))
        multi_root_nodes = levels[-1].filter("leader != rival")
        if multi_root_nodes.isEmpty():
            break
        root_edges = forests.join(multi_root_nodes, "node").filter("root != leader")
        links = materialize(
            root_edges.selectExpr("root AS left", "leader AS right").distinct()
        )
        links = links.repartition(-(-links.count() // links_per_block))

    leaders = levels.pop().select("node", "leader")
    for level in reversed(levels):
        parents = leaders.selectExpr("node AS leader", "leader AS top")
        leaders = materialize(
            level.join(parents, "leader", "left").selectExpr(
                "node", "nvl(top, leader) AS leader"
            )
        )
    component_ids = materialize(
        leaders.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return leaders.join(component_ids, "leader").select("node", "component")
