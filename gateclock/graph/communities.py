"""Detect airport communities by greedily merging adjacent communities while modularity increases.

Each iteration applies many merges at once, so a hub merges with its spokes together and a few iterations suffice at
any graph size. The result depends on merge order, so several trials with differently perturbed gains run in parallel
in the same DataFrames, and the best one is kept. Only adjacent communities merge, so each stays connected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from gateclock.functions.measures import row_count, total
from gateclock.graph.edges import (
    to_bidirectional_edges,
    filter_operated_flights,
    relabel_edges,
    relabel_nodes,
)
from gateclock.operators.ranking import top_k_per_group
from gateclock.schema import ROUTE
from gateclock.sources.scratch import materialize

TRIALS = 16

_TRIAL_KEY = ["trial"]
_PERTURBATION = 0.25


def _compute_node_volumes(edges: DataFrame) -> DataFrame:
    internal_weight = total(when(col("node") == col("neighbour"), col("weight")))
    return edges.groupBy("trial", "node").agg(
        F.sum("weight").cast("double").alias("volume"), internal_weight.alias("inner")
    )


def _select_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    """Select each community's best neighbour as its merge target, if that neighbour is larger and is not moving itself.

    A target accepts candidates in descending order of modularity gain. A candidate is accepted only if it retains
    more than half of its gain after accounting for the candidates ranked before it.
    """
    volumes = _compute_node_volumes(edges).drop("inner")
    gain = col("weight") * total_weight - col("volume") * col("partner_volume")
    noise = (
        xxhash64("trial", least("node", "neighbour"), greatest("node", "neighbour"))
        / 2.0**63
    )
    node_priority = struct(
        col("volume").alias("size"), xxhash64("trial", "node").alias("luck")
    )
    neighbour_priority = struct(
        col("partner_volume").alias("size"),
        xxhash64("trial", "neighbour").alias("luck"),
    )
    candidates = (
        edges.join(volumes, ["trial", "node"])
        .join(
            volumes.toDF("trial", "neighbour", "partner_volume"), ["trial", "neighbour"]
        )
        .filter((col("node") != col("neighbour")) & (gain > 0))
    )
    best_candidates = top_k_per_group(
        candidates, ["trial", "node"], [(gain * (1 + _PERTURBATION * noise)).desc()]
    )
    proposals = materialize(best_candidates.filter(node_priority < neighbour_priority))
    target_window = Window.partitionBy("trial", "neighbour").orderBy(
        gain.desc(), "node"
    )
    preceding_volume = F.sum("volume").over(target_window) - col("volume")
    return (
        proposals.join(
            proposals.select("trial", col("node").alias("neighbour")),
            ["trial", "neighbour"],
            "left_anti",
        )
        .withColumn("still_gains", gain / 2 > col("volume") * preceding_volume)
        .filter("still_gains")
        .select("trial", "node", col("neighbour").alias("leader"))
    )


def airport_communities(flights: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Return each airport's inbound plus outbound flight count and its community, labelled by lowest airport code."""
    routes = (
        filter_operated_flights(flights)
        .groupBy(*ROUTE)
        .agg(row_count().alias("weight"))
    )
    pairs = (
        to_bidirectional_edges(routes, ["weight"])
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    edges = materialize(
        pairs.withColumn("trial", explode(sequence(lit(1), lit(trials))))
    )
    airports = _compute_node_volumes(edges).withColumn("leader", col("node"))
    total_weight = edges.agg(total("weight") / trials).first()[0]

    while not (merges := materialize(_select_merges(edges, total_weight))).isEmpty():
        grouped_edges = relabel_edges(edges, merges, _TRIAL_KEY).groupBy(
            "trial", "node", "neighbour"
        )
        edges = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
        airports = relabel_nodes(airports, "leader", merges, _TRIAL_KEY)

    modularity = F.sum(col("inner") * total_weight - col("volume") ** 2).alias(
        "modularity"
    )
    best_trial = (
        _compute_node_volumes(edges)
        .groupBy("trial")
        .agg(modularity)
        .orderBy(desc("modularity"), "trial")
        .limit(1)
    )
    return airports.join(best_trial, "trial").select(
        col("node").alias("airport"),
        col("volume").cast("long").alias("num_flights"),
        F.min("node").over(Window.partitionBy("leader")).alias("community"),
    )
