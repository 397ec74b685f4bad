"""Approximate nearest neighbour search by maximum inner product, using multiprobe p-stable LSH.

An extra coordinate maps all vectors onto the unit sphere, where maximising the inner product minimises the distance
(Neyshabur and Srebro, 2015). Vectors are hash-partitioned by id, so a skewed bucket is spread across all shards.
Each task indexes one shard, probes it with one block of queries, and ranks the merged candidates by exact score.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from gateclock.llm.stable_hashing import HashFamily, find_candidates
from gateclock.llm.tasks import map_batches
from gateclock.shipping import ship_package
from gateclock.sources.scratch import materialize, materialized

_MAX_HASHES = 24
_WIDTH_IN_NEIGHBOUR_DISTANCES = 2.0
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings. Tuning on `sample_queries` queries picks the finest buckets searchable in `most_probes` per table.

    `shard_rows` and `block_queries` bound the amount of data held by each task.
    """

    recall: float = 0.97
    tables: int = 16
    most_probes: int = 256
    sample_queries: int = 200
    shard_rows: int = 2**15
    block_queries: int = 2**12


@dataclass(frozen=True)
class LshIndex:
    """A fitted index: the hash family, the maximum vector norm and the recall measured on the sample."""

    family: HashFamily
    radius: float
    sample_recall: float


def _to_matrix(
    table: pa.Table | pa.RecordBatch, column: str = "embedding"
) -> np.ndarray:
    return np.asarray(pc.list_flatten(table[column]), np.float64).reshape(
        len(table), -1
    )


def _augment_vectors(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return _augment_vectors(queries, np.linalg.norm(queries, axis=1, keepdims=True))


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(ids) > k
        else np.arange(len(ids))
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `norm` for finite, non-zero vectors, keeping the greatest embedding per id."""
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = df.select(
        col("vec_id").cast("long"), "embedding", sqrt(squared_norm).alias("norm")
    )
    valid = with_norm.filter(
        col("vec_id").isNotNull() & col("norm").between(math.ulp(0), sys.float_info.max)
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max(struct("embedding", "norm")).alias("own"))
        .select("vec_id", "own.*")
    )


def _find_exact_neighbours(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Find exact neighbours and their embeddings with a full scan. `query_id` is a row index into the small `sample`."""
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for query_index, scores in enumerate(queries @ _to_matrix(batch).T):
                candidates = np.flatnonzero(ids != query_ids[query_index])
                top_k = candidates[
                    _top_k_indices(ids[candidates], scores[candidates], k)
                ]
                columns = (
                    np.full(len(top_k), query_index),
                    ids[top_k],
                    scores[top_k],
                    batch["embedding"].take(top_k),
                )
                yield pa.record_batch(
                    list(columns), ["query_id", "vec_id", "score", "embedding"]
                )

    double_vectors = vectors.select("vec_id", col("embedding").cast("array<double>"))
    return _rank_top_k(
        map_batches(double_vectors, scan, f"{_HITS_SCHEMA}, embedding array<double>"), k
    ).toArrow()


def _probes_needed(
    family: HashFamily,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
) -> np.ndarray:
    """Return the probes per table needed to retrieve each true neighbour, or infinity if its query never finds it."""
    keys = family.keys(neighbours)
    probe_counts = np.full(len(neighbours), np.inf)
    for query_index, query in enumerate(queries):
        query_mask = query_indices == query_index
        matches = (keys[query_mask][:, :, None] == family.probe_keys(query)).any(axis=1)
        probe_counts[query_mask] = np.where(
            matches.any(axis=1), matches.argmax(axis=1) + 1, np.inf
        )
    return probe_counts


def fit_index(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> LshIndex | None:
    """Tune the bucket width, hashes per table and probe count to reach the target recall on a sample of queries.

    Both DataFrames must come from `get_valid_vectors`. Returns None if no query has a candidate.
    """
    sample = (
        queries.orderBy(xxhash64("vec_id")).limit(settings.sample_queries).toArrow()
    )
    if not len(sample) or not len(
        ground_truth := _find_exact_neighbours(vectors, sample, k)
    ):
        return None
    radius = vectors.agg(F.max("norm")).first()[0]
    query_vectors = _augment_queries(_to_matrix(sample))
    query_indices = ground_truth["query_id"].to_numpy()
    neighbours = _to_matrix(ground_truth)
    neighbours = _augment_vectors(neighbours, radius)
    distance_quantile = np.quantile(
        np.linalg.norm(query_vectors[query_indices] - neighbours, axis=1),
        settings.recall,
    )
    width = _WIDTH_IN_NEIGHBOUR_DISTANCES * max(distance_quantile, 1e-3)
    # With zero hashes, a single bucket holds every neighbour, so the loop always returns.
    for n_hashes in range(_MAX_HASHES, -1, -1):
        family = HashFamily.draw(
            query_vectors.shape[1],
            settings.tables,
            n_hashes,
            width,
            settings.most_probes,
        )
        probe_counts = _probes_needed(family, query_vectors, query_indices, neighbours)
        n_probes = np.sort(probe_counts)[
            math.ceil(settings.recall * len(probe_counts)) - 1
        ]
        if np.isfinite(n_probes):
            return LshIndex(
                replace(family, probes=family.probes[: int(n_probes)]),
                radius,
                (probe_counts <= n_probes).mean(),
            )


def search_shard(shard: pa.Table, block: pa.Table, index: LshIndex, k: int) -> pa.Table:
    """Return a shard's top `k` candidates for each query in a block, using a full scan if probing finds fewer."""
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard)
        queries = _to_matrix(block)
        candidate_masks = find_candidates(
            index.family,
            _augment_vectors(vectors, index.radius),
            _augment_queries(queries),
        )
        for query_id, query, candidate_mask in zip(
            block["vec_id"].to_numpy(), queries, candidate_masks
        ):
            non_self_mask = ids != query_id
            if len(candidates := np.flatnonzero(candidate_mask & non_self_mask)) < k:
                candidates = np.flatnonzero(non_self_mask)
            scores = np.einsum("rd,d->r", vectors.take(candidates, axis=0), query)
            top_k = _top_k_indices(ids[candidates], scores, k)
            hits.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    partition_id = (
        pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col)
    )
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
    return df.select("vec_id", "embedding", partition_id, replica_id)


@materialized
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, one-based `rank`, `vec_id` and `score` (inner product).

    Both inputs need `vec_id` and `embedding`, and a query never matches its own id. Scores are exact in double
    precision, ties go to the smaller id, and a query gets fewer than `k` rows only if there are too few vectors.

    Rows are excluded if their id or vector is null, or the vector is zero, has a null or non-finite component, or
    does not have the most common dimension. Rows are deduplicated by id, keeping the greatest vector.
    """
    spark = vectors.sparkSession
    vectors, queries = materialize(get_valid_vectors(vectors)), materialize(
        get_valid_vectors(queries)
    )
    most_common_size = (
        vectors.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions, n_vectors = most_common_size or (0, 0)
    vectors, queries = (
        df.filter(size("embedding") == dimensions) for df in (vectors, queries)
    )
    if (index := fit_index(vectors, queries, k, settings)) is None:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    n_shards = math.ceil(n_vectors / settings.shard_rows)
    n_blocks = math.ceil(
        max(
            queries.count() / settings.block_queries,
            spark.sparkContext.defaultParallelism / n_shards,
        )
    )
    sides = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ), _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    group_keys = "shard", "block"
    grouped_vectors, grouped_queries = (
        side.repartition(2 * n_shards * n_blocks, *group_keys).groupBy(*group_keys)
        for side in sides
    )
    ship_package(spark)
    hits = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        lambda shard, block: search_shard(shard, block, index, k), _HITS_SCHEMA
    )
    return _rank_top_k(hits, k).select("query_id", "rank", "vec_id", "score")
