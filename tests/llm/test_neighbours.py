"""Test nearest neighbour search against brute force."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from gateclock.llm import neighbours
from gateclock.llm.neighbours import SearchSettings, nearest_neighbours
from gateclock.llm.stable_hashing import HashFamily, find_candidates, perturbations
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 24))[np.arange(count) % 40] + rng.normal(
        0, 0.15, (count, 24)
    )


def test_probes_start_at_query_bucket_and_visit_each_adjacent_bucket_once():
    flags = perturbations(3, 1000)
    assert flags[:3].tolist() == [[0] * 6, [1, 0, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0]]
    family = HashFamily.draw(5, tables=2, hashes=3, width=1.0, probes=1000)
    query = np.arange(5.0)
    for query_key, multipliers, probe_keys in zip(
        family.keys(query[None])[0], family.multipliers, family.probe_keys(query)
    ):
        offsets = (
            sum(map(int.__mul__, perturbation, multipliers.tolist()))
            for perturbation in itertools.product((-1, 0, 1), repeat=3)
        )
        assert probe_keys[0] == query_key and sorted(probe_keys.tolist()) == sorted(
            (int(query_key) + offset) % 2**64 for offset in offsets
        )


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(1)
    family = HashFamily.draw(16, tables=8, hashes=6, width=3.0, probes=60)
    queries = rng.normal(size=(1500, 16))
    neighbour_keys = family.keys(queries + rng.normal(0, 0.25, queries.shape))
    hits_per_probe = sum(
        (family.probe_keys(query) == keys[:, None]).sum(axis=0)
        for query, keys in zip(queries, neighbour_keys)
    )
    hits_per_bin = hits_per_probe.reshape(6, 10).sum(axis=1)
    assert (
        hits_per_probe.argmax() == 0
        and (np.diff(hits_per_bin[:4]) < 0).all()
        and hits_per_bin[0] > 10 * hits_per_bin[-1]
    )


def test_fitted_index_scans_small_fraction_of_clustered_data(spark):
    points = generate_clustered_vectors(2000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    valid_df = neighbours.get_valid_vectors(
        vectors(spark, list(enumerate(points.tolist())))
    )
    index = neighbours.fit_index(valid_df, valid_df, 10, SearchSettings())
    augmented_points = np.column_stack([points, np.zeros(len(points))])
    assert (
        index.sample_recall >= 0.97
        and np.mean(
            list(find_candidates(index.family, augmented_points, augmented_points[:50]))
        )
        < 0.25
    )


@pytest.mark.parametrize("shape", ["clustered", "unequal lengths"])
def test_recall_holds_out_of_sample_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(2)
    unclustered_points = rng.normal(size=(2000, 24)) * rng.lognormal(0, 0.5, (2000, 1))
    points = (
        (
            generate_clustered_vectors(2000)
            if shape == "clustered"
            else unclustered_points
        )
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    settings = SearchSettings(sample_queries=50, shard_rows=700, block_queries=100)
    hits_by_query = defaultdict(list)
    for query_id, *hit in sorted(
        collect_tuples(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 7 = 0"), 10, settings
            )
        )
    ):
        hits_by_query[query_id].append(hit)

    inner_products = points @ points.T - np.diag(np.full(2000, np.inf))
    assert list(hits_by_query) == list(range(0, 2000, 7))
    for query_id, hits in hits_by_query.items():
        ranks, ids, scores = map(list, zip(*hits))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(inner_products[query_id, ids], rel=1e-12)
    recall = np.mean(
        [
            hit[1] in np.argsort(-inner_products[query_id])[:10]
            for query_id, hits in hits_by_query.items()
            for hit in hits
        ]
    )
    assert recall >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (4, [-9.0, 0.0]),
    ]
    vectors_df = vectors(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=10)],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors_df = vectors(spark, [(n, [1.0, 2.0]) for n in range(500)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, SearchSettings(shard_rows=100)
    )
    assert_rows(result_df, [(1, 1, 0, 5.0), (1, 2, 2, 5.0), (1, 3, 3, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert_rows(nearest_neighbours(vectors(spark, rows), vectors(spark, rows)), [])
