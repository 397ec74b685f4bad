"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007) for one shard of vectors.

Each table hashes a point by quantizing several Gaussian projections into equal-width slots. A near neighbour outside
the query's bucket most likely lies across the slot boundaries closest to the query, so those buckets are probed first.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gateclock.llm.arrays import sizes_to_offsets, mix64, concat_ranges


def perturbations(hashes: int, max_sets: int) -> np.ndarray:
    """Return up to `max_sets` perturbation sets as rows of flags, highest estimated success probability first.

    Column `j` flags crossing the query's `j`-th nearest boundary. A set's cost is the sum of the expected squared
    distances to its boundaries. The first set is empty, and no set crosses both boundaries of the same slot.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = [*near_costs, *(1 - ranks / (hashes + 1) + near_costs)[::-1]]
    valid_sets = [()]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(valid_sets) < max_sets:
        cost, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            valid_sets.append(boundaries)
        if (next_index := boundaries[-1] + 1) < 2 * hashes:
            heapq.heappush(
                heap,
                (
                    cost - costs[boundaries[-1]] + costs[next_index],
                    (*boundaries[:-1], next_index),
                ),
            )
            heapq.heappush(heap, (cost + costs[next_index], (*boundaries, next_index)))
    flags = np.zeros((len(valid_sets), 2 * hashes), np.uint64)
    for row, boundaries in zip(flags, valid_sets):
        row[list(boundaries)] = 1
    return flags


@dataclass(frozen=True)
class HashFamily:
    """LSH projections per table and hash, in units of slot width. A bucket key is `sum(slots * multipliers)`."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, hashes: int, width: float, probes: int
    ) -> "HashFamily":
        rng = np.random.default_rng(0)
        directions = rng.normal(size=(dimensions, tables, hashes)) / width
        multipliers = mix64(np.arange(tables * hashes)).reshape(tables, hashes)
        return cls(
            directions,
            rng.random((tables, hashes)),
            multipliers,
            perturbations(hashes, probes),
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.tensordot(points, self.directions, 1) + self.shifts
        slots = np.floor(projections)
        return (slots.astype(np.int64).view(np.uint64) * self.multipliers).sum(
            axis=-1
        ), projections - slots

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return np.concatenate(
            [
                self._locate(batch)[0]
                for batch in np.array_split(points, len(points) // 2048 + 1)
            ]
        )

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe in each table, highest estimated success probability first."""
        base_keys, slot_offsets = self._locate(query)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=1), axis=1
        )
        deltas = np.take_along_axis(
            np.concatenate([-self.multipliers, self.multipliers], axis=1),
            boundary_order,
            1,
        )
        return base_keys[:, None] + deltas @ self.probes.T


def find_candidates(
    family: HashFamily, points: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Index the points in every table and yield, for each query, a mask of the points in its probed buckets."""
    bucket_bits = len(points).bit_length() + 3
    table_offsets = np.arange(len(family.shifts))[:, None] << bucket_bits

    def to_bucket_ids(keys: np.ndarray) -> np.ndarray:
        return (table_offsets + (keys >> 64 - bucket_bits).view(np.int64)).ravel()

    bucket_ids = to_bucket_ids(family.keys(points).T)
    point_indices = (np.argsort(bucket_ids) % len(points)).astype(np.int32)
    offsets = sizes_to_offsets(
        np.bincount(bucket_ids, minlength=len(table_offsets) << bucket_bits)
    )
    for query in queries:
        probed = to_bucket_ids(family.probe_keys(query))
        is_candidate = np.zeros(len(points), bool)
        is_candidate[
            point_indices[
                concat_ranges(offsets[probed], offsets[probed + 1] - offsets[probed])
            ]
        ] = True
        yield is_candidate
