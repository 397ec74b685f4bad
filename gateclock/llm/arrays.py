"""Hashing and index arithmetic on NumPy arrays, for the work inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A pseudorandom one-to-one map of integers to unsigned 64-bit ones. Each seed gives another map."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN_RATIO_64 * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def shingle_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """One hash for every `width` consecutive token hashes; none if there are fewer."""
    if len(tokens) < width:
        return tokens[:0]
    hashes, covered = tokens, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return mix64(hashes, width)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of these consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each element of these consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`size` consecutive integers from each start, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_hash_list_array(sets: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of hashes as a column of type `array<long>`."""
    values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(each) for each in sets]).astype(np.int32), values
    )


def sum_by_group(groups: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of a matrix for each of `count` groups."""
    return np.column_stack([np.bincount(groups, column, count) for column in rows.T])
