"""MinHash signatures of all subsequences of a text, grouped into compact windows (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, a node's token is the MinHash of every subsequence that contains it
and lies within the node's subtree. The nodes whose subtree spans at least `width` tokens, about two per `width`
tokens, therefore represent all subsequences of that width.
"""

import numpy as np

from gateclock.llm.arrays import GOLDEN_RATIO_64, mix64, sorted_distinct

_HASH_MULTIPLIER = GOLDEN_RATIO_64 >> 32
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = np.uint64(2**32 - 1)


def compact_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start offsets and node positions of the compact windows of the texts `tokens[start:end]`.

    The trees are built top-down, one level at a time across all texts. Ties between equal tokens are broken by an
    invertible hash of their position, which keeps trees shallow for repetitive text and lets the argmin be recovered.
    """
    position_hashes = np.arange(len(tokens), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    priorities = np.append(
        mix64(tokens, seed) & ~_LOW_32_MASK | position_hashes, np.uint64(0)
    )
    window_starts, nodes = [starts[:0]], [starts[:0]]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        min_priorities = np.minimum.reduceat(
            priorities, np.column_stack([starts, ends]).ravel()
        )[::2]
        roots = (
            min_priorities.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        window_starts.append(np.maximum(starts, roots - width + 1))
        nodes.append(roots)
        starts = np.column_stack([starts, roots + 1]).ravel()
        ends = np.column_stack([roots, ends]).ravel()
    return np.sort(np.concatenate(window_starts)), np.sort(np.concatenate(nodes))


def band_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, seeds: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Interval-join the windows of several hash functions into runs of subsequences that share all their MinHashes.

    Returns each run's text index, start token offset, exclusive end offset and band signature.
    """
    trees = [compact_windows(tokens, starts, ends, width, seed) for seed in seeds]
    run_starts = sorted_distinct(
        np.concatenate([window_starts for window_starts, _ in trees])
    )
    signatures = np.zeros(len(run_starts), np.uint64)
    for seed, (window_starts, nodes) in zip(seeds, trees):
        signatures = mix64(
            signatures
            ^ tokens[nodes[np.searchsorted(window_starts, run_starts, "right") - 1]],
            seed,
        )
    text_indices = np.searchsorted(starts, run_starts, "right") - 1
    next_starts = np.append(run_starts, len(tokens))[1:]
    return (
        text_indices,
        run_starts,
        np.minimum(next_starts - 1 + width, ends[text_indices]),
        signatures,
    )
