"""Build word vectors in one pass over a corpus using random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word is hashed to a sparse index vector with a few +1 and -1 entries. Its context vector is the sum of its
neighbours' index vectors over all occurrences. Words are hashed into a fixed number of rows, so the table size is
independent of the corpus. The sums are integers, so the result is independent of the summation order.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gateclock.llm.arrays import mix64, sizes_to_segment_ids, run_start_mask
from gateclock.llm.tasks import map_batches, iter_text_batches
from gateclock.llm.words import Words

_NUM_NONZEROS = 4
_ROWS_PER_BLOCK = 64
_BLOCKS_SCHEMA = "block int, sums binary"


def _hash_to_row_indices(hashes: np.ndarray, rows: int) -> np.ndarray:
    return ((hashes >> 32) * rows >> 32).view(np.int64)


def accumulate_contexts(
    table: np.ndarray, texts: pa.LargeBinaryArray, window: int
) -> None:
    """Update each word's row in place, adding the index vectors of words within `window` positions in the same text."""
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    text_indices = sizes_to_segment_ids(np.diff(words.bounds))
    rows, dimensions = table.shape
    row_offsets = _hash_to_row_indices(hashes, rows) * dimensions
    flat_table = table.reshape(-1)
    random_bits = mix64(hashes).view(np.uint16).reshape(-1, _NUM_NONZEROS)
    col_indices = (random_bits >> 1) % dimensions
    signs = (random_bits & 1).astype(np.int8) * 2 - 1
    for distance in range(1, window + 1):
        left = slice(None, -distance)
        right = slice(distance, None)
        same_text = (text_indices[left] == text_indices[right])[:, None]
        for word, neighbour in ((left, right), (right, left)):
            increments = (signs[neighbour] * same_text).astype(table.dtype)
            np.add.at(
                flat_table,
                (row_offsets[word, None] + col_indices[neighbour]).ravel(),
                increments.ravel(),
            )


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array(
        [zstandard.compress(block.tobytes(), 1) for block in blocks.values()],
        pa.binary(),
    )
    return pa.record_batch({"block": pa.array(list(blocks), pa.int32()), "sums": sums})


def _decompress_sums(sums: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(sums), np.int64)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals.get(block, 0) + _decompress_sums(sums.as_py())
    yield _blocks_to_batch(totals)


def context_sums(
    docs: DataFrame, rows: int, dimensions: int, window: int
) -> np.ndarray:
    """Compute context vectors over all texts. Each task builds a partial table, and the tables are summed by block."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros((rows, dimensions), np.int64)
        for batch in batches:
            for texts in iter_text_batches(batch["text"]):
                accumulate_contexts(table, texts, window)
        blocks = {
            start: table[start : start + _ROWS_PER_BLOCK]
            for start in range(0, rows, _ROWS_PER_BLOCK)
        }
        yield _blocks_to_batch(
            {start: block for start, block in blocks.items() if block.any()}
        )

    partial_sums = map_batches(
        docs.select(col("text").cast("string")), compute_partial_sums, _BLOCKS_SCHEMA
    )
    total = np.zeros((rows, dimensions), np.int64)
    for start, sums in map_batches(
        partial_sums.repartition("block"), _sum_blocks, _BLOCKS_SCHEMA
    ).collect():
        total[start : start + _ROWS_PER_BLOCK] = _decompress_sums(sums).reshape(
            -1, dimensions
        )
    return total


def word_vectors(
    docs: DataFrame, rows: int = 2**16, dimensions: int = 64, window: int = 2
) -> np.ndarray:
    """Return L2-normalized context vectors. Case and punctuation are preserved because they are quality signals."""
    vectors = context_sums(docs, rows, dimensions, window).astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors


def pooled_feature_scales(vectors: np.ndarray) -> np.ndarray:
    """Return feature scales for `pool_word_vectors` that weight each mean vector the same as one scalar feature."""
    dimensions = vectors.shape[1]
    return np.concatenate([np.full(2 * dimensions, dimensions**-0.5), np.ones(5)])


def pool_word_vectors(texts: pa.LargeBinaryArray, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's vectors over all words and over distinct words. Texts without words get all zeros.

    Five scalar features follow the two means: their L2 norms, which are large when contexts are similar, and the
    logarithms of the distinct word count, the total word count and the concentration (sum of squared pooling weights).
    """
    words = Words.of(texts, lower=False)
    rows = _hash_to_row_indices(words.hashes(), len(vectors))
    pooled = np.zeros((len(texts), len(pooled_feature_scales(vectors))), np.float32)
    for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if start < end:
            sorted_rows = np.sort(rows[start:end])
            run_starts = np.flatnonzero(run_start_mask(sorted_rows))
            weights = np.full((2, len(run_starts)), 1 / len(run_starts), np.float32)
            weights[0] = np.diff(run_starts, append=len(sorted_rows)) / len(sorted_rows)
            means = weights @ vectors.take(sorted_rows[run_starts], axis=0)
            pooled[text_index, :-5] = means.ravel()
            pooled[text_index, -5:-3] = np.sqrt((means * means).sum(axis=1))
            pooled[text_index, -3:] = np.log(
                [len(run_starts), len(sorted_rows), weights[0] @ weights[0]]
            )
    return pooled
