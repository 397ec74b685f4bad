"""Vectorized word splitting for batches of texts, with words represented as offsets into a single byte array."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gateclock.llm.arrays import mix64, shingle_hashes, sorted_distinct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_TYPICAL_WORD_BYTES = 32


def flat_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their start offsets followed by the final end offset."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `origins[t]` and word index `bounds[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray, lower: bool = True) -> "Words":
        """Split the texts on ASCII whitespace, lowercasing A-Z if `lower` is true."""
        data, text_offsets = flat_bytes(texts)
        # Append a space to each text, plus eight at the end as padding, so any word can be read eight bytes at a time.
        data = np.insert(
            data, np.concatenate([text_offsets[1:], np.full(8, len(data))]), 0x20
        )
        text_offsets = text_offsets + np.arange(len(text_offsets))
        if lower:
            data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
                0x20
            )
        word_boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    def read(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read `sizes` bytes (capped at eight) from each position as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sizes = self.ends - self.starts
        hashes = mix64(mix64(sizes) ^ self.read(self.starts, sizes))
        long_words = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_TYPICAL_WORD_BYTES, 8):
            remaining = sizes[long_words] - offset
            hashes[long_words] = mix64(
                hashes[long_words]
                ^ self.read(self.starts[long_words] + offset, remaining)
            )
            long_words = long_words[remaining > 8]
        for index in long_words:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def shingles_by_text(
    tokens: np.ndarray, text_offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's shingle hashes in order. A text shorter than `width` has one shingle, or none if empty."""
    shingles = shingle_hashes(tokens, width)
    return [
        (
            shingles[start : end - width + 1]
            if end - start >= width
            else shingle_hashes(tokens[start:end], end - start)
        )
        for start, end in pairwise(text_offsets.tolist())
    ]


def word_shingle_sets(texts: pa.LargeBinaryArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` lowercased words as sorted hashes."""
    words = Words.of(texts)
    return [
        sorted_distinct(shingles)
        for shingles in shingles_by_text(words.hashes(), words.bounds, width)
    ]
