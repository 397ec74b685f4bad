"""Byte-level BPE vocabularies and a per-process cache that avoids reprocessing repeated words.

A byte-level BPE tokenizer splits text with a regex and encodes the parts independently. `Vocabulary.chunks` splits only
where that regex is guaranteed to, so a text's tokens are the concatenated tokens of its chunks, which repeat often.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gateclock.llm.words import flat_bytes, is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_MEMO_BYTES = 20 * 2**20


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON definition and its special strings, each of which always encodes to a single token."""

    definition: str
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file on the driver, rejecting unsupported tokenizers. Executors do not need the file."""
        path = path or default_tokenizer_path()
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer."
            )
        return cls(
            definition, tuple(token["content"] for token in spec["added_tokens"])
        )

    def _sure_splits(self, data: np.ndarray) -> np.ndarray:
        is_whitespace = is_space(data)
        lowercased = data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_visible = data > 0x20
        for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
            is_visible &= data != lead_byte
        is_last_space = is_whitespace[:-1] & is_visible[1:]

        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = is_last_space
        split_mask[1:-1] |= is_last_space & (data[:-1] != 0x20)
        split_mask[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)

        # A special token terminates the preceding text, which changes how its trailing whitespace is split.
        raw_bytes = data.tobytes()
        for special_token in map(str.encode, self.special_strings):
            position = raw_bytes.find(special_token)
            while position >= 0:
                split_mask[max(position - 1, 0) : position + len(special_token)] = False
                position = raw_bytes.find(special_token, position + 1)
        return split_mask

    def chunks(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
        """Return the distinct chunks, the dictionary indices of all chunks in order, and per-text chunk offsets."""
        data, text_offsets = flat_bytes(texts)
        split_mask = self._sure_splits(data)
        split_mask[text_offsets] = True
        chunk_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


class ChunkCache:
    """Cache of per-chunk `compute` results, stored in two arrays that use a fifth of the memory of a dict.

    When full, it evicts the most recently added chunks, because frequent chunks tend to be seen first.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.large_binary())
        self._results = compute([])

    def look_up(self, distinct_chunks: pa.LargeBinaryArray) -> pa.Array:
        """Return the result for each distinct chunk, computing any cache misses."""
        input_indices = pc.index_in(self._chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = self._compute(
            [
                chunk.decode(errors="replace")
                for chunk in misses.to_numpy(zero_copy_only=False)
            ]
        )

        chunks = pa.concat_arrays([self._chunks, misses])
        results = pa.concat_arrays([self._results, computed])
        cache_bytes = chunks.nbytes + results.nbytes
        n_retained = (
            len(chunks)
            if cache_bytes <= _MEMO_BYTES
            else len(chunks) * _MEMO_BYTES * 3 // (4 * cache_bytes)
        )
        self._chunks, self._results = chunks[:n_retained], results[:n_retained]
        return results.take(cache_indices)
