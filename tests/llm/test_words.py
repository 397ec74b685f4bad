"""Test vectorized word splitting and hashing against a per-text reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gateclock.llm import tasks
from gateclock.llm.arrays import mix64, shingle_hashes
from gateclock.llm.words import Words, word_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, to_binary_array, split

TEXTS = st.lists(st.text("aAbZ[@é\x00\x1c\x85 \t\n\x0b\r", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference(texts):
    words = Words.of(to_binary_array(["skipped", *texts])[1:])
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(split, texts))
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (size - pos - 1)
        for size in range(1, 50)
        for pos in range(size)
    ]
    assert len(set(Words.of(to_binary_array(variants)).hashes())) == len(variants)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 6))
def test_shingle_set_sizes_match_reference(texts, width):
    texts = [*texts, *EDGE_CASE_TEXTS[:-1]]
    for tokens, actual in zip(
        map(split, texts), word_shingle_sets(to_binary_array(texts), width)
    ):
        expected = {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, 1))
        } - {()}
        assert len(actual) == len(expected)


def test_shingle_hashes_match_iff_shingles_match():
    tokens = np.random.default_rng(0).integers(2, size=4000)
    for width in (1, 2, 3, 5, 11, 46):
        shingles = [
            tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)
        ]
        hashes = shingle_hashes(mix64(tokens), width)
        assert (
            len(set(zip(shingles, hashes, strict=True)))
            == len(set(shingles))
            == len(set(hashes))
        )


def test_batching_preserves_order_and_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    batches = [
        batch.to_pylist()
        for batch in tasks.iter_text_batches(
            pa.array(["ab", None, "cdefghijk", "l", "", "mnop", "q"])
        )
    ]
    assert batches == [[b"ab", b"", b"cdefghijk"], [b"l"], [b"", b"mnop"], [b"q"]]
