"""Test token counting and sequence packing against the `tokenizers` library and exhaustive search."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gateclock.llm import packing
from gateclock.llm.token_counts import count_merges, count_tokens, with_token_counts
from gateclock.llm.vocabulary import ChunkCache, Vocabulary, default_tokenizer_path
from tests.compare import assert_rows, physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZs'1.<|é字😀 \n\t\r\x00\x1c\x7f\x85\xa0  ’　あ",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    min_size=1,
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(9000, "long"), "a<|endoftext|> b"]),
    (None, "no id"),
    *[(50, "twice")] * 2,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_token_counts_and_ids_match_reference_tokenizer(vocabulary, library_ids, texts):
    expected = [library_ids(text) for text in texts]
    assert count_tokens(to_binary_array(texts), vocabulary).tolist() == list(
        map(len, expected)
    )
    ids, lengths = packing.encode(to_binary_array(texts), vocabulary, end_id=7)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, lengths.cumsum()[:-1])
    ] == [[*token_ids, 7] for token_ids in expected]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    assert count_merges("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2


def test_full_cache_returns_correct_results(monkeypatch):
    monkeypatch.setattr("gateclock.llm.vocabulary._MEMO_BYTES", 500)
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks)
        return pa.array(map(len, chunks), pa.int64())

    cache = ChunkCache(compute_lengths)
    for sizes in (range(1, 60), range(70, 0, -3), range(1, 60)):
        assert cache.look_up(
            to_binary_array("x" * size for size in sizes)
        ).to_pylist() == list(sizes)
    assert cache_misses.count("x") == 1 and cache_misses.count("x" * 58) == 3


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
def test_counts_tokens_for_every_row(spark, library_ids, rows):
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows))
    ).select("doc_id", "n_bytes", "n_tokens")
    assert_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in rows
        ],
    )


def test_token_counting_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in physical_plan(
        with_token_counts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 7), max_size=4),
    st.integers(0, 70),
)
def test_best_fit_subset_minimizes_unused_capacity(histogram, capacity):
    subset = packing.find_best_fit_subset(histogram, capacity)
    combinations = itertools.product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(
        total for total in map(sum, combinations) if total <= capacity
    )


def test_packing_plan_for_large_corpus_is_compact_with_high_utilization():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**12 // (100 + length)) for length in range(1, 257)
    }
    plan = list(packing.plan_windows(histogram, 256))
    packed_counts = sum(
        (
            Counter({size: n * repeats for size, n in pattern.items()})
            for pattern, repeats in plan
        ),
        Counter(),
    )
    assert packed_counts == Counter(histogram) and len(plan) < 1000
    assert sum(size * n for size, n in histogram.items()) > 0.99 * 256 * sum(
        repeats for _, repeats in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_packed_sequences_contain_every_token_once_without_gaps(spark, library_ids):
    rows = [
        *ROWS,
        *((n, generate_text(n % 50, n)) for n in range(100, 300)),
        *((n, "equal length") for n in range(300, 400)),
    ]
    packed_df = packing.pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=128
    ).cache()
    expected = [
        (doc_id, start, len(ids), np.array(ids[start : start + 128], "<u4").tobytes())
        for doc_id, ids in ((doc_id, [*library_ids(text), 0]) for doc_id, text in rows)
        for start in range(0, len(ids), 128)
    ]
    assert_rows(packed_df.select("doc_id", "start", "doc_tokens", "ids"), expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length", "ids"))
    ):
        assert (4 * offset, 4 * length) == (len(sequences[sequence_id]), len(ids))
        sequences[sequence_id] += ids
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 512
    )
    assert sum(map(len, sequences.values())) > 0.99 * 512 * len(sequences)

    padded = [
        (sequence_id, (ids + b"\x09\0\0\0" * 128)[:512])
        for sequence_id, ids in sequences.items()
    ]
    assert_rows(
        packing.assemble_sequences(packed_df, 128, pad_id=9).drop("lengths"), padded
    )
    assert_rows(
        packing.pack_documents(documents(spark, reversed(rows), 5), capacity=128),
        collect_tuples(packed_df),
    )
    packed_df.unpersist()


def test_empty_input_returns_no_sequences(spark):
    assert_rows(packing.pack_documents(documents(spark, [])), [])


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packing_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8 tokens"):
        packing.pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, start long, length long"
            ),
            8,
        )
