"""Test fingerprints against exact shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gateclock.llm import fingerprints
from gateclock.llm.fingerprints import (
    containment,
    jaccard_similarity,
    sketch_texts,
    with_fingerprint,
)
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_shingles(text):
    content = (text or "").encode()
    return {content[i : i + 16] for i in range(max(len(content) - 15, 1))} - {b""}


def fingerprint_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    return with_fingerprint(
        with_fingerprint(df, text="one", name="a"), text="other", name="b"
    )


def test_sketch_contains_all_shingle_hashes_below_threshold():
    texts = [*EDGE_CASE_TEXTS, generate_text(3000, 0, "cc")]
    full_sketches = sketch_texts(to_binary_array(texts), 1, 16)
    sampled_sketches = sketch_texts(to_binary_array(texts), 32, 16)
    assert [len(hashes) for hashes in full_sketches] == [
        len(get_shingles(text)) for text in texts
    ]
    assert all(
        np.array_equal(sampled, hashes[hashes < 2**58])
        for sampled, hashes in zip(sampled_sketches, full_sketches)
    )
    assert len(sampled_sketches[-1]) == pytest.approx(
        len(full_sketches[-1]) / 32, rel=0.15
    )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    shared_text = generate_text(600, "quoted")
    unique_text = generate_text(900, "own", "bb")
    short = f"{shared_text} {unique_text}"
    long = f"{generate_text(40_000, 1, 'cc')} {shared_text}"
    pairs_df = fingerprint_pairs(spark, [(shared_text, long), (short, long)])
    (full_containment, _), (partial_containment, jaccard) = collect_tuples(
        pairs_df.select(containment("a", "b"), jaccard_similarity("a", "b"))
    )
    intersection_size = len(get_shingles(short) & get_shingles(long))
    assert full_containment == 1 and partial_containment == pytest.approx(
        intersection_size / len(get_shingles(short)), abs=0.08
    )
    assert jaccard == pytest.approx(
        intersection_size / len(get_shingles(short) | get_shingles(long)), rel=0.3
    )


def test_merging_overlapping_halves_matches_full_text_fingerprint(spark):
    text = generate_text(800, "whole")
    merged_df = fingerprint_pairs(spark, [(text[:2015], text[2000:])]).select(
        fingerprints.merge_fingerprints("a", "b")
    )
    assert collect_tuples(merged_df) == [
        (sketch_texts(to_binary_array([text]), 32, 16)[0].tolist(),)
    ]


def test_empty_fingerprints_only_match_each_other(spark):
    pairs_df = fingerprint_pairs(
        spark, [(None, ""), ("", generate_text(99, 0)), (generate_text(99, 0), None)]
    )
    result_df = pairs_df.select(
        containment("a", "b"),
        jaccard_similarity("a", "b"),
        fingerprints.fingerprint_to_hex("a") == "",
    )
    assert collect_tuples(result_df) == [(1, 1, True), (0, 0, True), (0, 0, False)]


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, generate_text(99, 0)] * 2, []], ids=["odd", "none"]
)
def test_fingerprint_depends_only_on_text(spark, texts):
    result_df = with_fingerprint(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    expected = [
        (
            text,
            ",".join(
                f"{value:X}"
                for value in sketch_texts(to_binary_array([text]), 32, 16)[0]
            ),
        )
        for text in texts
    ]
    assert_rows(
        result_df.select("text", fingerprints.fingerprint_to_hex("fingerprint")),
        expected,
    )


def test_corpus_containment_uses_all_documents(spark):
    text = generate_text(900, "probe")
    corpus_df = with_fingerprint(
        documents(
            spark, [(1, text[:3015]), (2, text[3000:]), (3, text[3000:]), (4, None)]
        )
    )
    queries_df = with_fingerprint(
        documents(spark, [(1, text), (2, generate_text(300, 0, "cc")), (3, "")])
    )
    result_df = fingerprints.containment_in_corpus(queries_df, corpus_df)
    assert_rows(
        result_df.select("doc_id", F.round("containment", 6)),
        [(1, 1.0), (2, 0.0), (3, 0.0)],
    )


def test_texts_without_sampled_shingles_fall_back_to_exact_comparison(spark):
    short = generate_text(5, "short", "bb")
    other = generate_text(5, "other", "cc")
    pairs = [
        (short, short),
        (short, other),
        (short, f"{generate_text(500, 0)} {short}"),
        (short, short[:-4]),
        ("", short),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    for text_col, output_col in (("one", "a"), ("other", "b")):
        df = with_fingerprint(
            df, scale=10**9, text=text_col, name=output_col, stand_in=True
        )
    result_df = df.select(
        fingerprints.text_containment("a", "b", "one", "other"),
        jaccard_similarity("a", "b"),
    )
    assert collect_tuples(result_df) == [
        (1, 1),
        (0, 0),
        (1, 0),
        (len(get_shingles(short[:-4])) / len(get_shingles(short)), 0),
        (0, 0),
    ]
