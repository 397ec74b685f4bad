"""Test quality scoring: word vectors against a reference loop, calibration, and held-out accuracy."""

import numpy as np
import pytest

from gateclock.llm import quality, random_indexing
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def generate_corrupted_text(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    tokens = words(80, seed)
    return " ".join(
        [
            [f"{word}###" for word in tokens],
            [f"{word.upper()}!!" for word in tokens],
            tokens[:2] * 40,
        ][seed % 3]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def build_context_table(text, window):
    table = np.zeros((200, 16), np.int64)
    random_indexing.accumulate_contexts(table, to_binary_array([text]), window)
    return table


def test_context_vectors_sum_within_document_neighbours_across_corpus(spark):
    texts = [*(generate_text(12, n) for n in range(9)), None, "", "alone"]
    tokenized_texts = [text.split() for text in texts if text]
    pairs = [
        f"{a} {b}"
        for tokens in tokenized_texts
        for distance in (1, 2)
        for a, b in zip(tokens, tokens[distance:])
    ]
    actual = random_indexing.context_sums(
        documents(spark, enumerate(texts)), rows=200, dimensions=16, window=2
    )
    assert actual.any() and np.array_equal(
        actual, sum(build_context_table(pair, 1) for pair in pairs)
    )


def test_words_with_same_context_have_same_vector(spark):
    vectors = random_indexing.word_vectors(
        documents(spark, enumerate(["a cat sat", "a dog sat", "no fish here"]))
    )
    cat, dog, fish = random_indexing.pool_word_vectors(
        to_binary_array(["cat", "dog", "fish"]), vectors
    )
    assert np.array_equal(cat, dog) and not np.allclose(cat, fish)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    xor_labels = (points.prod(axis=1) < 0).astype(float)
    network = quality.fit_network(points[:2000], xor_labels[:2000])
    assert (
        (network.probabilities(points[2000:]) > 0.5) == xor_labels[2000:]
    ).mean() > 0.95


def test_classifies_held_out_text_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_text(80, n) if n % 4 else generate_corrupted_text(n))
        for n in range(400)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 0)], start=1000),
        (None, rows[1][1]),
        rows[1],
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows))
    train_labels = [(n, int(n % 4 > 0)) for n in range(280)]
    model = quality.fit_quality_model(
        docs, make_labels_df(spark, train_labels), max_examples=250
    )
    scores = {
        row.doc_id: row.score
        for row in quality.with_quality(docs, model).select("doc_id", "score").collect()
    }
    assert np.mean([(scores[n] > 0.5) == (n % 4 > 0) for n in range(280, 400)]) > 0.97
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[1] and scores[1000] == scores[1001] == scores[1002]

    invalid_labels = [(None, 1), (300, None), (301, 7), (302, 0), (302, 1), (9999, 0)]
    retrained_model = quality.fit_quality_model(
        docs.repartition(5),
        with_conflicting_columns(
            make_labels_df(spark, train_labels * 2 + invalid_labels)
        ),
        250,
    )
    assert np.array_equal(
        retrained_model.network.hidden_weights, model.network.hidden_weights
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = quality.fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert_rows(quality.with_quality(documents(spark, []), model), [])
    assert_rows(
        quality.with_quality(documents(spark, [(1, "word")]), model).select("score"),
        [(0.5,)],
    )
