"""Test language identification: inference against brute-force enumeration, and accuracy on unseen texts."""

import itertools

import numpy as np
import pytest

from gateclock.llm import chain, language
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (n, generate_text(60, n, lang), lang) for lang in SYLLABLES for n in range(15)
]


def brute_force_marginals(potentials, transitions):
    num_tokens, num_labels = potentials.shape
    marginals = np.zeros((num_tokens, num_labels))
    transition_counts = np.zeros((num_labels, num_labels))
    for path in map(np.array, itertools.product(range(num_labels), repeat=num_tokens)):
        weight = (
            potentials[range(num_tokens), path].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        marginals[range(num_tokens), path] += weight
        np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    return marginals / marginals[0].sum(), transition_counts / marginals[0].sum()


@pytest.mark.parametrize("stickiness", [0, 1000])
@pytest.mark.parametrize("lane_length", [2, 96])
def test_forward_backward_matches_brute_force(monkeypatch, lane_length, stickiness):
    monkeypatch.setattr(chain, "_LANE_LENGTH", lane_length)
    rng = np.random.default_rng(0)
    potentials = rng.random((15, 3))
    transitions = rng.random((3, 3)) + stickiness * np.eye(3)
    marginals, transition_counts = zip(
        *(
            brute_force_marginals(sequence, transitions)
            for sequence in np.split(potentials, [7, 8, 12])
        )
    )
    is_sequence_start = np.isin(range(15), [0, 7, 8, 12])
    actual_marginals, actual_counts = chain.expectations(
        potentials, is_sequence_start, transitions
    )
    assert np.allclose(actual_marginals, np.concatenate(marginals)) and np.allclose(
        actual_counts, sum(transition_counts)
    )
    assert np.allclose(
        chain.marginals(potentials, is_sequence_start, transitions), actual_marginals
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(50, 0, "cc"), None),
    ]
    return language.fit_language_model(
        with_conflicting_columns(documents(spark, TRAINING_ROWS * 2 + ignored_rows)),
        steps=25,
    )


def test_model_is_invariant_to_ignored_rows_duplicates_and_partitioning(spark, model):
    refitted_model = language.fit_language_model(
        documents(spark, reversed(TRAINING_ROWS), 5), steps=25
    )
    assert refitted_model.languages == model.languages == ("aa", "bb", "cc")
    assert np.array_equal(refitted_model.spelling_weights, model.spelling_weights)


def test_self_transitions_have_highest_weight(model):
    assert (model.transition_weights.argmax(axis=1) == range(3)).all()


def test_predicts_majority_language_for_unseen_texts(spark, model):
    rows = [
        (n, generate_text(5, ("unseen", n), lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows.append(
        (
            None,
            f"{generate_text(9_000, 1, 'aa')} {generate_text(21_000, 2, 'bb')}",
            "bb",
        )
    )
    predictions = language.with_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert [row.score for row in predictions if row.doc_id is None] == [
        pytest.approx(0.7, abs=0.01)
    ]


@pytest.mark.parametrize("partitions", [1, 8])
def test_texts_without_letters_are_undetermined(spark, model, partitions):
    docs_df = documents(
        spark,
        enumerate([None, "", " \n", "12 + 3 = ٣ 😀 ²", "字", "x" * 70_000]),
        partitions,
    )
    actual = sorted(
        collect_tuples(
            language.with_language(docs_df, model).select(
                "doc_id", "lang_pred", "score"
            )
        )
    )
    assert actual[:4] == [(n, "und", 0.0) for n in range(4)]
    assert all(
        lang in model.languages and 0 < score <= 1 for _, lang, score in actual[4:]
    )


def test_splits_code_switched_text_at_language_boundaries(spark, model):
    segments = [
        (lang, generate_text(12, "switch", lang)) for lang in ("aa", "cc", "bb", "aa")
    ]
    text = " -- ".join(segment for _, segment in segments)
    mixed_row, empty_row = sorted(
        language.with_language_spans(
            documents(spark, [(1, text), (2, None)]), model
        ).collect()
    )
    spans = [
        (span.lang, text.encode()[span.start_byte : span.end_byte].decode())
        for span in mixed_row.language_spans
    ]
    assert spans == segments and empty_row.language_spans == []


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(20, 0, lang) for lang in SYLLABLES)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, generate_text(20, 0)),
                (1, generate_text(20, 0)),
                (2, mixed_text),
                (3, None),
                (4, "42"),
            ],
        )
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,)])


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    assert_rows(language.with_language(documents(spark, []), empty_model), [])
    predictions_df = language.with_language(
        documents(spark, [(1, "word")]), empty_model
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
