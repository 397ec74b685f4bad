"""Test repeated passage detection against brute-force results and injected duplicates."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from gateclock.llm import passages
from gateclock.llm.arrays import mix64
from gateclock.llm.compact_windows import band_windows, compact_windows
from gateclock.llm.passages import (
    PassageConfig,
    remove_repeated_passages,
    repeated_passages,
    find_similar_spans,
)
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)

STARTS = np.array([0, 200, 205, 230])
ENDS = np.array([196, 205, 215, 600])
SUBSEQUENCES = [
    pos for start, end in zip(STARTS, ENDS) for pos in range(start, end - 9)
]


@pytest.mark.parametrize("distinct_tokens", [1, 3, 10**9])
def test_each_subsequence_maps_to_its_minhash_window(distinct_tokens):
    tokens = mix64(np.random.default_rng(0).integers(distinct_tokens, size=600))
    starts, min_positions = compact_windows(tokens, STARTS, ENDS, 10, seed=4)
    for pos in SUBSEQUENCES:
        min_pos = min_positions[np.searchsorted(starts, pos, "right") - 1]
        assert (
            pos <= min_pos < pos + 10
            and mix64(tokens, 4)[min_pos] == mix64(tokens[pos : pos + 10], 4).min()
        )


def test_band_signatures_match_iff_minhashes_match():
    tokens = mix64(np.random.default_rng(1).integers(30, size=600))
    _, starts, ends, signatures = band_windows(tokens, STARTS, ENDS, 10, range(2))
    position_signatures = [
        (pos, signature)
        for start, end, signature in zip(starts, ends, signatures)
        for pos in range(start, end - 9)
    ]
    assert [pos for pos, _ in position_signatures] == SUBSEQUENCES
    pairs = {
        (
            signature,
            tuple(mix64(tokens[pos : pos + 10], seed).min() for seed in range(2)),
        )
        for pos, signature in position_signatures
    }
    assert (
        len(pairs) == len(set(signatures)) == len({minhashes for _, minhashes in pairs})
    )


def test_repetitive_text_does_not_match_single_shingle_occurrence():
    target = mix64(np.zeros(80, int))
    source = mix64(np.arange(80))
    assert list(find_similar_spans(target, source, PassageConfig())) == []


def surround_passage(passage, seed):
    return f"{generate_text(70, (seed, 1), 'bb')} before{seed}\n{passage} after{seed} {generate_text(70, (seed, 2), 'cc')}"


def get_fifty_word_shingles(text):
    tokens = split(text)
    return {tuple(tokens[pos : pos + 50]) for pos in range(len(tokens) - 49)}


@pytest.mark.usefixtures("as_if_large")
def test_detects_only_injected_passages_with_exact_word_boundaries(spark):
    shortest = generate_text(50, "a")
    too_short = generate_text(49, "b")
    long_words = words(160, "c")
    full_doc = generate_text(20_000, "d")
    near_duplicate = replace_words(long_words, [40, 120])
    dissimilar = replace_words(long_words, range(0, 160, 12))
    injected = [
        shortest,
        shortest,
        shortest.upper(),
        too_short,
        too_short,
        " ".join(long_words),
        near_duplicate,
        dissimilar,
    ]
    texts = [
        *(surround_passage(passage, n) for n, passage in enumerate(injected)),
        full_doc,
        full_doc,
        f"{generate_text(60, 'e')} " * 3,
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *(surround_passage(shortest, n) for n in range(100, 160)),
    ]
    result_df = repeated_passages(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    actual = [
        (n, source_id, texts[n].encode()[start:end].decode(), similarity)
        for n, source_id, start, end, similarity in collect_tuples(result_df)
    ]
    expected = [
        (1, 0, shortest, 1),
        (2, 0, shortest.upper(), 1),
        (6, 5, near_duplicate, 146 / 166),
        (9, 8, full_doc, 1),
    ]
    assert sorted(actual) == expected + [
        (n, 0, shortest, 1) for n in range(len(texts) - 60, len(texts))
    ]


def test_finds_source_when_first_candidate_is_false_positive(spark, monkeypatch):
    original_windows = passages._windows
    monkeypatch.setattr(
        passages,
        "_windows",
        lambda docs, config: add_false_positives(original_windows(docs, config)),
    )

    def add_false_positives(windows_df):
        false_positives_df = windows_df.withColumns(
            {"doc_id": lit(0), "start_byte": lit(0), "end_byte": lit(900)}
        )
        return windows_df.unionByName(false_positives_df)

    passage = generate_text(55, "hidden")
    texts = [
        generate_text(300, "decoy"),
        surround_passage(passage, 1),
        surround_passage(passage, 2),
    ]
    start = texts[2].encode().index(passage.encode())
    assert_rows(
        repeated_passages(documents(spark, enumerate(texts))),
        [(2, 1, start, start + len(passage), 1.0)],
    )


def count_excerpt_bytes(docs):
    excerpts_df = passages._with_excerpts(
        passages._find_candidates(docs, PassageConfig()), docs.select("doc_id", "text")
    )
    return excerpts_df.agg(F.sum(length("excerpt") + length("source_excerpt"))).first()[
        0
    ]


@pytest.mark.parametrize("opening_words", [120, 70], ids=["twice", "in-part-before"])
def test_excerpt_size_is_independent_of_source_length(spark, opening_words):
    passage = generate_text(120, "common")
    opening = generate_text(opening_words, "common")
    padding = generate_text(100, "margin", "bb")
    short_source, long_source = (
        f"{opening} {padding} {generate_text(size, 'own')} {padding[::-1]} {passage}"
        for size in (100, 20_000)
    )
    texts = [long_source, *(surround_passage(passage, n) for n in range(40))]
    docs = documents(spark, enumerate(texts))
    assert count_excerpt_bytes(docs) == count_excerpt_bytes(
        documents(spark, enumerate([short_source, *texts[1:]]))
    )
    deduplicated_df = remove_repeated_passages(docs).select("doc_id", "text")
    assert_rows(
        deduplicated_df,
        [(n, text.replace(passage, "") if n else text) for n, text in enumerate(texts)],
    )


def test_finds_source_among_similar_passages_in_same_document(spark):
    variants = [
        replace_words(words(50, "template"), [n, n + 20], n) for n in range(5, 25)
    ]
    texts = [
        " ".join(surround_passage(variant, -n) for n, variant in enumerate(variants, 1))
    ]
    texts += [surround_passage(variant, n) for n, variant in enumerate(variants, 1)]
    rows = collect_tuples(repeated_passages(documents(spark, enumerate(texts))))
    actual = [
        (n, source_id, texts[n].encode()[start:end].decode())
        for n, source_id, start, end, _ in rows
    ]
    assert sorted(actual) == [(n, 0, variant) for n, variant in enumerate(variants, 1)]


def test_covers_all_exact_duplicates_in_edited_and_spliced_copies(spark):
    rng = random.Random(5)
    versions = [words(300, "ancestor")]
    for n in range(120):
        parts = [
            rng.choice(versions)[
                (pos := rng.randrange(100)) : pos + rng.randint(50, 130)
            ]
            for _ in range(3)
        ]
        spliced = [word for part in parts for word in part]
        versions.append(
            replace_words(spliced, rng.sample(range(len(spliced)), 2), n).split()
        )
    texts = [" ".join(version) for version in versions]
    coverage_masks = [np.zeros(len(text), bool) for text in texts]
    for n, _, start, end, _ in collect_tuples(
        repeated_passages(documents(spark, enumerate(texts)))
    ):
        coverage_masks[n][start:end] = True
    seen_shingles = set()
    for text, mask in zip(texts, coverage_masks):
        tokens = split(text)
        is_reported = mask[np.cumsum([0, *(len(word) + 1 for word in tokens[:-1])])]
        assert all(
            is_reported[pos : pos + 50].all()
            for pos in range(len(tokens))
            if tuple(tokens[pos : pos + 50]) in seen_shingles
        )
        seen_shingles |= get_fifty_word_shingles(text)


def test_deduplicates_passages_across_documents_and_preserves_clean_documents(spark):
    rng = random.Random(3)
    shared_words = words(1500, "stock")
    texts = []
    for doc_id in range(60):
        shared_passages = [
            shared_words[(pos := rng.randrange(1400)) : pos + rng.randint(10, 120)]
            for _ in range(doc_id % 4)
        ]
        texts.append(
            "\n".join(
                [
                    generate_text(40, doc_id, "bb"),
                    *map(" ".join, shared_passages),
                    generate_text(40, doc_id, "cc"),
                ]
            )
        )
    deduplicated = dict(
        collect_tuples(
            remove_repeated_passages(documents(spark, enumerate(texts))).select(
                "doc_id", "text"
            )
        )
    )
    assert all(deduplicated[doc_id] == texts[doc_id] for doc_id in range(0, 60, 4))
    retained_shingles = [
        shingle
        for doc_id, text in deduplicated.items()
        for shingle in get_fifty_word_shingles(text)
        & get_fifty_word_shingles(texts[doc_id])
    ]
    assert len(retained_shingles) == len(set(retained_shingles))
    assert all(
        text.startswith(texts[doc_id][:200]) and text.endswith(texts[doc_id][-150:])
        for doc_id, text in deduplicated.items()
    )


def test_passage_removal_handles_edge_case_rows(spark):
    passage = generate_text(60, "p", "cc")
    unique_text = generate_text(30, "own", "bb")
    rows = [
        (1, passage),
        (1, passage),
        (2, f" {passage}\n"),
        (3, f"é {passage} {unique_text} {passage} ñ"),
        (None, passage),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, None), (5, ""), (6, " ")])
    )
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (1, passage),
        (3, f"é  {unique_text}  ñ"),
        (None, passage),
        (4, None),
        (5, ""),
        (6, " "),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["none", "short"])
def test_empty_or_short_input_returns_no_passages(spark, texts):
    assert_rows(repeated_passages(documents(spark, enumerate(texts))), [])


def find_near_duplicate_words(texts):
    """Return (doc_id, word index) pairs for all near-duplicate 50-word windows, using brute force.

    A window qualifies if a similar window in an earlier document contains both its first and last shingles.
    """
    duplicate_words, seen_windows = set(), []
    for doc_id, tokens in enumerate(map(split, texts)):
        shingles = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
        windows = [set(shingles[pos : pos + 46]) for pos in range(len(tokens) - 49)]
        for pos, window in enumerate(windows):
            candidates = (
                candidate
                for candidate in seen_windows
                if shingles[pos] in candidate and shingles[pos + 45] in candidate
            )
            if any(
                len(window & candidate) / len(window | candidate) >= 0.8
                for candidate in candidates
            ):
                duplicate_words |= {
                    (doc_id, word_index) for word_index in range(pos, pos + 50)
                }
        seen_windows += windows
    return duplicate_words


def get_reported_words(texts, rows):
    spans = [
        (
            doc_id,
            *(
                len(split(texts[doc_id].encode()[:offset].decode()))
                for offset in (start, end)
            ),
        )
        for doc_id, _, start, end, _ in rows
    ]
    return {
        (doc_id, word_index)
        for doc_id, start, end in spans
        for word_index in range(start, end)
    }


@pytest.mark.usefixtures("as_if_large")
def test_finds_near_duplicates_despite_shared_boilerplate(spark):
    # Every passage starts and ends with synthetic boilerplate, so even its boundary shingles occur in many documents.
    variants = [
        [*words(22, "head"), *words(6, n, "cc"), *words(22, "foot")] for n in range(40)
    ]
    texts = [
        *map(" ".join, variants),
        *(replace_words(variant, [25], n) for n, variant in enumerate(variants[10:])),
    ]
    rows = collect_tuples(repeated_passages(documents(spark, enumerate(texts))))
    actual = get_reported_words(texts, rows)
    expected = find_near_duplicate_words(texts)
    assert len(actual) == len(expected) == 30 * 50 and actual == expected
    assert sorted(rows) == [
        (n, n - 30, 0, len(texts[n].encode()), 41 / 51) for n in range(40, 70)
    ]


def test_finds_similar_spans_when_document_similarity_is_below_threshold(spark):
    original = words(299, "long")
    texts = [" ".join(original), replace_words(original, range(29, 299, 30))]
    rows = collect_tuples(repeated_passages(documents(spark, enumerate(texts))))
    actual = get_reported_words(texts, rows)
    expected = find_near_duplicate_words(texts)
    assert len(actual) == len(expected) == 299 and actual == expected
    for row in rows:
        positions = sorted(
            word_index for _, word_index in get_reported_words(texts, [row])
        )
        source, target = (
            {tuple(tokens[pos : pos + 5]) for pos in positions[:-4]}
            for tokens in map(split, texts)
        )
        assert (
            len(positions) >= 50
            and row[-1] == len(target & source) / len(target | source) >= 0.8
        )


def test_recall_is_high_at_minimum_length_and_similarity(spark):
    originals = [words(50, ("least", n)) for n in range(1000)]
    texts = [
        *map(" ".join, originals),
        *(replace_words(original, [25]) for original in originals),
    ]
    rows = collect_tuples(repeated_passages(documents(spark, enumerate(texts))))
    assert len(rows) >= 990
    assert all(
        (source_id, similarity) == (n - 1000, 41 / 51)
        for n, source_id, _, _, similarity in rows
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of excerpt pairs per comparison pass. The first pass compares against first occurrences."""
    original_with_excerpts = passages._with_excerpts
    pair_counts = []

    def count_pairs(pairs, docs):
        pair_counts.append(pairs.count())
        return original_with_excerpts(pairs, docs)

    monkeypatch.setattr(passages, "_with_excerpts", count_pairs)
    return pair_counts


def test_repeated_words_do_not_cause_candidate_pair_explosion(spark, compared):
    # Synthetic repetition: most positions in each text have a previously seen shingle, but only a third of its distinct shingles were seen.
    texts = [
        " ".join([f"a{first}"] * 25 + [f"b{second}"] * 25)
        for first in range(8)
        for second in range(8)
    ]
    result_df = repeated_passages(documents(spark, enumerate(texts * 2)))
    assert_rows(
        result_df, [(64 + n, n, 0, len(text), 1.0) for n, text in enumerate(texts)]
    )
    assert sum(compared[1:]) == 0


def test_unmatched_boilerplate_does_not_cause_candidate_pair_explosion(spark, compared):
    # Synthetic boilerplate: each pair of adjacent lines in the last texts occurs earlier, but never all three together.
    header = generate_text(20, "head")
    footer = generate_text(20, "foot")
    bodies = [replace_words([""] * 10, range(10), n) for n in range(100)]
    partial_matches = [
        f"{header} {body} {generate_text(20, 'left', 'bb')}" for body in bodies
    ]
    partial_matches += [
        f"{generate_text(20, 'right', 'bb')} {body} {footer}" for body in bodies
    ]
    texts = [
        *partial_matches,
        *partial_matches,
        *(f"{header} {body} {footer}" for body in bodies),
    ]
    result_df = repeated_passages(documents(spark, enumerate(texts)))
    assert_rows(
        result_df,
        [
            (200 + n, n, 0, len(text.encode()), 1.0)
            for n, text in enumerate(partial_matches)
        ],
    )
    # Each body occurs in 4 earlier texts, while the header and footer each occur in 200.
    assert 0 < sum(compared[1:]) <= 4 * len(bodies)


def test_finds_source_among_many_candidates_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    original = words(50, "template")
    distractors = [
        replace_words(original, [n % 20 + 5, n % 19 + 26], n) for n in range(60)
    ]
    texts = [
        *distractors,
        " ".join(original),
        *(replace_words(original, [pos], "late") for pos in range(10, 40)),
    ]
    rows = collect_tuples(repeated_passages(documents(spark, enumerate(texts))))
    expected = find_near_duplicate_words(texts)
    assert len(expected) >= 30 * 50 and get_reported_words(texts, rows) >= expected
