"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from gateclock.llm import near_duplicates
from gateclock.llm.arrays import mix64
from gateclock.llm.near_duplicates import (
    FRACTION_BITS,
    drop_near_duplicates,
    near_duplicate_groups,
    super_minhash,
)
from gateclock.llm.union_find import components
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    split,
    with_conflicting_columns,
    words,
)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        merged = {labels[left], labels[right]}
        labels = {
            node: min(merged) if label in merged else label
            for node, label in labels.items()
        }
    return labels


def brute_force_groups(texts, width):
    shingles = [
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        - {()}
        for tokens in map(split, texts)
    ]
    pairs = itertools.combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in find_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def compute_signature_without_early_stopping(elements, size):
    signature = [size << FRACTION_BITS] * size
    hashes = np.column_stack([mix64(elements, rank) for rank in range(size)]).tolist()
    for element_hashes in hashes:
        slots = list(range(size))
        for rank, hash_value in enumerate(element_hashes):
            swap_index = rank + (
                (hash_value >> FRACTION_BITS) * (size - rank) >> 64 - FRACTION_BITS
            )
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]],
                (rank << FRACTION_BITS) + hash_value % 2**FRACTION_BITS,
            )
    return signature


def test_early_stopping_preserves_signatures(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_ELEMENTS_AT_ONCE", 64)
    sets = [mix64(np.arange(size), size) for size in (0, 1, 3, 40, 0, 500)]
    assert super_minhash(sets, 24).tolist() == [
        compute_signature_without_early_stopping(elements, 24) for elements in sets
    ]


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    unions = [mix64(np.arange(40), trial) for trial in range(600)]
    left, right = (
        super_minhash([union[part] for union in unions], 64)
        for part in (slice(30), slice(10, 40))
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def generate_edge_case_texts():
    rng = random.Random(1)
    original = words(120, "original")
    boilerplate = generate_text(90, "boilerplate")
    variants = [
        replace_words(original, rng.sample(range(120), rng.randint(0, 9)), n)
        for n in range(70)
    ]
    sliding_windows = [
        " ".join(words(400, "drift")[start : start + 100]) for start in range(0, 200, 9)
    ]
    templated = [
        f"{boilerplate} {generate_text(rng.randint(5, 30), n)}" for n in range(50)
    ]
    at_threshold = [
        "a b c d e",
        "A\tb C\nd e f",
        "g h i j",
        "g h i j k",
        "p q r s t u v w",
        "p q r s t u v w x",
    ]
    long_doc_words = words(30_000, "long")
    texts = [
        *variants,
        *sliding_windows,
        *templated,
        *at_threshold,
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
    ]
    texts += [" ".join(long_doc_words), replace_words(long_doc_words, [7])]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    texts = generate_edge_case_texts()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        shingle_words=width,
    )
    assert_rows(groups_df, brute_force_groups(texts, width))


def test_groups_match_brute_force_when_all_documents_share_one_bucket(
    spark, monkeypatch
):
    original_signed = near_duplicates._signed
    single_bucket_exprs = "doc_id", "n_shingles", "digest", "array(0L) AS buckets"
    monkeypatch.setattr(
        near_duplicates,
        "_signed",
        lambda *args: original_signed(*args).selectExpr(*single_bucket_exprs),
    )
    texts = ["unlike all the others", *generate_edge_case_texts()]
    assert_rows(
        near_duplicate_groups(documents(spark, enumerate(texts))),
        brute_force_groups(texts, 5),
    )


def test_handles_null_and_duplicate_ids(spark):
    a = generate_text(30, "a")
    b = generate_text(30, "b")
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(None, a), (5, a), (5, a), (7, a), (7, b), (9, b), (3, None), (3, None)],
        )
    )
    assert_rows(
        near_duplicate_groups(docs_df).drop("n_shingles"),
        [
            (None, None, True),
            *[(5, 5, True), (7, 5, False), (3, 3, True)] * 2,
            (9, 5, False),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.filter(f"doc_id IS DISTINCT FROM 7 OR text = '{a}'")
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(None, a), (5, a), (9, b), (3, None)]
    )


def test_heavily_duplicated_rows_are_compared_once(spark):
    original = words(100, "repeated")
    docs_df = documents(
        spark, [(1, " ".join(original)), (2, replace_words(original, [0]))] * 5000
    )
    assert_rows(
        near_duplicate_groups(docs_df), [(1, 96, 1, True), (2, 96, 1, False)] * 5000
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_connected_components_are_independent_of_block_size(spark):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(-20, 60)]
    star = [(200, n) for n in range(100, 160)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
        (2**62, 150),
    ]
    edges_df = spark.createDataFrame(edges, "left long, right long").repartition(7)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(components(edges_df, links_per_block=40), expected.items())
