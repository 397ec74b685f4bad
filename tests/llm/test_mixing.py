"""Test source mixing: targets against iterative redistribution, and block and shard composition."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from gateclock.llm import mixing
from gateclock.llm.mixing import MixConfig
from tests.compare import assert_rows, physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split,
    with_conflicting_columns,
)

RECIPE = MixConfig((3, 1, 2), volume=1.5, max_epochs=2, block_words=16, shard_blocks=50)
SOURCES = ["hot"] * 5 + ["B", "a", "é", None, ""]
ROWS = [(n, generate_text(n % 90, n), None, SOURCES[n % 10]) for n in range(400)]
EDGE_CASE_ROWS = [(None, text, None, "a") for text in EDGE_CASE_TEXTS]
EDGE_CASE_ROWS += [(7, generate_text(5000, 0), None, "B")] * 2 + [(8, "", None, "zero")]


def redistribute_targets(sizes, weights, volume, epochs):
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights[source]
    }
    budget = volume * sum(sizes.values())
    while uncapped_sources:
        words_per_weight = budget / sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: min(words_per_weight * weights[source], epochs * sizes[source])
            for source in uncapped_sources
        }
        if not (
            capped_sources := {
                source
                for source in uncapped_sources
                if words_per_weight * weights[source] > epochs * sizes[source]
            }
        ):
            break
        budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


@pytest.mark.parametrize(("volume", "epochs"), [(0.2, 1), (1.5, 2), (1.95, 2), (9, 3)])
def test_source_targets_match_iterative_redistribution(spark, volume, epochs):
    rng = random.Random(volume)
    sizes = {
        source: rng.choice([0, 5, 80, 900, 7000]) for source in [None, *"abcdefghijk"]
    }
    weights = {source: rng.choice([0, 0.5, 1, 3]) for source in sizes}
    nonzero_weights = {source: weight for source, weight in weights.items() if weight}
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    actual = dict(
        collect_tuples(
            mixing.source_targets(
                sizes_df, MixConfig(nonzero_weights, volume, epochs)
            ).select("source", "target")
        )
    )
    assert actual == pytest.approx(redistribute_targets(sizes, weights, volume, epochs))


def test_permute_index_is_bijective_and_uncorrelated(spark):
    counts_df = spark.createDataFrame(
        [(n, key) for n in (1, 2, 7, 64, 1000) for key in (1, 2)],
        "count long, key long",
    )
    indices = sequence(lit(0), col("count") - 1)
    permuted_indices = transform(
        indices, lambda index: mixing.permute_index(index, col("count"), col("key"))
    )
    permutations = {
        (count, key): order
        for count, key, order in collect_tuples(counts_df.select("*", permuted_indices))
    }
    assert all(
        sorted(order) == list(range(count))
        for (count, _), order in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(1000), permutations[1000, 1], permutations[1000, 2]])
            - np.eye(3)
        ).max()
        < 0.12
    )


@pytest.mark.usefixtures("as_if_large")
def test_sampled_word_counts_match_targets_regardless_of_partitioning(spark, configure):
    rows = ROWS + EDGE_CASE_ROWS
    actual = collect_tuples(
        mixing.taken_words(with_conflicting_columns(documents(spark, rows)), RECIPE)
    )
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    weights = dict(zip(["", "B", "a", "hot", "zero", "é", None], [3, 1, 2] * 3))
    targets = redistribute_targets(sizes, weights, 1.5, 2)
    expected = [
        (doc_id, len(split(text)), sizes[source], round(targets[source], 6))
        for doc_id, text, _, source in rows
    ]
    assert Counter((*row[:3], round(row[3], 6)) for row in actual) == Counter(expected)

    sampled_words = Counter()
    for _, doc_size, source_size, target, word_count in actual:
        assert (
            int(target // max(source_size, 1)) * doc_size <= word_count <= 2 * doc_size
        )
        sampled_words[source_size, target] += word_count
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_words.items()
    )

    configure({"spark.sql.shuffle.partitions": "9"})
    assert_rows(mixing.taken_words(documents(spark, reversed(rows), 5), RECIPE), actual)


def test_shards_have_full_blocks_and_multinomial_source_counts(spark):
    pieces_df = mixing.mix_sources(documents(spark, ROWS), RECIPE).pieces
    assert not any(
        operator in physical_plan(pieces_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    block_sizes = Counter()
    block_sources = {}
    word_usage = Counter()
    for shard, slot, offset, epoch, doc_id, start, length, source_no, _ in sorted(
        collect_tuples(pieces_df)
    ):
        assert (
            offset == block_sizes[shard, slot]
            and block_sources.setdefault((shard, slot), source_no) == source_no
        )
        assert start + length <= doc_id % 90
        block_sizes[shard, slot] += length
        word_usage.update(
            (epoch, doc_id, word_index) for word_index in range(start, start + length)
        )
    assert max(word_usage.values()) == 1 and list(block_sizes) == [
        divmod(block_index, 50) for block_index in range(len(block_sizes))
    ]
    assert (
        max(block_sizes.values()) == 16
        and sum(word_count < 16 for word_count in block_sizes.values()) <= 2 * 6
    )

    block_counts = defaultdict(lambda: np.zeros(len(block_sizes) // 50 + 1))
    for (shard, _), source_no in block_sources.items():
        block_counts[source_no][shard] += 1
    dispersions = [
        counts[:-1].var() / (counts[:-1].mean() * (1 - counts[:-1].mean() / 50))
        for counts in block_counts.values()
    ]
    assert 0.7 < np.mean(dispersions) < 1.3


def test_mixing_drops_or_repeats_whole_documents(spark):
    rows = [(n, generate_text(40, n), None, "abc"[n % 3]) for n in range(300)]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*rows, rows[0], (None, "no id", None, "a"), (900, None, None, "a")]
        )
    )
    mixed_df = mixing.mixed_documents(
        docs_df,
        MixConfig({"a": 4, "b": 1}, volume=2.5 / 3, max_epochs=2, block_words=40),
    )
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(
        collect_tuples(mixed_df.select("doc_id", "text", "lang", "source"))
    )
    assert set(row_counts) <= set(rows)
    assert Counter((row[3], count) for row, count in row_counts.items()) == {
        ("a", 2): 100,
        ("b", 1): 50,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["none", "wordless"])
def test_samples_no_words_from_empty_or_blank_input(spark, rows):
    assert_rows(
        mixing.taken_words(documents(spark, rows), RECIPE),
        [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (1, -1)}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError):
        MixConfig(**settings)
