"""End-to-end pipeline tests on a corpus that exercises all five stages."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from gateclock.llm.vocabulary import default_tokenizer_path
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)

ORIGINAL = words(200, "original")
PASSAGE = generate_text(70, "passage")
CLEAN_ROWS = [
    (n, generate_text(80, n, lang), lang, f"source{n % 2}")
    for n, lang in enumerate(["aa", "bb", "cc"] * 8, start=100)
]
INJECTED_ROWS = [
    (1, " ".join(ORIGINAL), "aa", "source0"),
    (2, " ".join(ORIGINAL), "aa", "source1"),
    (3, replace_words(ORIGINAL, [50]), "aa", "source1"),
    (4, f"{generate_text(99, 4)} four {PASSAGE}", "aa", "source0"),
    (5, f"{PASSAGE} five {generate_text(99, 5)}", None, "source0"),
    *[(6, generate_text(20_000, "long"), "aa", None)] * 2,
    (None, generate_text(80, "no id"), "aa", None),
    (7, None, None, None),
    (8, "", "aa", "source0"),
    (9, "404 --- 12:30", "aa", "source0"),
]


def write_documents(spark, rows, data_dir):
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    results = {
        "input": (docs := write_documents(spark, CLEAN_ROWS + INJECTED_ROWS, data_dir))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        results[name] = docs = spark.read.parquet(f"{data_dir}/{name}")
    return results


def test_all_stages_except_last_preserve_schema(outputs):
    assert [df.dtypes == outputs["input"].dtypes for df in outputs.values()] == [
        True
    ] * 5 + [False]


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        ("language_id", [1, 2, 3, 4, 5, 6, 6, None]),
        ("near_dedup", [1, 4, 5, 6, None]),
        ("substring_dedup", [1, 4, 5, 6, None]),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_clean_documents(
    outputs, stage, survivors
):
    assert_rows(
        outputs[stage]
        .filter("doc_id >= 100")
        .select("doc_id", "text", "lang", "source"),
        CLEAN_ROWS,
    )
    assert_rows(
        outputs[stage].filter("nvl(doc_id, 0) < 100").select("doc_id"), zip(survivors)
    )


def test_substring_dedup_keeps_only_first_occurrence(outputs):
    expected_texts = [INJECTED_ROWS[3][1], INJECTED_ROWS[4][1].removeprefix(PASSAGE)]
    result_df = (
        outputs["substring_dedup"].filter("doc_id IN (4, 5)").select("text", "n_chars")
    )
    assert_rows(result_df, [(text, len(text)) for text in expected_texts])


def test_packed_sequences_decode_to_mixed_documents(outputs):
    doc_counts = Counter(collect_tuples(outputs["mixing"].select("doc_id", "text")))
    assert doc_counts[1, INJECTED_ROWS[0][1]] == 2 == max(doc_counts.values())
    chunk_counts = Counter(
        collect_tuples(outputs["packing"].select("doc_id", "start", "ids"))
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert {doc_id for doc_id, _, _ in chunk_counts} == {
        doc_id for doc_id, _ in doc_counts
    }
    for (doc_id, text), count in doc_counts.items():
        doc_chunks = sorted(chunk for chunk in chunk_counts if chunk[0] == doc_id)
        ids = np.frombuffer(
            b"".join(content for _, _, content in doc_chunks), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text, 0) and {
            chunk_counts[chunk] for chunk in doc_chunks
        } == {count}


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_documents(spark, [], tmp_path)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
