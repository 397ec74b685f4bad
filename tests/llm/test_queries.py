"""Test the named corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gateclock.llm import queries
from gateclock.llm.vocabulary import default_tokenizer_path
from tests.compare import assert_rows
from tests.llm.corpus import split


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_ids):
    return np.array([zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in doc_ids])


@pytest.mark.parametrize("name", ["near_duplicate_groups", "archived_pages"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, name):
    pages = read_table(sample_dir, "pages")
    duplicates = pages[::7].assign(page_id=lambda pdf: 1000 + pdf.page_id)
    pd.concat([pages, duplicates]).to_parquet(tmp_path / "pages.parquet")
    read_table(sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        for view in ("pages", "documents"):
            connection.read_parquet(f"{tmp_path}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    labels = read_table(sample_dir, "labels")
    labels.assign(quality=(labels.quality + is_held_out(labels.doc_id)) % 2).to_parquet(
        tmp_path / "labels.parquet"
    )
    read_table(sample_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    predictions = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert predictions.equals(queries.quality_scores(spark, sample_dir).toPandas())
    assert (predictions.held_out == is_held_out(predictions.doc_id)).all() and (
        predictions.predicted == (predictions.score >= 0.3)
    ).all()
    held_out = predictions[predictions.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() > 0.95 and (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.03


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(sample_dir, "documents")
    docs.assign(lang=docs.lang.mask(is_held_out(docs.doc_id), "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path)).toPandas().merge(docs)
    )
    assert len(predictions) == len(docs) and set(predictions.lang_pred) == set(
        docs.lang
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99


def test_nearest_embeddings_meet_recall_target(spark, sample_dir):
    embeddings = np.stack(
        read_table(sample_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    dot_products = embeddings @ embeddings.T - np.diag(np.full(len(embeddings), np.inf))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(embeddings), 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_token_counts_and_packed_chunks_match_reference_tokenizer(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    encodings = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        list(docs.text), add_special_tokens=False
    )
    rows = list(zip(docs.doc_id, docs.text, (encoding.ids for encoding in encodings)))
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in rows
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected_counts)

    docs_with_eos = [(doc_id, np.array([*ids, 0], "<u4")) for doc_id, _, ids in rows]
    chunks = [
        (doc_id, start, ids[start : start + 1024], len(ids))
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 1024)
    ]
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected_chunks = [
        (doc_id, start, len(ids), zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in chunks
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_chunks)
    assert (
        sum(len(ids) for _, ids in docs_with_eos)
        > 0.99 * 1024 * packed_df.select("sequence_id").distinct().count()
    )


def test_repeated_passages_flags_all_exact_duplicates_and_no_clean_documents(
    spark, sample_dir
):
    docs = read_table(sample_dir, "documents").sort_values("doc_id")
    seen_windows = set()
    seen_shingles = set()
    duplicate_ids = set()
    clean_ids = set()
    for doc_id, tokens in zip(docs.doc_id, map(split, docs.text)):
        windows, shingles = (
            [hash(tuple(tokens[pos : pos + n])) for pos in range(len(tokens) - n + 1)]
            for n in (50, 5)
        )
        if not seen_windows.isdisjoint(windows):
            duplicate_ids.add(doc_id)
        if sum(shingle in seen_shingles for shingle in shingles) < 41:
            clean_ids.add(doc_id)
        seen_windows.update(windows)
        seen_shingles.update(shingles)
    flagged_ids = {
        row.doc_id for row in queries.repeated_passages(spark, sample_dir).collect()
    }
    assert (
        duplicate_ids
        and duplicate_ids <= flagged_ids
        and clean_ids
        and not clean_ids & flagged_ids
    )


def test_source_mix_targets_150_percent_of_corpus_size(spark, sample_dir):
    mixed_docs = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .merge(read_table(sample_dir, "documents"))
    )
    by_source = mixed_docs.groupby("source").agg({"taken": "sum", "target": "max"})
    assert by_source.target.sum() == pytest.approx(
        1.5 * sum(len(split(text)) for text in mixed_docs.text)
    )
    assert ((by_source.taken - by_source.target).abs() <= 0.5).all() and (
        mixed_docs.taken <= 2 * mixed_docs["size"]
    ).all()
