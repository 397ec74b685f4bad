"""Named queries that run the corpus operators on a data directory with their production settings.

Where the result can be expressed in DuckDB, the query is followed by the reference SQL that the tests compare it with.
"""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from gateclock.llm import (
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    quality,
    token_counts,
    warc,
)
from gateclock.llm.frames import is_held_out
from gateclock.llm.words import WORD_PATTERN
from gateclock.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 1024
GOOD_FROM_SCORE = 0.3
QUERY_EVERY, NEIGHBOURS = 20, 20
RECIPE = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WORD_PATTERN}'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM split
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the labels of the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return quality.with_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.with_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive in scratch storage and read back each page's record."""
    folder = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_archives(spark, folder)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['{string.ascii_uppercase}234567'[('0b' || bits[n:n + 4])::INTEGER + 1] FOR n IN range(1, 160, 5)], ''
       ) AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum instead of token ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), capacity=CONTEXT_TOKENS
    )
    checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksums, CONTEXT_TOKENS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.with_token_counts(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of a passage in an earlier document."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the default data mix."""
    return mixing.taken_words(read_table(spark, data_dir, "documents"), RECIPE)
