"""Threshold-scaled sketches of documents (FracMinHash; Irber et al., 2022).

A fingerprint keeps every shingle hash in the lowest fixed fraction of the hash range. The same shingles are therefore
sampled in all documents, a fingerprint grows with its text, and a collection's fingerprint is the union of its
members'. Unlike a fixed-size sketch, it can estimate the containment of a short document in a much longer one.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    contains,
    explode,
    explode_outer,
    forall,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
)

from gateclock.llm.arrays import to_hash_list_array, mix64, sorted_distinct
from gateclock.llm.tasks import map_text_column
from gateclock.llm.words import flat_bytes, shingles_by_text
from gateclock.sources.scratch import materialize

_BYTE_HASHES = mix64(np.arange(256))


def sketch_texts(
    texts: pa.LargeBinaryArray, scale: int, shingle_bytes: int
) -> list[np.ndarray]:
    """Return each text's distinct 63-bit shingle hashes in the lowest `1 / scale` of the hash range, ascending."""
    data, offsets = flat_bytes(texts)
    max_hash = (2**64 - 1) // scale
    shingles = shingles_by_text(_BYTE_HASHES.take(data), offsets, shingle_bytes)
    return [sorted_distinct(hashes[hashes <= max_hash] >> 1) for hashes in shingles]


def _fallback_hash(text: bytes) -> np.ndarray:
    """Hash the whole text, unless it is empty. The top bit is set to avoid collisions with shingle hashes."""
    return np.array([xxhash.xxh3_64_intdigest(text) | 2**63] if text else [], np.uint64)


def with_fingerprint(
    docs: DataFrame,
    scale: int = 32,
    shingle_bytes: int = 16,
    text: str = "text",
    name: str = "fingerprint",
    stand_in: bool = False,
) -> DataFrame:
    """Add the fingerprint of each whole text as a sorted array of longs, about one per `scale` UTF-8 bytes.

    A text shorter than a shingle counts as one shingle. A null or empty text has an empty fingerprint, and so may one
    that is not much longer than `scale`. Equal texts have equal fingerprints, and no other column is read.

    If `stand_in` is set, a text with no sampled shingles falls back to a single negative hash of all its bytes. This
    distinguishes different short texts, but their fingerprints no longer merge into that of a longer text.
    """
    if scale < 1 or shingle_bytes < 1:
        raise ValueError("The scale and the shingle size must be at least 1.")

    def compute_fingerprints(texts: pa.LargeBinaryArray) -> pa.ListArray:
        sketches = sketch_texts(texts, scale, shingle_bytes)
        if stand_in:
            sketches = [
                hashes if len(hashes) else _fallback_hash(texts[i].as_py())
                for i, hashes in enumerate(sketches)
            ]
        return to_hash_list_array(sketches)

    return docs.withColumn(
        name, map_text_column(docs, compute_fingerprints, "array<long>", text)
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles in `reference`. An empty query gives 1 if both are empty, else 0."""
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def text_containment(
    query: str,
    reference: str,
    query_text: str,
    reference_text: str,
    shingle_bytes: int = 16,
) -> Column:
    """Estimate `containment` from fingerprints, or compute it exactly from the texts if `query` has no full shingle."""
    query_bytes, reference_bytes = (
        coalesce(name, lit("")).cast("binary") for name in (query_text, reference_text)
    )
    starts = sequence(lit(1), greatest(length(query_bytes) - shingle_bytes + 1, lit(1)))
    shingles = array_distinct(
        transform(starts, lambda start: substring(query_bytes, start, shingle_bytes))
    )
    exact = size(
        F.filter(shingles, lambda shingle: contains(reference_bytes, shingle))
    ) / size(shingles)
    is_unsampled = (length(query_bytes) < shingle_bytes) | forall(
        query, lambda value: value < 0
    )
    return when((length(query_bytes) > 0) & is_unsampled, exact).otherwise(
        containment(query, reference)
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty fingerprints give 1."""
    union_size = size(array_union(left, right))
    return when(union_size == 0, 1.0).otherwise(
        size(array_intersect(left, right)) / union_size
    )


def merge_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two fingerprints."""
    return sort_array(array_union(left, right))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as comma-separated hexadecimal hashes."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), ",")


def containment_in_corpus(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the `containment` of each `doc_id` in `queries` against the merged fingerprints of a whole corpus.

    The merged fingerprint stays a DataFrame of distinct hashes, so the corpus can be any size. Rows with the same ID
    are merged, and an empty fingerprint gives 0.
    """
    corpus_hashes = (
        corpus.select(explode("fingerprint").alias("hash"))
        .distinct()
        .withColumn("found", lit(1.0))
    )
    query_hashes = queries.select(
        "doc_id", explode_outer("fingerprint").alias("hash")
    ).distinct()
    joined = query_hashes.join(materialize(corpus_hashes), "hash", "left")
    return joined.groupBy("doc_id").agg(
        avg(coalesce("found", lit(0.0))).alias("containment")
    )
