"""Group near-duplicate documents using SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find.

All-pairs comparison within a bucket is avoided as follows:

1. Documents with identical shingle sets are linked to the one with the smallest id, which then represents them.
2. Each member of an LSH bucket is compared only with the bucket's first member. This connects a group of near
   duplicates at a cost linear in its size.
3. If a bucket's remaining members still belong to different groups, an exact prefix filter on their rarest shingles
   finds every cross-group pair that could reach the threshold, and those candidates are verified too.

The resulting groups match those from comparing all pairs in every bucket, or are closer to the exact result.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    row_number,
)

from gateclock.llm.arrays import to_hash_list_array, mix64, sizes_to_segment_ids
from gateclock.llm.frames import deduplicate_by_id, filter_by_ids
from gateclock.llm.tasks import flat_map_texts, select_id_and_text
from gateclock.llm.union_find import components
from gateclock.llm.words import word_shingle_sets
from gateclock.sources.scratch import materialize, materialized

FRACTION_BITS = 40
_ELEMENTS_AT_ONCE = 2**15


def super_minhash(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute a signature of `size` values per hash set. The fraction of equal values estimates Jaccard similarity.

    Each element visits the slots in its own Fisher-Yates order, and each slot keeps the minimum `rank + fraction`.
    An element stops as soon as no slot in its set's signature can decrease, which takes one step for a large set.
    """
    signatures = np.full((len(sets), size), size << FRACTION_BITS, np.uint64)
    all_elements = np.concatenate(sets)
    all_set_ids = sizes_to_segment_ids([len(hashes) for hashes in sets])
    identity = np.arange(size, dtype=np.min_scalar_type(size))
    for start in range(0, len(all_elements), _ELEMENTS_AT_ONCE):
        elements, set_ids = (
            values[start : start + _ELEMENTS_AT_ONCE]
            for values in (all_elements, all_set_ids)
        )
        batch_signatures = signatures[set_ids[0] : set_ids[-1] + 1]
        set_ids = set_ids - set_ids[0]
        permutations = np.tile(identity, len(elements))
        offsets = np.arange(len(elements)) * size
        for rank in range(size):
            random_bits = mix64(elements, rank)
            swaps = (
                offsets
                + rank
                + (
                    (random_bits >> FRACTION_BITS) * (size - rank) >> 64 - FRACTION_BITS
                ).view(np.int64)
            )
            slots = permutations[swaps]
            permutations[swaps] = permutations[offsets + rank]
            candidates = random_bits & (2**FRACTION_BITS - 1) | rank << FRACTION_BITS
            np.minimum.at(
                batch_signatures.reshape(-1), set_ids * size + slots, candidates
            )
            can_lower = (batch_signatures.max(axis=1) >> FRACTION_BITS > rank)[set_ids]
            elements = elements[can_lower]
            set_ids = set_ids[can_lower]
            offsets = offsets[can_lower]
            if not len(elements):
                break
    return signatures


def _compute_digests(sets: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary())


def _signed(
    docs: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    def compute_signatures(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, dict]:
        sets = word_shingle_sets(texts, shingle_words)
        slot_hashes = mix64(
            super_minhash(sets, bands * band_size) ^ mix64(np.arange(bands * band_size))
        )
        buckets = slot_hashes.reshape(len(sets), bands, band_size).sum(axis=2)
        sizes = np.array([len(hashes) for hashes in sets])
        return np.arange(len(sets)), {
            "n_shingles": sizes,
            "digest": _compute_digests(sets),
            "buckets": to_hash_list_array(buckets),
        }

    return flat_map_texts(
        docs, compute_signatures, "n_shingles long, digest binary, buckets array<long>"
    )


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, dict]:
        sets = word_shingle_sets(texts, shingle_words)
        return np.arange(len(sets)), {
            "digest": _compute_digests(sets),
            "shingles": to_hash_list_array(sets),
        }

    return flat_map_texts(
        docs, compute_shingles, "digest binary, shingles array<long>"
    ).dropDuplicates(["doc_id", "digest"])


@materialized
def _non_first_bucket_members(originals: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `first_id` for every bucket member except the first (smallest id)."""
    members = originals.select("doc_id", explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_buckets = materialize(id_ranges.filter("first_id < last_id").drop("last_id"))
    return members.join(shared_buckets, "bucket").filter("doc_id != first_id")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            sets.select(
                col("doc_id").alias(side), col("shingles").alias(f"{side}_set")
            ),
            side,
        )
    overlap = F.size(array_intersect("left_set", "right_set")).cast("long")
    total_size = F.size("left_set").cast("long") + F.size("right_set")
    meets_threshold = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs.filter(meets_threshold).select("left", "right")


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


@materialized
def _prefix_filter_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar cross-component pairs using the positional prefix filter (Xiao et al., 2008).

    The overlap of two sets is at most `rest`, which counts their rarest shared shingle and all more frequent ones.
    This bounds a matching set's size by `room`. Very common shingles sort last, where that bound rules out a match.
    """
    postings = sets.select(
        "doc_id",
        "digest",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles"),
    ).withColumnRenamed("col", "shingle")
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "digest").orderBy(
        desc("count"), "shingle"
    )
    max_overlap = row_number().over(frequency_window).cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = materialize(
        postings.join(shared_shingles, "shingle")
        .select("shingle", "doc_id", "component", "size", max_overlap.alias("rest"))
        .filter(col("rest") * denominator >= col("size") * numerator)
        .withColumn(
            "room", expr(f"rest * {numerator + denominator} DIV {numerator} - size")
        )
    )
    right_prefixes = prefixes.filter("size <= room").selectExpr(
        "shingle",
        "doc_id AS right",
        "component AS other",
        "size AS other_size",
        "room AS other_room",
    )
    # Prune whole components first so the join never generates pairs within the same component.
    component_bounds = right_prefixes.groupBy("shingle", "other").agg(
        F.min("other_size").alias("other_size"), F.max("other_room").alias("other_room")
    )
    pair_filter = (
        "component != other AND other_size <= least(size, room) AND size <= other_room"
    )
    candidates = (
        prefixes.join(materialize(component_bounds), "shingle")
        .filter(pair_filter)
        .drop("other_size", "other_room")
    )
    return (
        candidates.join(right_prefixes, ["shingle", "other"])
        .filter(pair_filter)
        .selectExpr("doc_id AS left", "right")
        .distinct()
    )


def _find_unresolved_docs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` of non-first members that share a bucket with one from another component."""
    labelled = materialize(_with_component(members.select("bucket", "doc_id"), groups))
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        labelled.join(materialize(mixed_buckets), "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


@materialized
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_size: int = 6,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest connected id) and `kept` (the ids match).

    Documents are linked if their sets of word shingles, with A-Z lower-cased, have a Jaccard similarity of at least
    `threshold`. Links are verified on the full sets of 64-bit shingle hashes. The default bands miss five in a
    million pairs at exactly 0.8, and far fewer above it; a lower threshold needs a smaller `band_size`.

    A text shorter than `shingle_words` forms one shingle. Rows with no words, a null text or a null id are never
    linked and are kept. Rows with the same id are treated as one document with the links of all their texts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    signatures = materialize(_signed(docs, shingle_words, bands, band_size))
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            first("buckets").alias("buckets"),
        )
    )
    duplicate_digests = representatives.filter("doc_id < last_id").selectExpr(
        "digest", "doc_id AS right"
    )
    exact_pairs = (
        valid_signatures.join(duplicate_digests, "digest")
        .filter("doc_id != right")
        .selectExpr("doc_id AS left", "right")
    )

    members = _non_first_bucket_members(representatives)
    candidate_pairs = materialize(
        members.selectExpr("doc_id AS left", "first_id AS right").distinct()
    )
    candidate_ids = candidate_pairs.select(
        explode(array("left", "right")).alias("doc_id")
    )
    sets = materialize(
        _shingle_sets(
            filter_by_ids(select_id_and_text(docs), candidate_ids), shingle_words
        )
    )
    groups = components(
        _verify_pairs(candidate_pairs, sets, min_jaccard).unionByName(exact_pairs)
    )

    unresolved = materialize(
        sets.join(_find_unresolved_docs(members, groups), "doc_id")
    )
    if not unresolved.isEmpty():
        extra_pairs = materialize(
            _verify_pairs(
                _prefix_filter_pairs(unresolved, min_jaccard), unresolved, min_jaccard
            )
        )
        if not extra_pairs.isEmpty():
            groups = components(
                extra_pairs.unionByName(
                    groups.selectExpr("node AS left", "component AS right")
                )
            )
    return _with_component(
        signatures.select("doc_id", "n_shingles"), groups
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows are first deduplicated by id, keeping the greatest text. All rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    duplicates = (
        near_duplicate_groups(docs, shingle_words, threshold)
        .filter("NOT kept")
        .hint("shuffle_hash")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
