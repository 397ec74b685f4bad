"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

A text is a sequence of word shingles. Each minimum-length subsequence has a few MinHash band signatures, which
`compact_windows` computes without enumerating the subsequences. A window is paired only with the first occurrence of
its signature, so even a passage shared by a third of the corpus costs one comparison per document. Windows that overlap
in both the target and the source document are merged into excerpts, which are verified against the text. Excerpt length
therefore tracks the length of the shared content, not of the documents.

The first occurrence may be worded differently and mask a true source. Subsequences missing from it are therefore
matched against each other by content hash, so that every word of an exact duplicate is found. For near duplicates, the
text covered by shared signatures is indexed by shingle, excluding exact copies. A subsequence that is still unmatched,
but shares enough shingles with earlier documents, is looked up by a few rare shingles, at least one of which any source
must contain. It is compared with growing batches of their occurrences until one matches or none remain. Text around a
frequent line shares too few shingles and is never paired.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gateclock.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    shingle_hashes,
    sorted_distinct,
    run_start_mask,
)
from gateclock.llm.compact_windows import band_windows
from gateclock.llm.frames import deduplicate_by_id, filter_by_ids
from gateclock.llm.tasks import (
    flat_map_texts,
    select_id_and_text,
    map_batches,
    iter_text_batches,
)
from gateclock.llm.words import WORD_PATTERN, Words
from gateclock.operators.sieve import sieved
from gateclock.sources.scratch import materialize, materialized

_PAIR = ("doc_id", "source_doc_id")
_SPAN = ("start_byte", "end_byte")
_FINDING = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("source_doc_id", pa.int64()),
        ("start_byte", pa.int64()),
        ("end_byte", pa.int64()),
        ("similarity", pa.float64()),
        ("content", pa.int64()),
    ]
)
_OCCURRENCE = pa.schema(
    dict.fromkeys(
        [
            "doc_id",
            "shingle",
            "position",
            "variety",
            *_SPAN,
            "source_start",
            "source_end",
        ],
        pa.int64(),
    )
    | dict.fromkeys(["opens", "wanted"], pa.bool_())
)
_PROBE = pa.schema(dict.fromkeys(["doc_id", *_SPAN, "shingle", "holders"], pa.int64()))
_FEW_HOLDERS = 32
_FIRST_TURN = 2
_TURN_GROWTH = 8
_PAIRS_AT_ONCE = 256
_BANDS_AT_ONCE = 3


@dataclass(frozen=True)
class PassageConfig:
    """Duplicate passage criteria and LSH settings: `band_size` MinHash values must match in any of the `bands`.

    With the defaults, candidate recall is 99.8% at exactly the minimum length and similarity, higher for longer or
    more similar passages, and 100% for exact duplicates. `first_band` selects the hash functions.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 6
    band_size: int = 2
    first_band: int = 0

    def __post_init__(self):
        if not (0 < self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "A passage must hold a shingle, and the threshold must be above 0 and at most 1."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def share(self) -> float:
        """The fraction of its shingles that a passage must share with a source of equal length."""
        return 2 * self.threshold / (1 + self.threshold)

    @property
    def needed(self) -> int:
        """The number of shingles that a minimum-length passage must share with its source."""
        return math.ceil(self.share * self.width - 1e-9)


def _windows(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return each window's `signature` and byte span. `leads` flags a signature's first occurrence in a document."""

    def compute_signatures(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, dict]:
        words = Words.of(texts)
        shingles = shingle_hashes(words.hashes(), rules.shingle_words)
        doc_bounds = words.bounds[:-1], words.bounds[1:] - rules.shingle_words + 1
        band_ids = range(rules.first_band, rules.first_band + rules.bands)
        seeds = [
            range(band * rules.band_size, (band + 1) * rules.band_size)
            for band in band_ids
        ]
        bands = [
            band_windows(shingles, *doc_bounds, rules.width, band_seeds)
            for band_seeds in seeds
        ]
        doc_indices, starts, ends, signatures = map(np.concatenate, zip(*bands))

        is_first = np.zeros(len(doc_indices), bool)
        is_first[np.unique(signatures ^ mix64(doc_indices), return_index=True)[1]] = (
            True
        )
        return doc_indices, {
            "signature": signatures.view(np.int64),
            "start_byte": words.starts[starts] - words.origins[doc_indices],
            "end_byte": words.ends[ends + rules.shingle_words - 2]
            - words.origins[doc_indices],
            "leads": is_first,
        }

    return flat_map_texts(
        docs,
        compute_signatures,
        "signature long, start_byte long, end_byte long, leads boolean",
    )


def _assign_overlap_ids(
    spans: DataFrame, group_keys: Sequence[str], start: str, end: str, name: str
) -> DataFrame:
    """Add column `name`, an id shared by overlapping spans in a group. Group size is bounded by a single document."""
    window = Window.partitionBy(*group_keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_id = count_if("apart").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn("apart", col(start) > previous_max_end)
        .withColumn(name, island_id)
        .drop("apart")
    )


def _merge_overlaps(
    spans: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    bounds = F.min("start_byte").alias("start_byte"), F.max("end_byte").alias(
        "end_byte"
    )
    islands = _assign_overlap_ids(spans, group_keys, *_SPAN, "island").groupBy(
        *group_keys, "island"
    )
    return islands.agg(*bounds, *aggregates).drop("island")


def _merge_span_pairs(pairs: DataFrame) -> DataFrame:
    """Merge span pairs that overlap in both the target and the source document."""
    return _merge_overlaps(
        _assign_overlap_ids(pairs, _PAIR, "source_start", "source_end", "place"),
        [*_PAIR, "place"],
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    )


@materialized
def _find_band_candidates(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return candidate span pairs. A document is self-paired where it repeats a signature that later ones share."""
    windows = materialize(_windows(docs, rules))
    # Pack both offsets into one long, because aggregating a struct would force a sort-based aggregation.
    span = shiftleft("start_byte", 32) + col("end_byte")
    by_signature = windows.where("leads").groupBy("signature")
    earliest = by_signature.agg(
        F.min("doc_id").alias("source_doc_id"),
        F.max("doc_id").alias("last_id"),
        min_by(span, "doc_id").alias("span"),
    )
    shared = materialize(earliest.where("source_doc_id < last_id").drop("last_id"))
    matched = sieved(windows, shared, ["signature"]).join(shared, "signature")
    duplicates = matched.where("doc_id != source_doc_id OR NOT leads")
    pairs = duplicates.withColumns(
        {"source_start": shiftright("span", 32), "source_end": col("span") % 2**32}
    )
    return _merge_span_pairs(pairs)


@materialized
def _find_candidates(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return candidate span pairs across all bands, processing a few bands at a time to limit disk usage."""
    configs = (
        replace(
            rules,
            first_band=rules.first_band + offset,
            bands=min(_BANDS_AT_ONCE, rules.bands - offset),
        )
        for offset in range(0, rules.bands, _BANDS_AT_ONCE)
    )
    return _merge_span_pairs(
        reduce(
            lambda acc, df: acc.union(df),
            (_find_band_candidates(docs, config) for config in configs),
        )
    )


def _slice_content(column: str, start: Column, end: Column) -> Column:
    return substring(column, (start + 1).cast("int"), (end - start).cast("int"))


def _with_excerpts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    contents = docs.withColumn("text", col("text").cast("binary"))
    targets = (
        candidates.join(contents, "doc_id")
        .withColumn("excerpt", _slice_content("text", *map(col, _SPAN)))
        .drop("text")
    )
    source_excerpt = _slice_content(
        "text", col("source_start"), col("source_end")
    ).alias("source_excerpt")
    joined = targets.join(
        contents.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id"
    )
    return joined.select(
        "doc_id", "source_doc_id", "start_byte", "excerpt", source_excerpt
    )


def _isin_sorted(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return lookup.take(np.searchsorted(lookup, values), mode="clip") == values


def _moving_sums(flags: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = sizes_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[:-width]


def _merge_windows(start_mask: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Merge the windows of length `width` that start where `start_mask` is true into disjoint ranges."""
    starts = np.flatnonzero(start_mask)
    for run in (
        np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
        if len(starts)
        else ()
    ):
        yield run[0], run[-1] + width


def _build_similarity_scorer(source: np.ndarray) -> Callable[[np.ndarray], float]:
    """Index `source` once and return a Jaccard scorer of a passage against its best-matching equal-length window."""
    order = np.argsort(source, kind="stable")
    sorted_source = source[order]
    previous = np.empty_like(order)
    previous[order] = np.where(run_start_mask(sorted_source), -1, np.roll(order, 1))

    def compute_similarity(target: np.ndarray) -> float:
        passage = sorted_distinct(target)
        length = min(len(target), len(source))
        lows, highs = (
            np.searchsorted(sorted_source, passage, side) for side in ("left", "right")
        )
        hits = np.sort(order[concat_ranges(lows, highs - lows)])
        # Count a hit only in windows where it is the first occurrence of its shingle.
        earliest_starts = np.sort(np.maximum(previous[hits], hits - length) + 1)
        starts = np.minimum(hits, len(source) - length)
        counts = np.searchsorted(earliest_starts, starts, "right") - np.searchsorted(
            hits, starts
        )
        best_start = starts[counts.argmax()]
        overlap = counts.max()
        return overlap / (
            len(passage)
            + len(sorted_distinct(source[best_start : best_start + length]))
            - overlap
        )

    return compute_similarity


def _find_similar_subspans(
    target: np.ndarray, source: np.ndarray, rules: PassageConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield exact matches in `target`, then near matches that add coverage, each extended from its shortest span.

    Overlapping spans are not merged, because their union may fall below the similarity threshold.
    """
    width = rules.width
    shared = _isin_sorted(target, source)
    covered = np.zeros(len(target), bool)
    for start, end in _merge_windows(
        _isin_sorted(shingle_hashes(target, width), shingle_hashes(source, width)),
        width,
    ):
        covered[start:end] = True
        yield start, end, 1.0

    # A range has enough shared shingles if the surplus at its end is no lower than at its start.
    surplus = sizes_to_offsets(shared) - (rules.share - 1e-9) * np.arange(
        len(target) + 1
    )
    end_surplus = np.where(shared, surplus[1:], -np.inf)
    max_ends = len(target) - np.searchsorted(
        np.maximum.accumulate(end_surplus[::-1]), surplus[:-1]
    )
    scorer = _build_similarity_scorer(source)
    for start in np.flatnonzero(shared & (max_ends - np.arange(len(target)) >= width)):
        if covered[start : start + width].all():
            continue
        ends = (
            start
            + width
            + np.flatnonzero(
                end_surplus[start + width - 1 : max_ends[start]] >= surplus[start]
            )
        )
        if scorer(target[start : ends[0]]) >= rules.threshold:
            cutoff = bisect_left(
                ends,
                True,
                1,
                key=lambda end: scorer(target[start:end]) < rules.threshold,
            )
            covered[start : (end := ends[cutoff - 1])] = True
            yield start, end, scorer(target[start:end])


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, rules: PassageConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield the shingle ranges of `target` that duplicate a passage of `source`, with their Jaccard similarity.

    A span with enough shared shingles is compared with the equal-length source window that contains the most of them.
    If it is below the threshold, its similar subspans still count. Both inputs need at least `rules.width` shingles.
    """
    if np.array_equal(target, source):
        yield 0, len(target), 1.0
        return
    width = rules.width
    shared = _isin_sorted(target, source)
    for start, end in _merge_windows(
        _moving_sums(shared, width) >= rules.needed, width
    ):
        start, end = start + np.flatnonzero(shared[start:end])[[0, -1]] + (0, 1)
        if end - start < width:
            continue
        passage = sorted_distinct(target[start:end])
        length = min(end - start, len(source))
        best_start = _moving_sums(_isin_sorted(source, passage), length).argmax()
        source_passage = sorted_distinct(source[best_start : best_start + length])
        overlap = _isin_sorted(passage, source_passage).sum()
        if (
            similarity := overlap / (len(passage) + len(source_passage) - overlap)
        ) >= rules.threshold:
            yield start, end, similarity
        else:
            subspans = _find_similar_subspans(target[start:end], source, rules)
            yield from (
                (start + sub_start, start + sub_end, similarity)
                for sub_start, sub_end, similarity in subspans
            )


def _shingle_texts(
    texts: pa.Array, rules: PassageConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's shingles, their start and end byte offsets, and a content hash per subsequence."""
    for batch in iter_text_batches(texts):
        words = Words.of(batch)
        extra_words = rules.shingle_words - 1
        shingles = shingle_hashes(words.hashes(), rules.shingle_words)
        hashes = shingle_hashes(shingles, rules.width).view(np.int64)
        for offset, start, end in zip(words.origins, words.bounds, words.bounds[1:]):
            first_words = slice(start, end - extra_words)
            last_words = slice(start + extra_words, end)
            byte_spans = (
                words.starts[first_words] - offset,
                words.ends[last_words] - offset,
            )
            yield shingles[first_words], *byte_spans, hashes[
                start : max(start, end - rules.min_words + 1)
            ]


def _shingle_pairs(batch: pa.RecordBatch, rules: PassageConfig) -> Iterator[tuple]:
    pair_keys = zip(*(batch[name].to_pylist() for name in (*_PAIR, "start_byte")))
    excerpts = (
        _shingle_texts(batch[name], rules) for name in ("excerpt", "source_excerpt")
    )
    return zip(pair_keys, *excerpts)


def _to_match_batches(rows: Sequence[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_FINDING)


def _find_matches(
    pairs: Sequence[tuple], rules: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed passages with `similarity`, and a `content` hash for each subsequence missing from the source.

    Any missing subsequence may be the source for a later document. Only those that are still unmatched have a span.
    A row with neither `similarity` nor `content` is a copied span: all its subsequences occur verbatim in the source.
    """
    rows, missing_chunks = [], []
    for (
        (doc_id, source_id, offset),
        (target, starts, ends, hashes),
        (source, _, _, source_hashes),
    ) in pairs:
        is_missing, is_resolved = np.ones(len(hashes), bool), np.full(
            len(hashes), doc_id == source_id
        )
        start_bytes, end_bytes = (
            offset + starts[: len(hashes)],
            offset + ends[rules.width - 1 :],
        )
        if (
            doc_id != source_id
            and np.count_nonzero(_isin_sorted(target, source)) >= rules.needed
        ):
            covered = np.zeros(len(target), bool)
            for start, end, similarity in find_similar_spans(target, source, rules):
                covered[start:end] = True
                rows.append(
                    (
                        doc_id,
                        source_id,
                        offset + starts[start],
                        offset + ends[end - 1],
                        similarity,
                        None,
                    )
                )
            is_missing, is_resolved = (
                ~_isin_sorted(hashes, source_hashes),
                _moving_sums(covered, rules.width) == rules.width,
            )
            rows += [
                (doc_id, None, start_bytes[low], end_bytes[high - 1], None, None)
                for low, high in _merge_windows(~is_missing, 1)
            ]
        idx = np.flatnonzero(is_missing)
        missing_chunks.append(
            (
                np.full(len(idx), doc_id),
                start_bytes[idx],
                end_bytes[idx],
                hashes[idx],
                is_resolved[idx],
            )
        )
    yield from _to_match_batches(rows)
    doc_ids, start_bytes, end_bytes, hashes, is_resolved = map(
        np.concatenate, zip(*missing_chunks)
    )
    spans = (
        pa.array(offsets, mask=is_resolved) for offsets in (start_bytes, end_bytes)
    )
    nulls = pa.nulls(len(doc_ids))
    yield pa.record_batch([doc_ids, nulls, *spans, nulls, hashes], schema=_FINDING)


def _find_confirmed_matches(
    pairs: Sequence[tuple], rules: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Return only the confirmed passages that `_find_matches` would produce."""
    rows = [
        (
            doc_id,
            source_id,
            offset + starts[start],
            offset + ends[end - 1],
            similarity,
            None,
        )
        for (doc_id, source_id, offset), (target, starts, ends, _), (
            source,
            *_,
        ) in pairs
        if np.count_nonzero(_isin_sorted(target, source)) >= rules.needed
        for start, end, similarity in find_similar_spans(target, source, rules)
    ]
    return _to_match_batches(rows)


def _verify_excerpts(
    excerpts: DataFrame, rules: PassageConfig, match_fn: Callable = _find_matches
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _shingle_pairs(batch, rules)
            while chunk := list(islice(pairs, _PAIRS_AT_ONCE)):
                yield from match_fn(chunk, rules)

    return map_batches(excerpts, verify, from_arrow_schema(_FINDING))


def _find_exact_repeats(subsequences: DataFrame) -> DataFrame:
    id_ranges = subsequences.groupBy("content").agg(
        F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last")
    )
    shared = materialize(id_ranges.where("source_doc_id < last").drop("last"))
    duplicates = sieved(
        subsequences.where("start_byte IS NOT NULL"), shared, ["content"]
    ).join(shared, "content")
    merged = _merge_overlaps(duplicates.where("doc_id != source_doc_id"), _PAIR)
    return merged.withColumn("similarity", lit(1.0))


def _extract_regions(
    candidates: DataFrame, docs: DataFrame, matches: DataFrame, copied: DataFrame
) -> DataFrame:
    """Return disjoint excerpts covering all shared-signature windows, with `explained` (matched) and `copied` spans.

    Excerpts that are copied in full are excluded.
    """
    sources = candidates.select(
        "source_doc_id", "source_start", "source_end"
    ).distinct()
    spans = candidates.select("doc_id", *_SPAN).union(sources)
    annotations = {"explained": matches, "copied": copied}
    for name, df in annotations.items():
        spans = spans.unionByName(
            df.select("doc_id", *_SPAN, array(*_SPAN).alias(name)),
            allowMissingColumns=True,
        )
    regions = _merge_overlaps(
        spans, ["doc_id"], *(collect_list(name).alias(name) for name in annotations)
    )
    regions = regions.where(~array_contains("copied", array(*_SPAN))).join(
        docs, "doc_id"
    )
    return regions.select(
        "doc_id",
        "start_byte",
        *annotations,
        _slice_content("text", *map(col, _SPAN)).alias("excerpt"),
    )


def _rolling_distinct_count(shingles: np.ndarray, width: int) -> np.ndarray:
    """Count distinct shingles in the window of `width` starting at each position. Only valid for full windows."""
    order = np.argsort(shingles, kind="stable")
    repeat_idx = np.flatnonzero(
        ~run_start_mask(shingles[order])[1:] & (np.diff(order) < width)
    )
    lows = np.maximum(order[repeat_idx + 1] - width + 1, 0)
    highs = order[repeat_idx] + 1
    size = len(shingles)
    return width - np.cumsum(
        np.bincount(lows, minlength=size) - np.bincount(highs, minlength=size)
    )


def _build_occurrence_columns(
    regions: pa.RecordBatch,
    texts: pa.LargeBinaryArray,
    rules: PassageConfig,
    only_wanted: bool,
) -> dict:
    """Build the `_shingle_occurrences` columns for a batch of regions and their texts."""
    words = Words.of(texts)
    shingles = shingle_hashes(words.hashes(), rules.shingle_words).view(np.int64)
    count = len(shingles)
    padding = np.zeros(rules.width - 1, bool)
    starts = words.starts[:count]
    ends = words.ends[rules.shingle_words - 1 :]
    region_idx = sizes_to_segment_ids(np.diff(words.bounds))[:count]
    last_idx = words.bounds[1:] - rules.shingle_words
    offsets = regions["start_byte"].to_numpy()
    shifts = offsets - words.origins[:-1]

    def mark_uncovered(spans: pa.ListArray, length: int) -> np.ndarray:
        """Flag positions where no single span covers the `length` shingles starting there."""
        bounds = spans.flatten().flatten().to_numpy().reshape(-1, 2).T - np.repeat(
            shifts, spans.value_lengths()
        )
        lows = np.searchsorted(starts, bounds[0])
        highs = np.maximum(np.searchsorted(ends, bounds[1], "right") - length + 1, lows)
        return (
            np.cumsum(
                np.bincount(lows, minlength=count + 1)
                - np.bincount(highs, minlength=count + 1)
            )[:-1]
            == 0
        )

    def expand_mask(start_mask: np.ndarray) -> np.ndarray:
        return _moving_sums(np.concatenate([padding, start_mask]), rules.width) > 0

    in_bounds = np.arange(count) + len(padding) <= last_idx[region_idx]
    starts_unmatched = in_bounds & (
        _moving_sums(
            np.concatenate([mark_uncovered(regions["explained"], 1), padding]),
            rules.width,
        )
        > 0
    )
    in_unmatched = expand_mask(starts_unmatched)
    positions = np.flatnonzero(
        in_unmatched
        if only_wanted
        else expand_mask(
            starts_unmatched
            | in_bounds & mark_uncovered(regions["copied"], rules.width)
        )
    )
    region_idx = region_idx[positions]
    first_idx = words.bounds[region_idx]
    shift = shifts[region_idx]
    return {
        "doc_id": regions["doc_id"].to_numpy()[region_idx],
        "shingle": shingles[positions],
        "position": offsets[region_idx] + positions - first_idx,
        "start_byte": shift + starts[positions],
        "end_byte": shift + ends[positions],
        "source_start": shift + starts[np.maximum(positions - len(padding), first_idx)],
        "source_end": shift
        + ends[np.minimum(positions + len(padding), last_idx[region_idx])],
        "opens": starts_unmatched[positions],
        "wanted": in_unmatched[positions],
        "variety": (
            _rolling_distinct_count(shingles[positions], rules.width)
            if only_wanted
            else None
        ),
    }


def _shingle_occurrences(
    regions: DataFrame, rules: PassageConfig, *columns: str, only_wanted: bool = False
) -> DataFrame:
    """Return `doc_id`, `shingle` and the requested columns for each shingle in a non-copied subsequence of a region.

    Each shingle has a byte span, and a source span covering all subsequences that contain it. `opens` flags the first
    shingle of a subsequence with an unmatched word, and `wanted` flags every shingle in one. Positions are consecutive
    within a region, with large gaps between regions. With `only_wanted`, `variety` on an `opens` row is the number of
    distinct shingles in that subsequence.
    """
    schema = pa.schema(
        [_OCCURRENCE.field(name) for name in ("doc_id", "shingle", *columns)]
    )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_batches(batch["excerpt"]):
                arrays = _build_occurrence_columns(
                    batch.slice(offset, len(texts)), texts, rules, only_wanted
                )
                yield pa.record_batch(
                    [arrays[name] for name in schema.names], schema=schema
                )
                offset += len(texts)

    return map_batches(regions, explode_shingles, from_arrow_schema(schema))


def _find_repeated_shingles(regions: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return `wanted` occurrences of shingles found in an earlier document, with their total frequency as `holders`."""
    by_shingle = _shingle_occurrences(regions, rules, "wanted").groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("doc_id").alias("first_id"),
        F.max(when(col("wanted"), col("doc_id"))).alias("last_id"),
        F.count("*").alias("holders"),
    )
    shared = materialize(shingle_stats.where("first_id < last_id").drop("last_id"))
    unmatched = _shingle_occurrences(
        regions, rules, "position", *_SPAN, "opens", "variety", only_wanted=True
    )
    return (
        sieved(unmatched, shared, ["shingle"])
        .join(shared, "shingle")
        .where("first_id < doc_id")
        .drop("first_id")
    )


def _build_probe_batch(
    occurrences: pa.Table, num_processed: int, rules: PassageConfig
) -> pa.RecordBatch:
    """Build the `_build_probes` rows for subsequences ending after the first `num_processed` sorted occurrences."""
    doc_ids, shingles, frequencies = (
        occurrences[name].to_numpy() for name in ("doc_id", "shingle", "holders")
    )
    positions = (np.cumsum(run_start_mask(doc_ids)) << 32) + occurrences[
        "position"
    ].to_numpy()
    first_idx = np.flatnonzero(occurrences["opens"].to_numpy())
    last_idx = np.searchsorted(positions, positions[first_idx] + rules.width) - 1
    is_complete = (positions[last_idx] - positions[first_idx] == rules.width - 1) & (
        last_idx >= num_processed
    )
    first_idx, last_idx = (
        idx[is_complete & (last_idx - first_idx + 1 >= rules.needed), None]
        for idx in (first_idx, last_idx)
    )

    order = np.lexsort((shingles, frequencies))
    ranks = np.empty(len(order), np.int32)
    is_run_start = run_start_mask(shingles[order])
    ranks[order] = np.cumsum(is_run_start) - 1
    shingles = shingles[order[is_run_start]]
    frequencies = frequencies[order[is_run_start]]
    sorted_ranks = np.sort(
        ranks[np.minimum(first_idx + np.arange(rules.width), last_idx)]
    )
    is_distinct = np.diff(sorted_ranks, prepend=-1) > 0
    distinct_counts = np.cumsum(is_distinct, axis=1)
    min_overlap = np.ceil(
        rules.threshold * occurrences["variety"].to_numpy()[first_idx] - 1e-9
    )
    max_misses = np.minimum(
        last_idx - first_idx + 1 - rules.needed, distinct_counts[:, -1:] - min_overlap
    )
    selected = is_distinct & (distinct_counts <= max_misses + 1)

    endpoint_ranks = np.minimum(ranks[first_idx], ranks[last_idx]).ravel()
    use_endpoint = frequencies[endpoint_ranks] <= np.maximum(
        (frequencies[sorted_ranks] * selected).sum(axis=1), _FEW_HOLDERS
    )
    sorted_ranks[use_endpoint, 0], selected[use_endpoint, 1:] = (
        endpoint_ranks[use_endpoint],
        False,
    )
    first_idx, last_idx = (
        idx[np.nonzero(selected)[0], 0] for idx in (first_idx, last_idx)
    )
    spans = (
        occurrences["start_byte"].to_numpy()[first_idx],
        occurrences["end_byte"].to_numpy()[last_idx],
    )
    return pa.record_batch(
        [
            doc_ids[first_idx],
            *spans,
            shingles[sorted_ranks[selected]],
            frequencies[sorted_ranks[selected]],
        ],
        schema=_PROBE,
    )


def _build_probes(occurrences: DataFrame, rules: PassageConfig) -> DataFrame:
    """Return the unmatched subsequences that may still have a source, with one row per `shingle` lookup key.

    A source must contain both endpoint shingles of a subsequence. It must also contain one of any `n` shingles whose
    removal would leave too little overlap (prefix filtering). Overlap is counted both by position and as a set, since
    a text that repeats one word has the same shingle at many positions. The rarer endpoint is used as the key, or the
    `n` rarest shingles if their total frequency is lower.
    """

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.Table.from_batches([*carryover, batch])
            yield _build_probe_batch(rows, len(rows) - len(batch), rules)
            carryover = rows.slice(max(len(rows) - rules.width, 0)).to_batches()

    ordered = occurrences.repartition("doc_id").sortWithinPartitions(
        "doc_id", "position"
    )
    return _merge_overlaps(
        map_batches(ordered, select_probes, from_arrow_schema(_PROBE)),
        ["doc_id", "shingle", "holders"],
    )


def _filter_uncovered_spans(spans: DataFrame, matches: DataFrame) -> DataFrame:
    covered = _merge_overlaps(matches.select("doc_id", *_SPAN), ["doc_id"]).toDF(
        "owner", "low", "high"
    )
    return spans.join(
        covered,
        expr("doc_id = owner AND low <= start_byte AND end_byte <= high"),
        "left_anti",
    )


def _deduplicate_passages(matches: DataFrame) -> DataFrame:
    best = F.min(struct("source_doc_id", (-col("similarity")).alias("negated"))).alias(
        "best"
    )
    passages = matches.groupBy("doc_id", *_SPAN).agg(best)
    return passages.select(
        "doc_id",
        "best.source_doc_id",
        *_SPAN,
        (-col("best.negated")).alias("similarity"),
    )


def _get_pair_doc_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*_PAIR)).alias("doc_id"))


def _pair_probes_with_sources(
    probes: DataFrame, sources: DataFrame, prev_rank: int, max_rank: int
) -> DataFrame:
    """Join probes on shingle to the sources ranked in (`prev_rank`, `max_rank`], or to all sources if it is rare."""
    rank = F.rank().over(Window.partitionBy("shingle").orderBy("source_doc_id"))
    earliest = sources.withColumn("rank", rank).where(
        col("rank") <= max(max_rank, _FEW_HOLDERS)
    )
    is_eligible = col("rank").between(prev_rank + 1, max_rank) | (
        col("holders") <= _FEW_HOLDERS
    )
    return _merge_span_pairs(
        probes.join(earliest, "shingle")
        .where(is_eligible)
        .where("source_doc_id < doc_id")
    )


def _with_near_repeats(
    matches: DataFrame, regions: DataFrame, docs: DataFrame, rules: PassageConfig
) -> DataFrame:
    """Add near-duplicate passages whose source is not the first occurrence of their signatures.

    A shingle's sources are checked in growing batches, earliest first, as any frequent wording is likely to appear
    early. A subsequence with many sources is therefore compared with only a few of them, while one with no source is
    compared with every occurrence of its rarest shingles.
    """
    probes = materialize(
        _filter_uncovered_spans(
            _build_probes(_find_repeated_shingles(regions, rules), rules), matches
        )
    )
    sources = _shingle_occurrences(
        regions, rules, "source_start", "source_end"
    ).withColumnRenamed("doc_id", "source_doc_id")
    prev_rank = 0
    max_rank = _FIRST_TURN
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while not probes.isEmpty():
        sources = materialize(sieved(sources, probes, ["shingle"]))
        pairs = materialize(
            _pair_probes_with_sources(probes, sources, prev_rank, max_rank)
        )
        excerpts = _with_excerpts(
            pairs.hint("merge"),
            sieved(docs, _get_pair_doc_ids(pairs), ["doc_id"]).hint("merge"),
        )
        # These excerpts are small but slow to compare, so repartition to stop AQE from coalescing them into one task.
        confirmed = _filter_uncovered_spans(
            _verify_excerpts(
                excerpts.repartition(num_partitions, *_PAIR),
                rules,
                _find_confirmed_matches,
            ),
            matches,
        )
        matches = matches.unionByName(materialize(_deduplicate_passages(confirmed)))
        probes = materialize(
            _filter_uncovered_spans(
                probes.where(col("holders") > max(max_rank, _FEW_HOLDERS)), matches
            )
        )
        prev_rank = max_rank
        max_rank = max_rank * _TURN_GROWTH
    return matches


@materialized
def repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a smaller id.

    Columns: `doc_id`, `source_doc_id`, `start_byte` and `end_byte` (zero-based, end-exclusive offsets into the UTF-8
    text of `doc_id`) and the Jaccard `similarity` of the two passages' shingle sets, with A-Z lowercased. Passages may
    overlap. If several sources are found for the same span, the earliest is reported.

    Duplicates within a document are ignored. Rows are deduplicated by id, keeping the greatest text. Null or short
    texts and rows with a null id produce no passages and are never used as a source.
    """
    docs = deduplicate_by_id(select_id_and_text(docs).where("doc_id IS NOT NULL"))
    candidates = _find_candidates(docs, rules)
    docs = materialize(
        filter_by_ids(docs, _get_pair_doc_ids(candidates)).withColumn(
            "text", col("text").cast("binary")
        )
    )
    results = materialize(_verify_excerpts(_with_excerpts(candidates, docs), rules))
    subsequences = results.where("content IS NOT NULL").select(
        "doc_id", *_SPAN, "content"
    )
    confirmed = results.where("similarity IS NOT NULL").drop("content")
    matches = materialize(confirmed.unionByName(_find_exact_repeats(subsequences)))
    regions = materialize(
        _extract_regions(
            candidates,
            docs,
            matches,
            results.where("similarity IS NULL AND content IS NULL"),
        )
    )
    return _deduplicate_passages(_with_near_repeats(matches, regions, docs, rules))


def remove_repeated_passages(
    docs: DataFrame, rules: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove all `repeated_passages` from `text`, keeping only first occurrences.

    Documents that lose all their words are dropped. Documents with no duplicate passages are unchanged, even if empty.
    Rows are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    spans = _merge_overlaps(
        repeated_passages(docs, rules).select("doc_id", *_SPAN), ["doc_id"]
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        array_sort(collect_list(struct(*_SPAN))).alias("cuts")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    joined = rows.join(materialize(spans_by_doc).hint("shuffle_hash"), "doc_id", "left")
    segment_starts = array_prepend("cuts.end_byte", 0)
    segment_ends = array_append("cuts.start_byte", F.length("content"))
    retained_segments = zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: _slice_content("content", start, end).cast("string"),
    )
    return (
        joined.withColumn("content", col("row.text").cast("binary"))
        .select("row", array_join(retained_segments, "").alias("rest"))
        .where(coalesce(col("rest").rlike(WORD_PATTERN), lit(True)))
        .select(col("row").withField("text", coalesce("rest", "row.text")).alias("row"))
        .select("row.*")
    )
