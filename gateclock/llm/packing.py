"""Pack tokenized documents into training windows by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most
`capacity` entries regardless of corpus size. Each piece is then placed by its rank among pieces of the same length.
"""

import functools
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from gateclock.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from gateclock.llm.frames import hash_range_bucket, with_exclusive_cumsum
from gateclock.llm.tasks import flat_map_texts
from gateclock.llm.vocabulary import ChunkCache, Vocabulary
from gateclock.llm.words import flat_bytes
from gateclock.sources.scratch import materialize

ID_BYTES = 4
_CHUNKS_PER_CALL = 1000
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


@functools.lru_cache(maxsize=1)
def _build_token_id_cache(vocabulary: Vocabulary) -> ChunkCache:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            tokens = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(tokens.ids, "<u4").tobytes()
            bounds = (
                np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1)) * ID_BYTES
            )
            yield from (ids[first:end] for first, end in pairwise(bounds.tolist()))

    return ChunkCache(lambda chunks: pa.array(encode_chunks(chunks), pa.large_binary()))


def encode(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with `end_id` after each text, and the token count per text."""
    distinct_chunks, chunk_indices, chunk_offsets = vocabulary.chunks(texts)
    data, chunk_bounds = flat_bytes(
        _build_token_id_cache(vocabulary).look_up(distinct_chunks).take(chunk_indices)
    )
    bounds = chunk_bounds[chunk_offsets] // ID_BYTES
    return np.insert(data.view("<u4"), bounds[1:], end_id), np.diff(bounds) + 1


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text produces only `end_id`. Every row is treated as a
    separate document, even if its id is null or duplicated.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )

    def tokenize_batch(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, dict]:
        ids, doc_tokens = encode(texts, vocabulary.value, end_id)
        counts = -(-doc_tokens // capacity)
        doc_indices = sizes_to_segment_ids(counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_BYTES),
            pa.py_buffer(ids),
        ]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )
        return doc_indices, {
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pieces,
        }

    return flat_map_texts(
        docs, tokenize_batch, "start long, length long, doc_tokens long, ids binary"
    )


def find_best_fit_subset(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that come closest to `capacity` without exceeding it, preferring long pieces.

    Solves bounded subset sum with a bitset: bit `s` of `sums` is set if a subset of the groups seen so far adds up
    to `s`. Each length is split into groups of 1, 2, 4... pieces, which can be combined into any count.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(histogram, reverse=True):
        remaining = min(histogram[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((sums, length, group_size))
            sums |= (sums << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break
    target_sum = sums.bit_length() - 1
    selected = Counter()
    for previous_sums, length, group_size in reversed(history):
        if not previous_sums >> target_sum & 1:
            selected[length] += group_size
            target_sum -= length * group_size
    return selected


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (packing pattern, repeat count) pairs that together cover the whole histogram.

    A pattern holds the longest remaining piece and the best-fitting subset of the rest, and is repeated while enough
    pieces remain. This at least halves the count of some length, so plan size is driven by capacity, not corpus size.
    """
    remaining = +Counter(histogram)
    while remaining:
        longest = max(remaining)
        pattern = find_best_fit_subset(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_windows(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add `sequence_id` (from 0) and `offset` (contiguous from 0) to pieces with `doc_id`, `start` and `length`.

    Existing `sequence_id` and `offset` columns are replaced, and other columns pass through. Every row gets its own
    position, including duplicates. Ties are broken by a hash of id and start, so the result does not depend on
    partitioning. Raises ValueError if a length is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    payload = pieces.drop("sequence_id", "offset")
    sort_hash = xxhash64("doc_id", "start").alias("luck")
    hashed = materialize(
        payload.select(struct("*").alias("piece"), "length", sort_hash),
        compression="zstd",
    )
    histogram = dict(hashed.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens.")

    sort_keys = ["luck", "piece.doc_id", "piece.start"]
    ranked = with_exclusive_cumsum(
        hashed, "rank", lit(1), ["length"], hash_range_bucket(hashed, "luck"), sort_keys
    )
    placements = broadcast(
        pieces.sparkSession.createDataFrame(_plan_placements(histogram, capacity))
    )
    return (
        ranked.join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Run `tokenize_and_split` followed by `pack_pieces`. Only documents longer than a window are split."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, end_id), capacity
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: `sequence_id`, piece `lengths` and padded `ids`."""
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), padded.alias("ids")
    )
