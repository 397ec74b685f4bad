"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols are stored in a linked list, and its adjacent pairs in a heap ordered by merge rank. Each merge removes
one symbol, so the token count is the number of bytes minus the number of merges, and no token id lookup is needed.
"""

import functools
import heapq
import json
import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from gateclock.llm.arrays import sizes_to_offsets
from gateclock.llm.tasks import map_text_column
from gateclock.llm.vocabulary import ChunkCache, Vocabulary


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges for a word of single-character symbols, merging lowest rank first and leftmost on ties."""
    # The list ends with a None sentinel, which is also reached by index -1. Symbols removed by a merge become None too.
    symbols = [*word, None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 2))
    heap = [
        (rank, index)
        for index, rank in enumerate(map(ranks.get, pairwise(word)))
        if rank is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        n_merges += 1
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heapq.heappush(heap, (rank, first))
    return n_merges


@functools.lru_cache(maxsize=1)
def _build_token_count_cache(vocabulary: Vocabulary) -> ChunkCache:
    merges = json.loads(vocabulary.definition)["model"]["merges"]
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
        for rank, pair in enumerate(merges)
    }
    special_tokens = sorted(vocabulary.special_strings, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        parts = special_pattern.split(chunk)
        n_regular = sum(
            len(word) - count_merges(word, ranks)
            for part in parts
            for word, _ in pre_tokenize(part)
        )
        return n_regular + len(parts) - 1

    return ChunkCache(
        lambda chunks: pa.array(map(count_chunk_tokens, chunks), pa.int64())
    )


def count_tokens(texts: pa.LargeBinaryArray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each text."""
    distinct_chunks, chunk_ids, text_offsets = vocabulary.chunks(texts)
    counts = _build_token_count_cache(vocabulary).look_up(distinct_chunks).to_numpy()
    return np.diff(sizes_to_offsets(counts[chunk_ids])[text_offsets])


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for each full text, in one pass without a shuffle.

    Counts match the `tokenizers` library with no extra tokens inserted; a special token in the text counts as one.
    Null and empty texts have zero bytes and tokens. Each row is counted independently, regardless of its id.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )
    n_tokens = map_text_column(
        docs, lambda texts: pa.array(count_tokens(texts, vocabulary.value)), "long"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
