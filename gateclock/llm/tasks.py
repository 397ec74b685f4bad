"""Apply vectorized functions to a text column in batches of about 1 MB, without splitting individual texts.

Spark's Arrow batches are much larger. Slicing them keeps a task's working memory proportional to the larger of
`SLICE_BYTES` and its longest text.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from gateclock.llm.arrays import run_start_mask
from gateclock.llm.words import flat_bytes
from gateclock.shipping import ship_package

SLICE_BYTES = 2**20


def iter_text_batches(texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    """Yield batches of UTF-8 encoded texts in input order, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets = flat_bytes(texts)
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES))
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield texts[start:end]
        # Arrow's memory pool would otherwise retain freed memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_text_column(
    docs: DataFrame,
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    return_type: str,
    text: str = "text",
) -> Column:
    """Return a column that applies `func` to the texts in `docs` as an Arrow UDF. No other column leaves the JVM."""
    ship_package(docs.sparkSession)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    return arrow_udf(apply_in_batches, return_type)(col(text).cast("string"))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship this package to the executors so that `func` can use it, then apply `func` with `mapInArrow`."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.LargeBinaryArray], tuple[np.ndarray, Mapping]],
    schema: str,
) -> DataFrame:
    """Map each document to zero or more rows containing its `doc_id` followed by the columns of `schema`.

    `func` returns the index of each output row's source text and a mapping of column names to values.
    """

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                text_indices, columns = func(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + text_indices),
                        **columns,
                    }
                )
                row_offset += len(texts)

    return map_batches(
        select_id_and_text(docs), flat_map_partition, f"doc_id long, {schema}"
    )
