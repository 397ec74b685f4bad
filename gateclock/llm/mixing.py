"""Mix sources to target weights by sampling blocks of words. Uses only native Spark expressions, with no Python UDFs.

1. Concatenate each source's documents in hash order and split them into fixed-length blocks.
2. Sample a source for every slot of every output shard. The draws are multinomial, conditioned on each source's total,
   so shards vary as they would under independent sampling while the overall mix meets its word targets exactly.
3. Assign a source's n-th slot the n-th block of a pseudorandom permutation that changes every epoch.
4. Join slots to blocks on that block index.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from gateclock.llm.frames import (
    hash_range_bucket,
    deduplicate_by_id,
    with_exclusive_cumsum,
)
from gateclock.llm.words import WORD_PATTERN
from gateclock.sources.scratch import materialize, materialized

_SHUFFLE_STEPS = 48
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `volume` times the corpus word count, using each source at most `max_epochs` times.

    `weights` is a mapping by source (unlisted sources get 0), or a sequence cycled over the sources in code point
    order, nulls last. A source's shortfall is redistributed to the others by weight, up to their capacity.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor the volume may be negative."
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError("Epochs, block size and shard size must be at least 1.")


@dataclass(frozen=True)
class Mixture:
    """A mixing plan. `documents` has every input row, and `pieces` has the document slices assigned to shards.

    documents: `doc_id`, `source`, `size`, `source_size`, `target`, and the key (`source_no`, `first_word`), which is
    unique among documents with at least one word.
    pieces: `shard`, `slot`, `offset` within the slot's block, `epoch`, `doc_id`, the word range `start` to
    `start + length` within that document, and the document key.
    """

    documents: DataFrame
    pieces: DataFrame


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` to its position in a permutation of `count` indices, using a swap-or-not shuffle seeded by `key`.

    Each step pairs indices by reflection and swaps each pair based on a hash bit (Hoang, Morris and Rogaway, 2012).
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), count) - current, count)
        return when(
            xxhash64(key, step, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_STEPS)), index.cast("long"), swap_or_not
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def source_targets(doc_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return `source_no`, `source_size` and the `target` word count per `source`. Windows run only on these rows.

    Sources are exhausted in order of capacity divided by weight. Each source gives a candidate number of words per
    unit weight, assuming exactly the preceding sources are exhausted. The true rate is the largest candidate.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumns(
            {
                "weight": _source_weight(recipe.weights),
                "most": col("source_size") * float(recipe.max_epochs),
            }
        )
    )
    exhaustion_window = Window.orderBy(try_divide("most", "weight"), "source_no")
    global_window = Window.partitionBy()
    capacity = when(col("weight") > 0, col("most")).otherwise(0)
    remaining_words = recipe.volume * F.sum("source_size").over(global_window) - (
        F.sum(capacity).over(exhaustion_window) - capacity
    )
    remaining_weight = F.sum("weight").over(global_window) - (
        F.sum("weight").over(exhaustion_window) - col("weight")
    )
    words_per_weight = coalesce(F.max("level").over(global_window), lit(0.0))
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        "source",
        "source_no",
        "source_size",
        least("most", words_per_weight * col("weight")).alias("target"),
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    joined = doc_sizes.join(
        sources.withColumnRenamed("source", "name"),
        col("source").eqNullSafe(col("name")),
    )
    joined = materialize(
        joined.drop("name").withColumn("luck", xxhash64(lit(seed), "doc_id", "size"))
    )
    order_cols = ["luck", "doc_id", "size"]
    return with_exclusive_cumsum(
        joined,
        "first_word",
        col("size"),
        ["source_no"],
        hash_range_bucket(joined, "luck"),
        order_cols,
    )


def _assign_slots(quotas: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign each `shard` and `slot` a `source_no` and a `draw`, its zero-based index among that source's slots."""
    draw_ranges = quotas.filter("draws > 0").select(
        "source_no",
        "draws",
        explode(sequence(lit(0), col("draws") - 1, lit(_DRAWS_PER_ROW))).alias("first"),
    )
    draw_ids = sequence("first", least(col("first") + _DRAWS_PER_ROW, "draws") - 1)
    draws = materialize(
        draw_ranges.repartition(quotas.sparkSession.sparkContext.defaultParallelism)
        .select("source_no", explode(draw_ids).alias("ticket"))
        .select(
            "source_no", xxhash64(lit(recipe.seed), "source_no", "ticket").alias("luck")
        )
    )
    ranked = with_exclusive_cumsum(
        draws,
        "place",
        lit(1),
        [],
        hash_range_bucket(draws, "luck"),
        ["luck", "source_no"],
    )
    shard_blocks = recipe.shard_blocks
    slots = materialize(
        ranked.selectExpr(
            "source_no",
            "luck",
            f"place DIV {shard_blocks} AS shard",
            f"place % {shard_blocks} AS slot",
        )
    )
    return with_exclusive_cumsum(
        slots,
        "draw",
        lit(1),
        ["source_no"],
        hash_range_bucket(slots, "luck"),
        ["shard", "slot"],
    )


def _sample_blocks(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign each slot a `block` and `epoch`. Partial blocks end each epoch; a source's last draw may be truncated."""
    block_words = recipe.block_words
    quotas = (
        sources.filter("target > 0")
        .selectExpr("source_no", "source_size", "CAST(round(target) AS long) AS goal")
        .selectExpr(
            "*",
            f"source_size DIV {block_words} AS full",
            f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
        )
        .selectExpr(
            "*",
            f"goal DIV source_size * blocks + (goal % source_size + {block_words - 1}) DIV {block_words} AS draws",
        )
    )
    position = col("position")
    n_full_blocks = col("full")
    permuted = permute_index(
        position, n_full_blocks, xxhash64(lit(recipe.seed), "source_no", "epoch")
    )
    return (
        materialize(_assign_slots(quotas, recipe))
        .join(quotas, "source_no")
        .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS position")
        .withColumn(
            "block", when(position < n_full_blocks, permuted).otherwise(position)
        )
        .withColumn(
            "wanted",
            expr(
                f"least({block_words}, goal - epoch * source_size - position * {block_words})"
            ),
        )
        .select("shard", "slot", "source_no", "block", "epoch", "wanted")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> Mixture:
    """Build the mixing plan for documents (`doc_id`, `source`, `text`). The texts are read once and never shuffled.

    Null is treated as a separate source. Null and empty texts contribute no words. Every row counts as a document,
    even if its id is null or duplicated. The result depends on the rows and the seed, not on partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    sources = materialize(source_targets(doc_sizes, recipe))
    documents = materialize(_assign_word_offsets(doc_sizes, sources, recipe.seed))

    block_words = recipe.block_words
    blocks = documents.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(first_word DIV {block_words}, (first_word + size - 1) DIV {block_words})) AS block",
    )
    block_start = col("block") * block_words
    start = greatest("first_word", block_start)
    end = least(col("first_word") + col("size"), block_start + col("wanted"))
    pieces = blocks.join(
        materialize(_sample_blocks(sources, recipe)), ["source_no", "block"]
    ).filter(start < end)
    range_cols = {
        "offset": start - block_start,
        "start": start - col("first_word"),
        "length": end - start,
    }
    output_cols = (
        "shard",
        "slot",
        "offset",
        "epoch",
        "doc_id",
        "start",
        "length",
        "source_no",
        "first_word",
    )
    return Mixture(
        documents.drop("luck"), pieces.withColumns(range_cols).select(*output_cols)
    )


@materialized
def taken_words(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, source `target` and `taken` (words sampled, with repeats)."""
    mixture = mix_sources(docs, recipe)
    join_keys = ["source_no", "first_word"]
    totals = mixture.pieces.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
    sampled_words = coalesce(when(col("size") > 0, col("taken")), lit(0)).alias("taken")
    return mixture.documents.join(totals, join_keys, "left").select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


@materialized
def _document_copies(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    return mix_sources(docs, recipe).pieces.filter("start = 0").select("doc_id")


def mixed_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the mix as whole rows, emitting a document each time the block containing its first word is sampled.

    Sources therefore meet their targets on average rather than exactly. Rows with a null id or no words are dropped,
    and rows are deduplicated by id before mixing, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
    copies = _document_copies(docs, recipe).hint("shuffle_hash")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"]).drop(copies["doc_id"])
