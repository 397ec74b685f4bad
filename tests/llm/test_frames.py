"""Test the DataFrame transformations shared by the operators."""

import zlib
from itertools import accumulate

from pyspark.sql.functions import col, length, xxhash64

from gateclock.llm.frames import (
    bounded_sample,
    hash_range_bucket,
    is_held_out,
    deduplicate_by_id,
    with_exclusive_cumsum,
)
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import documents, generate_text


def test_holdout_split_uses_crc32_of_id(spark):
    ids = [*range(-5, 30), 2**62]
    flagged_df = documents(spark, [(doc_id, "") for doc_id in [*ids, None]]).select(
        "doc_id", is_held_out()
    )
    assert_rows(
        flagged_df,
        [
            (None, True),
            *((doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in ids),
        ],
    )


def test_deduplicates_by_id_and_keeps_all_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = deduplicate_by_id(documents(spark, rows)).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, "b"), (2, None), (None, "c"), (None, "c")])


def test_exclusive_cumsum_carries_across_buckets(spark):
    df = spark.range(300).select(
        (col("id") % 3 > 0).alias("hot"), xxhash64("id").alias("luck"), "id"
    )
    cumsum_df = with_exclusive_cumsum(
        df, "before", col("id"), ["hot"], hash_range_bucket(df, "luck"), ["luck"]
    )
    actual = sorted(collect_tuples(cumsum_df.select("hot", "luck", "id", "before")))
    for is_hot_key in (False, True):
        amounts, cumsums = zip(*(row[2:] for row in actual if row[0] == is_hot_key))
        assert list(cumsums) == [0, *accumulate(amounts)][:-1]


def test_bounded_sample_respects_budget_and_covers_rare_and_duplicate_heavy_strata(
    spark,
):
    rows = [(0, generate_text(20, n), "common") for n in range(400)] + [
        (0, "same", "repeated")
    ] * 5000
    docs_df = documents(
        spark, [*rows, (0, "few", "rare"), (0, "x" * 5000, "rare")]
    ).select("lang", "text")
    sample = bounded_sample(docs_df, col("lang"), length("text"), 3000)
    assert 500 < sum(len(row.text) for row in sample if row.lang == "common") <= 1000
    assert [row.text for row in sample if row.lang != "common"] == ["few", "same"]
    assert sample == bounded_sample(
        docs_df.repartition(5), col("lang"), length("text"), 3000
    )
