"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/gateclock corpus_pipeline.py hdfs:///tables hdfs:///packed

Each stage reads the full output of the previous stage and is materialized as Parquet before the next one starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gateclock.llm import language, mixing, near_duplicates, packing, passages
from gateclock.llm.queries import CONTEXT_TOKENS, RECIPE, read_table
from gateclock.session import build_session
from gateclock.sources.scratch import materialized


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the labelled languages. Texts that are null or have no letters are dropped."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates, with one row per id."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute n_chars. Documents left empty are dropped."""
    return passages.remove_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Upsampled copies keep the original id."""
    return mixing.mixed_documents(docs, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and assign each chunk of token ids a position in a sequence."""
    return packing.pack_documents(docs, capacity=CONTEXT_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks. Empty input gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stored_stage(docs, stage, sf_dir)
    return docs


@materialized
def _run_stored_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out)
