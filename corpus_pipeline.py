"""Raw documents to training batches in five stages.

Each stage reads what the one before it kept.  All but the last return the columns of ``documents``.

    spark-submit corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import language, ngram_join, packing, quality, repeats, samples
from tessera.llm.stores import saved
from tessera.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality trees, fitted on the table ``labels``, don't reject."""
    model = quality.fit_quality(samples.labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality"))
    return quality.keep_quality(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or unlike all of them go."""
    return language.keep_known_languages(docs, language.fit_languages(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur before, so one copy of each stays."""
    return repeats.drop_repeats(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document with its number of tokens, padded width and batch."""
    return packing.pack_tokens(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result but the last is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
