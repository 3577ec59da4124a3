"""From raw documents to training shards.

Five stages, each a function of (spark, documents, folder) that returns documents: keep
those in a clearly told language, keep one of each group of near copies, drop those that
contain benchmark items, repeat small sources up to their target weight, and deal the rest
into shards. Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindle.llm import decontaminate, jaccard, language, mixing, sharding
from spindle.llm.common import read_table, stored


def identified(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return language.keep_identified(documents)


def without_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return jaccard.one_of_each_group(documents)


def without_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return decontaminate.without_benchmark(documents, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(documents)


def sharded(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    return sharding.clustered_shards(documents)


STAGES = [
    ("language", identified),
    ("near copies", without_copies),
    ("benchmark", without_benchmark),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), "corpus-" + name.replace(" ", "-"))
    return documents
