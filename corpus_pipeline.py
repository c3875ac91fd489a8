"""From raw documents to shards of training text.

Each stage takes the documents that the stage before it kept. Tables are written between stages, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import decontamination, mixing, quality, sharding, similarity
from eventlake.llm.common import saved
from eventlake.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a language model of trusted text predicts well."""
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of similar ones."""
    return similarity.drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with a shard number."""
    return sharding.shard(docs)


STAGES = [
    ("quality", drop_junk),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
