"""Corpus jobs over the tables of a lake: each takes the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import archives, decontamination, licences, mixing, neighbours, neural, packing, private, quality, search, sharding, similarity
from eventlake.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and how many of their words are affected."""
    return decontamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when its source is brought to its target weight."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal bytes that keep equal texts together."""
    return sharding.shard_report(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word shingles."""
    return similarity.similarity_report(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of trusted text predicts each document, and whether that is good enough to keep it."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = neighbours.usable(read_table(spark, root, "embeddings"))
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a neural language model of the others."""
    return neural.score_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records of web archives written from the crawled pages, copies stored once."""
    return archives.archive_pages(read_table(spark, root, "pages")).drop("payload", "url")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents, and how their wording differs from the usual one."""
    return licences.find_licences(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in documents: how much of each kind, and where."""
    return private.private_report(read_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for the text of each benchmark item."""
    return search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024 that mix the sources evenly."""
    return packing.packing_report(read_table(spark, root, "documents"))
