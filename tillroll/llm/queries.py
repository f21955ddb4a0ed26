"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder and returns a lazy DataFrame
over all rows of the table it is meant for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, decontamination, filter_audit, mixing, neighbours, pages, recompression,
               repetition, sharding, simhash, suffixes, toxicity)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(read(spark, folder, "documents"), rank_file())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, now and with one more shard."""
    return sharding.shard_documents(read(spark, folder, "documents"), sharding.cluster(SHARDS),
                                    sharding.cluster(SHARDS, added=1))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition measures and the verdict on every document."""
    return repetition.repetition_report(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(read(spark, folder, "documents")).drop("text_hash", "copies")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings of 200 bytes."""
    return suffixes.repeat_report(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    return recompression.passage_report(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors["vec_id"] % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read(spark, folder, "pages"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labelled ids."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    weights = toxicity.train(docs, read(spark, folder, "labels"),
                             F.crc32(F.col("id").cast("string")) % 4 != 2)
    return (toxicity.toxicity(docs, weights)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, source by source.

    A to E are the rules ``short``, ``repetitive``, ``capitals``, ``symbols`` and ``copy``.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    fails = filter_audit.failing_ids(docs)
    return filter_audit.audit(
        docs, {letter: fails[rule] for letter, rule in zip("ABCDE", filter_audit.RULES)},
        {"good": labels.where("quality = 1").select("doc_id"),
         "toxic": labels.where("toxic = 1").select("doc_id")})


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    return decontamination.contamination_report(read(spark, folder, "documents"),
                                                read(spark, folder, "benchmark"))
