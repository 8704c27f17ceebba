"""Jobs over a folder of corpus tables: one function of (spark, folder) for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarfleet.llm import decontamination, jaccard_join, line_alignment, phrase_parsing, simhash, suffix_trees, toxicity, vector_tree
from solarfleet.llm.byte_bpe import BytePairCodec, read_ranks, token_digests

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(folder: str | None = None) -> BytePairCodec:
    """The codec of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return BytePairCodec(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a training document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines it shares, in order, with an earlier document."""
    return line_alignment.without_shared_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere."""
    return phrase_parsing.kept_digests(phrase_parsing.without_repeats(_table(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near ones that it belongs to."""
    return simhash.near_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty nearest neighbours of every twentieth vector."""
    return vector_tree.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word passages that occur elsewhere."""
    return suffix_trees.kept_digests(suffix_trees.without_repeats(_table(spark, folder, "documents")))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    codec = tokenizer()
    encoded = codec.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    return token_digests(encoded.withColumn("decoded", codec.decoded(F.col("ids"))))
