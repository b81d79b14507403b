"""Reports over a folder of Parquet tables, one for each corpus operator.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings``.  Tokenizer files come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparetrace.llm import (
    alignment, decontamination, nearest, packing, quality, records, sharding, simhash, token_counts, toxicity, wrappers,
)
from sparetrace.llm.common import scratch_path, whole_text

SHARDS = 24
WORD_BPE, BYTE_BPE, PIECE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model that learns from four of five labelled ones."""
    return toxicity.toxicity_report(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other numbers and names."""
    return decontamination.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark")).select(
        "doc_id", "item_id", "share", "reworded")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous shards of near-equal bytes over all documents."""
    binary = F.encode(whole_text(), "UTF-8")
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(whole_text()) + 8).cast("long").alias("size"), F.crc32(binary).alias("text_crc32"))
    placed = sharding.balanced_shards(docs, "size", ["doc_id", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 4096."""
    return token_counts.with_token_counts(table(spark, root, "documents"), tokenizer_file(PIECE_BPE))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.packed_sequences(table(spark, root, "documents"), tokenizer_file(WORD_BPE), end_id=2, keep_ids=False)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_report(table(spark, root, "documents"))


def document_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary record files, read them back and list them."""
    path = scratch_path(spark, "token-records")
    records.write_records(table(spark, root, "documents"), f"{path}/data", tokenizer_file(WORD_BPE), end_id=1)
    records.build_index(spark, f"{path}/data", f"{path}/index")
    return records.read_index(spark, f"{path}/index").select("doc_id", "start", "n_tokens", "ids_crc32")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(table(spark, root, "documents"), shingle_words=3, max_bits=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_main_text(table(spark, root, "pages"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.alignment_report(table(spark, root, "documents"), tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows most like each fiftieth vector, among all others."""
    vectors = table(spark, root, "embeddings")
    return nearest.nearest_rows(vectors, vectors.where("vec_id % 50 = 0"), k=5)
