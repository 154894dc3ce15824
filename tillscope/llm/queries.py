"""Corpus jobs over a folder of tables: each takes ``(spark, sf_dir)`` and covers all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    byte_pairs,
    exact_copies,
    fingerprints,
    line_cleaning,
    near_copies,
    repeated_passages,
    sharding,
    source_mixing,
    token_counts,
    token_files,
)
from tillscope.session import work_path


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def word_tokenizer() -> str:
    """Content of the lower-case word tokenizer's file."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    judged = line_cleaning.clean_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return judged.select(F.col("document.doc_id").alias("doc_id"), *line_cleaning.MEASURES, "base_failed", "kept")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_copies.mark_copies(documents(spark, sf_dir))


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies.link_near_copies(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document in a mix of 150 % of all words, weighted by source."""
    docs = documents(spark, sf_dir)
    mixed = source_mixing.mix_sources(docs, source_mixing.cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes."""
    placed = sharding.shard_documents(documents(spark, sf_dir), n_shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the text decoded from them."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return round_trip_digests(documents(spark, sf_dir), ranks)


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the sha256 of the ids and of the decoded bytes."""
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to directly addressable files; every document as read back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(documents(spark, sf_dir), word_tokenizer(), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counted = token_counts.count_tokens(documents(spark, sf_dir), word_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the passages that earlier documents hold."""
    cut = repeated_passages.remove_repeats(documents(spark, sf_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    return fingerprints.group_fingerprints(documents(spark, sf_dir))
