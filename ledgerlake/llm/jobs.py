"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, bpe, exact_dedup, jaccard_join, licences, near_dedup, neighbours, packing, quality, records, repeats, suffix_tree, whitening


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def every_nth(column: str, n: int, remainder: int):
    """Whether the CRC-32 of an id's digits leaves this remainder; used to hold documents out."""
    return F.crc32(F.col(column).cast("string")) % n == remainder


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, and each text's digest."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores, learned from three quarters of the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.score_quality(documents(spark, folder), labels, every_nth("doc_id", 4, 2))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1024."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.encode_and_decode(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written record files."""
    return records.record_round_trip(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1).select(
        "doc_id", "start", "n_tokens", "ids_crc32", F.element_at(F.split("path", "/"), -1).alias("file"), "offset"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, and licences that others refer to."""
    return licences.scan_licences(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), shingle_words=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without byte strings of 200 that occur elsewhere."""
    found = repeats.without_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all texts, learned from nine tenths of them."""
    return suffix_tree.score_documents(documents(spark, folder), every_nth("doc_id", 10, 0))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies cover each text, and how common their links are."""
    return alignment.align_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80% of their five-word shingles, without exception."""
    return jaccard_join.jaccard_components(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened scores on the four leading components; a deviation beyond 64 bits is null."""
    return whitening.whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
