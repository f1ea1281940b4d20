"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with the columns of the documents table; the last returns packed pieces. A stage
reads what its predecessor has written, so that a lost executor repeats no more
than the stage at hand.

A null text counts as empty throughout. Empty texts are one text to the second
stage and near nothing in the third; rows that repeat share their fate in the
first and third; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import exact_dedup, near_dedup, packing, quality, repeats
from ledgerlake.llm.jobs import documents, tokenizer_file
from ledgerlake.llm.tables import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules learned from the folder's labels find good; null and empty texts are scored like any other."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, null and empty ones being the same."""
    return exact_dedup.keep_one_copy(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles; texts without words all stay."""
    return near_dedup.keep_one_of_each(docs)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; none is dropped, even if nothing of its text is left."""
    return repeats.remove_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 1024 tokens; an empty text has its end token alone."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("suffix-array dedup", unrepeated_texts),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
