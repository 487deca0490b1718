"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns documents with the
same columns; the last returns the packed pieces."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm import exact, mixing, packing, simhash, toxicity
from tallystream.llm.common import read_corpus
from tallystream.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, read_corpus(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that the sources have their target weights; some come twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mixture into token sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`, each written as Parquet to the checkpoint
    folder and read from there by the next."""
    out = run_folder(spark, "corpus")
    docs = read_corpus(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
