"""Prepare a document corpus for training: filter by quality and language, drop near copies, pack.

Each stage takes the documents that the one before kept and is stored before the next begins. A
stage that stops can be run again from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.byte_bpe import tokenizer_file
from starforge.llm.language import accepted, language_of, learn_languages
from starforge.llm.packing import pack_documents
from starforge.llm.quality import THRESHOLD, learn_quality, quality_of
from starforge.llm.samples import held_out
from starforge.llm.simhash import simhash_components
from starforge.session import scratch_dir, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out(5, 0))
    return docs.where(quality_of(F.col("text"), learn_quality(docs, labels)) >= THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; mixed and wordless ones go."""
    return docs.where(accepted(language_of(F.col("text"), learn_languages(docs.where(~held_out(4, 2))))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id.

    Documents without an id belong to no group and stay. Rows that share an id stay or go
    together.
    """
    copies = simhash_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one does."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    root = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
