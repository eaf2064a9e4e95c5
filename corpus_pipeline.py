"""Prepare a corpus of documents for training: clean, deduplicate and pack it.

Each stage takes (spark, documents, folder of all tables) and returns a DataFrame;
``run`` writes each result and reads it again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import line_dedup, ngram_join, packing, queries, substring_dedup, toxicity
from wardlens.llm.storage import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, doesn't find toxic."""
    model = toxicity.fit(docs, queries.table(spark, sf_dir, "labels"), ~queries.held_out())
    return docs.where(toxicity.toxicity(F.col("text"), docs, model) < 0.5)


def _cleaned(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars of the new text."""
    columns = [F.length("text").cast(kind).alias(name) if name == "n_chars" else F.col(name) for name, kind in docs.dtypes]
    return changed.select(*columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those with nothing else go."""
    changed = line_dedup.delete_repeated_lines(docs)
    return _cleaned(docs, changed.where(r"deleted_lines = 0 or text rlike '[^ \\t-\\r]'"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id."""
    later = ngram_join.similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return _cleaned(docs, substring_dedup.delete_passages(docs, substring_dedup.repeated_passages(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row per piece of a document."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder.  Results go below the session's checkpoint folder."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
