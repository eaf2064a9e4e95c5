"""Each operation applied to the whole tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import (clustering, filter_audit, line_dedup, mixing, ngram_join, packing, quality, substring_dedup, toxicity,
                          unigram, wordpiece)

TOKENIZERS = "TOKENIZER_DIR"


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ[TOKENIZERS], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return wordpiece.piece_counts(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the corpus's languages, and verdict of every document."""
    documents = table(spark, folder, "documents")
    return quality.quality(documents, quality.language_references(documents))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from those that are not held out."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(documents, labels, ~held_out())
    return (documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), documents, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as unigram pieces, with checksums of the text and of the decoded pieces."""
    documents = table(spark, folder, "documents")
    model = vocabulary("piece_bpe_32k.model")
    decoded = unigram.decode_documents(unigram.encode_documents(documents, model), model)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                          F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    return line_dedup.delete_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of every document that an earlier one has, with the documents they repeat."""
    return substring_dedup.repeated_passages(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mixing.mixture(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance from the centroid."""
    return clustering.cluster(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can run in."""
    failed = filter_audit.failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.interactions(failed)
