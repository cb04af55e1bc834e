"""The corpus operators as jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm import (collocations, language_id, license_scan, line_dedup, mixing, packing, set_join, simhash,
                          surrogates, token_alignment, token_counts, vantage_trees)
from airspark.sources.tables import table_scan


def tokenizer(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names; tasks get it with their code."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str) -> bytes:
    """Content of a sentence-piece model in the same folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(table_scan(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mixing.mix_sources(table_scan(spark, data_dir, "documents"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with stand-ins for personal data; SURROGATE_KEY keys them."""
    return surrogates.replace_personal_data(table_scan(spark, data_dir, "documents"),
                                            os.environ.get("SURROGATE_KEY", "surrogates"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from labels outside a held-out third."""
    documents = table_scan(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = language_id.train(documents.where("doc_id is not null").where(~held_out))
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by links of 90% likeness in three-word shingles."""
    return set_join.similar_groups(table_scan(spark, data_dir, "documents"), size=3, percent=90)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of several lines that another document has before them."""
    return line_dedup.remove_repeated_passages(table_scan(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table_scan(spark, data_dir, "embeddings")
    return vantage_trees.search(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens that hold every source in its share."""
    return packing.pack(table_scan(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.scan(table_scan(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations.collocations(table_scan(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and the groups in which they differ in up to three bits."""
    return simhash.near_duplicate_groups(table_scan(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    return token_alignment.align_tokenizers(table_scan(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                            piece_model("piece_bpe_32k.model"))
