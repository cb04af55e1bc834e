"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). ``run`` writes what a stage
returns to the shared folder and reads it again for the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm import language_id, line_dedup, mixing, packing, set_join
from airspark.llm.queries import tokenizer
from airspark.llm.storage import stored
from airspark.sources.tables import table_scan

#: Least posterior probability of a document's language.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters or a clear language go."""
    found = language_id.identify(docs, language_id.train(docs))
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that others have before them; those with nothing left go."""
    cut = line_dedup.remove_repeated_passages(docs).where("removed_bytes = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.when(F.col("removed_bytes") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that links of 80% likeness in five-word shingles connect."""
    return set_join.keep_one_of_each(docs).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight."""
    return mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in full sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [("known language", known_language), ("line dedup", without_repeated_passages),
          ("similar documents", one_of_similar), ("source mixture", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table_scan(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
