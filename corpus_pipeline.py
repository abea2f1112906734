"""Turn a table of documents into training sequences.

The stages run one after the other; each works on all documents the stage
before has kept.  ``run`` writes every stage's result as Parquet below the
shared checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.llm import credentials, language, mixing, near_duplicates, packing, tokens
from staylake.session import write_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unclear."""
    return language.keep_known_languages(docs, language.sample_languages(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.first_of_each_group(docs, words=3, max_bits=2)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Overwrite credentials with asterisks; every document stays."""
    return credentials.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return packing.pack_documents(docs, tokens.read_vocabulary(tokens.vocabulary_path()))


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", without_near_copies),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
