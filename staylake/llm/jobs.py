"""Text and vector preparation over the tables of a data folder.

Every job takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.tables import table_path

from . import credentials, filter_audit, language, mixing, near_duplicates, packing, personal_data, quality_rules
from . import quality_votes, repeated_passages, token_files, tokens, vector_search


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _id_remainder(divisor: int) -> Column:
    """Stable split of documents into ``divisor`` parts by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def _digest(spans: Column, kinds: list[str], name: str) -> tuple[Column, Column, list[Column]]:
    """All spans as text, the checksum of those of ``kinds``, and a count for each kind."""
    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s[name], s["start"], s["end"])), ",")

    def of(*wanted):
        return F.filter(spans, lambda s: s[name].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return joined(spans).alias("spans"), F.sha2(joined(of(*kinds)).cast("binary"), 256).alias("base_sha256"), counts


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_read(spark, base_dir, "documents"), words=3, max_bits=2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = _read(spark, base_dir, "documents")
    held_out = _id_remainder(4) == 2
    samples = language.sample_languages(documents.where(~held_out))
    found = language.detect_languages(documents, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, base_dir, "documents"),
                                  tokens.read_vocabulary(tokens.vocabulary_path()), end_id=1, window=2048)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in every document, with counts and a checksum of the main kinds."""
    found = credentials.secrets_in_documents(_read(spark, base_dir, "documents"))
    spans, checksum, counts = _digest(F.col("spans"), ["assign", "access", "hex"], "rule")
    return found.select("doc_id", *counts, checksum, spans)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold for each."""
    return token_files.encode_to_files(_read(spark, base_dir, "documents"),
                                       tokens.read_vocabulary(tokens.vocabulary_path()), end_id=2)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word measures, perplexity and verdict for every document."""
    return quality_rules.judge_quality(_read(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix weighted by source."""
    return mixing.mix_sources(_read(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector against all others."""
    return vector_search.nearest_vectors(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    documents = _read(spark, base_dir, "documents")
    held_out = _id_remainder(5) == 0
    model = quality_votes.fit_votes(documents, _read(spark, base_dir, "labels").where(~held_out))
    return quality_votes.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document, with counts and a checksum of the main kinds."""
    found = personal_data.personal_data(_read(spark, base_dir, "documents"))
    spans, checksum, counts = _digest(F.col("spans"), ["email", "ip", "card", "phone"], "kind")
    return found.select("doc_id", *counts, checksum, spans, F.col("spans.score").alias("scores"))


def filter_audit_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of applying them."""
    return filter_audit.audit_text_filters(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without passages of 400 bytes or more that occur again."""
    found = repeated_passages.cut_repeats(_read(spark, base_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), removed.cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
