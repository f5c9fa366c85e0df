"""The training-data operators applied to the stored tables.

Each function takes ``(spark, data_dir)``, reads the whole tables it names and
returns one row per document, vector or piece. Texts, spans and token ids stay
with the operators; these queries return ids, counts, scores and digests of them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import byte_bpe, embedding_dedup, language_id, license_scan, line_dedup, lm_scoring, packing, quality, simhash, token_counts, toxicity, whitening
from loam.llm.texts import fold
from loam.session import read_table


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language_id.fit_profiles(docs.filter(fold(F.col("doc_id"), 3) != 1))
    found = language_id.predict_language(F.col("text"), profiles)
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), found.alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and the digest of the text that stays."""
    found = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def byte_bpe_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    both = coded.select("doc_id", "ids", byte_bpe.decode_column(F.col("ids"), ranks).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs.filter(fold(F.col("doc_id"), 3) != 1), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    definition = _tokenizer_file("word_bpe_49k.json", tokenizer_dir).decode()
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), definition, size=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is usual for its language and source."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 7) != 2).alias("learn"))
    scores = lm_scoring.score_texts(docs)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all vectors, whatever their labels."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether it is longer than a context of 1024."""
    definition = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(text, definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight widest principal components, each scaled to unit variance."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").cast("long"))
