"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all
documents its predecessor kept. Stages keep the columns of the documents table,
except the last, which returns the packed pieces.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm import language_id, line_dedup, packing, simhash, toxicity
from loam.llm.texts import stored
from loam.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; those without any letter go.

    If no document names its language, there is nothing to tell languages by, and
    all texts with a letter stay.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_language(F.col("text"), profiles)
    return docs.filter(found["lang"] != language_id.UNKNOWN)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from those that are labelled; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC_FROM)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that documents share in the first of them only.

    Null and empty texts become, or stay, empty ones. A column ``n_chars`` gets the new lengths.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kept = line_dedup.dedup_lines(rows, carry=("row",))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType if "n_chars" in docs.columns else "long")}
    return kept.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Of rows that share an id, one stays. Rows without an id are grouped like all
    others, and come after those with one.
    """
    late = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), late).alias("key"), F.struct("*").alias("row"))
    repeated = keyed.groupBy("key").count().filter("count > 1").select("key")
    one = keyed.join(repeated, "key").groupBy("key").agg(F.min("row").alias("row"))
    single = keyed.join(repeated, "key", "left_anti").unionByName(one)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words=4, max_bits=4)
    copies = groups.filter("doc_id > component_id").select(F.col("doc_id").alias("key"))
    return single.join(copies, "key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents that are left and pack them into sequences; null and empty texts are an end token each."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, definition, size=2048)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
