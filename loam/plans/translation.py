"""Parallel-text jobs: tokenize, build vocabularies, align, split, encode, batch, score.

Source sentences are Han script (``zh_lines``), targets romanized text
(``tl_lines``), joined by a decimal-string ``id`` that is ordered as a number.
On each side repeated rows count once; an id with two different texts is
ambiguous and is left out of that side, like rows with NULL text.

Vocabularies give ids in first-occurrence order (rows by numeric id, tokens
by position) after the specials <PAD> 0, <BOS> 1 and <EOS> 2. They are built
from each whole side before the join and split, and never from test text.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loam.functions.arrays import argmax_first, log_sum_exp
from loam.functions.text import characters, tokenize_han, tokenize_keep_delimiters, word_edits, words
from loam.operators.ordering import number_rows, numeric_id, pad_right
from loam.operators.sequences import decode_ids, encode_tokens, vocabulary
from loam.session import job_dir, read_table, stored

PAD, BOS, EOS = 0, 1, 2
# Special tokens and their ids, shared by both languages.
SPECIALS = [("<PAD>", PAD), ("<BOS>", BOS), ("<EOS>", EOS)]
VALID_SHARE = 0.1
BATCH_SIZE = 64
MAX_GENERATED = 50


def unambiguous_texts(df: DataFrame, text: str) -> DataFrame:
    """One row per id whose non-NULL texts are all equal; NULL-text rows are dropped.

    ``min`` and ``max`` of the text per id are merged map-side, so repeated
    rows of one id never reach a single task in bulk.
    """
    per_id = df.where(F.col(text).isNotNull()).groupBy("id").agg(F.min(text).alias("_lo"), F.max(text).alias("_hi"))
    return per_id.where(F.col("_lo") == F.col("_hi")).select("id", F.col("_lo").alias(text))


def tokenized_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, raw_ch, ch)``: source sentences with their Han tokens."""
    zh = unambiguous_texts(read_table(spark, data_dir, "zh_lines"), "raw_ch")
    return zh.select("id", "raw_ch", tokenize_han("raw_ch").alias("ch"))


def tokenized_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, raw_tl, tl)``: target sentences split into words, spaces and hyphen runs."""
    tl = unambiguous_texts(read_table(spark, data_dir, "tl_lines"), "raw_tl")
    return tl.select("id", "raw_tl", tokenize_keep_delimiters("raw_tl").alias("tl"))


def tokenize_zh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source sentences and their tokens."""
    return tokenized_source(spark, data_dir)


def tokenize_tl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target sentences and their tokens; concatenating the tokens gives the text back."""
    return tokenized_target(spark, data_dir)


def vocabularies(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """``(lang, token, token_id)`` for both languages, specials included."""
    zh = vocabulary(src.select(numeric_id("id").alias("ord"), F.col("ch").alias("tokens")), len(SPECIALS))
    tl = vocabulary(tgt.select(numeric_id("id").alias("ord"), F.col("tl").alias("tokens")), len(SPECIALS))
    spark = src.sparkSession
    specials = spark.createDataFrame([(t, i) for t, i in SPECIALS], "token string, token_id int")
    parts = []
    for lang, v in (("zh", zh), ("tl", tl)):
        parts.append(specials.unionByName(v).withColumn("lang", F.lit(lang)))
    return parts[0].unionByName(parts[1]).select("lang", "token", F.col("token_id").cast("int"))


def store_vocabularies(vocab: DataFrame, path: str) -> DataFrame:
    """Write the vocabularies partitioned by language and read them back."""
    vocab.write.mode("overwrite").partitionBy("lang").parquet(path)
    return read_vocabularies(vocab.sparkSession, path)


def read_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    """Stored vocabularies as ``(lang, token, token_id)``."""
    return spark.read.schema("token string, token_id int, lang string").parquet(path).select("lang", "token", "token_id")


def stored_corpus(spark: SparkSession, data_dir: str, store: str) -> tuple[DataFrame, DataFrame]:
    """The aligned, tokenized pairs and both vocabularies, each computed once and kept in ``store``."""
    src = stored(tokenized_source(spark, data_dir), f"{store}/source")
    tgt = stored(tokenized_target(spark, data_dir), f"{store}/target")
    return align(src, tgt), store_vocabularies(vocabularies(src, tgt), f"{store}/vocab")


def build_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vocabularies, persisted, with the size of each."""
    vocab = store_vocabularies(vocabularies(tokenized_source(spark, data_dir), tokenized_target(spark, data_dir)),
                               f"{job_dir(spark, 'vocabularies')}/vocab")
    sizes = vocab.groupBy("lang").agg(F.count(F.lit(1)).cast("int").alias("vocab_size"))
    return vocab.join(F.broadcast(sizes), "lang").select("lang", "token", "token_id", "vocab_size")


def align(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Inner join of the two sides on id; ids on one side only vanish."""
    return src.join(tgt, "id", "inner").select("id", "raw_ch", "ch", "raw_tl", "tl")


def unmatched_counts(src: DataFrame, tgt: DataFrame) -> DataFrame:
    """Ids without a counterpart, per side (``zh`` ids missing from tl, and the reverse)."""
    both = src.select("id", F.lit(1).alias("s")).join(tgt.select("id", F.lit(1).alias("t")), "id", "full_outer")
    return both.agg(F.count_if(F.col("t").isNull()).cast("long").alias("zh_only"),
                    F.count_if(F.col("s").isNull()).cast("long").alias("tl_only"))


def align_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence pairs present on both sides; the unmatched ids per side are written beside the run."""
    src, tgt = tokenized_source(spark, data_dir), tokenized_target(spark, data_dir)
    unmatched_counts(src, tgt).write.mode("overwrite").parquet(f"{job_dir(spark, 'align_parallel')}/unmatched")
    return align(src, tgt)


def frame(ids: Column) -> Column:
    """``[BOS] + ids + [EOS]``."""
    return F.concat(F.array(F.lit(BOS)), ids, F.array(F.lit(EOS)))


def unframe(ids: Column) -> Column:
    """The ids between the first and the last (BOS and EOS stripped)."""
    return F.slice(ids, 2, F.size(ids) - 2)


def encode_pairs(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(id, src_ids, tgt_ids)``: both sides encoded and framed by BOS and EOS."""
    zh = encode_tokens(pairs.select("id", F.col("ch").alias("tokens")), vocab.where(F.col("lang") == "zh"))
    tl = encode_tokens(pairs.select("id", F.col("tl").alias("tokens")), vocab.where(F.col("lang") == "tl"))
    return zh.select("id", frame(F.col("ids")).alias("src_ids")).join(
        tl.select("id", frame(F.col("ids")).alias("tgt_ids")), "id")


def encode_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned pairs as framed token-id arrays."""
    return encode_pairs(*stored_corpus(spark, data_dir, job_dir(spark, "encode_parallel")))


def holdout_split(ids: DataFrame, valid: float = VALID_SHARE) -> DataFrame:
    """``(id, position, split)``: the first ``floor(valid * n)`` ids by number are valid."""
    numbered = number_rows(ids.select("id", numeric_id("id").alias("_num")), ["_num", "id"])
    n = numbered.count()
    cut = math.floor(valid * n + 1e-9)
    return numbered.select("id", "position", F.when(F.col("position") <= cut, F.lit("valid"))
                           .otherwise(F.lit("train")).alias("split"), F.lit(cut).alias("_valid_rows"))


def translation_holdout_split(spark: SparkSession, data_dir: str, valid: float = VALID_SHARE) -> DataFrame:
    """Aligned ids numbered by id and split: the first tenth validation, the rest train."""
    src, tgt = tokenized_source(spark, data_dir), tokenized_target(spark, data_dir)
    return holdout_split(align(src, tgt).select("id"), valid).select("id", "position", "split")


def batches(encoded: DataFrame, split: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Batches of ``size`` consecutive rows per split, padded and shifted for next-token training.

    Valid rows hold the first positions, so a row's rank within its split is
    its position (valid) or its position less the valid rows (train). The
    per-batch longest length is a window over one batch of rows.
    """
    rank = F.when(F.col("split") == "valid", F.col("position")).otherwise(F.col("position") - F.col("_valid_rows"))
    rows = encoded.join(split, "id").withColumn("batch_id", F.floor((rank - 1) / F.lit(size)).cast("long"))
    w = Window.partitionBy("split", "batch_id")
    rows = rows.withColumns({"_src_to": F.max(F.size("src_ids")).over(w), "_tgt_to": F.max(F.size("tgt_ids")).over(w)})
    tgt = pad_right("tgt_ids", "_tgt_to", F.lit(PAD))
    return rows.select(
        "id", "split", "batch_id", pad_right("src_ids", "_src_to", F.lit(PAD)).alias("src_padded"),
        F.slice(tgt, 1, F.col("_tgt_to") - 1).alias("tgt_input"), F.slice(tgt, 2, F.col("_tgt_to") - 1).alias("tgt_label"),
        F.size("src_ids").cast("int").alias("src_length"), F.size("tgt_ids").cast("int").alias("tgt_length"))


def translation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded pairs in batches of 64 per split, padded, with shifted targets."""
    pairs, vocab = stored_corpus(spark, data_dir, job_dir(spark, "translation_batches"))
    return batches(encode_pairs(pairs, vocab), holdout_split(pairs.select("id")))


def prepare_parallel_text(src_lines: DataFrame, tgt_lines: DataFrame, store: str) -> DataFrame:
    """Two string tables ``(id, raw_ch)`` and ``(id, raw_tl)`` to padded training batches.

    Vocabularies are built from each whole side, persisted and read back; the
    aligned token corpus is persisted and read back; ids without a
    counterpart are counted per side. The result is read back from ``store``.
    """
    spark = src_lines.sparkSession
    src = unambiguous_texts(src_lines, "raw_ch").select("id", "raw_ch", tokenize_han("raw_ch").alias("ch"))
    tgt = unambiguous_texts(tgt_lines, "raw_tl").select("id", "raw_tl", tokenize_keep_delimiters("raw_tl").alias("tl"))
    vocab = store_vocabularies(vocabularies(src, tgt), f"{store}/vocab")
    unmatched_counts(src, tgt).write.mode("overwrite").parquet(f"{store}/unmatched")
    align(src, tgt).write.mode("overwrite").parquet(f"{store}/corpus")
    pairs = spark.read.parquet(f"{store}/corpus")
    out = batches(encode_pairs(pairs, vocab), holdout_split(pairs.select("id")))
    out.write.mode("overwrite").partitionBy("split").parquet(f"{store}/batches")
    return spark.read.parquet(f"{store}/batches").select(
        "id", "split", "batch_id", "src_padded", "tgt_input", "tgt_label", "src_length", "tgt_length")


# Columns of the two-column text exports, every cell a string.
SOURCE_TEXT_SCHEMA = StructType([StructField("id", StringType()), StructField("raw_ch", StringType())])
TARGET_TEXT_SCHEMA = StructType([StructField("id", StringType()), StructField("raw_tl", StringType())])


def read_text_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV export with a header row, columns named by position and every cell a string.

    An empty cell is NULL, and a quoted empty one is an empty text.
    """
    # the reader puts this mark into unquoted empty cells; being new each time, no text equals it
    null_mark = uuid.uuid4().hex
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", null_mark)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").csv(path))


def vocab_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode encoded pairs with vocabularies written and read back; unknown ids fail the job."""
    run = job_dir(spark, "vocab_round_trip")
    pairs, vocab = stored_corpus(spark, data_dir, run)
    enc = stored(encode_pairs(pairs, vocab), f"{run}/encoded")
    zh = decode_ids(enc.select("id", unframe(F.col("src_ids")).alias("ids")), vocab.where(F.col("lang") == "zh"))
    tl = decode_ids(enc.select("id", unframe(F.col("tgt_ids")).alias("ids")), vocab.where(F.col("lang") == "tl"))
    out = zh.select("id", F.col("text").alias("zh_decoded")).join(tl.select("id", F.col("text").alias("tl_decoded")), "id")
    return out.join(pairs.select("id", "raw_tl"), "id").select(
        "id", "zh_decoded", "tl_decoded", (F.col("tl_decoded") == F.col("raw_tl")).alias("tl_equal"))


def encode_test_sentences(spark: SparkSession, data_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Test sentences tokenized and encoded with the training vocabulary; unknown tokens dropped.

    ``vocab_path`` names stored vocabularies; without it, the source side's is built first.
    """
    if vocab_path:
        vocab = read_vocabularies(spark, vocab_path).where(F.col("lang") == "zh")
    else:
        src = tokenized_source(spark, data_dir).select(numeric_id("id").alias("ord"), F.col("ch").alias("tokens"))
        vocab = stored(vocabulary(src, len(SPECIALS)), f"{job_dir(spark, 'encode_test_sentences')}/vocab")
    test = read_table(spark, data_dir, "zh_test").select("id", tokenize_han("txt").alias("tokens"))
    enc = encode_tokens(test, vocab, keep_unknown_count=True)
    numbered = number_rows(test.select("id", numeric_id("id").alias("_num")), ["_num", "id"])
    return numbered.join(test, "id").join(enc, "id").select(
        "id", "position", "tokens", frame(F.col("ids")).alias("src_ids"), F.col("unknown").cast("int"))


def trim_at_end(ids: Column, max_len: int = MAX_GENERATED) -> Column:
    """Ids before the first EOS, at most ``max_len``; PAD and BOS are kept."""
    pos = F.array_position(ids, F.lit(EOS))
    keep = F.least(F.when(pos > 0, pos - 1).otherwise(F.size(ids)), F.lit(max_len))
    return F.slice(ids, 1, keep)


def trim_generated_ids(spark: SparkSession, data_dir: str, max_len: int = MAX_GENERATED) -> DataFrame:
    """Stand-in generations (target ids after BOS, then 5, 0, 1) cut at the first EOS."""
    enc = encode_parallel(spark, data_dir)
    g = F.concat(F.slice("tgt_ids", 2, F.size("tgt_ids")), F.array(F.lit(5), F.lit(0), F.lit(1)))
    cut = trim_at_end(g, max_len)
    return enc.select("id", cut.alias("cut_ids")).select("id", "cut_ids", F.size("cut_ids").cast("int").alias("length"))


def wer_by_checkpoint(scored: DataFrame) -> DataFrame:
    """Corpus and mean sentence WER per checkpoint from ``(checkpoint, ref_words, hyp_words)``."""
    s = scored.withColumn("_union", F.array_union("ref_words", "hyp_words")).select(
        "checkpoint", F.size("ref_words").alias("n_ref"), word_edits("ref_words", "hyp_words", "_union").alias("edits"))
    return s.groupBy("checkpoint").agg(
        F.count(F.lit(1)).cast("long").alias("sentences"),
        F.sum("n_ref").cast("long").alias("ref_words"), F.sum("edits").cast("long").alias("edits"),
        F.avg(F.when(F.col("n_ref") > 0, F.col("edits") / F.col("n_ref"))).alias("mean_sentence_wer"),
        F.count_if(F.col("n_ref") == 0).cast("long").alias("empty_refs"),
    ).withColumn("corpus_wer", F.try_divide(F.col("edits").cast("double"), F.col("ref_words").cast("double")))


def translation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(checkpoint, id, ref_words, hyp_words)`` for translation outputs with an unambiguous reference."""
    refs = unambiguous_texts(read_table(spark, data_dir, "tl_lines"), "raw_tl")
    outs = read_table(spark, data_dir, "system_outputs").where(F.col("task") == "translation").dropDuplicates(
        ["item_id", "task", "checkpoint"])
    return outs.join(refs, outs["item_id"] == refs["id"]).select(
        "checkpoint", "id", words("raw_tl").alias("ref_words"), words("text").alias("hyp_words"))


def translation_wer_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence and corpus WER of each translation checkpoint against the references."""
    return wer_by_checkpoint(translation_pairs(spark, data_dir)).select("checkpoint", "sentences", "mean_sentence_wer", "corpus_wer", "empty_refs")


# Characters of the character-level translation model: the first has id 4; the others follow.
MODEL_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789- "
OTHER_CHARACTER = 3


def generated_text(scores: Column, max_len: int = MAX_GENERATED) -> Column:
    """The text that a model's scores stand for: the best character of each step, up to the end marker."""
    ids = trim_at_end(F.transform(scores, argmax_first), max_len)
    characters = [*(F.lit(f"<{name}>") for name in ("PAD", "BOS")), F.lit(""), F.lit(""), *map(F.lit, MODEL_CHARACTERS)]
    return F.array_join(F.transform(ids, lambda i: F.get(F.array(*characters), i)), "")


def translation_model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model's text for every test sentence, from its stored scores.

    Each checkpoint's texts are also written as one ``id,txt`` CSV in id order, and
    the sentences without scores as a table.
    """
    run = job_dir(spark, "translation_model_output")
    test = read_table(spark, data_dir, "zh_test").select("id")
    scores = read_table(spark, data_dir, "next_token_scores").where("kind = 'test'").select(F.col("item_id").alias("id"), "checkpoint", "scores")
    out = stored(scores.join(test, "id").select("id", "checkpoint", generated_text(F.col("scores")).alias("txt")), f"{run}/texts")
    test.join(out, "id", "left_anti").write.parquet(f"{run}/without_scores")
    (out.repartition("checkpoint").sortWithinPartitions("checkpoint", numeric_id("id"), "id")
     .write.option("header", True).partitionBy("checkpoint").csv(f"{run}/translations"))
    return out


def character_labels(text: Column) -> Column:
    """The ids that the character-level model must predict for a sentence, the end marker last."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ids = F.transform(characters(lower), lambda c: F.instr(F.lit(MODEL_CHARACTERS), c) + F.lit(OTHER_CHARACTER))
    return F.concat(ids, F.array(F.lit(EOS)))


def token_loss(scores: DataFrame, sentences: DataFrame) -> DataFrame:
    """Mean cross-entropy and perplexity per label of each checkpoint; steps past the last label are padding.

    ``scores`` has ``(checkpoint, item_id, scores)`` and ``sentences`` ``(id, labels)``. Rows without
    a sentence, or with fewer steps than labels, are skipped and counted.
    """
    rows = scores.join(sentences, scores["item_id"] == sentences["id"], "left")
    used = F.coalesce(F.size("scores") >= F.size("labels"), F.lit(False)) & F.col("labels").isNotNull()
    steps = F.when(used, F.arrays_zip(F.slice("scores", 1, F.size("labels")).alias("scores"), F.col("labels").alias("label")))
    rows = rows.select("checkpoint", used.alias("used"), F.posexplode_outer(steps).alias("step", "s"))
    loss = log_sum_exp(F.col("s.scores")) - F.get("s.scores", F.col("s.label"))
    first = F.coalesce(F.col("step"), F.lit(0)) == 0
    out = rows.groupBy("checkpoint").agg(
        F.count_if(first & F.col("used")).alias("sentences"), F.count_if(first & ~F.col("used")).alias("skipped"),
        F.count("step").alias("tokens"), F.avg(loss).alias("cross_entropy"))
    return out.withColumn("perplexity", F.exp("cross_entropy"))


def translation_token_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy and perplexity per target character of each translation checkpoint."""
    scores = read_table(spark, data_dir, "next_token_scores").where(F.col("kind") == "pair")
    sentences = unambiguous_texts(read_table(spark, data_dir, "tl_lines"), "raw_tl")
    return token_loss(scores.select("checkpoint", "item_id", "scores"),
                      sentences.select("id", character_labels(F.col("raw_tl")).alias("labels")))


def _token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(lang, id, tokens)`` for source, target and test sentences."""
    zh = tokenized_source(spark, data_dir).select(F.lit("zh").alias("lang"), "id", F.col("ch").alias("tokens"))
    tl = tokenized_target(spark, data_dir).select(F.lit("tl").alias("lang"), "id", F.col("tl").alias("tokens"))
    test = unambiguous_texts(read_table(spark, data_dir, "zh_test").withColumnRenamed("txt", "raw_ch"), "raw_ch")
    zt = test.select(F.lit("zh_test").alias("lang"), "id", tokenize_han("raw_ch").alias("tokens"))
    return zh.unionByName(tl).unionByName(zt)


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens per language."""
    toks = _token_sets(spark, data_dir).select("lang", F.explode("tokens").alias("token"))
    return toks.groupBy("lang").agg(F.count(F.lit(1)).cast("long").alias("tokens"),
                                    F.approx_count_distinct("token", rsd).cast("long").alias("distinct_tokens"))


def sentence_length_profile(spark: SparkSession, data_dir: str, cap: int = MAX_GENERATED) -> DataFrame:
    """Sentences, mean and max length, nearest-rank p50 and p95, and sentences over ``cap`` tokens.

    Percentiles come from the exact length histogram per language (one row
    per distinct length), so no task ever holds a language's sentences.
    """
    lengths = _token_sets(spark, data_dir).select("lang", F.size("tokens").alias("len"))
    hist = lengths.groupBy("lang", "len").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("lang").orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumns({"cum": F.sum("k").over(w), "n": F.sum("k").over(Window.partitionBy("lang"))})

    def nearest_rank(percent: int) -> Column:
        return F.min(F.when(F.col("cum") * 100 >= F.lit(percent) * F.col("n"), F.col("len"))).cast("int")

    return hist.groupBy("lang").agg(
        F.sum("k").cast("long").alias("sentences"),
        (F.sum(F.col("k") * F.col("len")) / F.sum("k")).alias("mean_len"),
        F.max("len").cast("int").alias("max_len"),
        nearest_rank(50).alias("p50"), nearest_rank(95).alias("p95"),
        F.sum(F.when(F.col("len") > cap, F.col("k")).otherwise(F.lit(0))).cast("long").alias("over_50"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs whose results are exact.

HOLDOUT_SPLIT_SQL = """
WITH zh AS (SELECT id FROM zh_lines WHERE raw_ch IS NOT NULL GROUP BY id HAVING min(raw_ch) = max(raw_ch)),
tl AS (SELECT id FROM tl_lines WHERE raw_tl IS NOT NULL GROUP BY id HAVING min(raw_tl) = max(raw_tl)),
numbered AS (SELECT id, row_number() OVER (ORDER BY CAST(id AS BIGINT), id) AS position, count(*) OVER () AS n
             FROM zh JOIN tl USING (id))
SELECT id, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= floor(0.1 * n) THEN 'valid' ELSE 'train' END AS split
FROM numbered
"""


def target_words(tokens: Column | str) -> Column:
    """The target tokens that are words, not white space or hyphens."""
    return F.filter(tokens, lambda t: ~t.rlike(r"^[\p{IsWhite_Space}\x1c-\x1f\-]+$"))
