"""Speech jobs over transcripts and acoustic-model outputs.

Transcripts are ``(id, text)`` with decimal-string ids that name
``audio/train/<id>.wav``. Cleaning keeps texts made only of a-z and space
(after lower-casing) and happens before the split, which numbers the clean
ids in numeric order. Acoustic-model posteriors have 29 classes per frame:
0 other, 1-26 a-z, 27 space, 28 the CTC blank.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from loam.functions.text import ALPHABET, characters, decode_characters, encode_characters, words
from loam.operators.ordering import number_rows, numeric_id, pad_right
from loam.plans.translation import wer_by_checkpoint
from loam.session import job_dir, read_table

BLANK = 28
TRAIN_SHARE = 0.9
BATCH_SIZE = 8
SAMPLE_DRAWS = 5
SAMPLE_SEED = 2016


def distinct_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(id, text)`` pairs with non-NULL text."""
    return read_table(spark, data_dir, "transcripts").where(F.col("text").isNotNull()).dropDuplicates(["id", "text"])


def clean_flag(text: Column) -> Column:
    """True when every lower-cased character is a-z or the space; NULL text is not clean."""
    return F.coalesce(~F.lower(text).rlike("[^a-z ]"), F.lit(False))


def clean_transcripts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean transcripts ``(id, text)`` and the row counts of each cleaning step.

    An id whose rows carry more than one distinct text (NULL counting as one)
    is ambiguous and left out. Per id, the smallest and largest text and the
    NULL count are merged map-side, so repeated rows never pile up in a task.
    """
    per_id = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("text").alias("_lo"), F.max("text").alias("_hi"),
        F.count_if(F.col("text").isNull()).alias("_nulls"))
    ambiguous = (F.col("_lo") != F.col("_hi")) | ((F.col("_nulls") > 0) & (F.col("_nulls") < F.col("_rows")))
    per_id = per_id.withColumn("_amb", F.coalesce(ambiguous, F.lit(False)))
    kept = per_id.where(~F.col("_amb") & clean_flag(F.col("_lo"))).select("id", F.col("_lo").alias("text"))
    counts = per_id.agg(
        F.sum("_rows").cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("ids_before"),
        F.count_if(F.col("_amb")).cast("long").alias("ambiguous_ids"),
        F.count_if(~F.col("_amb") & clean_flag(F.col("_lo"))).cast("long").alias("rows_after"))
    return kept, counts


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transcripts(read_table(spark, data_dir, "transcripts"))[0]


def transcript_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transcripts; the counts before and after are written beside the run."""
    kept, counts = clean_transcripts(read_table(spark, data_dir, "transcripts"))
    counts.write.mode("overwrite").parquet(f"{job_dir(spark, 'transcript_clean')}/counts")
    return kept


def ordered_split(kept: DataFrame, train: float = TRAIN_SHARE) -> DataFrame:
    """``(id, text, position, split)``: numbered by numeric id, the first ``floor(train * n)`` train."""
    numbered = number_rows(kept.withColumn("_num", numeric_id("id")), ["_num", "id"]).drop("_num")
    n = numbered.count()
    cut = math.floor(train * n + 1e-9)
    return numbered.withColumn("split", F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("valid")))


def transcript_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transcripts in id order: the first 90% train, the rest validation."""
    return ordered_split(clean(spark, data_dir)).select("id", "position", "split")


def transcript_char_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transcript as character ids (a-z 1-26, space 27, other 0)."""
    return distinct_transcripts(spark, data_dir).select("id", "text", encode_characters("text").alias("char_ids"))


def code_point(ch: Column) -> Column:
    """The code point of a one-character string."""
    return F.conv(F.hex(F.encode(ch, "UTF-32")), 16, 10).cast("int")


def transcript_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower-cased characters of all transcripts, with how many transcripts use each."""
    chars = distinct_transcripts(spark, data_dir).select(
        F.explode(F.array_distinct(characters(F.lower("text")))).alias("character"))
    counts = chars.groupBy("character").agg(F.count(F.lit(1)).cast("long").alias("transcripts"))
    return counts.select("character", code_point(F.col("character")).alias("code_point"), "transcripts",
                         (F.instr(F.lit(ALPHABET), F.col("character")) > 0).alias("in_alphabet"))


def media_path(id_col: Column) -> Column:
    """The training clip of a transcript id."""
    return F.concat(F.lit("audio/train/"), id_col, F.lit(".wav"))


def join_media(kept: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transcripts paired with their clip ``(id, text, path, length)``, and those without one."""
    listing = files.select("path", "length")
    keyed = kept.withColumn("path", media_path(F.col("id")))
    return keyed.join(listing, "path").select("id", "text", "path", "length"), keyed.join(listing, "path", "left_anti")


def speech_media_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transcripts with their WAV file; transcripts without one go to a side table."""
    paired, missing = join_media(clean(spark, data_dir), read_table(spark, data_dir, "audio_files"))
    missing.select("id", "text", "path").write.mode("overwrite").parquet(
        f"{job_dir(spark, 'speech_media_join')}/missing_audio")
    return paired


def label_batches(split: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Character ids in batches of ``size`` by position, right-padded with 0 within each batch."""
    rows = split.select("id", "split", F.floor((F.col("position") - 1) / F.lit(size)).cast("long").alias("batch_id"),
                        encode_characters("text").alias("char_ids"))
    longest = F.max(F.size("char_ids")).over(Window.partitionBy("batch_id"))
    return rows.select("id", "split", "batch_id", F.size("char_ids").cast("int").alias("length"),
                       pad_right("char_ids", longest, F.lit(0)).alias("padded"))


def speech_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transcripts as padded character-id batches of 8 in id order."""
    return label_batches(ordered_split(clean(spark, data_dir)))


def best_classes(frames: Column) -> Column:
    """Per frame, the 0-based index of its largest probability; the first wins ties."""
    return F.transform(frames, lambda f: (F.array_position(f, F.array_max(f)) - 1).cast("int"))


def ctc_collapse(classes: Column, blank: int = BLANK) -> Column:
    """Merge adjacent equal classes, then drop blanks."""
    merged = F.filter(classes, lambda x, i: (i == 0) | (x != F.get(classes, i - 1)))
    return F.filter(merged, lambda x: x != blank)


def greedy_decode(posteriors: DataFrame) -> DataFrame:
    """``(clip_id, checkpoint, ids, text)``: best class per frame, repeats merged, blanks dropped."""
    best = posteriors.select("clip_id", "checkpoint", best_classes(F.col("frames")).alias("_best"))
    ids = best.select("clip_id", "checkpoint", ctc_collapse(F.col("_best")).alias("ids"))
    return ids.withColumn("text", decode_characters("ids"))


def ctc_greedy_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy CTC decoding of every clip and checkpoint."""
    return greedy_decode(read_table(spark, data_dir, "frame_posteriors"))


def ctc_negative_log_likelihood(probs: np.ndarray, label: np.ndarray, blank: int = BLANK) -> float:
    """-ln of the summed probability of all CTC alignments of ``label`` under ``probs`` (T x C).

    The forward recursion over the blank-extended label ``[b, l1, b, ..., lL, b]``
    runs in log space, one vectorized step per frame (Graves et al., 2006).
    Returns NaN when no alignment exists because there are too few frames, and
    infinity when every alignment has probability 0.
    """
    t_len = probs.shape[0]
    if t_len < max(1, len(label) + np.count_nonzero(label[1:] == label[:-1])):
        return float("nan")
    ext = np.full(2 * len(label) + 1, blank, dtype=np.int64)
    ext[1::2] = label
    with np.errstate(divide="ignore"):
        logp = np.log(probs[:, ext].astype(np.float64))
    skip = np.zeros(len(ext), dtype=bool)
    skip[2:] = (ext[2:] != blank) & (ext[2:] != ext[:-2])
    alpha = np.full(len(ext), -np.inf)
    alpha[:2] = logp[0, :2]
    for t in range(1, t_len):
        move = np.concatenate(([-np.inf], alpha[:-1]))
        jump = np.where(skip, np.concatenate(([-np.inf, -np.inf], alpha[:-2]))[:len(ext)], -np.inf)
        alpha = np.logaddexp(np.logaddexp(alpha, move), jump) + logp[t]
    total = np.logaddexp(alpha[-1], alpha[-2]) if len(ext) > 1 else alpha[-1]
    return float(-total)


@pandas_udf(DoubleType())
def _ctc_loss_udf(frames: pd.Series, labels: pd.Series) -> pd.Series:
    out = []
    for f, lab in zip(frames, labels):
        probs = np.stack(f) if len(f) else np.zeros((0, BLANK + 1))
        out.append(ctc_negative_log_likelihood(probs, np.asarray(lab, dtype=np.int64)))
    return pd.Series(out, dtype="float64")


def ctc_losses(posteriors: DataFrame, kept: DataFrame) -> DataFrame:
    """Per clip and checkpoint: frames, label length and the CTC loss (NULL without an alignment).

    The forward recursion is a sequential loop over frames, which built-in
    array functions only express as interpreted nested lambdas, so it runs as
    an Arrow-batched pandas function on the joined rows.
    """
    labels = kept.select(F.col("id").alias("clip_id"), encode_characters("text").alias("label"))
    rows = posteriors.join(labels, "clip_id")
    loss = _ctc_loss_udf(F.col("frames"), F.col("label"))
    return rows.select("clip_id", "checkpoint", F.size("frames").cast("int").alias("n_frames"),
                       F.size("label").cast("int").alias("label_length"), F.nanvl(loss, F.lit(None)).alias("loss"))


def ctc_corpus_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTC negative log-likelihood of each clean transcript per clip and checkpoint.

    The corpus mean of non-NULL losses per checkpoint is written beside the run.
    """
    losses = ctc_losses(read_table(spark, data_dir, "frame_posteriors"), clean(spark, data_dir))
    losses.groupBy("checkpoint").agg(F.avg("loss").alias("mean_loss"), F.count("loss").alias("clips")).write.mode(
        "overwrite").parquet(f"{job_dir(spark, 'ctc_corpus_loss')}/corpus")
    return losses


def speech_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(checkpoint, id, reference, hypothesis)`` for speech outputs of clean transcripts."""
    outs = read_table(spark, data_dir, "system_outputs").where(F.col("task") == "speech").dropDuplicates(
        ["item_id", "task", "checkpoint"]).select(F.col("item_id").alias("id"), "checkpoint",
                                                  F.col("text").alias("hypothesis"))
    refs = clean(spark, data_dir).select("id", F.col("text").alias("reference"))
    return outs.join(refs, "id").select("checkpoint", "id", "reference", "hypothesis")


def speech_wer_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus and mean sentence WER of each speech checkpoint, words compared in lower case."""
    pairs = speech_pairs(spark, data_dir)
    scored = pairs.select("checkpoint", words(F.lower("reference")).alias("ref_words"),
                          words(F.lower("hypothesis")).alias("hyp_words"))
    return wer_by_checkpoint(scored).select(
        "checkpoint", "sentences", "ref_words", "edits", "corpus_wer", "mean_sentence_wer", "empty_refs")


def sample_pairs(pairs: DataFrame, n: int = SAMPLE_DRAWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """``n`` draws per checkpoint, each a uniform pick with replacement.

    Draw d of a checkpoint takes the pair with the smallest hash of
    ``(seed, checkpoint, d, id)``: a uniform choice that depends only on those
    values. Each task keeps one candidate per checkpoint and draw, so no
    checkpoint's pairs are ever gathered in one place.
    """
    draws = pairs.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n))))
    h = F.xxhash64(F.lit(seed), F.col("checkpoint"), F.col("draw"), F.col("id"))
    best = F.min(F.struct(h.alias("h"), F.col("id"), F.col("reference"), F.col("hypothesis"))).alias("p")
    return draws.groupBy("checkpoint", "draw").agg(best).select(
        "checkpoint", F.col("draw").cast("int"), "p.id", "p.reference", "p.hypothesis")


def speech_sample_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded reference and hypothesis pairs per speech checkpoint, drawn with replacement."""
    return sample_pairs(speech_pairs(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) for the jobs whose results are exact.

CLEAN_TRANSCRIPTS_SQL = """
SELECT id, lo AS text
FROM (SELECT id, count(*) AS n, count(text) AS nn, min(text) AS lo, max(text) AS hi FROM transcripts GROUP BY id)
WHERE nn = n AND lo = hi AND NOT regexp_matches(lower(lo), '[^a-z ]')
"""

ORDERED_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_TRANSCRIPTS_SQL}),
numbered AS (SELECT id, row_number() OVER (ORDER BY CAST(id AS BIGINT), id) AS position, count(*) OVER () AS n
             FROM clean)
SELECT id, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= floor(0.9 * n) THEN 'train' ELSE 'valid' END AS split
FROM numbered
"""

MEDIA_JOIN_SQL = f"""
WITH clean AS ({CLEAN_TRANSCRIPTS_SQL})
SELECT c.id, c.text, f.path, f.length
FROM clean c JOIN audio_files f ON f.path = 'audio/train/' || c.id || '.wav'
"""

LABEL_BATCHES_SQL = f"""
WITH clean AS ({CLEAN_TRANSCRIPTS_SQL}),
positions AS ({ORDERED_SPLIT_SQL}),
encoded AS (
  SELECT p.id, p.split, CAST((p.position - 1) // 8 AS BIGINT) AS batch_id,
         CASE WHEN c.text = '' THEN CAST([] AS INTEGER[])
              ELSE list_transform(string_split(lower(c.text), ''),
                                  lambda ch: CASE WHEN ch = ' ' THEN 27 ELSE ascii(ch) - 96 END) END AS ids
  FROM positions p JOIN clean c USING (id))
SELECT id, split, batch_id, CAST(len(ids) AS INTEGER) AS length,
       list_resize(ids, max(len(ids)) OVER (PARTITION BY batch_id), 0) AS padded
FROM encoded
"""
