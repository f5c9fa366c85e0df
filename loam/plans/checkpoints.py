"""Whether one checkpoint really makes fewer word errors than another, or only by chance.

The sentences are drawn again and again with replacement, and the spread of the
difference between two checkpoints tells how far chance alone moves it. Sentences
with equal figures are alike in a draw, so Spark first counts them; what is drawn from
is a small table of distinct figures, however many sentences there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.text import word_edits, words
from loam.plans.speech import speech_pairs
from loam.plans.translation import translation_pairs
from loam.session import job_dir, stored

DRAWS = 10_000
SEED = 20
TAIL = 0.025
COMPARED = "task string, a string, b string, n long, wer_a double, wer_b double, lo double, hi double, better string"


def drawn_differences(counts: np.ndarray, a: np.ndarray, b: np.ndarray, words_: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """Differences of the word error rates ``b`` and ``a`` over ``draws`` draws of as many sentences, sorted.

    Row i stands for ``counts[i]`` sentences. A rate is the sum of ``a`` or ``b`` over
    that of ``words_``.
    """
    rng, n, found = np.random.default_rng(SEED), int(counts.sum()), []
    at_once = max(1, 2_000_000 // len(counts))
    for start in range(0, draws, at_once):
        drawn = rng.multinomial(n, counts / n, size=min(at_once, draws - start))
        found.append(drawn @ (b - a) / (drawn @ words_))
    # equal differences can come from different sums, so the last digits are dropped
    return np.sort(np.round(np.concatenate(found), 12))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["n_ref", "edits_a", "edits_b"])
    task, a, b = rows[["task", "a", "b"]].iloc[0]
    counts, n_ref, edits = rows["n"].to_numpy(), rows["n_ref"].to_numpy(float), rows[["edits_a", "edits_b"]].to_numpy(float).T
    if task == "translation":  # the mean over sentences: each has the weight of one word
        edits, n_ref = edits / n_ref, np.ones(len(rows))
    wer_a, wer_b = edits @ counts / (n_ref @ counts)
    differences = drawn_differences(counts, *edits, n_ref)
    tail = int(np.ceil(TAIL * len(differences)))
    lo, hi = differences[tail - 1], differences[-tail]
    better = a if lo > 0 else b if hi < 0 else None
    return pd.DataFrame([(task, a, b, counts.sum(), wer_a, wer_b, lo, hi, better)],
                        columns=["task", "a", "b", "n", "wer_a", "wer_b", "lo", "hi", "better"])


def compare_checkpoints(sentences: DataFrame) -> DataFrame:
    """Compare each two checkpoints of a task by the sentences that both have an output for.

    ``sentences`` has ``task``, ``id``, ``checkpoint``, ``n_ref`` (reference words) and
    ``edits``; those without a reference word or without edits are left out. The rate
    is total edits over total words for speech, and the mean over sentences for
    translation. ``lo`` and ``hi`` bound the middle 95% of the difference ``wer_b - wer_a``,
    and ``better`` names a checkpoint only if they lie on one side of zero.
    """
    scored = sentences.where("n_ref > 0 AND edits IS NOT NULL")
    a = scored.select("task", "id", "n_ref", F.col("checkpoint").alias("a"), F.col("edits").alias("edits_a"))
    b = scored.select("task", "id", F.col("checkpoint").alias("b"), F.col("edits").alias("edits_b"))
    both = a.join(b, ["task", "id"]).where("a < b")
    figures = both.groupBy("task", "a", "b", "n_ref", "edits_a", "edits_b").agg(F.count("*").alias("n"))
    return figures.groupBy("task", "a", "b").applyInPandas(_compare, COMPARED)


def checkpoint_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two speech or translation checkpoints compared by word error rate, with the range that chance allows."""
    speech = speech_pairs(spark, data_dir).select(
        F.lit("speech").alias("task"), "id", "checkpoint", words(F.lower("reference")).alias("ref_words"), words(F.lower("hypothesis")).alias("hyp_words"))
    translation = translation_pairs(spark, data_dir).select(F.lit("translation").alias("task"), "id", "checkpoint", "ref_words", "hyp_words")
    pairs = speech.unionByName(translation).withColumn("either", F.array_union("ref_words", "hyp_words"))
    sentences = pairs.select("task", "id", "checkpoint", F.size("ref_words").alias("n_ref"), word_edits("ref_words", "hyp_words", "either").alias("edits"))
    return compare_checkpoints(stored(sentences, f"{job_dir(spark, 'checkpoint_compare')}/sentences"))
